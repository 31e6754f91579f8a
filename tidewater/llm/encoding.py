"""Token ids of whole texts with a public tokenizer's file.

Both kinds of tokenizer files used here (byte-level BPE, and BPE with word ends)
encode every stretch between white space by itself.  Texts repeat words, so a
worker keeps the ids of words it has met and asks the tokenizer only for new
ones; the ids are those of encoding the text as a whole.
"""

from __future__ import annotations

import re
import struct
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

#: White space as Unicode defines it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
LETTER = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\xff"
#: A word with the space before it (a final stop or comma stands alone), or white space up to such a word.
PIECE = re.compile(f" ?[{LETTER}]++(?![^{SPACE}.,]|[.,][^{SPACE}])|[.,](?![^{SPACE}])"
                   f"| ?[^{SPACE}]++|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
PLAIN = re.compile(f" [{LETTER}]+")
#: Words whose ids a worker keeps at most (about 250 MB).
KEPT_WORDS = 1_000_000
ID = np.dtype("<u4")


def tokenizer_json(path: str) -> str:
    """Content of a tokenizer file, so that executors need no copy of it."""
    return Path(path).read_text(encoding="utf-8")


class Words(dict):
    """Ids by word; a word that is asked for first gets an empty place, noted in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: dict[str, bytearray] = {}

    def __missing__(self, word: str) -> bytearray:
        self[word] = self.new[word] = place = bytearray()
        return place


class Encoder:
    """Encodes texts to little-endian 32-bit ids; ``end_id`` is appended to each."""

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.end = np.array([end_id], ID).tobytes()
        self.words = Words()
        # Strings that stand for one token wherever they are; they change how white space beside them is cut.
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.after = any(token.endswith("</w>") for token in vocabulary)
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self.edge[[i for token, i in vocabulary.items()
                   if (token.endswith("</w>") if self.after else token.startswith("\u0120"))]] = True

    def _fill(self, new: dict[str, bytearray]) -> None:
        # Plain words are encoded as one text: each begins with the one token that holds its space,
        # or ends with the one that marks a word's end.  All other words are encoded alone.
        plain = [w for w in new if PLAIN.fullmatch(w)]
        alone = list(new.keys() - set(plain))
        for word, found in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            new[word] += struct.pack(f"<{len(found.ids)}I", *found.ids)
        for at in range(0, len(plain), 2000):
            part = plain[at: at + 2000]
            found, = self.tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)
            ids = np.array(found.ids, ID)
            cuts = np.append((np.flatnonzero(self.edge[ids]) + self.after) * ID.itemsize, ids.nbytes).tolist()
            cuts = [0, *cuts[:-1]] if self.after else cuts
            data = ids.tobytes()
            for word, (a, b) in zip(part, pairwise(cuts), strict=True):
                new[word] += data[a:b]
        for word, ids in new.items():
            self.words[word] = bytes(ids)

    def _pieces(self, text: str) -> list[bytes | bytearray]:
        if any(mark in text for mark in self.marks):
            return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()]
        return list(map(self.words.__getitem__, PIECE.findall(text)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text (null: empty) followed by the end id."""
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        ids = [self._pieces(t) if t else [] for t in texts]
        self._fill(self.words.new)
        self.words.new = {}
        return [b"".join(x) + self.end for x in ids]


_encoders: dict[tuple[int, int], Encoder] = {}


def encoder(definition: str, end_id: int) -> Encoder:
    """This worker's encoder for a tokenizer definition, kept between tasks."""
    key = (hash(definition), end_id)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition, end_id)
    return _encoders[key]
