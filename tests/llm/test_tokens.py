"""Token ids, packed sequences and token files against encoding every text directly."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import encoding, packing, token_files
from tidewater.sources.lake import ObjectStore

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def direct(path: str, text: str | None) -> bytes:
    ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4").tobytes()


@pytest.mark.parametrize("name", FILES)
def test_word_by_word_ids_equal_direct_ones(tokenizers, name):
    random.seed(1)
    signs = [" ", " ", "\n", "\t", "a", "B", "é", "'", "s", "1", ".", ",", "-", "́", "中", "\x85", "　", "ll", "Σ", "<|endoftext|>", "🙂"]
    texts = [None, "", "it's  don't\n\n x", *("".join(random.choices(signs, k=random.randint(1, 30))) for _ in range(400))]
    tokenizer = Tokenizer.from_file(f"{tokenizers}/{name}")
    want = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for t in texts]
    assert encoding.Encoder(encoding.tokenizer_json(f"{tokenizers}/{name}"), 2).encode(texts) == want


def test_every_piece_is_packed_once(odd_docs, odd_rows, no_docs, tokenizers):
    path = f"{tokenizers}/{FILES[0]}"
    found = packing.packed_documents(odd_docs, path, 64, 2).collect()
    want = {row[0]: direct(path, row[1]) for row in odd_rows}
    places = {}
    for r in found:
        assert r.ids_crc32 == zlib.crc32(want[r.doc_id][4 * r.start: 4 * (r.start + r.length)])
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in found) == sum(len(want[row[0]]) // 4 for row in odd_rows)
    for content in places.values():
        ends = np.cumsum([n for _, n in sorted(content)])
        assert [o for o, _ in sorted(content)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.packed_documents(no_docs, path).count() == 0


def test_plan_uses_the_histogram_up_and_is_tight():
    histogram = np.random.default_rng(2).integers(0, 400, 257)
    histogram[0] = 0
    plan = packing.packing_plan(histogram)
    used = np.zeros(257, int)
    for lengths, times in plan.items():
        assert sum(lengths) <= 256 and times > 0
        np.add.at(used, list(lengths), times)
    assert (used[1:] == histogram[1:]).all()
    assert sum(plan.values()) <= 1.01 * (histogram * np.arange(257)).sum() / 256 + 1


def test_patterns_place_most_pieces():
    random = np.random.default_rng(6)
    histogram = np.bincount(np.clip(random.lognormal(6, 0.7, 15_000).astype(int), 1, 1023), minlength=1025)
    fitted = packing.fitted_patterns(histogram)
    assert all(sum(lengths) == 1024 for lengths in fitted)
    assert sum(len(lengths) * times for lengths, times in fitted.items()) > 0.5 * histogram.sum()
    assert sum(packing.packing_plan(histogram).values()) <= 1.002 * (histogram * np.arange(1025)).sum() / 1024 + 1


def test_token_files_round_trip(spark, odd_docs, odd_rows, no_docs, tokenizers):
    path = f"{tokenizers}/{FILES[1]}"
    want, start = [], 0
    for row in sorted(odd_rows, key=lambda r: r[0]):
        ids = direct(path, row[1])
        want.append((row[0], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, token_files.written_and_read(odd_docs, path).collect())) == want
    assert token_files.written_and_read(no_docs, path).count() == 0


def test_object_store_addresses_use_the_session_settings():
    # The store's address and keys are made up for the test; nothing connects to it.
    store = ObjectStore("http://store.example:9000", "key", "secret")
    files, path = token_files.filesystem("s3a://bucket/tokens/x.dac", store)
    assert (files.type_name, path) == ("s3", "bucket/tokens/x.dac")


def test_any_token_can_be_read(spark, tmp_path):
    ids = np.random.default_rng(5).choice([3, 255, 256, 49_000, 70_000, 1 << 24], 5000).astype("<u4")
    (tmp_path / "x.dac").write_bytes(b"".join(token_files.encoded_file([7, 9], [1200, 5000], ids)))
    file = token_files.TokenFile(f"file://{tmp_path}/x.dac")
    assert file.doc_ids.tolist() == [7, 9]
    for a, b in [(0, 5000), (4999, 5000), (511, 513), (1200, 1200), *((k, k + 1) for k in range(0, 5000, 97))]:
        assert (file.tokens(a, b) == ids[a:b]).all()
