"""Spelling variants: rare words that are one letter away from a frequent one.

Two words are near if one letter was inserted, deleted or replaced between them.
That is so exactly when their common prefix and their common suffix together reach
the longer word's length less one, which blocks of words held as padded matrices of
code points answer for all their pairs at once.

A near pair shares either the first half of the longer word or its second half, so
only words with an equal half are compared.  Groups of them are cut into tiles of
bounded size; each tile reports how many near words a word has there and the most
frequent of them, never the pairs.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import stored

#: Latin letters as they are and with accents.
LETTERS = "[A-Za-zÀ-ÿ]"
#: Words of one part of a group, words in a block of small groups, and words that a task compares on average.
PART = 1000
BLOCK = 500
TASK = 20_000


def words(docs: DataFrame, least_length: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, word``: every unbroken run of at least ``least_length`` letters, A to Z in lower case.

    A null or empty text has none.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{least_length},}}+"), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))


def variants(occurrences: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10,
             word: str = "word") -> DataFrame:
    """The frequent word that each word is probably meant to be.

    ``occurrences`` has one row per use of a word.  Words count from ``least_length``
    code points and ``least_count`` uses on; null is no word.  Returns one row per
    word: ``n`` its uses, ``n_near`` its near words, ``form`` the most frequent of
    these (of equally frequent ones the first in code-point order) if it has at least
    ``ratio`` times the uses, ``form_n`` the form's uses, and ``root`` the word that
    following forms ends at, the word itself if it has no form.
    """
    counted = stored(occurrences.select(F.col(word).alias("word")).where(F.length("word") >= least_length)
                     .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word"))).alias("best")
    near = _compared(counted).groupBy("word").agg(F.sum("near").alias("n_near"), best)
    often = -F.col("best.less") >= ratio * F.col("n")
    found = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best.word")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to their end.  Uses grow by the ratio with each step, so a few doublings suffice."""
    roots = stored(forms, "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(ahead, "root", "left"), "word-roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where(F.col("further").isNotNull()).isEmpty():
            return roots


def _compared(counted: DataFrame) -> DataFrame:
    """``word, near, best, best_n``: per tile and word, its near words there and the most frequent one."""
    halves = []
    for longer in (F.length("word"), F.length("word") + 1):
        half = F.floor(longer / 2).cast("int")
        for ends, shared in ((False, F.substr("word", F.lit(1), half)), (True, F.right("word", longer - half))):
            halves.append(F.struct(longer.alias("longer"), F.lit(ends).alias("ends"), F.xxhash64(shared).alias("half")))
    group = ["longer", "ends", "half"]
    entries = counted.select("word", "n", F.explode(F.array(*halves)).alias("g")).select("word", "n", "g.*")
    sizes = stored(entries.groupBy(*group).agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"), F.count("*").alias("size"),
                                                   F.bool_or(F.length("word") == F.col("longer")).alias("full"))
                   .where("size > 1 and full").drop("full"), "word-groups")
    tasks = (sizes.agg(F.sum(F.col("size") * F.col("parts"))).first()[0] or 0) // TASK + 1
    own = F.pmod(F.xxhash64(F.lit("part"), "word"), F.col("parts")).cast("int")
    tiles = entries.join(sizes.drop("size"), group).withColumn("part", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "word", "n", "longer", "ends", "part", F.col("part").eqNullSafe(F.col("other")).alias("inner"),
        F.xxhash64(*group, F.least("part", "other"), F.greatest("part", "other")).alias("tile"))
    return tiles.groupBy(F.pmod("tile", F.lit(tasks)).alias("task")).applyInPandas(
        _near_in_tiles, "word string, near long, best string, best_n long")


def _near_in_tiles(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values(["longer", "tile"], kind="stable").reset_index(drop=True)
    starts = np.flatnonzero(frame[["longer", "tile"]].ne(frame[["longer", "tile"]].shift()).any(axis=1))
    longer = frame["longer"].to_numpy()
    results, begin = [], 0
    for start, end in zip(starts, [*starts[1:], len(frame)]):
        full = end - begin > BLOCK or longer[start] != longer[begin]
        if full and start > begin:
            results.append(_near_in_block(frame.iloc[begin:start]))
            begin = start
    return pd.concat([*results, _near_in_block(frame.iloc[begin:])])


def _near_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """Compare the words of each tile in ``block``, whose tiles share the length of the longer word."""
    block = block.sort_values(["n", "word"], ascending=[False, True])
    words, longer = block["word"].tolist(), int(block["longer"].iloc[0])
    tile, part, inner = (block[c].to_numpy() for c in ("tile", "part", "inner"))
    long = np.array([len(w) == longer for w in words])
    # Two parts of a group meet in a tile of their own; the words of one part meet in the part's.
    pairs = (tile[:, None] == tile) & (long[:, None] | long) & (inner[:, None] | (part[:, None] != part))
    np.fill_diagonal(pairs, False)
    prefix = _common(words, longer, pairs)
    # Words that share both halves meet in two groups and count in the first half's.
    pairs &= (prefix < longer // 2) == block["ends"].to_numpy()[:, None]
    near = pairs & (prefix + _common([w[::-1] for w in words], longer, pairs) >= longer - 1)
    some = near.any(axis=1)
    best = block.iloc[near[some].argmax(axis=1)]
    return pd.DataFrame({"word": block["word"].to_numpy()[some], "near": near[some].sum(axis=1),
                         "best": best["word"].to_numpy(), "best_n": best["n"].to_numpy()})


def _common(words: list[str], longer: int, pairs: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the given pairs of words."""
    codes = np.array(words, dtype=f"U{longer}").view(np.uint32).reshape(len(words), longer)
    equal, length = pairs.copy(), np.zeros(pairs.shape, dtype=np.int32)
    for letter in codes.T:
        equal &= letter[:, None] == letter
        if not equal.any():
            break
        length += equal
    return length
