"""Stages of the corpus preparation on documents that share a doc_id or have none; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, source string, text string"


def prose(seed: int, words: int = 40) -> str:
    random.seed(seed)
    return " ".join("".join(random.choices("abcdefghij", k=5)) for _ in range(words))


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, "s", prose(1)), (4, "s", prose(1)), (2, "s", prose(1)), (None, "s", prose(2)), (None, "s", prose(2)),
            (5, "s", prose(3)), (5, "s", prose(3)), (2, "s", prose(4)), (4, "s", prose(5)), (None, None, prose(6))]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["doc_id", "source", "text"]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(2, prose(1)), (None, prose(2)), (5, prose(3)), (2, prose(4)), (4, prose(5)), (None, prose(6))])


def test_documents_without_id_take_their_share_of_the_mix(spark):
    rows = [(None if i % 2 else i // 8, "ab"[i // 2 % 2], prose(i, 10)) for i in range(800)]
    mixed = corpus_pipeline.weighted_mix(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    # 8,000 words by weights of 5 to 2: source a gives 571 documents and b 229.
    sources = Counter(r.source for r in mixed)
    assert abs(sources["a"] - 571) <= 2 and abs(sources["b"] - 229) <= 2
    assert 0.4 < sum(r.doc_id is None for r in mixed) / len(mixed) < 0.6


def test_training_sequences_hold_the_tokens_of_all_documents(spark, tokenizers):
    rows = [(7, "s", prose(1, 900)), (7, "s", prose(2)), (None, "s", prose(3)), (8, None, None)]
    pieces = corpus_pipeline.training_sequences(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert all(len(r.ids) == 4 * r.length for r in pieces) and max(r.piece for r in pieces) > 0
    tokenizer = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    want = Counter()
    for doc_id, _, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        first = len(ids) % 4096 or 4096
        want.update((doc_id, ids[max(end - 4096, 0): end]) for end in range(first, len(ids) + 1, 4096))
    assert Counter((r.doc_id, bytes(r.ids)) for r in pieces) == want
