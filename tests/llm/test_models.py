"""Embedding links, neighbours and language predictions against brute force and held-out rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.llm import embedding_dedup, language_id, nearest
from tidewater.llm.links import join_labels

VECTORS = "vec_id long, embedding array<float>, label int, copies int, cell int"


@pytest.fixture(scope="module")
def vector_rows():
    random = np.random.default_rng(6)
    centres = random.normal(size=(30, 12))
    v = (centres[random.integers(0, 30, 900)] + random.normal(scale=0.25, size=(900, 12))).astype("f4")
    v[100:160] = v[100]
    rows = [(i, x.tolist(), int(i % 3) if i % 50 else None, 1, 2) for i, x in enumerate(v)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0]]
    return rows + [(1000 + i, x, 1, 1, 2) for i, x in enumerate(odd)]


def usable(rows):
    rows = [r for r in rows if r[0] < 1000]
    return rows, np.array([r[1] for r in rows], float)


@pytest.mark.parametrize("cell, block", [(4000, 2000), (60, 25)])
def test_embedding_links_match_brute_force(spark, vector_rows, monkeypatch, cell, block):
    monkeypatch.setattr(embedding_dedup, "CELL", cell)
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rows, v = usable(vector_rows)
    label = np.array([-r[0] - 1 if r[2] is None else r[2] for r in rows])
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    linked = (u @ u.T >= 0.95) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    groups = join_labels(np.arange(len(rows)), *np.nonzero(linked))
    want = {r[0]: (int(n), int(g), r[0] == g) for r, n, g in zip(rows, linked.sum(axis=1), groups)}
    want |= {r[0]: (0, r[0], True) for r in vector_rows if r[0] >= 1000}
    found = embedding_dedup.near_duplicates(spark.createDataFrame(vector_rows, VECTORS), 0.95).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == want


def test_cells_of_many_vectors_take_little_memory():
    random = np.random.default_rng(2)
    v, cells = (embedding_dedup.unit(random.normal(size=(n, 64))) for n in (10_000, 200))
    tracemalloc.start()
    own = sum(int((~visits).sum()) for _, _, visits in embedding_dedup.visited_cells(v, cells, 0.2))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert own == len(v) and peak < 50e6


def test_no_embeddings(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert embedding_dedup.near_duplicates(empty).count() == 0
    assert nearest.nearest(empty, empty).count() == 0


def test_neighbours_are_exact_and_mostly_found(spark, vector_rows, monkeypatch):
    monkeypatch.setattr(nearest, "LIST", 50)
    monkeypatch.setattr(nearest, "SAMPLED_PER_LIST", 20)
    rows, v = usable(vector_rows)
    table = spark.createDataFrame(vector_rows, VECTORS)
    found = nearest.nearest(table, table.where("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for q in range(0, 900, 20):
        score = np.sqrt(((v - v[q]) ** 2).sum(axis=1))
        score[q] = np.inf
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert all(s == score[i] for _, i, s in got)
        hits += len({i for _, i, _ in got} & set(np.argsort(score, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 450


def test_neighbours_are_found_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST", 40)
    v = np.random.default_rng(3).normal(size=(44_000, 64))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    assert len(nearest.balanced_centroids(v, len(v) // 40)) > 1000
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(v)), "embedding": v.tolist()}))
    found = nearest.nearest(table, table.where("vec_id % 200 = 0"), 10).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids"))
    hits = sum(len({*r.ids} & {*np.argsort(((v - v[r.query_id]) ** 2).sum(axis=1))[1:11].tolist()}) for r in found.collect())
    assert hits >= 0.9 * 2200


def test_few_candidates_are_all_returned(spark, vector_rows):
    table = spark.createDataFrame(vector_rows[1:5], VECTORS)
    assert nearest.nearest(table, table, 10).count() == 12


def test_languages_are_told_apart(spark, no_docs):
    random = np.random.default_rng(8)
    parts = {"aa": ["the", "ing", "and", "wh"], "bb": ["sch", "ung", "der", "zu"], "cc": ["ción", "que", "ll", "ñ"]}
    rows = [(i, " ".join("".join(random.choice(parts[k], 3)) for _ in range(int(random.integers(3, 90)))), k)
            for i, k in enumerate(list(parts) * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.train(docs.where("doc_id % 3 <> 1 or doc_id > 300"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "12 !? ½ ² ³ ①", None), (-4, rows[0][1] * 500, "aa")], docs.schema)
    found = docs.where("doc_id % 3 = 1").union(odd).select("doc_id", "lang", language_id.language(network).alias("f")).collect()
    scored = [r for r in found if r.lang]
    assert np.mean([r.f.lang_pred == r.lang for r in scored]) > 0.97 and all(0 <= r.f.score <= 1 for r in found)
    assert all((r.f.lang_pred, r.f.score) == ("und", 0.0) for r in found if r.lang is None)
    untrained = language_id.train(no_docs)
    assert no_docs.select(language_id.language(untrained)).count() == 0
