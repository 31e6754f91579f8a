"""Whitened components against numpy's own eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component int"


def covariance(values, seed: int = 1) -> np.ndarray:
    axes = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return axes @ np.diag(values) @ axes.T


def test_number_of_eigenvalues_above():
    matrix = covariance(np.array([-2.0, 0.5, 1, 4]))
    assert [whitening.eigenvalues_above(matrix, s) for s in (-3, 0, 0.7, 2, 5)] == [4, 3, 2, 1, 0]
    assert whitening.eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    v = (random.normal(size=(400, 20)) * np.linspace(0.3, 3, 20)).astype(np.float32)
    rows = [(i, x.tolist(), "x", 7) for i, x in enumerate(v)]
    rows += [(1000 + i, v[i % 3].tolist(), None, None) for i in range(50)]
    odd = [(2000, None), (2001, []), (2002, [None] * 20), (2003, [float("nan")] * 20), (2004, [float("inf")] + [0.0] * 19), (2005, [1.0, 2.0])]
    table = spark.createDataFrame(rows + [(i, x, None, None) for i, x in odd] + rows[:2], SCHEMA)
    whole = table.select("vec_id", whitening.fixed_point("embedding", steps=64, base=1_000_000).alias("vector"))
    found = whitening.whiten(whole).orderBy("vec_id", "component").collect()
    x = np.floor(v.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert len(found) == 452 * 16 and {r.n for r in found} == {n}
    signs = {}
    for r in found:
        own = x[r.vec_id if r.vec_id < 1000 else (r.vec_id - 1000) % 3]
        k = r.component - 1
        want = (own - total / n) @ axes[:, k] / np.sqrt(values[k])
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, total))
        sign = signs.setdefault(k, np.sign(want * r.whitened))
        assert abs(r.whitened - sign * want) < 1e-8
        assert abs(r.explained - values[k] / np.trace(np.cov(fit.T, bias=True))) < 1e-12 and r.identity_error < 1e-9


def test_vectors_without_variance(spark):
    empty = spark.createDataFrame([], SCHEMA)
    same = spark.createDataFrame([(i, [1.0, 2.0], None, None) for i in range(5)], SCHEMA)
    huge = spark.createDataFrame([(i, [1e9 * i, 2.0, float(i * i)], None, None) for i in range(5)] + [(9, [3e38, 0.0, 0.0], None, None)], SCHEMA)
    result = lambda table: whitening.whiten(table.select("vec_id", whitening.fixed_point("embedding", 64).alias("vector")))
    assert result(empty).count() == 0 and result(same).count() == 0
    found = result(huge).where(F.col("component") == 1).orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == [0, 1, 2, 3, 4] and found[0].deviation is None  # beyond a long
