"""Rounding helpers against exact Python arithmetic (brute force over many doubles)."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import math

from pyspark.sql import functions as F

from tidewater.functions.numeric import (
    HALF_AWAY, HALF_EVEN, round_away_shortest, round_even_exact, round_half_away_2, round_whole_away,
    rounding_overflows, truncate_whole, with_rounded,
)

FOUR = Decimal("0.0001")


def _fit(d):
    return d if d is not None and abs(d) < Decimal(10 ** 8) else None


def test_named_cases(spark):
    cases = [(10.03125, "10.0312", "10.0313"), (189.123456, "189.1235", "189.1235"), (0.0, "0.0000", "0.0000"),
             (1.00005, "1.0001", "1.0001"), (0.00015, "0.0001", "0.0002"), (2.00025, "2.0002", "2.0003"),
             (0.00005, "0.0001", "0.0001"), (-10.03125, "-10.0312", "-10.0313"),
             (1e8, None, None), (99999999.99995, None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "x double")
    rows = df.select(round_even_exact("x").alias("e"), round_away_shortest("x").alias("a")).collect()
    for (x, even, away), r in zip(cases, rows):
        assert (str(r["e"]) if r["e"] is not None else None) == even, x
        assert (str(r["a"]) if r["a"] is not None else None) == away, x


def test_kpi_rounding(spark):
    df = spark.createDataFrame([(41 / 40,), (1.005,), (-0.125,), (None,), (6.25,)], "x double")
    assert [r[0] for r in df.select(round_half_away_2("x")).collect()] == [1.02, 1.0, -0.13, None, 6.25]


def test_whole_numbers(spark):
    df = spark.createDataFrame([(7.9,), (7.5,), (-7.5,), (-7.9,), (float("nan"),), (None,), (3.0,)], "x double")
    rows = df.select(truncate_whole("x"), round_whole_away("x")).collect()
    assert [tuple(r) for r in rows] == [(7, 8), (7, 8), (-7, -8), (-7, -8), (None, None), (None, None), (3, 3)]


def test_random_doubles_match_exact_rules(spark):
    rng = random.Random(11)
    values = []
    for _ in range(4000):
        values.append(rng.randint(0, 10 ** 9) / 10 ** rng.randint(1, 6))
        values.append(rng.uniform(-1000, 1000))
        values.append(round(rng.uniform(0, 500), 5))
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", round_even_exact("x").alias("e"), round_away_shortest("x").alias("a"),
                     round_half_away_2("x").alias("m")).collect()
    for r in rows:
        x = r["x"]
        assert r["e"] == _fit(Decimal(x).quantize(FOUR, ROUND_HALF_EVEN)), x
        assert r["a"] == _fit(Decimal(repr(x)).quantize(FOUR, ROUND_HALF_UP)), x
        assert r["m"] == float(Decimal(x * 100).quantize(Decimal(1), ROUND_HALF_UP)) / 100, x


def _near_threshold():
    values = []
    for start in (99999999.99995, 99999999.9999, 1e8, 1e9):
        x = start
        for _ in range(6):
            x = math.nextafter(x, 0)
        for _ in range(13):
            values += [x, -x]
            x = math.nextafter(x, math.inf)
    return values


def test_overflow_threshold_matches_rounding(spark):
    df = spark.createDataFrame([(v,) for v in _near_threshold() + [12.5, 0.0, None]], "x double")
    rows = df.select(
        "x",
        round_even_exact("x").isNull().alias("even_null"), round_away_shortest("x").isNull().alias("away_null"),
        rounding_overflows("x", HALF_EVEN).alias("even_over"), rounding_overflows("x", HALF_AWAY).alias("away_over"),
    ).collect()
    for r in rows:
        if r["x"] is None:
            assert r["even_over"] is None and r["away_over"] is None
            continue
        assert r["even_null"] == r["even_over"], r["x"]
        assert r["away_null"] == r["away_over"], r["x"]
        assert r["even_over"] == (abs(Decimal(r["x"]).quantize(FOUR, ROUND_HALF_EVEN)) >= Decimal(10 ** 8)), r["x"]


def test_staged_rounding_equals_inline(spark):
    rng = random.Random(5)
    values = [rng.uniform(-1e6, 1e6) for _ in range(2000)] + _near_threshold() + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    staged = with_rounded(df, {"e": ("x", HALF_EVEN), "a": ("x", HALF_AWAY)})
    assert staged.columns == ["x", "e", "a"]
    inline = staged.select("x", "e", "a", round_even_exact("x").alias("e2"), round_away_shortest("x").alias("a2"))
    mismatches = inline.where(~F.col("e").eqNullSafe(F.col("e2")) | ~F.col("a").eqNullSafe(F.col("a2"))).count()
    assert mismatches == 0
