"""Quote counting, both policies, rejects, outcomes and ids."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from compare import assert_same_rows
from tidewater.operators import quotes
from tidewater.plans import quotes as jobs
from tidewater.plans import quotes_sql

SQL_JOBS = ["quotes_lenient", "quote_rejects", "quote_batch_outcome", "stamp_collected_at", "assign_quote_id",
            "truncate_volume", "cluster_quotes", "quote_ticker_window"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql(spark, sf01, name):
    df = getattr(jobs, f"{name}_job")(spark, sf01)
    ordered = name in ("cluster_quotes", "quote_ticker_window")
    assert_same_rows(df, sf01, getattr(quotes_sql, f"{name.upper()}_SQL"), ordered_by=[] if ordered else None)


@pytest.mark.parametrize("name", ["quotes_lenient", "quote_rejects", "quote_batch_outcome"])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, f"{name}_job")(spark, odd_dir), odd_dir,
                     getattr(quotes_sql, f"{name.upper()}_SQL"))


def test_accepted_plus_rejected_is_all_pairs(spark, sf01):
    accepted = jobs.quotes_lenient_job(spark, sf01).count()
    rejected = jobs.quote_rejects_job(spark, sf01).count()
    pairs = jobs.stamp_collected_at_job(spark, sf01).count()
    assert accepted + rejected == pairs


def _strict_expected(rows, positions):
    """Brute-force strict policy over counted responses, in plain Python."""
    out = {}
    for r in rows:
        vals = [r["price"], r["open"], r["high"], r["low"], r["volume"]]
        if r["fetch_error"] is not None or r["ticker"] not in positions or len(r["ticker"]) > 10:
            continue
        if any(v is None or math.isnan(v) for v in vals):
            continue
        rounded = [Decimal(v).quantize(Decimal("0.0001"), ROUND_HALF_EVEN) for v in vals[:4]]
        if any(abs(d) >= 10 ** 8 for d in rounded):
            continue
        seconds = int(r["slot"].replace(tzinfo=dt.timezone.utc).timestamp())
        out[(r["ticker"], r["slot"])] = (seconds * 10_000_000 + positions[r["ticker"]], *rounded, int(vals[4]))
    return out


def test_strict_policy_against_python(spark, sf01):
    from tidewater.sources.lake import source_table
    responses = source_table(spark, sf01, "quote_feed")
    positions = {r["ticker"]: r["position"] for r in source_table(spark, sf01, "ticker_list").collect()}
    counted = quotes.counted_responses(responses).collect()
    expected = _strict_expected(counted, positions)
    got = {(r["ticker"], r["collected_at"].replace(tzinfo=None)):
           (r["id"], r["price"], r["open"], r["high"], r["low"], r["volume"])
           for r in jobs.quotes_strict_job(spark, sf01).collect()}
    assert got == expected


def test_round_price_against_python(spark, sf01):
    for r in jobs.round_price_job(spark, sf01).collect():
        assert r["price_even"] == Decimal(r["price"]).quantize(Decimal("0.0001"), ROUND_HALF_EVEN)
        assert r["price_away"] == Decimal(repr(r["price"])).quantize(Decimal("0.0001"), "ROUND_HALF_UP")


SLOT = dt.datetime(2024, 1, 2, 10, 15)
LATER = dt.datetime(2024, 1, 2, 10, 30)


def _response(ticker="AAA", slot=SLOT, received=None, price=10.0, open_=10.0, high=11.0, low=9.0,
              volume=100.0, error=None):
    return (ticker, slot, received or slot + dt.timedelta(seconds=20), price, open_, high, low, volume, error)


def test_policy_cases(spark):
    # Invented responses for the test.
    rows = [
        _response("AAA", price=189.123456),
        _response("BBB", price=10.03125),
        _response("CCC", price=0.0),
        _response("DDD", open_=None),
        _response("EEE", volume=None),
        _response("FFF", price=None),
        _response("GGG", price=None, open_=None, high=None, low=None, volume=None, error="timeout after 30 s"),
        _response("AAA", slot=LATER, price=189.123456),
        _response("HHH", price=float("nan")),
        _response("III", price=100000000.0),
        _response("ABCDEFGHIJK"),
    ]
    tickers = spark.createDataFrame(
        [(t, i) for i, t in enumerate(["AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "GGG", "HHH", "III",
                                       "ABCDEFGHIJK"])], "ticker string, position int")
    responses = spark.createDataFrame(rows, quotes.RESPONSE_SCHEMA)
    lenient = {(r["ticker"], r["collected_at"]): r for r in quotes.accepted_quotes(responses, tickers).collect()}
    strict = {(r["ticker"], r["collected_at"]): r
              for r in quotes.accepted_quotes(responses, tickers, quotes.STRICT).collect()}
    assert lenient[("AAA", SLOT)]["price"] == Decimal("189.1235")
    assert lenient[("BBB", SLOT)]["price"] == Decimal("10.0313")
    assert strict[("BBB", SLOT)]["price"] == Decimal("10.0312")
    assert ("CCC", SLOT) in lenient and ("CCC", SLOT) in strict
    assert lenient[("DDD", SLOT)]["open"] is None and ("DDD", SLOT) not in strict
    assert lenient[("EEE", SLOT)]["volume"] is None and ("EEE", SLOT) not in strict
    assert ("AAA", LATER) in lenient
    for t in ("FFF", "GGG", "HHH", "III", "ABCDEFGHIJK"):
        assert (t, SLOT) not in lenient and (t, SLOT) not in strict
    reasons = {r["ticker"]: r["reason"] for r in quotes.rejected_quotes(responses, tickers).collect()}
    assert reasons == {"FFF": "missing price", "GGG": "timeout after 30 s", "HHH": "NaN price",
                       "III": "value too large", "ABCDEFGHIJK": "ticker too long"}
    outcome = quotes.batch_outcomes(quotes.validated(responses, tickers)).collect()
    by_time = {r["collected_at"]: r for r in outcome}
    first = by_time[SLOT]
    assert (first["accepted_count"], first["rejected_count"], first["failed"]) == (5, 5, True)
    assert first["message"] == ("ABCDEFGHIJK: ticker too long; FFF: missing price; GGG: timeout after 30 s; "
                                "HHH: NaN price; III: value too large")
    assert by_time[LATER]["message"] is None and not by_time[LATER]["failed"]


def test_counted_response_prefers_latest_then_greatest_price(spark):
    rows = [
        _response("AAA", received=SLOT + dt.timedelta(seconds=5), price=1.0),
        _response("AAA", received=SLOT + dt.timedelta(minutes=40), price=2.0),
        _response("AAA", received=SLOT + dt.timedelta(minutes=40), price=3.0),
        _response("AAA", received=SLOT + dt.timedelta(minutes=40), price=None),
        _response("BBB", received=SLOT + dt.timedelta(seconds=5), price=float("nan")),
        _response("BBB", received=SLOT + dt.timedelta(seconds=5), price=5.0),
        _response("BBB", received=SLOT + dt.timedelta(seconds=5), price=5.0),
    ]
    counted = {r["ticker"]: r["price"] for r in
               quotes.counted_responses(spark.createDataFrame(rows, quotes.RESPONSE_SCHEMA)).collect()}
    assert counted["AAA"] == 3.0 and math.isnan(counted["BBB"])


def test_ids_grow_and_repeat(spark, sf01):
    first = {(r["ticker"], r["slot"]): r["id"] for r in jobs.assign_quote_id_job(spark, sf01).collect()}
    again = {(r["ticker"], r["slot"]): r["id"] for r in jobs.assign_quote_id_job(spark, sf01).collect()}
    assert first == again and len(set(first.values())) == len(first)
    by_slot = sorted(first.items(), key=lambda kv: kv[0][1])
    slots = sorted({k[1] for k in first})
    prev_max = None
    for s in slots:
        ids = [v for (t, sl), v in by_slot if sl == s]
        if prev_max is not None:
            assert min(ids) > prev_max
        prev_max = max(ids)
