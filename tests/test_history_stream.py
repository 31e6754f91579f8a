"""Quote history writes (append, replace, ensure) and the capture stream, on small rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.operators import history, quotes
from tidewater.plans.capture import QuotesRejected, capture_quotes, capture_slots
from tidewater.session import work_root
from tidewater.sources import replace
from tidewater.sources.provider import fetch_snapshots, recorded_fetch
from tidewater.streaming import live
from tidewater.streaming import quotes as stream

T = dt.datetime
TICKERS = [("AAA", 0), ("BBB", 1), ("CCC", 2)]


def _responses(spark, rows):
    return spark.createDataFrame(rows, quotes.RESPONSE_SCHEMA)


def _tickers(spark):
    return spark.createDataFrame(TICKERS, "ticker string, position int")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _feed():
    s1, s2, s3 = T(2022, 1, 31, 23, 45), T(2022, 2, 1, 0, 0), T(2022, 2, 1, 0, 15)
    return [
        ("AAA", s1, s1 + dt.timedelta(seconds=20), 10.03125, 10.0, 10.5, 9.5, 100.0, None),
        ("BBB", s1, s1 + dt.timedelta(seconds=21), None, 1.0, 1.0, 1.0, 5.0, None),        # missing price
        ("CCC", s1, s1 + dt.timedelta(seconds=22), 3.0, None, None, None, None, None),
        ("AAA", s2, s2 + dt.timedelta(seconds=20), 10.03125, 10.0, 10.5, 9.5, 100.0, None),  # same values, new slot
        ("BBB", s2, s2 + dt.timedelta(seconds=20), None, None, None, None, None, "timeout after 30 s"),
        ("AAA", s3, s3 + dt.timedelta(seconds=20), 11.0, 11.0, 11.0, 11.0, 7.5, None),
        ("AAA", s3, s3 + dt.timedelta(seconds=20), 11.0, 11.0, 11.0, 11.0, 7.5, None),       # exact repeat
        ("BBB", s1, s1 + dt.timedelta(hours=2), 2.5, 2.0, 3.0, 1.0, 9.0, None),              # late retry, accepted
        ("CCC", s1, s1 + dt.timedelta(hours=3), float("nan"), 1.0, 1.0, 1.0, 1.0, None),     # late retry, rejected
        ("ZZZ", s2, s2 + dt.timedelta(seconds=5), 1.0, 1.0, 1.0, 1.0, 1.0, None),            # not listed
    ]


def test_append_new_never_doubles_and_keeps_stored_rows(spark):
    location = f"{tempfile.mkdtemp()}/history"
    rows = quotes.accepted_quotes(_responses(spark, _feed()), _tickers(spark))
    first = rows.where(F.col("collected_at") < F.lit(T(2022, 2, 1)).cast("timestamp"))
    history.write_months(first, location)
    before = _sorted(history.read_history(spark, location))
    history.append_new(spark, rows, location)
    history.append_new(spark, rows, location)
    after = _sorted(history.read_history(spark, location))
    assert after == _sorted(rows)
    assert set(before) <= set(after)
    assert len(after) == len(set(after))


def test_replace_keys_supersedes_and_removes(spark):
    location = f"{tempfile.mkdtemp()}/history"
    rows = quotes.accepted_quotes(_responses(spark, _feed()[:4]), _tickers(spark))
    history.write_months(rows, location)
    newer = rows.where(F.col("ticker") == "AAA").withColumn("price", F.lit(99).cast("decimal(12,4)"))
    removed = rows.where(F.col("ticker") == "CCC").select("ticker", "collected_at")
    history.replace_keys(spark, newer, location, removed_keys=removed)
    stored = {(r["ticker"], r["collected_at"]): r["price"] for r in history.read_history(spark, location).collect()}
    assert {k[0] for k in stored} == {"AAA"}
    assert all(p == 99 for p in stored.values())
    assert len(stored) == 2


def test_ensure_history_keeps_rows_and_creates_empty(spark):
    root = tempfile.mkdtemp()
    history.ensure_history(spark, f"{root}/empty")
    assert history.read_history(spark, f"{root}/empty").count() == 0
    rows = quotes.accepted_quotes(_responses(spark, _feed()), _tickers(spark))
    history.write_months(rows, f"{root}/full")
    history.ensure_history(spark, f"{root}/full")
    assert _sorted(history.read_history(spark, f"{root}/full")) == _sorted(rows)


def test_month_partition_uses_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(T(2022, 1, 31, 23, 45),)], "t timestamp_ntz").select(
        quotes.collected_at("t").alias("collected_at"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(history.month_of()).first()[0] == dt.date(2022, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _write_chunk(spark, rows, folder):
    _responses(spark, rows).coalesce(1).write.parquet(folder)


def test_stream_with_restart_equals_batch_policy(spark):
    root = tempfile.mkdtemp()
    feed = sorted(_feed(), key=lambda r: r[2])
    tickers = _tickers(spark)
    locations = {"history": f"{root}/history", "rejects": f"{root}/rejects", "outcomes": f"{root}/outcomes",
                 "latest": f"{root}/latest"}
    _write_chunk(spark, feed[:4], f"{root}/feed/c0")
    stream.run_available(spark, stream.response_stream(spark, f"{root}/feed/*"), tickers, locations, f"{root}/cp")
    _write_chunk(spark, feed[4:7], f"{root}/feed/c1")
    _write_chunk(spark, feed[7:], f"{root}/feed/c2")
    stream.run_available(spark, stream.response_stream(spark, f"{root}/feed/*"), tickers, locations, f"{root}/cp")
    stream.run_available(spark, stream.response_stream(spark, f"{root}/feed/*"), tickers, locations, f"{root}/cp")

    expected = quotes.accepted_quotes(_responses(spark, _feed()), tickers)
    assert _sorted(history.read_history(spark, locations["history"])) == _sorted(expected)
    latest = spark.read.schema(stream.LATEST_SCHEMA).parquet(locations["latest"])
    assert _sorted(latest) == _sorted(history.latest_per_ticker(expected).select(*quotes.HISTORY_COLUMNS))
    rejects = stream.read_log(spark, locations["rejects"], stream.REJECT_SCHEMA)
    reasons = {(r["ticker"], r["reason"]) for r in rejects.collect()}
    assert ("BBB", "missing price") in reasons and ("ZZZ", quotes.REASON_UNKNOWN_TICKER) in reasons
    outcomes = stream.read_log(spark, locations["outcomes"], stream.OUTCOME_SCHEMA)
    assert outcomes.select("batch_id").distinct().count() == 3
    assert outcomes.where("failed").where(F.col("message").contains("BBB: timeout after 30 s")).count() == 1


def test_provider_fetch_isolates_failures(spark):
    def _fake_provider(ticker, slot):
        # A made-up provider for the test: one ticker fails, the others return fixed values.
        if ticker == "BBB":
            raise ConnectionError("provider unreachable")
        return {"price": 10.0, "open": 9.0, "high": 11.0, "low": 8.0, "volume": 1000}

    slot = T(2022, 2, 1, 0, 0)
    got = fetch_snapshots(_tickers(spark), _fake_provider, slot, partitions=3).collect()
    by_ticker = {r["ticker"]: r for r in got}
    assert set(by_ticker) == {"AAA", "BBB", "CCC"}
    assert by_ticker["BBB"]["fetch_error"].startswith("ConnectionError") and by_ticker["BBB"]["price"] is None
    assert by_ticker["AAA"]["price"] == 10.0 and by_ticker["AAA"]["slot"] == slot


def test_capture_stores_valid_quotes_and_reports_the_rest(spark):
    def _fake_provider(ticker, slot):
        # A made-up provider for the test: one ticker cannot be reached, one has no price.
        if ticker == "BBB":
            raise ConnectionError("provider unreachable")
        return {"price": None if ticker == "CCC" else 10.0, "open": 9.0, "high": 11.0, "low": 8.0, "volume": 1000}

    fetch = lambda tickers, slot: fetch_snapshots(tickers, _fake_provider, slot)
    location = f"{work_root(spark, 'capture')}/history"
    for _ in range(2):
        with pytest.raises(QuotesRejected, match="BBB: ConnectionError: provider unreachable; CCC: missing price"):
            capture_quotes(spark, _tickers(spark), fetch, T(2022, 2, 1), location)
    assert [(r.ticker, float(r.price)) for r in history.read_history(spark, location).collect()] == [("AAA", 10.0)]


def test_captures_go_on_after_a_failed_one_and_end_in_few_sorted_files(spark):
    slots = [T(2022, 1, 31, 23, 45), T(2022, 2, 1), T(2022, 2, 1, 0, 15), T(2022, 2, 1, 0, 30)]
    # Made-up answers: CCC fails once, BBB is missing once.
    answers = [(t, s, 10.0 + i, 9.0, 11.0, 8.0, 5.0, "timeout" if (t, i) == ("CCC", 1) else None)
               for i, s in enumerate(slots) for t, _ in TICKERS if (t, i) != ("BBB", 2)]
    log = spark.createDataFrame(answers, "ticker string, requested_at timestamp_ntz, last_price double, open double, "
                                         "day_high double, day_low double, last_volume double, error string")
    location = f"{work_root(spark, 'captures')}/history"
    for again in (slots, slots[1:2]):
        failures = capture_slots(spark, _tickers(spark), recorded_fetch(log), again, location)
        assert failures == {s: m for s, m in ((slots[1], "CCC: timeout"), (slots[2], "BBB: no answer")) if s in again}
    before = _sorted(history.read_history(spark, location))
    assert [(r[1], float(r[2])) for r in before if r[1] == "CCC"] == [("CCC", 10.0), ("CCC", 12.0), ("CCC", 13.0)]
    assert len(before) == 10
    assert history.compact(spark, location, most_files=2) == ["month=2022-02-01"]
    assert _sorted(history.read_history(spark, location)) == before
    february = spark.read.parquet(f"{location}/month=2022-02-01")
    assert len(february.inputFiles()) == 1
    assert [r.ticker for r in february.collect()] == ["AAA"] * 3 + ["BBB"] * 2 + ["CCC"] * 2


def test_more_batch_times_take_no_more_jobs(spark):
    slots = [T(2022, 1, 31, 20) + i * dt.timedelta(minutes=15) for i in range(24)]
    # Made-up answers: BBB fails in every fifth slot, CCC never answers.
    answers = [(t, s, 10.0 + i, 9.0, 11.0, 8.0, 5.0, "timeout" if t == "BBB" and i % 5 == 0 else None)
               for i, s in enumerate(slots) for t in ("AAA", "BBB")]
    log = spark.createDataFrame(answers, "ticker string, requested_at timestamp_ntz, last_price double, open double, "
                                         "day_high double, day_low double, last_volume double, error string")
    location, jobs = f"{work_root(spark, 'jobs')}/history", []
    for part in (slots[:2], slots[2:]):
        spark.sparkContext.setJobGroup(f"{location}-{len(part)}", "captures")
        failures = capture_slots(spark, _tickers(spark), recorded_fetch(log), part, location, slots_per_pass=30)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{location}-{len(part)}")))
        assert list(failures) == part
        assert all(("BBB: timeout" in message) == (slots.index(slot) % 5 == 0) for slot, message in failures.items())
    spark.sparkContext.setJobGroup("tests", "tests")
    assert 0 < jobs[1] <= jobs[0] + 5
    before = _sorted(history.read_history(spark, location))
    assert len(before) == 24 + 19
    capture_slots(spark, _tickers(spark), recorded_fetch(log), slots, location, slots_per_pass=10)
    assert _sorted(history.read_history(spark, location)) == before


def test_an_append_completes_a_broken_off_replacement_first(spark):
    def lost(rows, location):
        raise OSError("lost while writing")

    row = lambda ticker, price: (1, ticker, Decimal(price), None, None, None, None, T(2022, 2, 1))
    table = lambda *rows: spark.createDataFrame(rows, quotes.HISTORY_SCHEMA)
    location = f"{work_root(spark, 'pending')}/history"
    history.write_months(table(row("AAA", 1)), location)
    with pytest.raises(OSError):
        replace.replace_table(table(row("AAA", 2)), location, lost)
    history.append_new(spark, table(row("BBB", 3)), location)
    history.replace_keys(spark, table(row("CCC", 4)), location)
    assert {r.ticker: int(r.price) for r in history.read_history(spark, location).collect()} == {"AAA": 2, "BBB": 3, "CCC": 4}


def test_log_keeps_one_copy_per_batch_and_groups_folders(spark):
    location = f"{tempfile.mkdtemp()}/rejects"
    slot = T(2022, 2, 1, 0, 15)

    def rows(batch_id, tickers):
        return spark.createDataFrame([(batch_id, t, slot, "missing price") for t in tickers], stream.REJECT_SCHEMA)

    stream.append_log(spark, rows(7, ["AAA", "BBB"]), location, stream.REJECT_SCHEMA, 7)
    stream.append_log(spark, rows(7, ["AAA", "BBB"]), location, stream.REJECT_SCHEMA, 7)
    later = stream.LOG_BATCHES_PER_FOLDER + 3
    stream.append_log(spark, rows(later, ["CCC"]), location, stream.REJECT_SCHEMA, later)
    logged = stream.read_log(spark, location, stream.REJECT_SCHEMA)
    assert logged.columns == list(stream.REJECT_COLUMNS)
    assert _sorted(logged.select("batch_id", "ticker")) == [(7, "AAA"), (7, "BBB"), (later, "CCC")]
    groups = spark.read.parquet(location).select(stream.LOG_GROUP_COLUMN).distinct()
    assert _sorted(groups) == [(0,), (1,)]


def test_compacting_a_closed_log_group_keeps_its_rows(spark):
    location = f"{tempfile.mkdtemp()}/outcomes"
    collected = dt.datetime(2022, 2, 1, 0, 15)
    for batch_id in range(4):
        rows = spark.createDataFrame([(batch_id, collected, 3, 0, False, None)], stream.OUTCOME_SCHEMA)
        stream.append_log(spark, rows, location, stream.OUTCOME_SCHEMA, batch_id)
    before = _sorted(stream.read_log(spark, location, stream.OUTCOME_SCHEMA))
    stream.compact_log(spark, location, stream.OUTCOME_SCHEMA, 0)
    stream.compact_log(spark, location, stream.OUTCOME_SCHEMA, 0)
    assert _sorted(stream.read_log(spark, location, stream.OUTCOME_SCHEMA)) == before
    files = spark.read.parquet(location).select(F.input_file_name()).distinct().count()
    assert files == 1


def test_batches_cost_no_more_tasks_and_files_with_more_shuffle_partitions(spark):
    root = work_root(spark, "partitions")
    locations = {name: f"{root}/{name}" for name in ("history", "rejects", "outcomes")}
    slots = [T(2022, 2, 1) + i * dt.timedelta(minutes=15) for i in range(60)]
    # Made-up responses: the second ticker never has a price.
    _write_chunk(spark, [(t, s, s, price, 1.0, 1.0, 1.0, 1.0, None) for s in slots for t, price in (("AAA", 5.0), ("BBB", None))],
                 f"{root}/feed/c0")
    before = spark.conf.get(stream.SHUFFLE_PARTITIONS)
    spark.conf.set(stream.SHUFFLE_PARTITIONS, "40")
    try:
        stream.run_available(spark, stream.response_stream(spark, f"{root}/feed/*"), _tickers(spark), locations, f"{root}/checkpoint")
        assert spark.conf.get(stream.SHUFFLE_PARTITIONS) == "40"
    finally:
        spark.conf.set(stream.SHUFFLE_PARTITIONS, before)
    assert history.read_history(spark, locations["history"]).count() == 60
    for name in ("rejects", "outcomes"):
        log = spark.read.parquet(locations[name])
        assert log.count() == 60 and len(log.inputFiles()) == 1
    state = Path(root.removeprefix("file:")) / "checkpoint" / "state" / "0"
    assert len([folder for folder in state.iterdir() if folder.name.isdigit()]) == stream.STATE_PARTITIONS


def test_stream_corrections_reach_history_and_latest(spark):
    """Made-up responses, one micro-batch each: a lower retry, a rejected only quote of a month, and old responses last."""
    root = work_root(spark, "corrections")
    locations = {name: f"{root}/{name}" for name in ("history", "rejects", "outcomes", "latest")}
    tickers = spark.createDataFrame([("AAA", 0), ("BBB", 1)], "ticker string, position int")
    march, april = T(2022, 3, 1, 10), T(2022, 4, 1, 10)

    def batch(number, ticker, slot, price, minutes=None):
        received = slot + dt.timedelta(minutes=number if minutes is None else minutes)
        _write_chunk(spark, [(ticker, slot, received, price, 1.0, 1.0, 1.0, 1.0, None)], f"{root}/feed/c{number}")
        stream.run_available(spark, stream.response_stream(spark, f"{root}/feed/*"), tickers, locations, f"{root}/checkpoint")

    def prices(df):
        return sorted((r.ticker, float(r.price)) for r in df.collect())

    history.ensure_history(spark, locations["history"])
    assert "price" in spark.read.parquet(locations["history"]).columns
    batch(0, "AAA", march, 5.0)
    batch(1, "BBB", april, 7.0)
    batch(2, "AAA", march, 4.0)
    
    def latest():
        return spark.read.schema(stream.LATEST_SCHEMA).parquet(locations["latest"])

    assert prices(history.read_history(spark, locations["history"])) == prices(latest()) == [("AAA", 4.0), ("BBB", 7.0)]
    batch(3, "BBB", april, None)
    assert prices(history.read_history(spark, locations["history"])) == prices(latest()) == [("AAA", 4.0)]
    # Received before the responses that count, but processed after them.
    batch(4, "AAA", march, 9.0, minutes=1)
    batch(5, "BBB", april, 8.0, minutes=2)
    assert prices(history.read_history(spark, locations["history"])) == prices(latest()) == [("AAA", 4.0)]
    batch(6, "BBB", march, 3.0)
    outcomes = {r.collected_at: (r.accepted_count, r.rejected_count) for r in
                stream.slot_outcomes(spark, locations["outcomes"]).collect()}
    assert sorted(outcomes.values()) == [(0, 1), (2, 0)]


def test_live_source_asks_for_the_newest_slot_only(spark):
    root = work_root(spark, "live")
    locations = {name: f"{root}/{name}" for name in ("history", "rejects", "outcomes")}
    watch = f"{tempfile.mkdtemp()}/time"

    def _fake_provider(ticker, slot):
        # A made-up provider for the test: one ticker cannot be reached.
        if ticker == "BBB":
            raise ConnectionError("provider unreachable")
        return {"price": slot.hour, "volume": 5}

    def _clock():
        with open(watch) as file:
            return T.fromisoformat(file.read())

    for now in ("2022-02-01T10:07:30", "2022-02-01T10:14:59", "2022-02-01T11:02:00"):
        with open(watch, "w") as file:
            file.write(now)
        responses = live.live_responses(spark, _fake_provider, _tickers(spark), _clock, tasks=2)
        stream.run_available(spark, responses, _tickers(spark), locations, f"{root}/checkpoint")
    stored = history.read_history(spark, locations["history"]).select("ticker", F.col("price").cast("int"), F.unix_seconds("collected_at"))
    at = lambda hour: int(T(2022, 2, 1, hour, tzinfo=dt.timezone.utc).timestamp())
    assert _sorted(stored) == [(t, hour, at(hour)) for t in ("AAA", "CCC") for hour in (10, 11)]
    messages = [r.message for r in stream.slot_outcomes(spark, locations["outcomes"]).collect()]
    assert messages == ["BBB: ConnectionError: provider unreachable"] * 2


class _State:
    """Stands in for the state of one slot."""
    def __init__(self):
        self.value, self.timeout, self.hasTimedOut = None, None, False

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def update(self, value):
        self.value = value

    def setTimeoutDuration(self, duration):
        self.timeout = duration

    def remove(self):
        self.value = None


def test_a_slot_remembers_what_was_received_last_and_is_forgotten_in_time():
    state, step = _State(), stream.last_received(keep_days=2)

    def batch(*rows):
        chunk = pd.DataFrame(rows, columns=["who", "received", "answer"])
        return {(r.who, r.answer, r.new) for frame in step(("slot",), iter([chunk]), state) for r in frame.itertuples()}

    assert batch(("A", "10:02", "a2"), ("A", "10:01", "a1"), ("B", "10:01", "b1")) == {("A", "a2", True), ("B", "b1", True)}
    assert batch(("B", "10:00", "b0")) == {("A", "a2", False), ("B", "b1", True)}
    assert batch(("B", "10:01", "b1"), ("B", "10:01", "b2")) == {("A", "a2", False), ("B", "b1", True), ("B", "b2", True)}
    assert state.timeout == 2 * 86_400_000
    state.hasTimedOut = True
    assert list(step(("slot",), iter([]), state)) == [] and not state.exists


def test_a_broken_off_replacement_is_completed(spark):
    location = f"{work_root(spark, 'replace')}/table"
    replace.overwrite(spark.range(5), location)

    def fail(df, path):
        replace.overwrite(df.limit(0), path)
        raise OSError("made-up storage fault after the old rows are gone")

    with pytest.raises(OSError):
        replace.replace_table(spark.read.parquet(location).union(spark.range(5, 9)), location, fail)
    replace.finish_replace(spark, location)
    assert sorted(r.id for r in spark.read.parquet(location).collect()) == list(range(9))


def test_history_refuses_invalid_keys(spark):
    rows = spark.createDataFrame([(1, "ELEVENCHARS", None, None, None, None, None, T(2022, 3, 1))], quotes.HISTORY_SCHEMA)
    with pytest.raises(Exception, match="invalid key"):
        history.write_months(rows, f"{work_root(spark, 'keys')}/history")
