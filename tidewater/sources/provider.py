"""Fetch quote snapshots for many tickers in parallel from a market-data provider.

The ticker list is a DataFrame; it is spread over ``partitions`` tasks and each
task calls the provider for its tickers with ``mapInPandas`` (Arrow batches,
no per-row Python round trips to the JVM).  The provider is any picklable
callable ``(ticker, slot) -> dict`` returning ``price``, ``open``, ``high``,
``low`` and ``volume``; an exception becomes that ticker's ``fetch_error`` and
the other tickers go on.  The result has the response schema of the quote
feed, so it feeds the same validation as recorded responses.

A provider cannot replay a fetch: callers persist the result (for example
with ``checkpoint``) before validating and storing it, so both writes see the
same prices.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.quotes import RESPONSE_SCHEMA

FIELDS = ("price", "open", "high", "low", "volume")
NO_ANSWER = "no answer"
Provider = Callable[[str, dt.datetime], dict]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ask(provider: Provider, ticker: str, slot: dt.datetime, clock: Callable[[], dt.datetime] = utc_now) -> tuple:
    """One ticker's response in the columns of the response schema; what goes wrong is its ``fetch_error``."""
    values, error = [None] * len(FIELDS), None
    try:
        answer = provider(ticker, slot)
        values = [None if answer.get(f) is None else float(answer[f]) for f in FIELDS]
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
    return ticker, slot, clock(), *values, error


def _fetcher(provider: Provider, slot: dt.datetime, clock: Callable[[], dt.datetime]):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([ask(provider, ticker, slot, clock) for ticker in batch["ticker"]],
                               columns=["ticker", "slot", "received_at", *FIELDS, "fetch_error"])
    return fetch


def fetch_snapshots(tickers: DataFrame, provider: Provider, slot: dt.datetime, partitions: int = 8,
                    clock: Callable[[], dt.datetime] | None = None) -> DataFrame:
    """One provider response per ticker of ``tickers`` for the batch time ``slot`` (naive UTC)."""
    spread = tickers.select("ticker").repartition(partitions, F.col("ticker"))
    return spread.mapInPandas(_fetcher(provider, slot, clock or utc_now), RESPONSE_SCHEMA)


def recorded_provider(log: DataFrame, slot: dt.datetime) -> Provider:
    """A provider that gives a recorded log's answers at ``slot``; it holds one answer per ticker of the log."""
    answers = {row["ticker"]: row.asDict() for row in recorded_responses(log.where(F.col("requested_at") == F.lit(slot))).collect()}

    def answer(ticker: str, _: dt.datetime) -> dict:
        if ticker not in answers:
            raise LookupError(NO_ANSWER)
        if answers[ticker]["fetch_error"] is not None:
            raise ConnectionError(answers[ticker]["fetch_error"])
        return answers[ticker]

    return answer


def recorded_fetch(log: DataFrame) -> Callable[[DataFrame, Sequence[dt.datetime]], DataFrame]:
    """Like ``fetch_snapshots``, for many slots at once and from a recorded log; errors keep their wording."""
    def fetch(tickers: DataFrame, slots: Sequence[dt.datetime]) -> DataFrame:
        times = tickers.sparkSession.createDataFrame([(slot,) for slot in slots], "slot timestamp_ntz")
        first, last = (F.lit(slot).cast("timestamp_ntz") for slot in (min(slots), max(slots)))
        answers = recorded_responses(log.where(F.col("requested_at").between(first, last))).drop("received_at")
        return tickers.select("ticker").crossJoin(F.broadcast(times)).join(
            answers.withColumn("answered", F.lit(True)), ["ticker", "slot"], "left").select(
            "ticker", "slot", F.col("slot").alias("received_at"), *FIELDS,
            F.when(F.col("answered"), F.col("fetch_error")).otherwise(NO_ANSWER).alias("fetch_error"))
    return fetch


def recorded_responses(log: DataFrame) -> DataFrame:
    """A provider's recorded answers (``ticker, requested_at, last_price, ...``) as responses to the requests."""
    return log.select(
        "ticker", F.col("requested_at").alias("slot"), F.col("requested_at").alias("received_at"),
        F.col("last_price").alias("price"), "open", F.col("day_high").alias("high"), F.col("day_low").alias("low"),
        F.col("last_volume").alias("volume"), F.col("error").alias("fetch_error"))
