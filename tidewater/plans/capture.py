"""Capture quotes from a provider, one batch time after another: fetch, validate, store, then report what failed.

Batch times whose answers are all at hand, such as those of a recorded provider, are
captured many in a pass, so that their number doesn't multiply Spark's jobs.  Each still
has its own outcome.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import history, quotes
from tidewater.session import configure, work_root
from tidewater.sources.lake import source_table
from tidewater.sources.provider import fetch_snapshots, recorded_fetch, recorded_provider

log = logging.getLogger(__name__)

#: (tickers, slot) -> one response per ticker; ``fetch_snapshots`` with a provider is one.
Fetch = Callable[[DataFrame, dt.datetime], DataFrame]
#: (tickers, slots) -> one response per ticker and slot; ``recorded_fetch`` gives one.
FetchSlots = Callable[[DataFrame, Sequence[dt.datetime]], DataFrame]
#: Slots of a recorded provider captured in one pass: those of 31 days.
RECORDED_SLOTS = 31 * 96


class QuotesRejected(RuntimeError):
    """Some tickers gave no valid quote; the message lists each as ``ticker: reason``."""


def _store(spark: SparkSession, tickers: DataFrame, responses: DataFrame, slots: Sequence[dt.datetime], location: str,
           policy: str) -> dict[dt.datetime, str]:
    """Store the valid quotes among the responses of ``slots``; then return what went wrong, by slot in time order."""
    checked = quotes.validated(responses, tickers, policy).checkpoint()  # a provider can't be asked again
    history.append_batches(spark, quotes.to_history(checked.where(F.col("reason").isNull())), location, min(slots), max(slots))
    history.compact(spark, location)
    failed = quotes.batch_outcomes(checked).where("failed").select(F.col("collected_at").cast("timestamp_ntz").alias("slot"), "message")
    return {row["slot"]: row["message"] for row in failed.orderBy("slot").collect()}


def capture_quotes(spark: SparkSession, tickers: DataFrame, fetch: Fetch, slot: dt.datetime, location: str,
                   policy: str = quotes.LENIENT) -> str:
    """Fetch ``slot`` (naive UTC) for all ``tickers`` (ticker, position) and store the valid quotes in the history.

    Raises ``QuotesRejected`` after the valid quotes are stored.  A repeated capture
    adds the quotes that failed before and leaves those that are stored.
    """
    configure(spark)
    for message in _store(spark, tickers, fetch(tickers, slot), [slot], location, policy).values():
        raise QuotesRejected(message)
    return location


def capture_slots(spark: SparkSession, tickers: DataFrame, fetch: FetchSlots, slots: Iterable[dt.datetime],
                  location: str, slots_per_pass: int = 1) -> dict[dt.datetime, str]:
    """Capture the slots in turn, as ``capture_quotes`` does each; one that fails is logged and doesn't stop the next.

    ``slots_per_pass`` slots are fetched and stored together.  Returns the failures by slot.
    """
    configure(spark)
    slots, failures = list(slots), {}
    for first in range(0, len(slots), slots_per_pass):
        part = slots[first: first + slots_per_pass]
        for slot, message in _store(spark, tickers, fetch(tickers, part), part, location, quotes.LENIENT).items():
            log.error("quotes of %s: %s", slot, message)
            failures[slot] = message
    return failures


def quote_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listed ticker's quote at the newest time of a recorded provider, fetched ticker by ticker in parallel."""
    configure(spark)
    answers = source_table(spark, source_dir, "provider_log")
    newest = answers.agg(F.max("requested_at")).first()[0]
    tickers = source_table(spark, source_dir, "ticker_list")
    return fetch_snapshots(tickers, recorded_provider(answers, newest), newest, clock=lambda: newest)


def quote_capture_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quote history after one capture for every request time of a recorded provider."""
    configure(spark)
    answers = source_table(spark, source_dir, "provider_log")
    tickers = source_table(spark, source_dir, "ticker_list").select("ticker", "position").checkpoint()
    slots = [row[0] for row in answers.select("requested_at").distinct().orderBy("requested_at").collect()]
    location = history.ensure_history(spark, f"{work_root(spark, 'capture')}/history")
    capture_slots(spark, tickers, recorded_fetch(answers), slots, location, slots_per_pass=RECORDED_SLOTS)
    return history.read_history(spark, location)
