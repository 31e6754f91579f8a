"""Quote jobs over the recorded provider responses (``quote_feed``) and the ticker list.

Each job takes a session and the folder holding the raw tables.  Jobs whose
output is stored history write it under a fresh folder of the shared work area
and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import history, quotes
from tidewater.session import configure, work_root
from tidewater.sources.lake import read_table, source_table, write_table
from tidewater.sources.provider import recorded_responses


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return source_table(spark, source_dir, "quote_feed"), source_table(spark, source_dir, "ticker_list")


def quotes_lenient_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled policy: every counted response with a usable price, as history rows."""
    responses, tickers = _inputs(spark, source_dir)
    return quotes.accepted_quotes(responses, tickers, quotes.LENIENT)


def quotes_strict_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manual policy: counted responses with every field present, half-even prices, truncated volume."""
    responses, tickers = _inputs(spark, source_dir)
    return quotes.accepted_quotes(responses, tickers, quotes.STRICT)


def quote_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counted responses the lenient policy refuses, with the reason."""
    responses, tickers = _inputs(spark, source_dir)
    return quotes.rejected_quotes(responses, tickers, quotes.LENIENT)


def quote_batch_outcome_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commit each slot's accepted rows to a history, then record one outcome per slot."""
    responses, tickers = _inputs(spark, source_dir)
    root = work_root(spark, "quote-outcomes")
    checked = quotes.validated(responses, tickers, quotes.LENIENT).checkpoint()
    accepted = quotes.to_history(checked.where(F.col("reason").isNull()))
    history.write_months(accepted, f"{root}/history")
    outcomes = quotes.batch_outcomes(checked)
    write_table(outcomes, f"{root}/outcomes")
    return read_table(spark, f"{root}/outcomes").select(*quotes_outcome_columns())


def quotes_outcome_columns() -> tuple[str, ...]:
    return ("collected_at", "accepted_count", "rejected_count", "failed", "message")


def stamp_collected_at_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct (ticker, slot) with its batch's collection time."""
    responses, _ = _inputs(spark, source_dir)
    return quotes.stamped_pairs(responses)


def assign_quote_id_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct (ticker, slot) of a listed ticker with its quote id."""
    responses, tickers = _inputs(spark, source_dir)
    return quotes.pair_ids(responses, tickers)


def round_price_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both price roundings for every usable response price."""
    responses, _ = _inputs(spark, source_dir)
    return quotes.price_roundings(responses)


def truncate_volume_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both volume conversions for every usable response volume."""
    responses, _ = _inputs(spark, source_dir)
    return quotes.volume_roundings(responses)


def cluster_quotes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the lenient history clustered by ticker, newest first, and read it back in that order."""
    location = f"{work_root(spark, 'quote-clustered')}/history"
    history.write_clustered(quotes_lenient_job(spark, source_dir), location)
    return history.read_clustered(spark, location)


def quote_ticker_window_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first listed ticker's history over the 7 days ending at its newest quote, newest first."""
    responses, tickers = _inputs(spark, source_dir)
    stored = quotes.accepted_quotes(responses, tickers, quotes.LENIENT)
    first = tickers.where(F.col("position") == 0).select("ticker")
    return history.ticker_window(stored, first, days=7)


def quote_daily_bars_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One price bar per ticker and day, from a provider's recorded answers under the scheduled policy."""
    configure(spark)
    responses = recorded_responses(source_table(spark, source_dir, "provider_log"))
    return quotes.daily_bars(quotes.accepted_quotes(responses, source_table(spark, source_dir, "ticker_list"), quotes.LENIENT))
