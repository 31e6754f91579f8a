"""Alerts on price moves as a stream with one small state per ticker.

A ticker's state is its reference price and the time of the last quote it has
seen.  Both are kept in the stream's checkpoint, and the file sink commits each
batch once, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.operators import quotes
from tidewater.session import configure

UNITS = 10_000  # prices are compared as whole ten-thousandths, without rounding errors
ALERT_SCHEMA = "ticker string, alert_at timestamp, reference_price decimal(12,4), price decimal(12,4), change_pct double"
STATE_SCHEMA = "reference bigint, seen bigint"
MOVE_SCHEMA = "ticker string, at bigint, reference bigint, units bigint, change_pct double"


def moves(percent: int):
    """The stateful step: the quotes of a ticker that moved by ``percent`` or more since the last such quote."""
    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        reference, seen = state.get if state.exists else (None, None)
        rows = []
        for at, units in sorted({pair for chunk in chunks for pair in zip(chunk["at"].tolist(), chunk["units"].tolist())}):
            if seen is not None and at <= seen:
                continue  # a repeated row
            seen = at
            if reference is None:
                reference = units
            elif abs(units - reference) * 100 >= percent * reference:
                rows.append((key[0], at, reference, units, (units - reference) * 100 / reference))
                reference = units
        if seen is not None:
            state.update((reference, seen))
        if rows:
            yield pd.DataFrame(rows, columns=["ticker", "at", "reference", "units", "change_pct"])
    return step


def price_alerts(history_rows: DataFrame, percent: int = 2) -> DataFrame:
    """One row per alert of a stream of history rows, which arrive in the order of ``collected_at``.

    A ticker's first price is its reference; a price that differs by ``percent`` of it
    is an alert and the new reference.  Prices of zero or less are left out.
    """
    prices = history_rows.where("price > 0").select(
        "ticker", F.unix_micros("collected_at").alias("at"), (F.col("price") * UNITS).cast("bigint").alias("units"))
    found = prices.groupBy("ticker").applyInPandasWithState(
        moves(percent), MOVE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    price = lambda units: (F.col(units).cast("decimal(20,0)") / F.lit(UNITS)).cast("decimal(12,4)")
    return found.select("ticker", F.timestamp_micros("at").alias("alert_at"), price("reference").alias("reference_price"),
                        price("units").alias("price"), "change_pct")


def run_available(spark: SparkSession, responses: DataFrame, tickers: DataFrame, location: str, checkpoint: str) -> None:
    """Watch the responses that are there now, under the scheduled quote policy, and append the alerts at ``location``."""
    configure(spark)
    checked = quotes.judged(responses, tickers, quotes.LENIENT)
    alerts = price_alerts(quotes.to_history(checked.where(F.col("reason").isNull())))
    query = (alerts.writeStream.format("parquet").option("path", location).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def read_alerts(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(location)
