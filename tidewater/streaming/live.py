"""A market-data provider as a streaming source whose offset is the batch time.

Whenever the stream asks for news, the offset is the newest slot (a multiple of
15 minutes, UTC).  A batch asks the provider for that slot only: a provider has no
past prices, so slots that went by while the stream was down or busy are skipped.
After a crash Spark repeats the batch it had planned, and the quote stream stores
its answers in place of those it may have stored before.

    responses = live_responses(spark, provider, tickers)
    start_quote_stream(spark, responses, tickers, locations, checkpoint)
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tidewater.operators.quotes import RESPONSE_SCHEMA
from tidewater.sources.provider import Provider, ask, utc_now

SOURCE_NAME = "quotes"
MINUTES = 15


@dataclass
class Share(InputPartition):
    """The tickers that one task asks for."""

    slot: str
    tickers: Sequence[str]


@dataclass
class SlotReader(DataSourceStreamReader):
    """Reads the newest slot; offsets are ``{"slot": <ISO time>}``, empty before the first."""

    provider: Provider
    tickers: Sequence[str]
    clock: Callable[[], dt.datetime]
    tasks: int

    def initialOffset(self) -> dict:
        return {"slot": ""}

    def latestOffset(self) -> dict:
        now = self.clock().replace(second=0, microsecond=0)
        return {"slot": now.replace(minute=now.minute - now.minute % MINUTES).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[Share]:
        if end["slot"] <= start["slot"]:  # also where the clock was set back
            return []
        return [Share(end["slot"], self.tickers[first::self.tasks]) for first in range(min(self.tasks, len(self.tickers)))]

    def read(self, partition: Share) -> Iterator[tuple]:
        slot = dt.datetime.fromisoformat(partition.slot)
        for ticker in partition.tickers:
            yield ask(self.provider, ticker, slot, self.clock)


def live_responses(spark: SparkSession, provider: Provider, tickers: DataFrame, clock: Callable[[], dt.datetime] = utc_now,
                   tasks: int = 8) -> DataFrame:
    """The provider's responses as a stream, one for each of ``tickers`` and slot.

    The tickers, each of which costs a request in every slot, are listed once when the
    stream starts; ``clock`` gives the time (naive UTC).
    """
    listed = [row["ticker"] for row in tickers.select("ticker").distinct().orderBy("ticker").collect()]

    class QuoteSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return SOURCE_NAME

        def schema(self) -> str:
            return RESPONSE_SCHEMA

        def streamReader(self, schema) -> SlotReader:
            return SlotReader(provider, listed, clock, tasks)

    spark.dataSource.register(QuoteSource)
    return spark.readStream.format(SOURCE_NAME).load()
