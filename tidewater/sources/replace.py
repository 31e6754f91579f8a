"""Replace a table with rows that were made from it, so that a crash loses nothing.

Overwriting a folder first empties it.  The new rows are therefore written to a
sibling folder (``<location>.pending``) before; if the overwrite breaks off, the
next run finds them complete there and writes them again.  A pending folder
without rows means that nothing is left to do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.lake import ObjectStore, exists

Write = Callable[[DataFrame, str], object]


def overwrite(df: DataFrame, location: str, store: ObjectStore | None = None) -> None:
    options = store.options() if store else {}
    df.write.mode("overwrite").options(partitionOverwriteMode="static", **options).parquet(location)


def finish_replace(spark: SparkSession, location: str, write: Write | None = None, store: ObjectStore | None = None) -> None:
    """Complete a replacement of ``location`` that an earlier run began and did not end.

    ``write`` stores rows at a location where a plain overwrite does not do.
    """
    pending = f"{location}.pending"
    if not exists(spark, f"{pending}/_SUCCESS", store):
        return
    rows = spark.read.options(**store.options() if store else {}).parquet(pending)
    if not rows.isEmpty():
        write(rows, location) if write else overwrite(rows, location, store)
        overwrite(rows.limit(0), pending, store)


def replace_table(df: DataFrame, location: str, write: Write | None = None, store: ObjectStore | None = None) -> None:
    """Write ``df``, which may read ``location``, over it; call ``finish_replace`` before reading it next."""
    pending = f"{location}.pending"
    overwrite(df, pending, store)
    rows = df.sparkSession.read.schema(df.schema).options(**store.options() if store else {}).parquet(pending)
    write(rows, location) if write else overwrite(rows, location, store)
    overwrite(rows.limit(0), pending, store)
