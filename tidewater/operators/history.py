"""The quote history table: creation, appends, per-batch replaces, clustered layout and reads.

The history is a Parquet folder partitioned by ``month``, the first day of
the UTC calendar month of ``collected_at``.  A month holds at most ~2,900
batches of the polled tickers, so partitions stay few and large enough even
when the feed is sparse, and a read of recent quotes prunes to one or two
folders.  Three ways of writing keep the table's key ``(ticker, collected_at)``
unique:

* ``write_months`` replaces whole months present in a DataFrame (bulk rebuilds);
* ``append_new`` only adds rows whose key is not stored yet: stored rows are
  never rewritten, and a batch retried after a failure adds nothing twice
  (Spark commits a write's files at job end, so a failed attempt leaves none);
  ``append_batches`` does this for known batch times with fewer jobs;
* ``replace_keys`` stores a batch so that its rows supersede stored rows of
  the same key.  Rows of new keys are appended; only months where the batch
  supersedes a stored row (a late or retried response) are rewritten.

Appends leave one small file or more per batch; ``compact`` turns a month that
has many into few files sorted by ticker.

Readers pass the schema, so an empty history reads as zero rows.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import broadcast_if_small
from tidewater.operators.quotes import HISTORY_COLUMNS, HISTORY_SCHEMA
from tidewater.sources.replace import finish_replace, replace_table

PARTITION_COLUMN = "month"
KEY_COLUMNS = ("ticker", "collected_at")
SECONDS_PER_DAY = 86_400
MAX_TICKER_LENGTH = 10
#: Folder of rows without a month; it only holds the empty file that gives a new table its columns.
NO_MONTH = f"{PARTITION_COLUMN}=__HIVE_DEFAULT_PARTITION__"


def month_of(time_column: str = "collected_at") -> Column:
    """Partition key of a row: first day of the UTC month of its collection time (any session zone)."""
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_seconds(F.col(time_column)) / F.lit(SECONDS_PER_DAY)).cast("int"))
    return F.trunc(utc_day, "month")


def _stored_schema(schema: str) -> str:
    return f"{schema}, {PARTITION_COLUMN} date"


def ensure_history(spark: SparkSession, location: str) -> str:
    """Create an empty typed history at ``location`` if nothing is there; existing rows are kept."""
    empty = spark.createDataFrame([], HISTORY_SCHEMA).coalesce(1)
    empty.write.mode("ignore").parquet(f"{location}/{NO_MONTH}")
    return location


def read_history(spark: SparkSession, location: str) -> DataFrame:
    """The history's rows with its eight columns."""
    return read_months(spark, location, HISTORY_COLUMNS, HISTORY_SCHEMA)


def read_months(spark: SparkSession, location: str, columns: Sequence[str], schema: str) -> DataFrame:
    """Read a month-partitioned table and keep ``columns`` (the partition key is dropped)."""
    return spark.read.schema(_stored_schema(schema)).parquet(location).select(*columns)


def _checked(df: DataFrame, time_column: str) -> DataFrame:
    """Fail the write on a key that the table does not allow: a null or long ticker, or no time."""
    ticker, time = F.col("ticker"), F.col(time_column)
    valid = F.coalesce(F.length(ticker) <= MAX_TICKER_LENGTH, F.lit(False)) & time.isNotNull()
    problem = F.concat(F.lit("quote history: invalid key "), F.coalesce(ticker, F.lit("null")), F.lit(" at "),
                       F.coalesce(time.cast("string"), F.lit("null")))
    return df.withColumn("ticker", F.when(valid, ticker).otherwise(F.raise_error(problem)))


def _keyed(df: DataFrame, time_column: str) -> DataFrame:
    # Rebalance on the month: each month folder gets few files, and adaptive
    # execution splits a month too large for one task instead of writing it
    # from a single one.
    keyed = _checked(df, time_column).withColumn(PARTITION_COLUMN, month_of(time_column))
    return keyed.hint("rebalance", F.col(PARTITION_COLUMN))


def _append(df: DataFrame, location: str, time_column: str = "collected_at") -> None:
    (_keyed(df, time_column).write.mode("append").option("compression", "snappy")
     .partitionBy(PARTITION_COLUMN).parquet(location))


def write_months(df: DataFrame, location: str, time_column: str = "collected_at") -> str:
    """Write rows into their month partitions, replacing only the months present in ``df``."""
    finish_replace(df.sparkSession, location, _overwrite_months)  # or it would come back over these rows later
    return _overwrite_months(df, location, time_column)


def _overwrite_months(df: DataFrame, location: str, time_column: str = "collected_at") -> str:
    (_keyed(df, time_column).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy")
     .partitionBy(PARTITION_COLUMN)
     .parquet(location))
    return location


def _stored_in_months(spark: SparkSession, location: str, months: DataFrame) -> DataFrame:
    """Stored rows (with ``month``) of the given months; other months' folders are not read.

    The first and last month are literals in the scan's partition filter.
    """
    first, last = months.agg(F.min(PARTITION_COLUMN), F.max(PARTITION_COLUMN)).first()
    stored = spark.read.schema(_stored_schema(HISTORY_SCHEMA)).parquet(location).where(
        F.col(PARTITION_COLUMN).between(F.lit(first), F.lit(last)))
    return stored.join(broadcast_if_small(months), PARTITION_COLUMN, "left_semi")


def _batch_months(batch: DataFrame) -> DataFrame:
    return batch.select(month_of("collected_at").alias(PARTITION_COLUMN)).distinct()


def append_new(spark: SparkSession, rows: DataFrame, location: str) -> str:
    """Append the rows whose (ticker, collected_at) is not stored yet; stored rows are untouched."""
    ensure_history(spark, location)
    finish_replace(spark, location, _overwrite_months)
    batch = rows.select(*HISTORY_COLUMNS).checkpoint()
    stored_keys = _stored_in_months(spark, location, _batch_months(batch)).select(*KEY_COLUMNS)
    _append(batch.join(stored_keys, list(KEY_COLUMNS), "left_anti"), location)
    return location


def append_batches(spark: SparkSession, rows: DataFrame, location: str, first: dt.datetime, last: dt.datetime) -> str:
    """Append the rows of the batch times from ``first`` to ``last`` (naive UTC) whose key is not stored yet."""
    finish_replace(spark, location, _overwrite_months)
    months = [F.lit(time.date().replace(day=1)) for time in (first, last)]
    times = [F.lit(time.replace(tzinfo=dt.timezone.utc)) for time in (first, last)]
    stored = spark.read.schema(_stored_schema(HISTORY_SCHEMA)).parquet(ensure_history(spark, location)).where(
        F.col(PARTITION_COLUMN).between(*months) & F.col("collected_at").between(*times))
    _append(rows.select(*HISTORY_COLUMNS).join(stored.select(*KEY_COLUMNS), list(KEY_COLUMNS), "left_anti").select(*HISTORY_COLUMNS),
            location)
    return location


def compact(spark: SparkSession, location: str, most_files: int = 100) -> list[str]:
    """Rewrite every month with more than ``most_files`` files as few files, sorted by ticker, newest first.

    Returns these months' folder names.  Nothing is read where there are none.
    """
    finish_replace(spark, location, _overwrite_months)
    stored = spark.read.schema(_stored_schema(HISTORY_SCHEMA)).parquet(location)
    files = Counter(path.rsplit("/", 2)[1] for path in stored.inputFiles())
    crowded = sorted(month for month, count in files.items() if count > most_files)
    if crowded:
        months = [dt.date.fromisoformat(month.partition("=")[2]) for month in crowded]
        replace_table(stored.where(F.col(PARTITION_COLUMN).isin(months)).select(*HISTORY_COLUMNS), location, _write_sorted)
    return crowded


def _write_sorted(df: DataFrame, location: str) -> None:
    order = (F.col(PARTITION_COLUMN), F.col("ticker"), F.col("collected_at").desc())
    (df.withColumn(PARTITION_COLUMN, month_of()).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
     .partitionBy(PARTITION_COLUMN).parquet(location))


def replace_keys(spark: SparkSession, rows: DataFrame, location: str,
                 removed_keys: DataFrame | None = None, fixed_input: bool = False) -> str:
    """Store ``rows`` so that they supersede stored rows with the same (ticker, collected_at).

    ``removed_keys`` (ticker, collected_at) are deleted from the history.  Keys
    not stored yet are appended.  A month where the batch supersedes or removes
    a stored row is rewritten from its kept rows and the batch's rows.  The
    merged months are written beside the history first, so the overwrite never
    reads files it is replacing and the next run completes one that broke off.  The batch is read several times, so it
    is checkpointed too, unless ``fixed_input`` says that ``rows`` (and
    ``removed_keys``) already come from a checkpoint.
    """
    ensure_history(spark, location)
    finish_replace(spark, location, _overwrite_months)
    keys = list(KEY_COLUMNS)
    batch = rows.select(*HISTORY_COLUMNS).withColumn(PARTITION_COLUMN, month_of())
    if not fixed_input:
        batch = batch.checkpoint()
    touched = batch.select(*keys)
    if removed_keys is not None:
        touched = touched.unionByName(removed_keys.select(*keys))
    touched = touched.withColumn(PARTITION_COLUMN, month_of())
    stored = _stored_in_months(spark, location, touched.select(PARTITION_COLUMN).distinct())
    superseded = stored.join(touched.select(*keys), keys, "left_semi")
    rewrite = superseded.select(PARTITION_COLUMN).distinct().checkpoint()
    if rewrite.isEmpty():
        _append(batch.drop(PARTITION_COLUMN), location)
        return location
    months = broadcast_if_small(rewrite)
    kept = (stored.join(months, PARTITION_COLUMN, "left_semi")
            .join(touched.select(*keys), keys, "left_anti"))
    merged = kept.unionByName(batch.join(months, PARTITION_COLUMN, "left_semi")).drop(PARTITION_COLUMN).checkpoint()
    _append(batch.join(months, PARTITION_COLUMN, "left_anti").drop(PARTITION_COLUMN), location)
    replace_table(merged, location, _overwrite_months)
    left = {row[0] for row in merged.select(month_of()).distinct().collect()}
    for (month,) in rewrite.collect():  # a handful: the months of one batch
        if month not in left:  # its last row was removed, so no row replaces the folder's content
            merged.limit(0).coalesce(1).write.mode("overwrite").parquet(f"{location}/{PARTITION_COLUMN}={month}")
    return location


def write_clustered(df: DataFrame, location: str) -> str:
    """Store history rows ordered by ticker, newest first, replacing the location.

    Range partitioning on (ticker, collected_at) splits a hot ticker across
    tasks; each file then holds a sorted run, so Parquet min/max statistics let
    a one-ticker read skip the other files.
    """
    newest_first = F.col("collected_at").desc()
    (df.repartitionByRange(F.col("ticker"), newest_first)
     .sortWithinPartitions(F.col("ticker"), newest_first)
     .write.mode("overwrite").option("compression", "snappy").parquet(location))
    return location


def read_clustered(spark: SparkSession, location: str, ticker: str | None = None) -> DataFrame:
    """Read the clustered history (optionally one ticker) ordered by ticker, newest first."""
    df = spark.read.schema(HISTORY_SCHEMA).parquet(location)
    if ticker is not None:
        df = df.where(F.col("ticker") == ticker)
    return df.orderBy(F.col("ticker"), F.col("collected_at").desc())


def ticker_window(stored: DataFrame, ticker: DataFrame, days: int = 7) -> DataFrame:
    """One ticker's rows within ``days`` ending at its newest quote (both ends included), newest first.

    ``ticker`` is a one-row, one-column DataFrame; it and the newest time are
    scalar subqueries, so no group is gathered into one task.
    """
    chosen = ticker.scalar()
    own = stored.where(F.col("ticker") == chosen)
    newest = own.agg(F.max("collected_at")).scalar()
    start = newest - F.make_dt_interval(F.lit(days))
    return own.where(F.col("collected_at").between(start, newest)).orderBy(F.col("collected_at").desc())


def latest_per_ticker(rows: DataFrame, order_columns: Sequence[str] = ("collected_at",)) -> DataFrame:
    """Each ticker's row with the greatest ``order_columns`` (a max over a struct: partial, no sort)."""
    others = [c for c in rows.columns if c not in order_columns and c != "ticker"]
    winner = F.max(F.struct(*[F.col(c) for c in order_columns], *[F.col(c) for c in others])).alias("w")
    return rows.groupBy("ticker").agg(winner).select("ticker", *[f"w.{c}" for c in (*order_columns, *others)])
