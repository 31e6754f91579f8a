"""The 15-minute quote capture as a Structured Streaming job.

Provider responses arrive as a stream (files of responses in arrival order, or
any streaming DataFrame with the response schema).  The stream keeps a small state
for each slot: the response received last of every ticker.  A late response
therefore costs a look at its own slot, not at the month's responses.  A slot is
forgotten some days after its last response; one that comes later still counts as
the newest.  For each micro-batch, in this order:

1. the responses that count in the batch's slots are validated under the lenient
   policy, so that the last one received decides, in whatever order they arrive,
   and a slot's outcome covers the whole slot;
2. accepted rows are stored in the history so that a late or retried response
   supersedes the stored row of its (ticker, slot), and a counted response
   that is now rejected removes it; stored rows of other keys are untouched;
3. rejects (with reasons) and one outcome per slot of the batch are appended
   to their logs, once per micro-batch id; ``slot_outcomes`` reads the last
   outcome of each slot.  The logs are partitioned by
   ``batch_id`` in groups of ``LOG_BATCHES_PER_FOLDER``, so the "already
   logged?" check of a retried batch reads one folder, not a year of files;
   the first batch of a new group compacts the closed group's small files;
4. the latest-row-per-ticker table is updated for the tickers the batch touched.

``foreachBatch`` runs at least once per micro-batch: every step is keyed
(history by ticker and time, logs by batch id, latest by ticker), and the state
belongs to the stream's checkpoint, so a re-run after a failure or restart writes the same rows again instead of adding
copies.  Rejects never stop the stream; they are recorded and the next batch runs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.operators import history, quotes
from tidewater.operators.joins import broadcast_if_small
from tidewater.session import configure
from tidewater.sources.lake import exists
from tidewater.sources.replace import finish_replace, replace_table

BATCH_ID_COLUMN = "batch_id"
LOG_GROUP_COLUMN = "batch_group"
LOG_BATCHES_PER_FOLDER = 1000
LATEST_SCHEMA = quotes.HISTORY_SCHEMA
#: Days for which a slot's responses are remembered after the last one came.
KEEP_DAYS = 7
MS_PER_DAY = 86_400_000
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
ADAPTIVE = "spark.sql.adaptive.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Most partitions of a new stream's state.  Each costs every micro-batch a task of about half a second, however few its slots.
STATE_PARTITIONS = 24
STATE_SCHEMA = "responses string"
COUNTED_SCHEMA = "slot string, who string, answer string, new boolean"
REJECT_COLUMNS = ("batch_id", "ticker", "slot", "reason")
REJECT_SCHEMA = "batch_id bigint, ticker string, slot timestamp_ntz, reason string"
OUTCOME_COLUMNS = ("batch_id", "collected_at", "accepted_count", "rejected_count", "failed", "message")
OUTCOME_SCHEMA = ("batch_id bigint, collected_at timestamp, accepted_count bigint, rejected_count bigint, "
                  "failed boolean, message string")


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Runtime settings for a while; the former ones come back afterwards."""
    before = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def response_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Provider responses from Parquet files under ``feed_dir``, read as a stream with the declared schema."""
    return (spark.readStream.schema(quotes.RESPONSE_SCHEMA)
            .option("maxFilesPerTrigger", str(files_per_trigger))
            .parquet(feed_dir))


def _batch_group(batch_id: int) -> int:
    return batch_id // LOG_BATCHES_PER_FOLDER


def read_log(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """A reject or outcome log's rows with the columns of ``schema`` (the folder key dropped)."""
    columns = [field.name for field in spark.createDataFrame([], schema).schema.fields]
    return spark.read.schema(f"{schema}, {LOG_GROUP_COLUMN} bigint").parquet(location).select(*columns)


def _logged(spark: SparkSession, location: str, schema: str, batch_id: int) -> bool:
    if not exists(spark, location):
        return False
    stored = spark.read.schema(f"{schema}, {LOG_GROUP_COLUMN} bigint").parquet(location)
    own = stored.where((F.col(LOG_GROUP_COLUMN) == _batch_group(batch_id)) & (F.col(BATCH_ID_COLUMN) == batch_id))
    return not own.isEmpty()


def append_log(spark: SparkSession, rows: DataFrame, location: str, schema: str, batch_id: int) -> None:
    """Append a micro-batch's log rows unless that batch id is already logged."""
    if _logged(spark, location, schema, batch_id):
        return
    (rows.withColumn(LOG_GROUP_COLUMN, F.lit(_batch_group(batch_id)).cast("bigint"))
     .hint("rebalance").write.mode("append").option("compression", "snappy")
     .partitionBy(LOG_GROUP_COLUMN).parquet(location))


def compact_log(spark: SparkSession, location: str, schema: str, group: int) -> None:
    """Rewrite one closed batch group of a log as few files, keeping its rows.

    The group is checkpointed to the shared folder before its folder is
    replaced, and adaptive execution sizes the files; running it again writes
    the same rows.
    """
    if not exists(spark, location):
        return
    stored = spark.read.schema(f"{schema}, {LOG_GROUP_COLUMN} bigint").parquet(location)
    rows = stored.where(F.col(LOG_GROUP_COLUMN) == group).checkpoint()
    if rows.isEmpty():
        return
    (rows.hint("rebalance").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy")
     .partitionBy(LOG_GROUP_COLUMN).parquet(location))


def slot_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """The outcome log with one row per slot, the last one recorded."""
    log = read_log(spark, location, OUTCOME_SCHEMA)
    newest = F.max(F.struct(*OUTCOME_COLUMNS)).alias("o")  # batch_id comes first
    return log.groupBy("collected_at").agg(newest).select("o.*")


def last_received(keep_days: int):
    """The stateful step: of every ticker of a slot, the response received last; ``new`` if the batch has one of the ticker.

    Different responses received at the same instant are all passed on.
    """
    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        last = {who: (received, set(answers)) for who, received, answers in json.loads(state.get[0])} if state.exists else {}
        new = set()
        for chunk in chunks:
            for who, received, answer in zip(chunk["who"], chunk["received"], chunk["answer"]):
                new.add(who)
                if who not in last or received > last[who][0]:
                    last[who] = received, {answer}
                elif received == last[who][0]:
                    last[who][1].add(answer)
        state.update((json.dumps([(who, received, sorted(answers)) for who, (received, answers) in last.items()]),))
        state.setTimeoutDuration(keep_days * MS_PER_DAY)
        yield pd.DataFrame([(key[0], who, answer, who in new) for who, (_, answers) in last.items() for answer in answers],
                           columns=["slot", "who", "answer", "new"])
    return step


def slots_so_far(responses: DataFrame, keep_days: int = KEEP_DAYS) -> DataFrame:
    """For each slot that a batch of the stream touches, the responses that count so far, also those of earlier batches.

    Responses without a slot belong to no batch and are left out.  Values travel as
    JSON, which tells a null from a NaN.
    """
    answers = responses.where("slot is not null").select(
        F.col("slot").cast("string").alias("slot"), F.to_json(F.struct("ticker")).alias("who"),
        F.coalesce(F.col("received_at").cast("string"), F.lit("")).alias("received"),
        F.to_json(F.struct(*quotes.VALUE_FIELDS)).alias("answer"))
    counted = answers.groupBy("slot").applyInPandasWithState(
        last_received(keep_days), COUNTED_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.ProcessingTimeTimeout)
    return counted.select(
        F.from_json("who", "ticker string")["ticker"].alias("ticker"), F.col("slot").cast("timestamp_ntz").alias("slot"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.from_json("answer", quotes.VALUE_SCHEMA).alias("values"), "new").select("ticker", "slot", "received_at", "values.*", "new")


def update_latest(spark: SparkSession, location: str, history_location: str,
                  accepted: DataFrame, removed_keys: DataFrame) -> None:
    """Keep one row per ticker, its newest stored quote, for the tickers this batch touched.

    A ticker's new latest row is the newer of its stored latest row and the
    batch's accepted rows.  Only when the batch removed a ticker's stored
    latest row is that ticker re-read from the history.
    """
    finish_replace(spark, location)
    spark.createDataFrame([], LATEST_SCHEMA).write.mode("ignore").parquet(location)
    stored = spark.read.schema(LATEST_SCHEMA).parquet(location)
    keys = list(history.KEY_COLUMNS)
    lost = stored.join(removed_keys.select(*keys), keys, "left_semi").select("ticker").distinct()
    # A row of the batch takes the place of the stored row with its key, whatever their prices.
    stored = stored.join(accepted.select(*keys), keys, "left_anti")
    candidates = stored.unionByName(accepted)
    if not lost.isEmpty():
        lost_tickers = broadcast_if_small(lost)
        reread = history.read_history(spark, history_location).join(lost_tickers, "ticker", "left_semi")
        candidates = stored.join(lost_tickers, "ticker", "left_anti").unionByName(accepted).unionByName(reread)
    newest = history.latest_per_ticker(candidates).select(*quotes.HISTORY_COLUMNS)
    replace_table(newest, location)


def process_batch(spark: SparkSession, responses: DataFrame, batch_id: int, tickers: DataFrame,
                  locations: dict[str, str]) -> None:
    """Validate the slots of one micro-batch (see ``slots_so_far``) and store its results (see the module notes).

    A stream's own session plans without adaptive execution, because its state has a fixed
    number of partitions.  The queries here have no state: with it, their tasks and
    files follow the size of the batch instead of that number.
    """
    with _settings(responses.sparkSession, {ADAPTIVE: "true", SHUFFLE_PARTITIONS: spark.conf.get(SHUFFLE_PARTITIONS)}):
        _store_batch(spark, responses, batch_id, tickers, locations)


def _store_batch(spark: SparkSession, responses: DataFrame, batch_id: int, tickers: DataFrame,
                 locations: dict[str, str]) -> None:
    checked = quotes.validated(responses, tickers, quotes.LENIENT, also=("new",)).checkpoint()
    own = checked.where("new")
    accepted = quotes.to_history(own.where(F.col("reason").isNull()))
    rejected = own.where(F.col("reason").isNotNull())
    removed = rejected.select("ticker", quotes.collected_at("slot").alias("collected_at"))
    history.replace_keys(spark, accepted, locations["history"], removed_keys=removed, fixed_input=True)
    append_log(spark, rejected.select(F.lit(batch_id).cast("bigint").alias(BATCH_ID_COLUMN), "ticker", "slot",
                                      "reason"), locations["rejects"], REJECT_SCHEMA, batch_id)
    outcomes = quotes.batch_outcomes(checked).select(F.lit(batch_id).cast("bigint").alias(BATCH_ID_COLUMN), "*")
    append_log(spark, outcomes, locations["outcomes"], OUTCOME_SCHEMA, batch_id)
    if batch_id > 0 and batch_id % LOG_BATCHES_PER_FOLDER == 0:
        closed = _batch_group(batch_id) - 1
        compact_log(spark, locations["rejects"], REJECT_SCHEMA, closed)
        compact_log(spark, locations["outcomes"], OUTCOME_SCHEMA, closed)
    if "latest" in locations:
        update_latest(spark, locations["latest"], locations["history"], accepted, removed)


def start_quote_stream(spark: SparkSession, responses: DataFrame, tickers: DataFrame, locations: dict[str, str],
                       checkpoint_location: str, available_now: bool = False,
                       interval: str = "15 minutes") -> StreamingQuery:
    """Start the capture: one micro-batch per trigger (every ``interval``, or all available data now).

    ``locations`` names the ``history``, ``rejects`` and ``outcomes`` folders and
    optionally ``latest``.  The checkpoint location must be on the shared
    file system; a restart resumes after the last committed micro-batch.
    """
    configure(spark)
    history.ensure_history(spark, locations["history"])
    listing = tickers.select("ticker", "position").checkpoint()
    writer = (slots_so_far(responses).writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, listing, locations))
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    partitions = min(int(spark.conf.get(SHUFFLE_PARTITIONS)), STATE_PARTITIONS)
    # Old slots are forgotten when the next responses come; batches for that alone would never end.
    with _settings(spark, {EMPTY_BATCHES: "false", SHUFFLE_PARTITIONS: str(partitions)}):
        return writer.start()


def run_available(spark: SparkSession, responses: DataFrame, tickers: DataFrame, locations: dict[str, str],
                  checkpoint_location: str) -> None:
    """Process everything available now and stop (a catch-up run or a test run)."""
    query = start_quote_stream(spark, responses, tickers, locations, checkpoint_location, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
