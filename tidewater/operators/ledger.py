"""Sums and exact distinct counts per group that follow each export without counting old rows again.

Sums of two exports can be added, distinct counts can't: an id of the new export may
have been counted before.  A ledger therefore stores, for each group and id, how many
rows of each export hold it.  Recording an export writes one step: the changes of these
numbers, and from them the changes of the group's figures.  Only stored entries with the
export's ids are looked up; the rows of earlier exports are never read.  An export that
was recorded before is taken back by the same step, so a correction may move, change or
drop any of its rows, and recording the same rows again changes nothing.

A step counts once its last file, ``totals/step=.../_SUCCESS``, is there.  What a run
leaves behind when it breaks off is never read.  Only one run may record at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from tidewater.sources.lake import ObjectStore, matching_paths

EXPORT = "export_id"
#: Steps after which a ledger is written anew as one step.
MAX_STEPS = 50


@dataclass(frozen=True)
class Ledger:
    """Figures per ``group``, a column of ``group_type``.

    ``distinct`` maps the name of each distinct count to its id column, ``sums`` that of
    each sum to its SQL aggregate.  ``foldered`` ledgers store each group's ids in a
    folder of its own, so that a step reads only the groups that it changes; it suits
    dates, but no text, as folder names can't tell an empty text from null.
    """

    location: str
    group: str
    group_type: str
    distinct: Mapping[str, str]
    sums: Mapping[str, str]
    foldered: bool = False
    store: ObjectStore | None = None

    def options(self) -> dict[str, str]:
        return self.store.options() if self.store else {}

    def figures(self) -> list[str]:
        return ["row_count", *self.distinct, *self.sums]


def recorded_steps(spark: SparkSession, ledger: Ledger) -> list[str]:
    """Names of the complete steps that make up the ledger's present state, oldest first."""
    done = matching_paths(spark, f"{ledger.location}/totals/step=*/_SUCCESS", ledger.store)
    steps = sorted(path.split("/")[-2].removeprefix("step=") for path in done)
    whole = [at for at, step in enumerate(steps) if "-whole-" in step]
    return steps[whole[-1]:] if whole else []


def _read(spark: SparkSession, ledger: Ledger, part: str, steps: list[str]) -> DataFrame:
    columns = "kind string, key string, refs long" if part == "keys" else ", ".join(f"{c} long" for c in ledger.figures())
    schema = f"{EXPORT} string, {ledger.group} {ledger.group_type}, {columns}, step string"
    if not steps:
        return spark.createDataFrame([], schema).drop("step")
    stored = spark.read.schema(schema).options(**ledger.options()).parquet(f"{ledger.location}/{part}")
    return stored.where(F.col("step").isin(steps)).drop("step")


def _write_keys(ledger: Ledger, keys: DataFrame, step: str) -> None:
    folders = [EXPORT, ledger.group] if ledger.foldered else [EXPORT]
    (keys.hint("rebalance", *[F.col(c) for c in folders]).write.partitionBy(*folders)
     .options(**ledger.options()).parquet(f"{ledger.location}/keys/step={step}"))


def _write_totals(ledger: Ledger, totals: DataFrame, step: str) -> None:
    summed = totals.groupBy(EXPORT, ledger.group).agg(*[F.sum(c).alias(c) for c in ledger.figures()])
    summed.write.options(**ledger.options()).parquet(f"{ledger.location}/totals/step={step}")


def _next_step(steps: list[str], whole: bool) -> str:
    number = int(steps[-1].split("-")[0]) + 1 if steps else 0
    return f"{number:08d}-{'whole' if whole else 'change'}-{uuid.uuid4().hex[:8]}"


def _summed_keys(ledger: Ledger, keys: DataFrame) -> DataFrame:
    return (keys.groupBy(EXPORT, ledger.group, "kind", "key").agg(F.sum("refs").alias("refs"))
            .where("refs != 0"))


def record(spark: SparkSession, ledger: Ledger, rows: DataFrame, export_id: str | None = None) -> None:
    """Make ``rows`` all that the ledger knows of ``export_id``, or of all exports without one.

    ``rows`` hold ``export_id``, the group and the columns that the figures are made of.
    Null ids aren't counted; a null group is a group of its own.
    """
    present = recorded_steps(spark, ledger)
    steps = present if export_id is not None and present else []
    step = _next_step(present, whole=not steps)
    keys, totals = _read(spark, ledger, "keys", steps), _read(spark, ledger, "totals", steps)

    ids = F.array(*[F.struct(F.lit(name).alias("kind"), F.col(column).cast("string").alias("key"))
                    for name, column in ledger.distinct.items()])
    held = rows.select(EXPORT, ledger.group, F.inline(ids)).where("key is not null").withColumn("refs", F.lit(1).cast("long"))
    taken_back = keys.where(F.col(EXPORT) == export_id).withColumn("refs", -F.col("refs"))
    _write_keys(ledger, _summed_keys(ledger, held.unionByName(taken_back) if steps else held), step)

    written = spark.read.schema(keys.schema).options(**ledger.options()).parquet(f"{ledger.location}/keys/step={step}")
    changed = written.withColumnRenamed("refs", "change").withColumn("known", F.lit(0).cast("long"))
    if steps:
        per_group = written.groupBy(F.col(ledger.group).cast("string")).count().collect()
        if ledger.foldered:
            groups = [group for group, _ in per_group]
            same = F.col(ledger.group).isin([F.lit(g).cast(ledger.group_type) for g in groups if g is not None])
            keys = keys.where(same | F.col(ledger.group).isNull() if None in groups else same)
        wanted = written.select("key")
        if sum(count for _, count in per_group) <= DEFAULT_MAX_BROADCAST_ROWS:
            wanted = F.broadcast(wanted)
        known = keys.join(wanted, "key", "left_semi")
        changed = changed.unionByName(known.withColumnRenamed("refs", "known").withColumn("change", F.lit(0).cast("long")))
    per_key = changed.groupBy(ledger.group, "kind", "key").agg(F.sum("known").alias("known"), F.sum("change").alias("change"))
    more = (F.col("known") + F.col("change") > 0).cast("long") - (F.col("known") > 0).cast("long")
    counts = per_key.groupBy(ledger.group).agg(
        *[F.sum(F.when(F.col("kind") == name, more).otherwise(0)).alias(name) for name in ledger.distinct])

    sums = rows.groupBy(EXPORT, ledger.group).agg(
        F.count(F.lit(1)).alias("row_count"), *[F.coalesce(F.expr(sql), F.lit(0)).cast("long").alias(name)
                                                for name, sql in ledger.sums.items()])
    old = totals.where(F.col(EXPORT) == export_id).select(
        EXPORT, ledger.group, *[(-F.col(c)).alias(c) for c in ("row_count", *ledger.sums)])
    parts = [sums, old] if steps else [sums]
    # Distinct counts belong to no single export, so their changes are stored without one.
    totals = counts.withColumn(EXPORT, F.lit(None).cast("string"))
    for part in parts:
        totals = totals.unionByName(part, allowMissingColumns=True)
    _write_totals(ledger, totals.na.fill(0, ledger.figures()), step)
    if len(steps) >= MAX_STEPS:
        compact(spark, ledger)


def compact(spark: SparkSession, ledger: Ledger) -> None:
    """Write the present state as one step; the folders of earlier steps are no longer read."""
    steps = recorded_steps(spark, ledger)
    step = _next_step(steps, whole=True)
    _write_keys(ledger, _summed_keys(ledger, _read(spark, ledger, "keys", steps)), step)
    _write_totals(ledger, _read(spark, ledger, "totals", steps), step)


def group_figures(spark: SparkSession, ledger: Ledger) -> DataFrame:
    """The present figures of every group that has rows: its column, ``row_count``, distinct counts and sums."""
    totals = _read(spark, ledger, "totals", recorded_steps(spark, ledger))
    return (totals.groupBy(ledger.group).agg(*[F.sum(c).alias(c) for c in ledger.figures()])
            .where("row_count > 0"))
