"""Move a lake, quote history included, to another folder or object store while its tables stay readable by name."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.served import served_locations, switch_names
from tidewater.plans.layers import Lake
from tidewater.session import configure

log = logging.getLogger(__name__)

#: What the hashes of a row begin with, so that each is another.
SALTS = ("first", "second", "third", "fourth")


class CopyDiffers(RuntimeError):
    """Some copies differ from their source; the message names them."""


def row_sums(table: DataFrame) -> DataFrame:
    """One row for a table of plain columns: how many rows it has, and the sums of four independent 64-bit hashes of each."""
    # A hash passes over nulls, so it is told where they are.
    values = [part for name in table.columns for part in (F.col(f"`{name}`").isNull(), F.col(f"`{name}`"))]
    return table.agg(F.count("*"), *[F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(20,0)")) for salt in SALTS])


def rows_differ(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables differ in their columns, types or rows; repeated rows count, their order doesn't.

    No row moves for it.  Tables that differ agree in all sums by a chance of about 1 in 2^256.
    """
    return one.dtypes != other.dtypes or row_sums(one).first() != row_sums(other).first()


def copy_table(spark: SparkSession, name: str, source: str, target: str) -> None:
    """Copy the Parquet table ``name`` from one folder to another, with its partitions."""
    partitions = [column.name for column in spark.catalog.listColumns(name) if column.isPartition]
    (spark.read.parquet(source).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("compression", "snappy").partitionBy(*partitions).parquet(target))


def move_lake(spark: SparkSession, tables: Mapping[str, str], source: Lake, target: Lake) -> dict[str, str]:
    """Copy the tables (name -> folder under ``source``) to the same places under ``target`` and switch their names.

    The names switch together, and only after every copy has been compared with its
    source; otherwise ``CopyDiffers`` is raised and they go on showing the source,
    which stays as it is.  A move that broke off can be started again, and one that
    is complete does nothing.  Returns the new folders by name.
    """
    configure(spark)
    roots = source.root.rstrip("/"), target.root.rstrip("/")
    if any(f"{one}/".startswith(f"{other}/") for one, other in (roots, roots[::-1])):
        raise ValueError("one lake lies within the other")
    for lake in (source, target):
        if lake.store is not None:
            lake.store.connect(spark, lake.root)
    outside = [name for name, location in tables.items() if not location.startswith(f"{roots[0]}/")]
    if outside:
        raise ValueError(f"not in the lake: {', '.join(outside)}")
    copies = {name: roots[1] + location.removeprefix(roots[0]) for name, location in tables.items()}
    record = f"{roots[1]}/served"
    if copies.items() <= served_locations(spark, record).items():
        return copies
    for name, location in tables.items():
        copy_table(spark, name, location, copies[name])
        log.info("copied %s to %s", name, copies[name])
    differing = [name for name, location in tables.items()
                 if rows_differ(spark.read.parquet(location), spark.read.parquet(copies[name]))]
    if differing:
        raise CopyDiffers(f"copies differ from their source: {', '.join(differing)}")
    switch_names(spark, copies, record)
    return copies


def table_sizes(spark: SparkSession, tables: Mapping[tuple[str, str], str]) -> DataFrame:
    """Rows of each table, read by its catalog name; the keys are its layer and table name."""
    parts = [spark.table(name).agg(F.count("*").alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count") for (layer, table), name in tables.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionAll(part)
    return result
