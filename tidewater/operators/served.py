"""Serve tables by catalog name from folders that can be exchanged.

The locations of all names are stored as one small table, the record.  Writing
it is the switch: if the job breaks off while the catalog follows, the next
call sets the remaining names, so they never stay on different versions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tidewater.operators.catalog import refresh_registered
from tidewater.sources.lake import exists
from tidewater.sources.replace import finish_replace, replace_table

RECORD_SCHEMA = "name string, location string"


def served_locations(spark: SparkSession, record: str) -> dict[str, str]:
    """The folder behind each served name; completes a switch that broke off."""
    finish_replace(spark, record)
    if not exists(spark, record):
        return {}
    locations = {row["name"]: row["location"] for row in spark.read.schema(RECORD_SCHEMA).parquet(record).collect()}
    for name, location in locations.items():
        point_table(spark, name, location)
    return locations


def switch_names(spark: SparkSession, locations: Mapping[str, str], record: str) -> None:
    """Let each name (``schema.table``) show the Parquet table in its folder; other names of the record stay."""
    merged = {**served_locations(spark, record), **locations}
    replace_table(spark.createDataFrame(list(merged.items()), RECORD_SCHEMA).coalesce(1), record)
    served_locations(spark, record)


def point_table(spark: SparkSession, name: str, location: str) -> None:
    """Make ``name`` an external Parquet table over ``location``.

    A table that Spark manages itself is refused, as its rows would be lost.
    """
    schema, table = name.split(".")
    ident = f"`{schema}`.`{table}`"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{schema}`")
    if spark.catalog.tableExists(name):
        details = {row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").collect()}
        if details["Type"] != "EXTERNAL":
            raise ValueError(f"{name} is not an external table")
        if details["Location"].removeprefix("file:").rstrip("/") == location.removeprefix("file:").rstrip("/"):
            refresh_registered(spark, [name])
            return
        if not any(column.isPartition for column in spark.catalog.listColumns(name)):
            spark.sql(f"ALTER TABLE {ident} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {ident}")  # partitions keep locations of their own; the files stay
    spark.sql(f"CREATE TABLE {ident} USING parquet LOCATION '{location}'")
    refresh_registered(spark, [name])
