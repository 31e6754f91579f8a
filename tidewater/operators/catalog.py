"""Register lake namespaces and Parquet folders as external tables in the Spark catalog.

Requests are rows of ``(request_id, kind, catalog_name, schema_name,
table_name, storage_location, data_source_format, comment)`` applied in
``request_id`` order.  A namespace or table that already exists is left as it
is, so the first request for a name wins and applying the requests again
changes nothing.  A table request whose namespace was never requested is
reported and skipped; the others go on.

Catalog operations are metadata calls made by the driver, one per request;
the request list is a small control table, never the data.  Spark cannot
create catalogs, so a requested catalog name maps to a configured Spark
catalog (by default the session catalog).
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.layers import Lake

log = logging.getLogger(__name__)

SESSION_CATALOG = "spark_catalog"
NAMESPACE_COLUMNS = ("catalog_name", "schema_name", "comment")
TABLE_COLUMNS = ("catalog_name", "schema_name", "table_name", "storage_location", "data_source_format", "comment")


def _quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _first_requests(requests: DataFrame, kind: str, keys: list[str]) -> DataFrame:
    """The lowest ``request_id`` of each key among requests of ``kind``."""
    first = Window.partitionBy(*keys).orderBy("request_id")
    of_kind = requests.where(F.col("kind") == kind)
    return of_kind.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1).drop("_rank")


def spark_catalog_of(catalog_name: str, catalogs: Mapping[str, str] | None = None) -> str:
    return (catalogs or {}).get(catalog_name, SESSION_CATALOG)


def namespace_ident(catalog_name: str, schema_name: str, catalogs: Mapping[str, str] | None = None) -> str:
    return f"{_quote_ident(spark_catalog_of(catalog_name, catalogs))}.{_quote_ident(schema_name)}"


def table_ident(catalog_name: str, schema_name: str, table_name: str,
                catalogs: Mapping[str, str] | None = None) -> str:
    return f"{namespace_ident(catalog_name, schema_name, catalogs)}.{_quote_ident(table_name)}"


def create_namespace(spark: SparkSession, ident: str, comment: str | None) -> None:
    """``CREATE NAMESPACE IF NOT EXISTS`` with an optional comment; an existing one keeps its comment."""
    clause = "" if comment is None else f" COMMENT {_sql_text(comment)}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ident}{clause}")


def register_layers(spark: SparkSession, requests: DataFrame,
                    catalogs: Mapping[str, str] | None = None) -> DataFrame:
    """Create every requested namespace; return one row per namespace with its first request's comment."""
    first = _first_requests(requests, "schema", ["catalog_name", "schema_name"]).orderBy("request_id")
    for row in first.select("catalog_name", "schema_name", "comment").collect():
        create_namespace(spark, namespace_ident(row["catalog_name"], row["schema_name"], catalogs), row["comment"])
    return first.select(*NAMESPACE_COLUMNS)


def register_tables(spark: SparkSession, requests: DataFrame, lake: Lake,
                    catalogs: Mapping[str, str] | None = None) -> tuple[DataFrame, list[str]]:
    """Register each requested table as external Parquet if absent.

    Returns the registered entries (per name, the first request that has a name, a
    location and a requested namespace) and the error messages of requests that
    registered nothing, which are logged too.  Locations are resolved against ``lake``.
    A table that was registered before shows its folder's present files.
    """
    namespaces = requests.where(F.col("kind") == "schema").select("catalog_name", "schema_name").distinct()
    judged = requests.where(F.col("kind") == "table").join(
        namespaces.withColumn("known", F.lit(True)), ["catalog_name", "schema_name"], "left").withColumn(
        "problem", F.when(F.col("table_name").isNull() | F.col("storage_location").isNull(),
                          "a table request needs a table name and a location")
        .when(F.col("known").isNull(), F.concat(F.lit("namespace "), F.col("schema_name"), F.lit(" was not requested"))))
    errors = [f"{row['catalog_name']}.{row['schema_name']}.{row['table_name']}: {row['problem']}"
              for row in judged.where(F.col("problem").isNotNull()).orderBy("request_id").collect()]
    first = _first_requests(judged.where(F.col("problem").isNull()), "table",
                            ["catalog_name", "schema_name", "table_name"]).orderBy("request_id")
    registered: list[int] = []
    for row in first.collect():
        name = f"{row['catalog_name']}.{row['schema_name']}.{row['table_name']}"
        ident = table_ident(row["catalog_name"], row["schema_name"], row["table_name"], catalogs)
        if not spark.catalog.tableExists(ident.replace("`", "")):
            try:
                location = lake.resolve(row["storage_location"])
                fmt = (row["data_source_format"] or "parquet").lower()
                clause = "" if row["comment"] is None else f" COMMENT {_sql_text(row['comment'])}"
                spark.sql(f"CREATE TABLE IF NOT EXISTS {ident} USING {fmt} LOCATION {_sql_text(location)}{clause}")
            except Exception as exc:
                errors.append(f"{name}: {exc}")
                continue
        refresh_registered(spark, [ident])
        registered.append(row["request_id"])
    for error in errors:
        log.error("table not registered: %s", error)
    ids = spark.createDataFrame([(i,) for i in registered], "request_id bigint")
    return first.join(ids, "request_id", "left_semi").select(*TABLE_COLUMNS), errors


def refresh_registered(spark: SparkSession, idents: list[str]) -> None:
    """Show what registered tables hold after their folders changed: new partitions and new files."""
    for ident in idents:
        if any(column.isPartition for column in spark.catalog.listColumns(ident)):
            spark.catalog.recoverPartitions(ident)
        spark.catalog.refreshTable(ident)
