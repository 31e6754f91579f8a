"""Serve gold tables from a relational database: strict type conforming and atomic replace.

``conform`` casts each column to the served table's type and fails the job
when a value would change (an integer overflow, a decimal that does not fit,
text longer than its column); a null stays null.  ``publish`` then replaces
every row of the served table in one transaction:

1. executors write the conformed rows to a staging table (``df.write.jdbc``,
   batched inserts from every partition, no rows through the driver);
2. the driver runs ``DELETE`` and ``INSERT ... SELECT`` from the staging table
   in one transaction on its own JDBC connection, and commits.

A failure in step 1 leaves the served table untouched; a failure in step 2
rolls back, so readers see either the old rows or the new ones.  Spark's own
``overwrite`` with ``truncate`` empties the table before writing and cannot
give that guarantee.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Served columns of the two gold tables: (name, Spark type, SQL column type).
MONTHLY_SERVED = (
    ("month_start", "date", "DATE"),
    ("order_count", "int", "INT"),
    ("customer_count", "int", "INT"),
    ("avg_delivery_days", "decimal(18,2)", "NUMERIC(18,2)"),
    ("delivered_count", "int", "INT"),
    ("canceled_count", "int", "INT"),
    ("delivered_pct", "decimal(18,2)", "NUMERIC(18,2)"),
)
STATE_SERVED = (
    ("state", "string", "VARCHAR(2)"),
    ("order_count", "int", "INT"),
    ("customer_count", "int", "INT"),
    ("avg_delivery_days", "decimal(18,2)", "NUMERIC(18,2)"),
)
TEXT_LIMITS = {"state": 2}


def strict_cast(c: Column | str, to: str, label: str) -> Column:
    """Cast ``c`` to ``to``; a non-null value that does not convert exactly fails the job.

    A decimal target must also round-trip: ``1.005`` into ``decimal(18,2)``
    would silently round, so it fails instead.
    """
    src = F.col(c) if isinstance(c, str) else c
    cast = src.try_cast(to)
    changed = cast.isNull()
    if to.startswith("decimal"):
        changed = changed | (cast.cast("double") != src.cast("double"))
    return F.when(src.isNotNull() & changed,
                  F.raise_error(F.concat(F.lit(f"{label} does not fit {to}: "), src.cast("string")))
                  ).otherwise(cast).cast(to)


def conform(df: DataFrame, served: tuple[tuple[str, str, str], ...],
            text_limits: Mapping[str, int] = TEXT_LIMITS) -> DataFrame:
    """Rows of ``df`` in the served table's column order and types, failing on any value that would change."""
    columns = []
    for name, spark_type, _ in served:
        value = strict_cast(name, spark_type, name)
        limit = text_limits.get(name)
        if limit is not None:
            value = F.when(F.length(name) > limit,
                           F.raise_error(F.concat(F.lit(f"{name} longer than {limit}: "), F.col(name)))
                           ).otherwise(value)
        columns.append(value.alias(name))
    return df.select(*columns)


def create_table_sql(table: str, served: tuple[tuple[str, str, str], ...]) -> str:
    return f"CREATE TABLE {table} (" + ", ".join(f"{n} {t}" for n, _, t in served) + ")"


@dataclass(frozen=True)
class Database:
    """A JDBC database: URL, driver class and connection properties (user, password, ...)."""

    url: str
    driver: str
    properties: Mapping[str, str] | None = None

    def options(self) -> dict[str, str]:
        return {"url": self.url, "driver": self.driver, **(self.properties or {})}


def _connection(spark: SparkSession, db: Database):
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName(db.driver)
    props = jvm.java.util.Properties()
    for key, value in (db.properties or {}).items():
        props.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(db.url, props)


def _table_exists(conn, table: str) -> bool:
    meta = conn.getMetaData()
    for candidate in (table, table.upper(), table.lower()):
        found = meta.getTables(None, None, candidate, None)
        if found.next():
            return True
    return False


def ensure_served_table(spark: SparkSession, db: Database, table: str,
                        served: tuple[tuple[str, str, str], ...]) -> None:
    """Create the served table with its declared column types if it is missing."""
    conn = _connection(spark, db)
    try:
        if not _table_exists(conn, table):
            conn.createStatement().executeUpdate(create_table_sql(table, served))
    finally:
        conn.close()


def publish(spark: SparkSession, gold: DataFrame, db: Database, table: str,
            served: tuple[tuple[str, str, str], ...], batch_size: int = 10_000) -> DataFrame:
    """Replace every row of ``table`` with the conformed ``gold`` rows in one transaction.

    Returns the served table read back.  Any failure leaves the previous rows.
    """
    ensure_served_table(spark, db, table, served)
    staging = f"{table}_staging"
    rows = conform(gold, served)
    (rows.write.format("jdbc").options(**db.options())
     .option("dbtable", staging).option("batchsize", str(batch_size))
     .option("createTableColumnTypes", ", ".join(f"{n} {t}" for n, _, t in served if not t.startswith("VARCHAR")))
     .mode("overwrite").save())
    names = ", ".join(n for n, _, _ in served)
    select = ", ".join(f"CAST({n} AS {t})" if t.startswith("VARCHAR") else n for n, _, t in served)
    conn = _connection(spark, db)
    try:
        conn.setAutoCommit(False)
        statement = conn.createStatement()
        statement.executeUpdate(f"DELETE FROM {table}")
        statement.executeUpdate(f"INSERT INTO {table} ({names}) SELECT {select} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return spark.read.format("jdbc").options(**db.options()).option("dbtable", table).load()
