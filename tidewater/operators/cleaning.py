"""Bronze to silver: typed, normalized order and customer tables.

Cleaning is one ``select`` and one ``where`` per table, so it runs as a single
narrow stage: no shuffle, filters and column pruning reach the Parquet scan.
Duplicates, negative durations and unknown statuses are kept on purpose; the
gold queries define how they count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import days_between, strict_timestamp
from tidewater.functions.text import normalize_lower, normalize_upper, strip_spaces

ORDER_KEY_COLUMNS = ("order_id", "customer_id", "order_purchase_timestamp")
CUSTOMER_KEY_COLUMNS = ("customer_id", "customer_unique_id")

SILVER_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "purchase_ts",
    "approved_ts", "delivered_ts", "estimated_ts", "days_to_deliver",
)
SILVER_CUSTOMER_COLUMNS = ("customer_id", "customer_unique_id", "city", "state")


def all_present(columns: Sequence[str]) -> Column:
    """True when every named column is non-null; blank text counts as present."""
    condition = F.lit(True)
    for name in columns:
        condition = condition & F.col(name).isNotNull()
    return condition


def require_columns(df: DataFrame, columns: Sequence[str] = ORDER_KEY_COLUMNS) -> DataFrame:
    """Keep rows whose required columns are all non-null, every column unchanged."""
    return df.where(all_present(columns))


def project_orders(bronze_orders: DataFrame) -> DataFrame:
    """Raw order columns in the silver layout, before any row is dropped.

    Status is stripped of surrounding Unicode spaces and lower-cased; the four
    times are cast strictly to ``timestamp_ntz`` (text input is accepted and
    malformed text fails the job); ``days_to_deliver`` counts calendar days.
    """
    purchase = strict_timestamp("order_purchase_timestamp", "order_purchase_timestamp")
    delivered = strict_timestamp("order_delivered_customer_date", "order_delivered_customer_date")
    return bronze_orders.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        normalize_lower("order_status").alias("order_status"),
        purchase.alias("purchase_ts"),
        strict_timestamp("order_approved_at", "order_approved_at").alias("approved_ts"),
        delivered.alias("delivered_ts"),
        strict_timestamp("order_estimated_delivery_date", "order_estimated_delivery_date").alias("estimated_ts"),
        days_between(purchase, delivered).alias("days_to_deliver"),
    )


ORDER_TIME_COLUMNS = {
    "order_purchase_timestamp": "purchase_ts",
    "order_approved_at": "approved_ts",
    "order_delivered_customer_date": "delivered_ts",
    "order_estimated_delivery_date": "estimated_ts",
}


def typed_order_times(orders: DataFrame) -> DataFrame:
    """order_id and the four silver times, strictly cast (text or timestamps in, ``timestamp_ntz`` out)."""
    return orders.select("order_id", *[strict_timestamp(src, src).alias(out) for src, out in ORDER_TIME_COLUMNS.items()])


def clean_orders(bronze_orders: DataFrame) -> DataFrame:
    """Silver orders: rows with an order id, customer id and purchase time, typed and normalized."""
    return project_orders(require_columns(bronze_orders, ORDER_KEY_COLUMNS))


def clean_customers(bronze_customers: DataFrame) -> DataFrame:
    """Silver customers: rows with both ids; city trimmed (case kept), state trimmed and upper-cased."""
    return require_columns(bronze_customers, CUSTOMER_KEY_COLUMNS).select(
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("customer_unique_id").cast("string").alias("customer_unique_id"),
        strip_spaces("customer_city").alias("city"),
        normalize_upper("customer_state").alias("state"),
    )


def cleaning_drops(bronze_orders: DataFrame) -> DataFrame:
    """Rows the order cleaning drops, by missing field, plus the total dropped and kept.

    One pass with a single global aggregate (partial counts per task, one tiny
    final merge), then a ``stack`` into one row per reason.
    """
    missing = {
        "missing_order_id": F.col("order_id").isNull(),
        "missing_customer_id": F.col("customer_id").isNull(),
        "missing_purchase_time": F.col("order_purchase_timestamp").isNull(),
    }
    any_missing = missing["missing_order_id"] | missing["missing_customer_id"] | missing["missing_purchase_time"]
    counts = bronze_orders.agg(
        *[F.count_if(cond).alias(name) for name, cond in missing.items()],
        F.count_if(any_missing).alias("dropped_total"),
        F.count_if(~any_missing).alias("kept"),
    )
    names = [*missing, "dropped_total", "kept"]
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) as (reason, row_count)")


def status_flags(silver_orders: DataFrame) -> DataFrame:
    """0/1 flags per silver row: delivered, canceled, and no delivery date."""
    status = F.col("order_status")
    return silver_orders.select(
        "order_id",
        F.when(status == "delivered", 1).otherwise(0).alias("is_delivered"),
        F.when(status == "canceled", 1).otherwise(0).alias("is_canceled"),
        F.when(F.col("delivered_ts").isNull(), 1).otherwise(0).alias("no_delivery_date"),
    )
