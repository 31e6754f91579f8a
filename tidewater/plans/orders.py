"""Order-analytics jobs over the raw order-platform tables.

Each job takes a session and the folder holding the raw tables
(``order_feed``, ``customer_feed``, ...) and returns a DataFrame.  Jobs whose
output is a lake table (silver, gold) write it as Snappy Parquet under a fresh
folder of the shared work area and return the table read back, so the result
is what a downstream reader sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import days_between
from tidewater.functions.numeric import round_half_away_2
from tidewater.functions.text import normalize_lower, normalize_upper, strip_spaces
from tidewater.operators import cleaning, kpis, quality
from tidewater.plans.layers import Lake
from tidewater.session import configure, work_root
from tidewater.operators import serving
from tidewater.sources.lake import ObjectStore, read_table, source_table, write_table

RAW_TABLES = ("order_feed", "customer_feed", "product_feed", "order_line_feed", "quote_feed")


def _silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return cleaning.clean_orders(source_table(spark, source_dir, "order_feed"))


def _silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return cleaning.clean_customers(source_table(spark, source_dir, "customer_feed"))


def _write_and_read(spark: SparkSession, df: DataFrame, lake: Lake, layer: str, table: str) -> DataFrame:
    location = write_table(df, lake.path(layer, table), lake.store)
    return read_table(spark, location, lake.store)


def _scratch_lake(spark: SparkSession, purpose: str) -> Lake:
    return Lake(work_root(spark, purpose))


def clean_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders from the raw order export, written as Parquet and read back."""
    lake = _scratch_lake(spark, "silver-orders")
    return _write_and_read(spark, _silver_orders(spark, source_dir), lake, "silver", "orders")


def clean_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers from the raw customer export, written as Parquet and read back."""
    lake = _scratch_lake(spark, "silver-customers")
    return _write_and_read(spark, _silver_customers(spark, source_dir), lake, "silver", "customers")


def monthly_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gold written as Parquet; returned oldest month first."""
    lake = _scratch_lake(spark, "gold-monthly")
    gold = kpis.monthly_kpis(_silver_orders(spark, source_dir))
    return _write_and_read(spark, gold, lake, "gold", "monthly_kpis").orderBy("month_start")


def state_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """State gold written as Parquet; returned most orders first, then state, null last."""
    lake = _scratch_lake(spark, "gold-state")
    gold = kpis.state_kpis(_silver_orders(spark, source_dir), _silver_customers(spark, source_dir))
    return kpis.state_order(_write_and_read(spark, gold, lake, "gold", "state_kpis"))


def monthly_kpis_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly KPIs with HyperLogLog++ distinct counts."""
    return kpis.monthly_kpis(_silver_orders(spark, source_dir), approximate=True)


def state_kpis_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """State KPIs with HyperLogLog++ distinct counts."""
    return kpis.state_kpis(_silver_orders(spark, source_dir), _silver_customers(spark, source_dir),
                           approximate=True)


def count_distinct_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct orders and customer accounts per purchase month."""
    return kpis.monthly_aggregates(_silver_orders(spark, source_dir)).select(
        "month_start", "order_count", "customer_count")


def average_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrounded mean delivery days per purchase month, any status."""
    silver = kpis.with_month(_silver_orders(spark, source_dir))
    return silver.groupBy("month_start").agg(F.avg("days_to_deliver").alias("avg_delivery_days"))


def count_where_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered and canceled row counts per purchase month."""
    status = F.col("order_status")
    silver = kpis.with_month(_silver_orders(spark, source_dir))
    return silver.groupBy("month_start").agg(
        F.count_if(status == kpis.DELIVERED).alias("delivered_count"),
        F.count_if(status == kpis.CANCELED).alias("canceled_count"))


def percent_where_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrounded share of delivered rows per purchase month, in percent."""
    silver = kpis.with_month(_silver_orders(spark, source_dir))
    agg = silver.groupBy("month_start").agg(
        F.count_if(F.col("order_status") == kpis.DELIVERED).alias("delivered_count"),
        F.count(F.lit(1)).alias("row_count"))
    return agg.select("month_start", kpis.delivered_share().alias("delivered_pct"))


def round_metric_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean and delivered share, raw and rounded to two places."""
    agg = kpis.monthly_aggregates(_silver_orders(spark, source_dir))
    return agg.select(
        "month_start",
        F.col("avg_delivery_days").alias("avg_raw"),
        round_half_away_2("avg_delivery_days").alias("avg_rounded"),
        kpis.delivered_share().alias("pct_raw"),
        round_half_away_2(kpis.delivered_share()).alias("pct_rounded"),
    )


def sort_ascending_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver row ordered by purchase time, then order id (range-partitioned global sort)."""
    return _silver_orders(spark, source_dir).orderBy("purchase_ts", "order_id")


def sort_descending_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """State gold ordered by order count descending, then state with null last."""
    gold = kpis.state_kpis(_silver_orders(spark, source_dir), _silver_customers(spark, source_dir))
    return kpis.state_order(gold)


def days_between_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days from purchase to customer delivery for each raw row that has both."""
    configure(spark)
    raw = source_table(spark, source_dir, "order_feed")
    both = raw.where(F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
    return both.select(
        "order_id",
        F.col("order_purchase_timestamp").alias("purchase_ts"),
        F.col("order_delivered_customer_date").alias("delivered_ts"),
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days_to_deliver"))


def month_bucket_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each silver order with the first day of its purchase month."""
    return kpis.month_buckets(_silver_orders(spark, source_dir))


def filter_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders whose cleaned status is exactly ``delivered``."""
    return _silver_orders(spark, source_dir).where(F.col("order_status") == kpis.DELIVERED)


def case_flag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered, canceled and missing-delivery flags per silver row."""
    return cleaning.status_flags(_silver_orders(spark, source_dir))


def orders_with_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders inner-joined to silver customers on customer id."""
    return kpis.orders_with_customers(_silver_orders(spark, source_dir), _silver_customers(spark, source_dir))


def group_by_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows per cleaned status, null as its own group."""
    return kpis.rows_per_status(_silver_orders(spark, source_dir))


def project_rename_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order row in the silver layout, none dropped."""
    configure(spark)
    return cleaning.project_orders(source_table(spark, source_dir, "order_feed"))


def require_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows whose order id, customer id and purchase time are present."""
    configure(spark)
    return cleaning.require_columns(source_table(spark, source_dir, "order_feed"), cleaning.ORDER_KEY_COLUMNS)


def _distinct_normalized(df: DataFrame, column: str, out: str, normalize) -> DataFrame:
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return values.select(column, normalize(column).alias(out))


def trim_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw city with its trimmed form."""
    configure(spark)
    return _distinct_normalized(source_table(spark, source_dir, "customer_feed"), "customer_city", "city", strip_spaces)


def lower_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw order status with its normalized form."""
    configure(spark)
    return _distinct_normalized(source_table(spark, source_dir, "order_feed"), "order_status", "status", normalize_lower)


def upper_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw state code with its normalized form."""
    configure(spark)
    return _distinct_normalized(source_table(spark, source_dir, "customer_feed"), "customer_state", "state",
                                normalize_upper)


def clean_orders_drops_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows the cleaning drops, by missing field."""
    configure(spark)
    return cleaning.cleaning_drops(source_table(spark, source_dir, "order_feed"))


def headline_results_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders processed, months covered, first and last month, mean delivery days of delivered orders."""
    return kpis.headline_results(_silver_orders(spark, source_dir))


def duplicate_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids with more than one silver row."""
    return kpis.duplicate_orders(_silver_orders(spark, source_dir))


def orphan_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders whose customer id has no silver customer row."""
    return kpis.orphan_orders(_silver_orders(spark, source_dir), _silver_customers(spark, source_dir))


def count_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw input table (metadata-only scans, one union)."""
    configure(spark)
    counts = [
        source_table(spark, source_dir, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in RAW_TABLES
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def sum_column_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total of the monthly order counts of monthly gold."""
    gold = kpis.monthly_kpis(_silver_orders(spark, source_dir))
    return gold.agg(F.sum("order_count").cast("long").alias("total_orders"))


def check_not_empty_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality check: bronze orders is not empty."""
    configure(spark)
    return quality.check_not_empty(source_table(spark, source_dir, "order_feed"))


def check_no_null_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality check: silver orders has no null order id."""
    return quality.check_no_null_keys(_silver_orders(spark, source_dir))


def check_monthly_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality check: monthly gold covers 24 months and more than 90,000 orders."""
    return quality.check_monthly_coverage(kpis.monthly_kpis(_silver_orders(spark, source_dir)))


def check_state_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality check: state gold holds at least 20 states."""
    gold = kpis.state_kpis(_silver_orders(spark, source_dir), _silver_customers(spark, source_dir))
    return quality.check_state_coverage(gold)


def parquet_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw order table read as a lake table; object-store settings come from the session configuration."""
    configure(spark)
    return read_table(spark, f"{source_dir.rstrip('/')}/order_feed.parquet", ObjectStore.from_conf(spark))


def conform_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gold conformed to the served table's types (a value that would change fails the job)."""
    return serving.conform(kpis.monthly_kpis(_silver_orders(spark, source_dir)), serving.MONTHLY_SERVED)
