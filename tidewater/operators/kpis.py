"""Silver to gold: monthly order KPIs and delivery performance per state.

Both KPI tables are one ``groupBy`` each.  The two exact distinct counts per
group make Catalyst expand each row into one copy per distinct argument and
aggregate in two steps: the first shuffle is keyed by (group, id), so a hot
group (one state holds over a third of customers) is spread over many tasks,
and map-side partial aggregation removes repeats before anything moves.  The
second step merges per-group partial counts only.

The approximate variants replace the exact distinct counts with HyperLogLog++
sketches, which keep a fixed-size buffer per group and need no expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import month_start
from tidewater.functions.numeric import round_half_away_2

DELIVERED = "delivered"
CANCELED = "canceled"

MONTHLY_COLUMNS = ("month_start", "order_count", "customer_count", "avg_delivery_days",
                   "delivered_count", "canceled_count", "delivered_pct")
STATE_COLUMNS = ("state", "order_count", "customer_count", "avg_delivery_days")

# Registers of a sketch are 2^14, so estimates are within about 1% (one standard error).
SKETCH_BITS = 14


def with_month(silver_orders: DataFrame) -> DataFrame:
    """Add ``month_start``, the first day of the purchase month."""
    return silver_orders.withColumn("month_start", month_start("purchase_ts"))


def month_buckets(silver_orders: DataFrame) -> DataFrame:
    """Each silver row's order id, purchase time and purchase month."""
    return silver_orders.select("order_id", "purchase_ts", month_start("purchase_ts").alias("month_start"))


def _distinct(column: str, approximate: bool):
    if approximate:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)), F.lit(0))
    return F.count_distinct(F.col(column))


def monthly_aggregates(silver_orders: DataFrame, approximate: bool = False) -> DataFrame:
    """Unrounded monthly measures, one row per purchase month (unordered)."""
    status = F.col("order_status")
    return (
        with_month(silver_orders)
        .groupBy("month_start")
        .agg(
            _distinct("order_id", approximate).cast("long").alias("order_count"),
            _distinct("customer_id", approximate).cast("long").alias("customer_count"),
            F.avg("days_to_deliver").alias("avg_delivery_days"),
            F.count_if(status == DELIVERED).alias("delivered_count"),
            F.count_if(status == CANCELED).alias("canceled_count"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


def delivered_share(delivered: str = "delivered_count", rows: str = "row_count"):
    """Delivered rows x 100 / all rows, in double precision (multiply first)."""
    return F.col(delivered).cast("double") * F.lit(100.0) / F.col(rows).cast("double")


def monthly_kpis(silver_orders: DataFrame, approximate: bool = False) -> DataFrame:
    """Monthly gold: one row per purchase month, oldest first, metrics rounded to 2 places."""
    return monthly_gold(monthly_aggregates(silver_orders, approximate))


def monthly_gold(aggregates: DataFrame) -> DataFrame:
    """Unrounded monthly measures as rows of monthly gold, oldest first."""
    return aggregates.select(
        "month_start",
        "order_count",
        "customer_count",
        round_half_away_2("avg_delivery_days").alias("avg_delivery_days"),
        "delivered_count",
        "canceled_count",
        round_half_away_2(delivered_share()).alias("delivered_pct"),
    ).orderBy("month_start")


def delivered_with_customers(silver_orders: DataFrame, silver_customers: DataFrame, *columns: str) -> DataFrame:
    """Delivered silver orders, with further ``columns`` if named, inner-joined to silver customers on ``customer_id``.

    No join hint: customers grow with the data, so Spark picks a broadcast only
    when its size estimate is under the threshold and a sort-merge join
    otherwise, with adaptive execution splitting skewed keys.  The status filter
    is pushed below the join into the order scan.
    """
    orders = silver_orders.where(F.col("order_status") == DELIVERED).select(
        "order_id", "customer_id", "days_to_deliver", *columns)
    customers = silver_customers.select("customer_id", "state")
    return orders.join(customers, "customer_id", "inner")


def orders_with_customers(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Every pair of a silver order row and a silver customer row with equal ``customer_id``."""
    orders = silver_orders.select("order_id", "customer_id", "order_status", "purchase_ts", "days_to_deliver")
    customers = silver_customers.select("customer_id", "customer_unique_id", "city", "state")
    return orders.join(customers, "customer_id", "inner").select(
        "order_id", "customer_id", "order_status", "purchase_ts", "days_to_deliver",
        "customer_unique_id", "city", "state")


def state_order(df: DataFrame) -> DataFrame:
    """Largest order count first, then state ascending with null last."""
    return df.orderBy(F.desc("order_count"), F.asc_nulls_last("state"))


def state_kpis(silver_orders: DataFrame, silver_customers: DataFrame, approximate: bool = False) -> DataFrame:
    """State gold: delivered orders per customer state, most orders first."""
    return state_order(state_aggregate(delivered_with_customers(silver_orders, silver_customers), approximate))


def state_aggregate(delivered: DataFrame, approximate: bool = False) -> DataFrame:
    """State KPIs of delivered order rows that carry their customer's ``state`` (unordered)."""
    return delivered.groupBy("state").agg(
        _distinct("order_id", approximate).cast("long").alias("order_count"),
        _distinct("customer_id", approximate).cast("long").alias("customer_count"),
        round_half_away_2(F.avg("days_to_deliver")).alias("avg_delivery_days"),
    )


def state_gold(aggregates: DataFrame) -> DataFrame:
    """Unrounded measures per state as rows of state gold, most orders first."""
    return state_order(aggregates.select("state", "order_count", "customer_count",
                                         round_half_away_2("avg_delivery_days").alias("avg_delivery_days")))


def headline_results(silver_orders: DataFrame) -> DataFrame:
    """Headline figures in one row: orders, months covered, first and last month, mean delivery days.

    A single global aggregate; the distinct counts expand rows as in the monthly query.
    """
    month = month_start("purchase_ts")
    delivered_days = F.when(F.col("order_status") == DELIVERED, F.col("days_to_deliver"))
    return silver_orders.agg(
        F.count_distinct("order_id").cast("long").alias("order_count"),
        F.count_distinct(month).cast("long").alias("month_count"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        F.avg(delivered_days).alias("avg_delivery_days"),
    )


def rows_per_status(silver_orders: DataFrame) -> DataFrame:
    """Silver rows per cleaned status; null is a group of its own."""
    return silver_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_orders(silver_orders: DataFrame) -> DataFrame:
    """Order ids with more than one silver row, with their row and distinct status counts."""
    return (
        silver_orders.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("order_status").cast("long").alias("status_count"))
        .where(F.col("row_count") > 1)
    )


def orphan_orders(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """(order_id, customer_id) pairs of silver orders whose customer id has no silver customer row.

    A left anti join against the distinct customer ids, then a count per pair.
    """
    known = silver_customers.select("customer_id")
    return (
        silver_orders.select("order_id", "customer_id")
        .join(known, "customer_id", "left_anti")
        .groupBy("order_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("order_id", "customer_id", "rows")
    )
