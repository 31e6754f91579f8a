"""Sales figures: orders with their money, category sales, seller scorecards, returning customers, kept delivery
dates and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import days_between, month_start
from tidewater.functions.numeric import with_money
from tidewater.operators.kpis import CANCELED, DELIVERED


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """One row per item of an order; exports repeat some rows exactly."""
    return order_lines.dropDuplicates(["order_id", "order_item_id"])


def order_facts(silver_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One row per order with its milestones and money, however many versions and copies of it there are.

    The customer is that of the earliest version.  An order was delivered or canceled
    if any version says so.  Money is null where no line has a usable amount.
    """
    status = F.col("order_status")
    orders = silver_orders.groupBy("order_id").agg(
        F.min(F.struct("purchase_ts", "customer_id")).alias("bought"),
        F.max("delivered_ts").alias("delivered_ts"), F.max("estimated_ts").alias("estimated_ts"),
        (F.count_if(status == DELIVERED) > 0).alias("is_delivered"), (F.count_if(status == CANCELED) > 0).alias("is_canceled"))
    lines = with_money(distinct_lines(order_lines), {"paid": "price", "sent": "freight_value"}).groupBy("order_id").agg(
        F.count("*").alias("item_count"), F.sum("paid").cast("decimal(18,2)").alias("revenue"),
        F.sum("sent").cast("decimal(18,2)").alias("freight"))
    return orders.join(lines, "order_id", "left").select(
        "order_id", "bought.customer_id", "bought.purchase_ts", "delivered_ts", "estimated_ts", "is_delivered", "is_canceled",
        F.coalesce("item_count", F.lit(0)).alias("item_count"), "revenue", "freight")


def bought_together(order_lines: DataFrame, most: int = 5) -> DataFrame:
    """For each product, the ``most`` products that share the most orders with it; ties go to the smaller id.

    Each pair is counted once, in the order of its ids, before it is listed for both
    products.  Pairs are pre-counted where they arise, and Spark cuts each product's
    list to ``most`` rows before and after it moves them.
    """
    bought = order_lines.select("order_id", "product_id").distinct()
    other = bought.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = bought.join(other, "order_id").where(F.col("product_id") < F.col("companion_id")).groupBy(
        "product_id", "companion_id").agg(F.count("*").alias("order_count"))
    both = pairs.select(F.explode(F.array(F.struct("product_id", "companion_id"),
                                          F.struct(F.col("companion_id").alias("product_id"),
                                                   F.col("product_id").alias("companion_id")))).alias("pair"), "order_count")
    best_first = Window.partitionBy("product_id").orderBy(F.desc("order_count"), "companion_id")
    return both.select("pair.*", "order_count").withColumn("companion_rank", F.row_number().over(best_first)).where(
        F.col("companion_rank") <= most).select("product_id", "companion_rank", "companion_id", "order_count")


def category_sales(order_lines: DataFrame, silver_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, items, revenue and freight per purchase month and product category.

    An order's month is that of its earliest silver row, so repeated and older
    versions of an order add nothing; lines without a silver order are left out.
    Products that are unknown or have no category share a null category.
    """
    bought = silver_orders.groupBy("order_id").agg(F.min("purchase_ts").alias("purchase_ts"))
    categories = products.select("product_id", F.col("product_category_name").alias("category"))
    lines = distinct_lines(order_lines).join(bought, "order_id").join(categories, "product_id", "left")
    return lines.groupBy(month_start("purchase_ts").alias("month_start"), "category").agg(
        F.count_distinct("order_id").alias("order_count"), F.count("*").alias("item_count"),
        F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))


def seller_scorecard(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, items and revenue per seller, and the share of items handed over after the shipping limit.

    Goods count as handed over at the latest carrier date among an order's rows.
    """
    handed = orders.groupBy("order_id").agg(F.max("order_delivered_carrier_date").alias("handed_at"))
    late = F.col("handed_at") > F.col("shipping_limit_date")
    return distinct_lines(order_lines).join(handed, "order_id", "left").groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("order_count"), F.count("*").alias("item_count"), F.sum("price").alias("revenue"),
        F.count("handed_at").alias("shipped_count"), F.count_if(late).alias("late_count")).withColumn(
        "late_pct", F.try_divide(F.col("late_count") * F.lit(100.0), F.col("shipped_count")))


def customer_retention(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Persons per month of first order (cohort), and how many of them order in each month from then on.

    A person is a ``customer_unique_id``, who may own several accounts.  Orders are
    reduced to one row per account and month before the join, so that accounts with
    many orders cost no more than others.
    """
    accounts = silver_customers.select("customer_id", "customer_unique_id").distinct()
    months = silver_orders.select("customer_id", month_start("purchase_ts").alias("month")).distinct()
    active = months.join(accounts, "customer_id").select("customer_unique_id", "month").distinct()
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id"))).groupBy(
        "cohort_month", since.cast("int").alias("months_since")).agg(F.count("*").alias("customer_count"))
    first = F.when(F.col("months_since") == 0, F.col("customer_count"))
    return counts.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_month"))).withColumn(
        "retained_pct", F.col("customer_count") * F.lit(100.0) / F.col("cohort_size"))


def delivery_promises(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Deliveries, late ones and the 90th percentile of the delay in days, per customer state and purchase month.

    The delay runs from the promised to the actual calendar day; early deliveries are
    negative.  Every pair of a delivered order row and a customer row counts.  Rows
    are counted per delay first, so the exact percentile is found in a short list of
    delays and no state's rows are gathered or sorted.
    """
    delay = days_between("estimated_ts", "delivered_ts")
    orders = silver_orders.where((F.col("order_status") == DELIVERED) & F.col("delivered_ts").isNotNull()).groupBy(
        "customer_id", month_start("purchase_ts").alias("month_start"), delay.alias("delay")).agg(F.count("*").alias("orders"))
    customers = silver_customers.groupBy("customer_id", "state").agg(F.count("*").alias("accounts"))
    delays = orders.join(customers, "customer_id").groupBy("state", "month_start", "delay").agg(
        F.sum(F.col("orders") * F.col("accounts")).alias("n"))
    group = Window.partitionBy("state", "month_start")
    up_to = F.sum("n").over(group.orderBy("delay").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    enough = up_to * 10 >= F.sum("n").over(group) * 9
    return delays.withColumn("enough", enough).groupBy("state", "month_start").agg(
        F.sum("n").alias("delivery_count"),
        F.sum(F.when(F.col("delay") > 0, F.col("n")).otherwise(0)).alias("late_count"),
        F.min(F.when(F.col("enough"), F.col("delay"))).alias("p90_delay_days")).select(
        "state", "month_start", "delivery_count", "late_count",
        (F.col("late_count") * F.lit(100.0) / F.col("delivery_count")).alias("late_pct"), "p90_delay_days")
