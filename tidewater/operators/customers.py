"""Customers over time: scores for campaigns, and how many are active, from stored monthly sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import month_start
from tidewater.operators.kpis import SKETCH_BITS


def customer_orders(silver_orders: DataFrame, silver_customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Per person, the day of the last order, the number of orders and the money spent.

    A person is a ``customer_unique_id`` and owns the orders of all its accounts.
    ``facts`` holds one row per order with its ``revenue``.
    """
    accounts = silver_customers.select("customer_id", "customer_unique_id").distinct()
    placed = silver_orders.groupBy("customer_id", "order_id").agg(F.max("purchase_ts").alias("last"))
    owned = placed.join(accounts, "customer_id").groupBy("customer_unique_id", "order_id").agg(F.max("last").alias("last"))
    return owned.join(facts.select("order_id", "revenue"), "order_id").groupBy("customer_unique_id").agg(
        F.max("last").cast("date").alias("last_order_date"), F.count("*").alias("order_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def score(df: DataFrame, column: str, scores: int = 5) -> Column:
    """1 + the whole part of ``scores`` x (rows with a lower value) / (all rows), for the non-null values of ``column``.

    A score starts at a certain value, so only these few values reach the driver.
    They are found by counting each value's rows, sorting the values across tasks and
    adding up within each task from where the task before it ended.
    """
    values = df.groupBy(column).agg(F.count("*").alias("n")).repartitionByRange(column).withColumn(
        "task", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    tasks = values.groupBy("task").agg(F.sum("n").alias("rows")).withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    within = Window.partitionBy("task").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.col("start") + F.coalesce(F.sum("n").over(within), F.lit(0))
    total = values.agg(F.sum("n")).first()[0] or 0
    first = values.join(tasks, "task").withColumn("lower", lower).agg(
        *[F.min(F.when(F.col("lower") * scores >= F.lit(s) * total, F.col(column))) for s in range(1, scores)]).first()
    result = F.lit(1)
    for value in first:
        if value is not None:
            result = result + (F.col(column) >= F.lit(value)).cast("int")
    return result


def customer_segments(persons: DataFrame) -> DataFrame:
    """Score ``customer_orders`` by recency, frequency and value; persons with equal values get equal scores."""
    persons = persons.checkpoint()
    return persons.select("*", score(persons, "last_order_date").alias("recency_score"),
                          score(persons, "order_count").alias("frequency_score"), score(persons, "revenue").alias("value_score"))


def monthly_sketches(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """A sketch of the persons who ordered, per state and month; sketches of any span can be merged."""
    accounts = silver_customers.select("customer_id", "customer_unique_id", "state").distinct()
    return silver_orders.select("customer_id", month_start("purchase_ts").alias("month_start")).distinct().join(
        accounts, "customer_id").groupBy("state", "month_start").agg(
        F.hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("persons"))


def active_customers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimated persons who ordered in each month or the ``months`` - 1 before it, per state, from stored sketches.

    Months run to the latest one of all states.  A sketch made from a single list depends
    on the list's order, a merged one doesn't; each is therefore merged at least once.
    """
    latest = sketches.agg(F.max("month_start")).scalar()
    counted = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    reached = sketches.select("state", "month_start", "persons", counted.alias("later")).select(
        "state", F.add_months("month_start", F.col("later")).alias("month_start"), "persons").where(F.col("month_start") <= latest)
    merged = reached.groupBy("state", "month_start").agg(F.hll_union_agg("persons").alias("persons"))
    return merged.select("state", "month_start", F.hll_sketch_estimate(F.hll_union("persons", "persons")).alias("customer_count"))
