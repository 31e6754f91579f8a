"""Delivery dates to promise, learned from past deliveries.

What is learned is a small table: per customer state, the days within which the
wanted share of its deliveries arrived.  States with few deliveries use the figure
of all, which is the row of a null state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import days_between


def order_states(silver_customers: DataFrame) -> DataFrame:
    """One state per account, the smallest where it has several."""
    return silver_customers.groupBy("customer_id").agg(F.min("state").alias("state"))


def learn_delivery_days(facts: DataFrame, states: DataFrame, before: dt.datetime, share: int = 90,
                        least: int = 1000) -> DataFrame:
    """(state, days) from the deliveries that had arrived ``before`` this time; ``share`` is in percent.

    Deliveries are counted per state and day first, so no state's orders are gathered.
    If the states' figures would promise later dates on average than the one of all, that one is used alone.
    """
    days = F.greatest(days_between("purchase_ts", "delivered_ts"), F.lit(0))
    known = facts.where(F.col("delivered_ts") < F.lit(before)).join(states, "customer_id", "left")
    counts = known.groupBy("state", days.alias("days")).agg(F.count("*").alias("n")).checkpoint()

    def reached(counts: DataFrame, *by: str) -> DataFrame:
        so_far = F.sum("n").over(Window.partitionBy(*by, F.lit(0)).orderBy("days"))
        total = F.sum("n").over(Window.partitionBy(*by, F.lit(0)))
        return counts.withColumn("enough", so_far * 100 >= total * share).withColumn("total", total).where("enough").groupBy(
            *by).agg(F.min("days").alias("days"), F.first("total").alias("total"))

    overall = reached(counts.groupBy("days").agg(F.sum("n").alias("n"))).select(
        F.lit(None).cast("string").alias("state"), "days", "total")
    own = reached(counts.where("state is not null"), "state").where(F.col("total") >= least)
    learned = own.select("state", "days", "total").unionByName(overall).checkpoint()
    common = learned.where("state is null").select("days").scalar()
    later = own.agg(F.coalesce(F.sum((F.col("days") - common) * F.col("total")), F.lit(0))).scalar()
    return learned.where(F.col("state").isNull() | (later <= 0)).select("state", F.col("days").cast("int").alias("days"))


def promise_dates(facts: DataFrame, states: DataFrame, learned: DataFrame) -> DataFrame:
    """The date to promise for each order, from what is known when it is placed."""
    common = learned.where("state is null").select("days").scalar()
    dated = facts.join(states, "customer_id", "left").join(F.broadcast(learned.where("state is not null")), "state", "left")
    return dated.select("order_id", "purchase_ts", F.date_add(
        F.col("purchase_ts").cast("date"), F.coalesce("days", common)).alias("promised_date"))


def kept_share(promises: DataFrame, facts: DataFrame) -> DataFrame:
    """Deliveries of promised orders, and the percentage that arrived on or before the promised date."""
    arrived = promises.join(facts.where("delivered_ts is not null").select("order_id", "delivered_ts"), "order_id")
    kept = F.col("delivered_ts").cast("date") <= F.col("promised_date")
    return arrived.agg(F.count("*").alias("delivery_count"), (F.avg(kept.cast("double")) * 100).alias("kept_pct"))
