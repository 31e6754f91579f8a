"""Sales jobs over the raw order-platform tables, each with the DuckDB statement of its result."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cleaning, customers, promises, sales
from tidewater.plans.orders_sql import SILVER_CUSTOMERS_SQL, SILVER_ORDERS_SQL
from tidewater.session import configure, work_root
from tidewater.sources.lake import read_table, source_table, write_table

log = logging.getLogger(__name__)

CATEGORY_SALES_SQL = """
WITH lines AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_line_feed),
bought AS (SELECT order_id, min(order_purchase_timestamp) AS moment FROM order_feed
           WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY order_id)
SELECT CAST(date_trunc('month', moment) AS DATE) AS month_start, product_category_name AS category,
       count(DISTINCT order_id) AS order_count, count(*) AS item_count, sum(price) AS revenue, sum(freight_value) AS freight
FROM lines JOIN bought USING (order_id) LEFT JOIN product_feed USING (product_id) GROUP BY ALL
"""

SELLER_SCORECARD_SQL = """
WITH lines AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_line_feed),
handed AS (SELECT order_id, max(order_delivered_carrier_date) AS moment FROM order_feed GROUP BY order_id)
SELECT seller_id, count(DISTINCT order_id) AS order_count, count(*) AS item_count, sum(price) AS revenue,
       count(moment) AS shipped_count, count(*) FILTER (WHERE moment > shipping_limit_date) AS late_count,
       CASE WHEN count(moment) > 0 THEN count(*) FILTER (WHERE moment > shipping_limit_date) * 100.0::DOUBLE / count(moment) END AS late_pct
FROM lines LEFT JOIN handed USING (order_id) GROUP BY seller_id
"""

CUSTOMER_RETENTION_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}), c AS ({SILVER_CUSTOMERS_SQL}),
bought AS (SELECT customer_unique_id AS person, date_trunc('month', purchase_ts) AS month FROM o JOIN c USING (customer_id)),
cohorts AS (SELECT person, min(month) AS cohort FROM bought GROUP BY person),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INT) AS months_since,
       count(DISTINCT person) AS customer_count, cohort_size, count(DISTINCT person) * 100.0::DOUBLE / cohort_size AS retained_pct
FROM bought JOIN cohorts USING (person) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
"""

DELIVERY_PROMISES_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}), c AS ({SILVER_CUSTOMERS_SQL}),
delays AS (SELECT state, CAST(date_trunc('month', purchase_ts) AS DATE) AS month_start,
                  date_diff('day', CAST(estimated_ts AS DATE), CAST(delivered_ts AS DATE)) AS delay
           FROM o JOIN c USING (customer_id) WHERE order_status = 'delivered' AND delivered_ts IS NOT NULL)
SELECT state, month_start, count(*) AS delivery_count, count(*) FILTER (WHERE delay > 0) AS late_count,
       count(*) FILTER (WHERE delay > 0) * 100.0::DOUBLE / count(*) AS late_pct,
       list_sort(list(delay))[(count(*) * 9 + 9) // 10] AS p90_delay_days
FROM delays GROUP BY state, month_start
"""


ORDER_FACTS_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}),
bought AS (SELECT order_id, min(struct_pack(purchase_ts, customer_id)) AS b, max(delivered_ts) AS delivered_ts,
                  max(estimated_ts) AS estimated_ts, count(*) FILTER (WHERE order_status = 'delivered') > 0 AS is_delivered,
                  count(*) FILTER (WHERE order_status = 'canceled') > 0 AS is_canceled FROM o GROUP BY order_id),
lines AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_line_feed),
money AS (SELECT order_id, count(*) AS item_count,
                 CAST(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE NOT isnan(price)) AS DECIMAL(18,2)) AS revenue,
                 CAST(sum(CAST(freight_value AS DECIMAL(18,2))) FILTER (WHERE NOT isnan(freight_value)) AS DECIMAL(18,2)) AS freight
          FROM lines GROUP BY order_id)
SELECT order_id, b.customer_id AS customer_id, b.purchase_ts AS purchase_ts, delivered_ts, estimated_ts, is_delivered, is_canceled,
       coalesce(item_count, 0) AS item_count, revenue, freight
FROM bought LEFT JOIN money USING (order_id)
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH f AS ({ORDER_FACTS_SQL}), o AS ({SILVER_ORDERS_SQL}), c AS ({SILVER_CUSTOMERS_SQL}),
owned AS (SELECT customer_unique_id, order_id, max(o.purchase_ts) AS last FROM o JOIN c USING (customer_id) GROUP BY ALL),
p AS (SELECT customer_unique_id, CAST(max(last) AS DATE) AS last_order_date, count(*) AS order_count,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue FROM owned JOIN f USING (order_id) GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INT) AS value_score
FROM p
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_line_feed),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS order_count
          FROM b AS a JOIN b USING (order_id) WHERE a.product_id <> b.product_id GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY order_count DESC, companion_id) AS INT) AS companion_rank
           FROM pairs)
SELECT product_id, companion_rank, companion_id, order_count FROM ranked WHERE companion_rank <= 5
"""


def category_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per product category."""
    configure(spark)
    return sales.category_sales(source_table(spark, source_dir, "order_line_feed"),
                                cleaning.clean_orders(source_table(spark, source_dir, "order_feed")),
                                source_table(spark, source_dir, "product_feed"))


def seller_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and lateness per seller."""
    configure(spark)
    return sales.seller_scorecard(source_table(spark, source_dir, "order_line_feed"),
                                  source_table(spark, source_dir, "order_feed"))


def _silver(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return (cleaning.clean_orders(source_table(spark, source_dir, "order_feed")),
            cleaning.clean_customers(source_table(spark, source_dir, "customer_feed")))


def customer_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returning customers per month of first order."""
    return sales.customer_retention(*_silver(spark, source_dir))


def delivery_promises_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and by how much deliveries missed their promised date, per state and month."""
    return sales.delivery_promises(*_silver(spark, source_dir))


def _facts(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """The order facts of the raw tables, as stored in gold."""
    facts = sales.order_facts(cleaning.clean_orders(source_table(spark, source_dir, "order_feed")),
                              source_table(spark, source_dir, "order_line_feed"))
    return read_table(spark, write_table(facts, f"{root}/gold/order_facts"))


def order_facts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold table of orders with their milestones and money."""
    configure(spark)
    return _facts(spark, source_dir, work_root(spark, "order-facts"))


def customer_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person with an order, scored for campaigns."""
    orders, accounts = _silver(spark, source_dir)
    return customers.customer_segments(
        customers.customer_orders(orders, accounts, _facts(spark, source_dir, work_root(spark, "segments"))))


def bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five companions per product."""
    configure(spark)
    return sales.bought_together(source_table(spark, source_dir, "order_line_feed"))


def active_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated active customers per state and month, from sketches stored in gold."""
    sketches = customers.monthly_sketches(*_silver(spark, source_dir))
    location = write_table(sketches, f"{work_root(spark, 'active')}/gold/monthly_customers")
    return customers.active_customers(read_table(spark, location))


def delivery_dates_job(spark: SparkSession, source_dir: str, cutoff: dt.datetime = dt.datetime(2023, 1, 1),
                       share: int = 90) -> DataFrame:
    """Dates to promise for the orders from ``cutoff`` on, learned from the deliveries before it."""
    _, accounts = _silver(spark, source_dir)
    root = work_root(spark, "promises")
    facts, states = _facts(spark, source_dir, root), promises.order_states(accounts)
    learned = read_table(spark, write_table(promises.learn_delivery_days(facts, states, cutoff, share), f"{root}/gold/delivery_days"))
    dates = promises.promise_dates(facts.where(F.col("purchase_ts") >= F.lit(cutoff)), states, learned)
    dates = read_table(spark, write_table(dates, f"{root}/gold/delivery_dates"))
    log.info("promised dates: %s", promises.kept_share(dates, facts).first().asDict())
    return dates
