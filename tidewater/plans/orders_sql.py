"""DuckDB SQL stating what the order jobs return, over views named like the raw tables.

Tests run these over the same Parquet files and compare them with the Spark
jobs of ``tidewater.plans.orders``.  Rounding to two places is written as
``round(x * 100) / 100`` in double precision, which is DuckDB's half away from
zero on the scaled value.
"""

from __future__ import annotations

from tidewater.functions.text import SPACE_SEPARATORS

# The Unicode space separators as a DuckDB string expression.
ZS = " || ".join(f"chr({ord(c)})" for c in SPACE_SEPARATORS)

PROJECTED_ORDERS_SQL = f"""
SELECT order_id, customer_id,
       lower(trim(order_status, {ZS})) AS order_status,
       CAST(order_purchase_timestamp AS TIMESTAMP) AS purchase_ts,
       CAST(order_approved_at AS TIMESTAMP) AS approved_ts,
       CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_ts,
       CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_ts,
       date_diff('day', CAST(order_purchase_timestamp AS DATE),
                 CAST(order_delivered_customer_date AS DATE)) AS days_to_deliver
FROM order_feed
"""

SILVER_ORDERS_SQL = PROJECTED_ORDERS_SQL + """
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
"""

SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id,
       trim(customer_city, {ZS}) AS city,
       upper(trim(customer_state, {ZS})) AS state
FROM customer_feed
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
"""

MONTHLY_RAW_SQL = f"""
WITH silver AS ({SILVER_ORDERS_SQL})
SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month_start,
       COUNT(DISTINCT order_id) AS order_count,
       COUNT(DISTINCT customer_id) AS customer_count,
       AVG(days_to_deliver) AS avg_delivery_days,
       COUNT(*) FILTER (WHERE order_status = 'delivered') AS delivered_count,
       COUNT(*) FILTER (WHERE order_status = 'canceled') AS canceled_count,
       CAST(COUNT(*) FILTER (WHERE order_status = 'delivered') AS DOUBLE) * 100.0::DOUBLE
           / CAST(COUNT(*) AS DOUBLE) AS delivered_pct
FROM silver
GROUP BY 1
"""

MONTHLY_KPIS_SQL = f"""
WITH m AS ({MONTHLY_RAW_SQL})
SELECT month_start, order_count, customer_count,
       round(avg_delivery_days * 100.0::DOUBLE) / 100.0::DOUBLE AS avg_delivery_days,
       delivered_count, canceled_count,
       round(delivered_pct * 100.0::DOUBLE) / 100.0::DOUBLE AS delivered_pct
FROM m
ORDER BY month_start
"""

STATE_KPIS_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}), c AS ({SILVER_CUSTOMERS_SQL})
SELECT c.state AS state,
       COUNT(DISTINCT o.order_id) AS order_count,
       COUNT(DISTINCT o.customer_id) AS customer_count,
       round(AVG(o.days_to_deliver) * 100.0::DOUBLE) / 100.0::DOUBLE AS avg_delivery_days
FROM o JOIN c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
GROUP BY 1
ORDER BY order_count DESC, state ASC NULLS LAST
"""

COUNT_DISTINCT_SQL = f"WITH m AS ({MONTHLY_RAW_SQL}) SELECT month_start, order_count, customer_count FROM m"
AVERAGE_SQL = f"WITH m AS ({MONTHLY_RAW_SQL}) SELECT month_start, avg_delivery_days FROM m"
COUNT_WHERE_SQL = f"WITH m AS ({MONTHLY_RAW_SQL}) SELECT month_start, delivered_count, canceled_count FROM m"
PERCENT_WHERE_SQL = f"WITH m AS ({MONTHLY_RAW_SQL}) SELECT month_start, delivered_pct FROM m"

ROUND_METRIC_SQL = f"""
WITH m AS ({MONTHLY_RAW_SQL})
SELECT month_start,
       avg_delivery_days AS avg_raw,
       round(avg_delivery_days * 100.0::DOUBLE) / 100.0::DOUBLE AS avg_rounded,
       delivered_pct AS pct_raw,
       round(delivered_pct * 100.0::DOUBLE) / 100.0::DOUBLE AS pct_rounded
FROM m
"""

SORT_ASCENDING_SQL = f"WITH s AS ({SILVER_ORDERS_SQL}) SELECT * FROM s ORDER BY purchase_ts, order_id"

SORT_DESCENDING_SQL = STATE_KPIS_SQL

DAYS_BETWEEN_SQL = """
SELECT order_id,
       CAST(order_purchase_timestamp AS TIMESTAMP) AS purchase_ts,
       CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_ts,
       date_diff('day', CAST(order_purchase_timestamp AS DATE),
                 CAST(order_delivered_customer_date AS DATE)) AS days_to_deliver
FROM order_feed
WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
"""

MONTH_BUCKET_SQL = f"""
WITH s AS ({SILVER_ORDERS_SQL})
SELECT order_id, purchase_ts, CAST(date_trunc('month', purchase_ts) AS DATE) AS month_start FROM s
"""

FILTER_STATUS_SQL = f"WITH s AS ({SILVER_ORDERS_SQL}) SELECT * FROM s WHERE order_status = 'delivered'"

CASE_FLAG_SQL = f"""
WITH s AS ({SILVER_ORDERS_SQL})
SELECT order_id,
       CAST(CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END AS INTEGER) AS is_delivered,
       CAST(CASE WHEN order_status = 'canceled' THEN 1 ELSE 0 END AS INTEGER) AS is_canceled,
       CAST(CASE WHEN delivered_ts IS NULL THEN 1 ELSE 0 END AS INTEGER) AS no_delivery_date
FROM s
"""

ORDERS_WITH_CUSTOMERS_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}), c AS ({SILVER_CUSTOMERS_SQL})
SELECT o.order_id, o.customer_id, o.order_status, o.purchase_ts, o.days_to_deliver,
       c.customer_unique_id, c.city, c.state
FROM o JOIN c ON o.customer_id = c.customer_id
"""

GROUP_BY_KEY_SQL = f"WITH s AS ({SILVER_ORDERS_SQL}) SELECT order_status, COUNT(*) AS row_count FROM s GROUP BY 1"

PROJECT_RENAME_SQL = PROJECTED_ORDERS_SQL

REQUIRE_COLUMNS_SQL = """
SELECT * FROM order_feed
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
"""

TRIM_TEXT_SQL = f"""
SELECT customer_city, trim(customer_city, {ZS}) AS city
FROM (SELECT DISTINCT customer_city FROM customer_feed WHERE customer_city IS NOT NULL)
"""

LOWER_TEXT_SQL = f"""
SELECT order_status, lower(trim(order_status, {ZS})) AS status
FROM (SELECT DISTINCT order_status FROM order_feed WHERE order_status IS NOT NULL)
"""

UPPER_TEXT_SQL = f"""
SELECT customer_state, upper(trim(customer_state, {ZS})) AS state
FROM (SELECT DISTINCT customer_state FROM customer_feed WHERE customer_state IS NOT NULL)
"""

CLEAN_ORDERS_DROPS_SQL = """
SELECT reason, row_count FROM (
  SELECT 'missing_order_id' AS reason, COUNT(*) FILTER (WHERE order_id IS NULL) AS row_count FROM order_feed
  UNION ALL
  SELECT 'missing_customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM order_feed
  UNION ALL
  SELECT 'missing_purchase_time', COUNT(*) FILTER (WHERE order_purchase_timestamp IS NULL) FROM order_feed
  UNION ALL
  SELECT 'dropped_total', COUNT(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL
                                           OR order_purchase_timestamp IS NULL) FROM order_feed
  UNION ALL
  SELECT 'kept', COUNT(*) FILTER (WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
                                  AND order_purchase_timestamp IS NOT NULL) FROM order_feed
)
"""

HEADLINE_RESULTS_SQL = f"""
WITH s AS ({SILVER_ORDERS_SQL})
SELECT COUNT(DISTINCT order_id) AS order_count,
       COUNT(DISTINCT date_trunc('month', purchase_ts)) AS month_count,
       CAST(MIN(date_trunc('month', purchase_ts)) AS DATE) AS first_month,
       CAST(MAX(date_trunc('month', purchase_ts)) AS DATE) AS last_month,
       AVG(days_to_deliver) FILTER (WHERE order_status = 'delivered') AS avg_delivery_days
FROM s
"""

DUPLICATE_ORDERS_SQL = f"""
WITH s AS ({SILVER_ORDERS_SQL})
SELECT order_id, COUNT(*) AS row_count, COUNT(DISTINCT order_status) AS status_count
FROM s GROUP BY order_id HAVING COUNT(*) > 1
"""

ORPHAN_ORDERS_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}), c AS ({SILVER_CUSTOMERS_SQL})
SELECT order_id, customer_id, COUNT(*) AS rows
FROM o WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = o.customer_id)
GROUP BY order_id, customer_id
"""

COUNT_ROWS_SQL = """
SELECT 'order_feed' AS table_name, COUNT(*) AS row_count FROM order_feed
UNION ALL SELECT 'customer_feed', COUNT(*) FROM customer_feed
UNION ALL SELECT 'product_feed', COUNT(*) FROM product_feed
UNION ALL SELECT 'order_line_feed', COUNT(*) FROM order_line_feed
UNION ALL SELECT 'quote_feed', COUNT(*) FROM quote_feed
"""

SUM_COLUMN_SQL = f"""
WITH m AS ({MONTHLY_RAW_SQL}) SELECT CAST(SUM(order_count) AS BIGINT) AS total_orders FROM m
"""

CHECK_NOT_EMPTY_SQL = """
SELECT 'bronze_orders_not_empty' AS "check", COUNT(*) AS observed, CAST(0 AS BIGINT) AS threshold,
       COUNT(*) > 0 AS passed
FROM order_feed
"""

CHECK_NO_NULL_KEYS_SQL = f"""
WITH s AS ({SILVER_ORDERS_SQL}), n AS (
  SELECT CAST(SUM(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS observed FROM s)
SELECT 'silver_null_order_ids' AS "check", observed, CAST(0 AS BIGINT) AS threshold,
       coalesce(observed = 0, false) AS passed
FROM n
"""

CHECK_MONTHLY_COVERAGE_SQL = f"""
WITH m AS ({MONTHLY_RAW_SQL}), a AS (
  SELECT COUNT(*) AS months, CAST(SUM(order_count) AS BIGINT) AS total FROM m)
SELECT 'monthly_rows' AS "check", months AS observed, CAST(24 AS BIGINT) AS threshold,
       months >= 24 AS passed FROM a
UNION ALL
SELECT 'monthly_order_total', total, CAST(90000 AS BIGINT), coalesce(total > 90000, false) FROM a
"""

CHECK_STATE_COVERAGE_SQL = f"""
WITH g AS ({STATE_KPIS_SQL})
SELECT 'state_rows' AS "check", COUNT(*) AS observed, CAST(20 AS BIGINT) AS threshold,
       COUNT(*) >= 20 AS passed
FROM g
"""

QUALITY_SUITE_SQL = (f"SELECT * FROM ({CHECK_NOT_EMPTY_SQL}) UNION ALL SELECT * FROM ({CHECK_NO_NULL_KEYS_SQL}) "
                     f"UNION ALL SELECT * FROM ({CHECK_MONTHLY_COVERAGE_SQL}) "
                     f"UNION ALL SELECT * FROM ({CHECK_STATE_COVERAGE_SQL})")

CLEAN_ORDERS_SQL = SILVER_ORDERS_SQL
CLEAN_CUSTOMERS_SQL = SILVER_CUSTOMERS_SQL

PARQUET_SCAN_SQL = "SELECT * FROM order_feed"

CONFORM_TYPES_SQL = f"""
SELECT month_start, CAST(order_count AS INTEGER) AS order_count, CAST(customer_count AS INTEGER) AS customer_count,
       CAST(avg_delivery_days AS DECIMAL(18,2)) AS avg_delivery_days,
       CAST(delivered_count AS INTEGER) AS delivered_count, CAST(canceled_count AS INTEGER) AS canceled_count,
       CAST(delivered_pct AS DECIMAL(18,2)) AS delivered_pct
FROM ({MONTHLY_KPIS_SQL})
"""
