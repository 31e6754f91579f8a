"""Sales jobs and daily price bars against their DuckDB statements and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows
from tidewater.operators import sales as operators
from tidewater.plans import quotes, quotes_sql, sales


@pytest.mark.parametrize("job, sql", [(sales.category_sales_job, sales.CATEGORY_SALES_SQL),
                                      (sales.seller_scorecard_job, sales.SELLER_SCORECARD_SQL),
                                      (sales.customer_retention_job, sales.CUSTOMER_RETENTION_SQL),
                                      (sales.delivery_promises_job, sales.DELIVERY_PROMISES_SQL),
                                      (quotes.quote_daily_bars_job, quotes_sql.QUOTE_DAILY_BARS_SQL)])
def test_sales_match_sql(spark, sf01, odd_dir, job, sql):
    for folder in (sf01, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def test_retention_follows_persons_over_accounts_and_years(spark):
    orders = spark.createDataFrame([("a1", dt.datetime(2021, 12, 31)), ("a1", dt.datetime(2021, 12, 1)),
                                    ("a2", dt.datetime(2022, 2, 1)), ("b", dt.datetime(2021, 12, 5)),
                                    ("unknown", dt.datetime(2021, 12, 5))], "customer_id string, purchase_ts timestamp_ntz")
    customers = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("a2", "A"), ("b", "B")], "customer_id string, customer_unique_id string")
    december = dt.date(2021, 12, 1)
    assert sorted(map(tuple, operators.customer_retention(orders, customers).collect())) == [
        (december, 0, 2, 2, 100.0), (december, 2, 1, 2, 50.0)]


def test_promised_dates_use_calendar_days_and_an_uninterpolated_percentile(spark):
    promised = dt.datetime(2022, 1, 10)
    # Ten deliveries: eight a day early, one on the day (late in the evening), one five days late.
    delivered = [dt.datetime(2022, 1, 9, 12)] * 8 + [dt.datetime(2022, 1, 10, 23), dt.datetime(2022, 1, 15)]
    orders = spark.createDataFrame([("c", "delivered", dt.datetime(2022, 1, 1), d, promised) for d in [*delivered, None]],
                                   "customer_id string, order_status string, purchase_ts timestamp_ntz, "
                                   "delivered_ts timestamp_ntz, estimated_ts timestamp_ntz")
    customers = spark.createDataFrame([("c", None)], "customer_id string, state string")
    assert list(map(tuple, operators.delivery_promises(orders, customers).collect())) == [
        (None, dt.date(2022, 1, 1), 10, 1, 10.0, 0)]
