"""Hand-worked cases for cleaning and the two KPI tables (small rows built here, odd rows included)."""

from __future__ import annotations

import datetime as dt

import pytest

from tidewater.operators import cleaning, kpis

T = dt.datetime
D = dt.date

ORDER_SCHEMA = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)
CUSTOMER_SCHEMA = ("customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                   "customer_city string, customer_state string")

ORDERS = [
    ("o1", "c1", " Delivered ", T(2018, 1, 31, 23, 50), T(2018, 2, 1, 0, 10)),
    ("o2", "c1", "delivered", T(2018, 1, 10, 8), T(2018, 1, 20, 7)),
    ("o2", "c1", "delivered", T(2018, 1, 10, 8), T(2018, 1, 20, 7)),
    ("o3", "c2", "CANCELED", T(2018, 1, 15, 12), T(2018, 1, 19, 12)),
    ("o4", "c3", "cancelled", T(2018, 1, 16, 12), None),
    ("o5", "c3", None, T(2018, 1, 17, 12), None),
    ("o6", "c2", "delivered", T(2018, 2, 5, 10), T(2018, 2, 3, 10)),
    ("o7", "c9", "delivered", T(2018, 2, 6, 10), T(2018, 2, 11, 10)),
    ("o8", "c4", "delivered", T(2018, 2, 7, 10), None),
    ("o9", "c5", "delivered", T(2018, 2, 8, 1), T(2018, 2, 8, 23)),
    ("o10", "c3", "shipped", T(2018, 4, 1), None),
    (None, "c1", "delivered", T(2018, 1, 2), None),
    ("o11", None, "delivered", T(2018, 1, 2), None),
    ("o12", "c1", "delivered", None, None),
]

CUSTOMERS = [
    ("c1", "u1", "01000", " São Paulo ", " sp "),
    ("c2", "u1", "02000", "Niterói", "rj"),
    ("c3", "u3", "03000", "Curitiba", "PR"),
    ("c4", "u4", "04000", "Manaus", None),
    ("c5", None, "05000", "Salvador", "BA"),
    (None, "u6", "06000", "Recife", "PE"),
]


@pytest.fixture()
def bronze(spark):
    orders = spark.createDataFrame(
        [(o, c, s, p, None, None, d, None) for o, c, s, p, d in ORDERS], ORDER_SCHEMA)
    customers = spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA)
    return orders, customers


def test_silver_counts(bronze):
    orders, customers = bronze
    assert cleaning.clean_orders(orders).count() == 11
    assert cleaning.clean_customers(customers).count() == 4


def test_days_between_calendar(bronze):
    orders, _ = bronze
    days = {r["order_id"]: r["days_to_deliver"] for r in cleaning.clean_orders(orders).collect()}
    assert days["o1"] == 1 and days["o2"] == 10 and days["o6"] == -2 and days["o9"] == 0
    assert days["o4"] is None


def test_monthly_gold(bronze):
    orders, _ = bronze
    rows = [tuple(r) for r in kpis.monthly_kpis(cleaning.clean_orders(orders)).collect()]
    assert rows == [
        (D(2018, 1, 1), 5, 3, 6.25, 3, 1, 50.0),
        (D(2018, 2, 1), 4, 4, 1.0, 4, 0, 100.0),
        (D(2018, 4, 1), 1, 1, None, 0, 0, 0.0),
    ]


def test_state_gold(bronze):
    orders, customers = bronze
    gold = kpis.state_kpis(cleaning.clean_orders(orders), cleaning.clean_customers(customers))
    assert [tuple(r) for r in gold.collect()] == [("SP", 2, 1, 7.0), ("RJ", 1, 1, -2.0), (None, 1, 1, None)]


def test_repeated_customer_doubles_join_not_gold(spark, bronze):
    orders, customers = bronze
    twice = customers.unionByName(customers.where("customer_id = 'c1'"))
    silver_o, silver_c = cleaning.clean_orders(orders), cleaning.clean_customers(twice)
    joined = kpis.delivered_with_customers(silver_o, silver_c)
    assert joined.where("state = 'SP'").count() == 6
    gold = {r["state"]: tuple(r) for r in kpis.state_kpis(silver_o, silver_c).collect()}
    assert gold["SP"] == ("SP", 2, 1, 7.0)


def test_status_and_text_normalization(spark):
    rows = [(" a　",), ("\ta",), ("  DELIVERED ",), ("delivered\t",)]
    df = spark.createDataFrame(rows, "s string")
    from tidewater.functions.text import normalize_lower, strip_spaces
    got = [tuple(r) for r in df.select(strip_spaces("s"), normalize_lower("s")).collect()]
    assert got == [("a", "a"), ("\ta", "\ta"), ("DELIVERED", "delivered"), ("delivered\t", "delivered\t")]


def test_malformed_timestamp_fails(spark):
    from tidewater.functions.dates import strict_timestamp
    ok = spark.createDataFrame([("2018-01-02 03:04:05",), (None,)], "t string")
    assert ok.select(strict_timestamp("t").alias("t")).collect()[0]["t"] == T(2018, 1, 2, 3, 4, 5)
    bad = spark.createDataFrame([("junk",)], "t string")
    with pytest.raises(Exception, match="malformed"):
        bad.select(strict_timestamp("t")).collect()


def test_empty_input_fails_every_check(spark):
    from tidewater.operators import quality
    empty_orders = spark.createDataFrame([], ORDER_SCHEMA)
    silver = cleaning.clean_orders(empty_orders)
    monthly = kpis.monthly_kpis(silver)
    state = kpis.state_kpis(silver, cleaning.clean_customers(spark.createDataFrame([], CUSTOMER_SCHEMA)))
    results = quality.quality_suite(empty_orders, silver, monthly, state).collect()
    assert len(results) == 5 and not any(r["passed"] for r in results)
    with pytest.raises(quality.QualityCheckFailed):
        quality.enforce(quality.quality_suite(empty_orders, silver, monthly, state))


def test_monthly_total_threshold_is_strict(spark):
    from tidewater.operators import quality
    gold = spark.createDataFrame([(D(2020, 1, 1), 90000 // 24)] * 24, "month_start date, order_count bigint")
    rows = {r["check"]: r for r in quality.check_monthly_coverage(gold).collect()}
    assert rows["monthly_rows"]["passed"] and rows["monthly_order_total"]["observed"] == 90000
    assert not rows["monthly_order_total"]["passed"]
