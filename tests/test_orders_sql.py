"""Each order job equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tidewater.plans import orders, orders_sql

JOBS = [
    "clean_orders", "clean_customers", "monthly_kpis", "state_kpis", "count_distinct", "average",
    "count_where", "percent_where", "round_metric", "sort_ascending", "sort_descending", "days_between",
    "month_bucket", "filter_status", "case_flag", "orders_with_customers", "group_by_key",
    "project_rename", "require_columns", "trim_text", "lower_text", "upper_text", "clean_orders_drops",
    "headline_results", "duplicate_orders", "orphan_orders", "count_rows", "sum_column",
    "check_not_empty", "check_no_null_keys", "check_monthly_coverage", "check_state_coverage",
]

ORDERED = {"monthly_kpis", "state_kpis", "sort_descending", "sort_ascending"}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf01, name):
    df = getattr(orders, f"{name}_job")(spark, sf01)
    sql = getattr(orders_sql, f"{name.upper()}_SQL")
    ordered = name in ORDERED and name != "sort_ascending"
    assert_same_rows(df, sf01, sql, ordered_by=[] if ordered else None)


@pytest.mark.parametrize("name", ["monthly_kpis", "state_kpis", "orphan_orders", "duplicate_orders"])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(orders, f"{name}_job")(spark, odd_dir)
    assert_same_rows(df, odd_dir, getattr(orders_sql, f"{name.upper()}_SQL"))


def test_sort_ascending_is_ordered(spark, sf01):
    rows = orders.sort_ascending_job(spark, sf01).select("purchase_ts", "order_id").collect()
    keys = [(r[0], r[1]) for r in rows]
    assert keys == sorted(keys)


def test_approx_within_bounds(spark, sf01):
    exact = {r["month_start"]: r for r in orders.monthly_kpis_job(spark, sf01).collect()}
    approx = orders.monthly_kpis_approx_job(spark, sf01).collect()
    assert [r["month_start"] for r in approx] == sorted(exact)
    for r in approx:
        e = exact[r["month_start"]]
        for col in ("order_count", "customer_count"):
            assert abs(r[col] - e[col]) <= max(2, 0.05 * e[col])
        for col in ("avg_delivery_days", "delivered_count", "canceled_count", "delivered_pct"):
            assert r[col] == e[col]
    exact_states = {r["state"]: r for r in orders.state_kpis_job(spark, sf01).collect()}
    approx_states = orders.state_kpis_approx_job(spark, sf01).collect()
    assert {r["state"] for r in approx_states} == set(exact_states)
    for r in approx_states:
        e = exact_states[r["state"]]
        assert abs(r["order_count"] - e["order_count"]) <= max(2, 0.05 * e["order_count"])
        assert abs(r["customer_count"] - e["customer_count"]) <= max(2, 0.05 * e["customer_count"])
        assert r["avg_delivery_days"] == e["avg_delivery_days"]
