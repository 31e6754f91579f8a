"""Plan properties that matter at scale: the order scans read only needed columns and push filters down."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
import tempfile

from tidewater.operators import cleaning, kpis
from tidewater.sources.lake import source_table

ORDER_SCHEMA = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _scan_columns(plan: str) -> set[str]:
    schema = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    return {field.split(":")[0] for field in schema.split(",")}


def test_monthly_kpis_scan_prunes_columns_and_pushes_null_key_filters(spark):
    folder = tempfile.mkdtemp()
    when = dt.datetime(2022, 1, 5, 10)
    rows = [("o1", "c1", "delivered", when, when, when, when, when),
            (None, "c2", "canceled", when, None, None, None, when)]
    spark.createDataFrame(rows, ORDER_SCHEMA).write.parquet(f"{folder}/order_feed.parquet")

    gold = kpis.monthly_kpis(cleaning.clean_orders(source_table(spark, folder, "order_feed")))
    plan = _plan(gold)
    assert _scan_columns(plan) == {"order_id", "customer_id", "order_status",
                                   "order_purchase_timestamp", "order_delivered_customer_date"}
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    for column in ("order_id", "customer_id", "order_purchase_timestamp"):
        assert f"IsNotNull({column})" in pushed
