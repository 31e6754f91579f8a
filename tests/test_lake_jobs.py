"""Catalog registration, serving conform, CSV exports, staged refreshes and the incremental refresh."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.operators import catalog, cleaning, history, kpis, quality, quotes, served, serving
from tidewater.plans import move, refresh
from tidewater.plans.layers import Lake
from tidewater.sources.csv import read_csv, write_csv
from tidewater.sources.lake import ObjectStore, read_table
from tidewater.sources.replace import replace_table

T = dt.datetime
REQUEST_SCHEMA = ("request_id bigint, kind string, catalog_name string, schema_name string, table_name string, "
                  "storage_location string, data_source_format string, comment string, requested_at timestamp_ntz")


def _requests(spark, prefix):
    at = T(2024, 1, 1)
    rows = [
        (1, "schema", "lake", f"{prefix}_raw", None, None, None, "Raw 'landed' files", at),
        (2, "schema", "lake", f"{prefix}_raw", None, None, None, "second comment", at),
        (3, "schema", "lake", f"{prefix}_gold", None, None, None, None, at),
        (4, "table", "lake", f"{prefix}_raw", "orders", "lake://bronze/orders/", "PARQUET", "", at),
        (5, "table", "lake", f"{prefix}_raw", "orders", "lake://elsewhere/", "PARQUET", "later", at),
        (6, "table", "lake", f"{prefix}_none", "orders", "lake://bronze/orders/", "PARQUET", "no namespace", at),
        (7, "table", "lake", f"{prefix}_gold", None, "lake://gold/x/", "PARQUET", "no name", at),
    ]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_catalog_registration_keeps_first_request(spark):
    prefix = f"t{uuid.uuid4().hex[:8]}"
    lake = Lake(tempfile.mkdtemp())
    spark.range(5).write.parquet(lake.resolve("lake://bronze/orders/"))
    requests = _requests(spark, prefix)
    layers = catalog.register_layers(spark, requests)
    layers = catalog.register_layers(spark, requests)
    assert sorted(tuple(r) for r in layers.collect()) == [
        ("lake", f"{prefix}_gold", None), ("lake", f"{prefix}_raw", "Raw 'landed' files")]
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE NAMESPACE spark_catalog.{prefix}_raw").collect()}
    assert described["Comment"] == "Raw 'landed' files"
    tables, errors = catalog.register_tables(spark, requests, lake)
    tables, errors = catalog.register_tables(spark, requests, lake)
    assert [tuple(r) for r in tables.collect()] == [
        ("lake", f"{prefix}_raw", "orders", "lake://bronze/orders/", "PARQUET", "")]
    assert len(errors) == 2
    assert spark.table(f"spark_catalog.{prefix}_raw.orders").count() == 5
    spark.range(7).write.mode("overwrite").parquet(lake.resolve("lake://bronze/orders/"))
    catalog.refresh_registered(spark, [f"spark_catalog.{prefix}_raw.orders"])
    assert spark.table(f"spark_catalog.{prefix}_raw.orders").count() == 7


def test_conform_keeps_values_and_nulls(spark):
    df = spark.createDataFrame([("KA", 3, 2, 12.35), (None, 1, 1, None), ("", 0, 0, 1.0)],
                               "state string, order_count long, customer_count long, avg_delivery_days double")
    rows = serving.conform(df, serving.STATE_SERVED).collect()
    assert rows[0]["avg_delivery_days"] == Decimal("12.35") and rows[1]["state"] is None
    assert rows[1]["avg_delivery_days"] is None and rows[2]["state"] == ""
    assert dict(serving.conform(df, serving.STATE_SERVED).dtypes)["order_count"] == "int"


@pytest.mark.parametrize("row", [("KAX", 1, 1, 1.0), ("KA", 2 ** 40, 1, 1.0), ("KA", 1, 1, 1.005)])
def test_conform_fails_instead_of_changing_a_value(spark, row):
    df = spark.createDataFrame([row], "state string, order_count long, customer_count long, avg_delivery_days double")
    with pytest.raises(Exception):
        serving.conform(df, serving.STATE_SERVED).collect()


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up customer rows with the awkward values an export holds.
    rows = [("c1", "u1", "01343", ' São "João", ok ', "ka"), ("c2", "u2", "00007", "", None),
            ("c3", None, "12345", "　Liné\nbreak\t", " KA "), ("c1", "u1", "01343", ' São "João", ok ', "ka")]
    schema = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
    path = write_csv(spark.createDataFrame(rows, schema), f"{tempfile.mkdtemp()}/customers")
    inferred = read_csv(spark, path, overrides={"customer_zip_code_prefix": "string"})
    declared = read_csv(spark, path, schema=schema)
    assert sorted(map(tuple, inferred.collect()), key=str) == sorted(rows, key=str)
    assert sorted(map(tuple, declared.collect()), key=str) == sorted(rows, key=str)


def test_malformed_csv_fails_the_read(spark):
    folder = tempfile.mkdtemp()
    with open(f"{folder}/bad.csv", "w") as f:
        f.write("a,b\n1,2\n3,\"unterminated\n")
    with pytest.raises(Exception):
        read_csv(spark, folder, schema="a int, b int").collect()


def test_failed_stage_stops_later_stages_and_is_retried():
    calls = []

    def failing():
        calls.append("silver")
        raise ValueError("boom")

    with pytest.raises(refresh.StageFailed) as err:
        refresh.run_stages([("bronze", lambda: calls.append("bronze")), ("silver", failing),
                            ("gold", lambda: calls.append("gold"))], retries=1)
    assert err.value.stage == "silver"
    assert calls == ["bronze", "silver", "bronze", "silver"]


ORDER_SCHEMA = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
                "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
CUSTOMER_SCHEMA = ("customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                   "customer_city string, customer_state string")


def _orders():
    d = T(2022, 3, 2, 10)
    rows = []
    for i in range(40):
        purchase = d + dt.timedelta(days=9 * i)
        status = ["delivered", " Delivered ", "canceled", "shipped", None][i % 5]
        delivered = purchase + dt.timedelta(days=i % 13) if i % 5 < 2 else None
        rows.append((f"o{i % 31}", f"c{i % 7}", status, purchase, purchase, None, delivered, purchase))
    rows.append((None, "c1", "delivered", d, d, None, d, d))
    rows.append(rows[3])
    return rows


def _customers():
    return [(f"c{i}", f"u{i}", "01000", " City ", [" ka", "SP", None, "KAX"][i % 4]) for i in range(6)] + \
           [("c1", "u1", "02000", "Other", "RJ")]


# The store's address and keys are made up for the test; local paths ignore them.
@pytest.mark.parametrize("store", [None, ObjectStore("http://store.example:9000", "key", "secret")])
def test_incremental_refresh_equals_full_rebuild(spark, store):
    def broken_off(rows, location):
        rows.limit(0).write.mode("overwrite").parquet(location)
        raise OSError("lost while writing")

    orders = spark.createDataFrame(_orders(), ORDER_SCHEMA)
    customers = spark.createDataFrame(_customers(), CUSTOMER_SCHEMA)
    rows = _orders()
    first = spark.createDataFrame(rows[:20], ORDER_SCHEMA)
    rest = spark.createDataFrame(rows[20:], ORDER_SCHEMA)
    lake = Lake(tempfile.mkdtemp(), store=store)
    refresh.apply_order_export(spark, lake, first, "e1", customers=customers, full=True)
    with pytest.raises(OSError):
        replace_table(read_table(spark, lake.gold("monthly_kpis")), lake.gold("monthly_kpis"), broken_off)
    refresh.apply_order_export(spark, lake, rest, "e2")
    refresh.apply_order_export(spark, lake, rest, "e2")
    monthly, state = refresh.incremental_gold(spark, lake)
    silver, silver_customers = cleaning.clean_orders(orders), cleaning.clean_customers(customers)
    assert sorted(map(tuple, monthly.collect())) == sorted(map(tuple, kpis.monthly_kpis(silver).collect()))
    key = lambda r: (r[0] is None, r[0] or "", r[1:])
    expected_state = kpis.state_kpis(silver, silver_customers).collect()
    assert sorted(map(tuple, state.collect()), key=key) == sorted(map(tuple, expected_state), key=key)


def test_refresh_layers_builds_every_table_and_reruns_the_same(spark):
    root = tempfile.mkdtemp()
    manifest = {
        "orders": write_csv(spark.createDataFrame(_orders(), ORDER_SCHEMA), f"{root}/orders"),
        "customers": write_csv(spark.createDataFrame(_customers(), CUSTOMER_SCHEMA), f"{root}/customers"),
        "products": write_csv(spark.createDataFrame([("p1", None, None, None, None, 0, 1, 1, 1)],
                                                    refresh.EXPORT_SCHEMAS["products"]), f"{root}/products"),
        "order_items": write_csv(spark.createDataFrame([("o1", 1, "p1", "s1", T(2022, 3, 3), 1.5, 0.0)],
                                                       refresh.EXPORT_SCHEMAS["order_items"]), f"{root}/items"),
    }
    lake = Lake(f"{root}/lake")
    first = {(r[0], r[1]): r[2] for r in refresh.refresh_layers(spark, manifest, lake).collect()}
    watch = quality.Watch()
    second = {(r[0], r[1]): r[2] for r in refresh.refresh_layers(spark, manifest, lake, watch=watch).collect()}
    assert first == second
    assert first[("bronze", "orders")] == len(_orders())
    assert first[("silver", "orders")] == len(_orders()) - 1
    gold = read_table(spark, lake.gold("monthly_kpis"))
    assert gold.agg(F.sum("delivered_count")).first()[0] == sum(
        1 for r in _orders() if r[0] and r[2] and r[2].strip().lower() == "delivered")
    checks = refresh.quality_run(spark, lake).collect()
    assert len(checks) == 5
    assert watch.results(spark).collect() == checks  # the figures taken while writing need no scan


def test_a_corrected_export_takes_its_old_months_along(spark):
    rows = _orders()
    lake = Lake(tempfile.mkdtemp())
    export = lambda part: spark.createDataFrame(part, ORDER_SCHEMA)
    refresh.apply_order_export(spark, lake, export(rows[:20]), "e1", spark.createDataFrame(_customers(), CUSTOMER_SCHEMA), full=True)
    refresh.apply_order_export(spark, lake, export(rows[20:40]), "e2")
    for part, full in ((rows[25:40], True), (rows[30:40], False), ([], False)):
        refresh.apply_order_export(spark, lake, export(part), "e2", full=full)
        expected = kpis.monthly_kpis(cleaning.clean_orders(export(rows[:20] + part))).collect()
        assert sorted(map(tuple, refresh.incremental_gold(spark, lake)[0].collect())) == sorted(map(tuple, expected))


def _exports(spark, orders):
    tables = {"orders": (orders, ORDER_SCHEMA), "customers": (_customers(), CUSTOMER_SCHEMA),
              "products": ([("p1", None, None, None, None, 0, 1, 1, 1)], refresh.EXPORT_SCHEMAS["products"]),
              "order_items": ([("o1", 1, "p1", "s1", T(2022, 3, 3), 1.5, 0.0)], refresh.EXPORT_SCHEMAS["order_items"])}
    return {entity: write_csv(spark.createDataFrame(rows, schema).coalesce(1), f"{tempfile.mkdtemp()}/{entity}")
            for entity, (rows, schema) in tables.items()}


def test_names_show_new_tables_only_after_all_checks_pass(spark):
    lake, names = Lake(tempfile.mkdtemp()), f"t{uuid.uuid4().hex[:8]}_"
    counts = lambda: [spark.table(f"{names}{layer}.{table}").count() for layer, table, _ in refresh.layer_tables(lake)]
    low = {"min_months": 1, "min_total": 0, "min_states": 1}
    for part in (_orders()[:10], _orders(), _orders()[:30]):
        refresh.checked_refresh(spark, _exports(spark, part), lake, names, **low)
        assert counts()[0] == len(part)
    served = counts()
    with pytest.raises(quality.QualityCheckFailed) as failure:
        refresh.checked_refresh(spark, _exports(spark, []), lake, names, **low)
    for check in ("bronze_orders_not_empty", "silver_null_order_ids", "monthly_rows", "monthly_order_total", "state_rows"):
        assert check in str(failure.value)
    assert counts() == served


def test_a_switch_that_broke_off_is_completed(spark, monkeypatch):
    root, names = tempfile.mkdtemp(), f"t{uuid.uuid4().hex[:8]}"
    for version, rows in (("old", 2), ("new", 5)):
        for table in "xy":
            spark.range(rows).write.parquet(f"{root}/{version}/{table}")
    locations = lambda version: {f"{names}.{table}": f"{root}/{version}/{table}" for table in "xy"}
    served.switch_names(spark, locations("old"), f"{root}/record")
    point = served.point_table

    def lost(spark, name, location):
        if "/new/y" in location:
            raise OSError("lost while switching")
        point(spark, name, location)

    monkeypatch.setattr(served, "point_table", lost)
    with pytest.raises(OSError):
        served.switch_names(spark, locations("new"), f"{root}/record")
    monkeypatch.undo()
    assert served.served_locations(spark, f"{root}/record") == locations("new")
    assert [spark.table(f"{names}.{table}").count() for table in "xy"] == [5, 5]


def test_names_follow_a_moved_lake_only_if_every_copy_is_equal(spark, monkeypatch):
    root, names = tempfile.mkdtemp(), f"t{uuid.uuid4().hex[:8]}"
    old, new = Lake(f"{root}/old"), Lake(f"{root}/new")
    tables = {f"{names}.numbers": f"{old.root}/gold/numbers", f"{names}.prices": f"{old.root}/quotes/prices"}
    spark.createDataFrame([(1, None), (1, None), (2, float("nan"))], "n int, x double").write.parquet(tables[f"{names}.numbers"])
    quote = lambda day: spark.createDataFrame([(day, "AAA", Decimal(day), None, None, None, None, T(2022, day, 1))], quotes.HISTORY_SCHEMA)
    history.write_months(quote(2).unionAll(quote(3)), tables[f"{names}.prices"])
    served.switch_names(spark, tables, f"{old.root}/served")
    counts = lambda: [spark.table(name).count() for name in tables]
    folder = lambda name: spark.table(name).inputFiles()[0]
    copy = move.copy_table

    def without_repeats(spark, name, source, target):
        # Made-up fault: a copy that has lost a repeated row.
        copy(spark, name, source, target)
        spark.read.parquet(source).distinct().write.mode("overwrite").parquet(target) if "numbers" in name else None

    monkeypatch.setattr(move, "copy_table", without_repeats)
    with pytest.raises(move.CopyDiffers, match="numbers$"):
        move.move_lake(spark, tables, old, new)
    assert counts() == [3, 2] and all("/old/" in folder(name) for name in tables)
    monkeypatch.undo()
    for _ in range(2):
        moved = move.move_lake(spark, tables, old, new)
        assert counts() == [3, 2] and all("/new/" in folder(name) for name in tables)
    history.append_new(spark, quote(4), moved[f"{names}.prices"])
    served.served_locations(spark, f"{new.root}/served")
    assert counts() == [3, 3] and spark.read.parquet(tables[f"{names}.prices"]).count() == 2


def test_tables_are_compared_without_moving_rows(spark):
    table = lambda *rows: spark.createDataFrame(rows, "a string, b string, x double")
    rows = [("p", None, 1.5), ("p", None, 1.5), (None, "q", float("nan")), ("p", "q", None)]
    assert not move.rows_differ(table(*rows), table(*rows[::-1]).repartition(3))
    for other in (rows[1:], [*rows[1:], rows[2]], [(None, "p", 1.5), *rows[1:]], [*rows[:3], ("p", "q", 0.0)]):
        assert move.rows_differ(table(*rows), table(*other))
    assert move.rows_differ(table(*rows), table(*rows).withColumnRenamed("b", "c"))
    assert "hashpartitioning" not in move.row_sums(table(*rows))._jdf.queryExecution().toString()


def test_store_settings_reach_reads_by_name(spark):
    # The store's address and keys are made up for the test.
    ObjectStore("http://store.example:9000", "key", "secret").connect(spark, "s3a://made-up-bucket/lake")
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    assert conf.get("fs.s3a.bucket.made-up-bucket.endpoint") == "store.example:9000"
