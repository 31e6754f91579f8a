"""Layer refreshes: bronze ingest, the daily full rebuild, incremental refresh and the quality run.

Bronze lands each raw CSV export of the manifest as a Parquet table, every
row and column kept.  Silver and gold are rebuilt from the layer below, each
table replaced in full, in the order bronze, silver, gold: an exception in a
stage stops the stages after it, and the whole run is retried a given number
of times.  Each stage reads only the stored layer below it, so a retried run
recomputes from committed data.

The incremental refresh keeps its own layout so that a new order export is
added without rebuilding history: bronze orders are partitioned by export and
silver orders by export and purchase month.  Applying an export replaces
exactly its own partitions (applying it twice changes nothing).  Gold comes from
ledgers (``operators.ledger``) that know which ids each export holds per month and
state, so the orders of earlier exports are neither read nor joined again, and the
result equals a full rebuild, also after a corrected export.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import month_start
from tidewater.operators import cleaning, kpis, quality
from tidewater.operators.ledger import Ledger, group_figures, record, recorded_steps
from tidewater.operators.served import served_locations, switch_names
from tidewater.plans.layers import BRONZE, BRONZE_ENTITIES, GOLD, SILVER, Lake
from tidewater.session import configure
from tidewater.sources.csv import read_csv
from tidewater.sources.lake import exists, read_table, write_table
from tidewater.sources.replace import replace_table

# Declared types of the four raw exports, in their column order.  Zip prefixes
# are text so that leading zeros survive; times have no zone.
EXPORT_SCHEMAS = {
    "orders": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
    ),
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "products": (
        "product_id string, product_category_name string, product_name_length int, "
        "product_description_length int, product_photos_qty int, product_weight_g int, "
        "product_length_cm int, product_height_cm int, product_width_cm int"
    ),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double"
    ),
}

#: Exports with typed-in text, whose quoted fields may hold line breaks; the others are split among tasks.
FREE_TEXT = frozenset({"customers"})

REPORT_SCHEMA = "layer string, table_name string, row_count bigint"


class StageFailed(RuntimeError):
    """A refresh stage raised; the stages after it did not run."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def _row_counts(spark: SparkSession, tables: list[tuple[str, str, str]], store=None) -> DataFrame:
    """One row per (layer, table, location) with the stored table's row count.

    A Parquet count reads only footers; the union is one small job.
    """
    parts = [read_table(spark, location, store).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
             for layer, name, location in tables]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def ingest_entity(spark: SparkSession, csv_path: str, entity: str, lake: Lake, watch: quality.Watch | None = None) -> str:
    """Land one CSV export as the bronze table of ``entity``, replacing the previous one."""
    raw = read_csv(spark, csv_path, schema=EXPORT_SCHEMAS[entity], line_breaks=entity in FREE_TEXT)
    if watch and entity == "orders":
        raw = watch.over("bronze_orders", raw)
    return write_table(raw, lake.bronze(entity), lake.store)


def bronze_ingest(spark: SparkSession, manifest: Mapping[str, str], lake: Lake) -> DataFrame:
    """Land each ``entity -> csv path`` of the manifest in bronze, in manifest order.

    The first entity that fails raises and the rest are not landed.  Returns
    one row per entity: rows and columns landed, read from the stored tables.
    """
    configure(spark)
    for entity, csv_path in manifest.items():
        ingest_entity(spark, csv_path, entity, lake)
    parts = []
    for entity in manifest:
        stored = read_table(spark, lake.bronze(entity), lake.store)
        parts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(entity).alias("entity"), "row_count", F.lit(len(stored.columns)).alias("column_count")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def build_silver(spark: SparkSession, lake: Lake, watch: quality.Watch | None = None) -> None:
    """Silver orders and customers from the stored bronze tables."""
    bronze_orders = read_table(spark, lake.bronze("orders"), lake.store)
    bronze_customers = read_table(spark, lake.bronze("customers"), lake.store)
    orders = cleaning.clean_orders(bronze_orders)
    write_table(watch.over("silver_orders", orders) if watch else orders, lake.silver("orders"), lake.store)
    write_table(cleaning.clean_customers(bronze_customers), lake.silver("customers"), lake.store)


def build_gold(spark: SparkSession, lake: Lake, watch: quality.Watch | None = None) -> None:
    """Monthly and state gold from the stored silver tables.

    Gold is replaced as incremental refreshes do it, so that a replacement which one
    of them left unfinished never comes back over newer rows.
    """
    orders = read_table(spark, lake.silver("orders"), lake.store)
    customers = read_table(spark, lake.silver("customers"), lake.store)
    monthly, state = kpis.monthly_kpis(orders), kpis.state_kpis(orders, customers)
    if watch:
        monthly, state = watch.over("monthly_gold", monthly), watch.over("state_gold", state)
    replace_table(monthly, lake.gold("monthly_kpis"), store=lake.store)
    replace_table(state, lake.gold("state_kpis"), store=lake.store)


def layer_tables(lake: Lake) -> list[tuple[str, str, str]]:
    """(layer, table, location) of every table a full refresh writes."""
    return ([(BRONZE, e, lake.bronze(e)) for e in BRONZE_ENTITIES]
            + [(SILVER, t, lake.silver(t)) for t in ("orders", "customers")]
            + [(GOLD, t, lake.gold(t)) for t in ("monthly_kpis", "state_kpis")])


def run_stages(stages: list[tuple[str, Callable[[], object]]], retries: int = 1) -> None:
    """Run the stages in order; a failure stops the rest, and the whole run is retried ``retries`` times."""
    attempt = 0
    while True:
        try:
            for name, stage in stages:
                try:
                    stage()
                except Exception as exc:
                    raise StageFailed(name, exc) from exc
            return
        except StageFailed:
            if attempt >= retries:
                raise
            attempt += 1


def refresh_layers(spark: SparkSession, manifest: Mapping[str, str], lake: Lake, retries: int = 1,
                   watch: quality.Watch | None = None) -> DataFrame:
    """Full rebuild: bronze from the CSV manifest, then silver, then gold; report each table's rows.

    ``watch`` takes the quality checks' figures on the way.
    """
    configure(spark)
    run_stages([
        ("bronze", lambda: [ingest_entity(spark, path, entity, lake, watch) for entity, path in manifest.items()]),
        ("silver", lambda: build_silver(spark, lake, watch)),
        ("gold", lambda: build_gold(spark, lake, watch)),
    ], retries=retries)
    return _row_counts(spark, layer_tables(lake), lake.store)


def quality_run(spark: SparkSession, lake: Lake, **thresholds: int) -> DataFrame:
    """The five quality checks over the stored bronze, silver and gold tables (all evaluated)."""
    def table(layer: str, name: str) -> DataFrame:
        return read_table(spark, lake.path(layer, name), lake.store)
    return quality.quality_suite(table(BRONZE, "orders"), table(SILVER, "orders"),
                                 table(GOLD, "monthly_kpis"), table(GOLD, "state_kpis"), **thresholds)


def checked_refresh(spark: SparkSession, manifest: Mapping[str, str], lake: Lake, names: str = "", retries: int = 1,
                    **thresholds: int) -> DataFrame:
    """Rebuild all layers, check them, and only then let the catalog names show the new tables.

    Two copies of the lake take turns under its root: the new tables are built in the
    one that isn't served.  Raises ``QualityCheckFailed`` with every failed check, and
    the names keep the rows they had.  ``thresholds`` are those of ``quality_suite``;
    tables are served as ``<names><layer>.<table>``.  Returns the check results.
    """
    if lake.store is not None:
        lake.store.connect(spark, lake.root)
    record = f"{lake.root.rstrip('/')}/served"
    served = served_locations(spark, record)
    spare = next(copy for copy in (replace(lake, root=f"{lake.root.rstrip('/')}/{turn}") for turn in ("a", "b"))
                 if copy.gold("monthly_kpis") not in served.values())
    watch = quality.Watch()
    refresh_layers(spark, manifest, spare, retries, watch)
    results = quality.enforce(watch.results(spark, **thresholds))
    switch_names(spark, {f"{names}{layer}.{table}": location for layer, table, location in layer_tables(spare)}, record)
    return results


# Incremental layout --------------------------------------------------------

EXPORT_COLUMN = "export_id"
MONTH_COLUMN = "purchase_month"


def _incremental_paths(lake: Lake) -> dict[str, str]:
    return {
        "bronze_orders": lake.path(BRONZE, "orders_by_export"),
        "silver_orders": lake.path(SILVER, "orders_by_month"),
        "silver_customers": lake.silver("customers"),
        "monthly": lake.gold("monthly_kpis"),
        "state": lake.gold("state_kpis"),
    }


def _replace_partitions(df: DataFrame, location: str, columns: tuple[str, ...], store=None) -> None:
    # Rebalanced on the partition columns: few files per partition, while
    # adaptive execution splits a large export or month over several tasks.
    writer = (df.hint("rebalance", *[F.col(c) for c in columns]).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
              .partitionBy(*columns))
    if store is not None:
        writer = writer.options(**store.options())
    writer.parquet(location)


def _ledgers(lake: Lake) -> tuple[Ledger, Ledger]:
    """The stored figures that monthly and state gold are made of."""
    distinct = {"order_count": "order_id", "customer_count": "customer_id"}
    days = {"days_sum": "sum(days_to_deliver)", "days_count": "count(days_to_deliver)"}
    statuses = {f"{status}_count": f"count_if(order_status = '{status}')" for status in (kpis.DELIVERED, kpis.CANCELED)}
    return (Ledger(lake.path(GOLD, "monthly_ledger"), "month_start", "date", distinct, days | statuses, foldered=True, store=lake.store),
            Ledger(lake.path(GOLD, "state_ledger"), "state", "string", distinct, days, store=lake.store))


def apply_order_export(spark: SparkSession, lake: Lake, export: DataFrame, export_id: str,
                       customers: DataFrame | None = None, full: bool = False) -> None:
    """Add one raw order export to the incremental lake and bring gold up to date.

    An export that was applied before is replaced, whichever rows it held.  Gold follows
    from the export's rows and the ledgers of what earlier ones hold.  ``customers`` (raw)
    replaces silver customers when given; as they can touch any order, they rebuild the
    ledgers from all silver orders, and so does ``full``.  Apply an export again if its run
    broke off.
    """
    configure(spark)
    paths = _incremental_paths(lake)
    if customers is not None:
        write_table(cleaning.clean_customers(customers), paths["silver_customers"], lake.store)
    # Written into the export's own folder, so that an export without rows replaces what was there too.
    bronze = read_table(spark, write_table(export, f"{paths['bronze_orders']}/{EXPORT_COLUMN}={export_id}", lake.store),
                        lake.store)
    silver_new = (cleaning.clean_orders(bronze)
                  .withColumn(EXPORT_COLUMN, F.lit(export_id))
                  .withColumn(MONTH_COLUMN, month_start("purchase_ts")))
    # With its columns' types given, as an export's name may look like a number or a date.
    silver = spark.read.schema(silver_new.schema).options(**lake.store.options() if lake.store else {})
    before = silver.parquet(paths["silver_orders"]).where(F.col(EXPORT_COLUMN) == export_id).select(
        MONTH_COLUMN).distinct().collect() if exists(spark, paths["silver_orders"], lake.store) else []
    _replace_partitions(silver_new, paths["silver_orders"], (EXPORT_COLUMN, MONTH_COLUMN), lake.store)
    now = {row[0] for row in silver_new.select(MONTH_COLUMN).distinct().collect()} if before else set()
    for (month,) in before:
        if month not in now:  # the corrected export has no rows that would replace this month's
            write_table(silver_new.limit(0).drop(EXPORT_COLUMN, MONTH_COLUMN).coalesce(1),
                        f"{paths['silver_orders']}/{EXPORT_COLUMN}={export_id}/{MONTH_COLUMN}={month}", lake.store)

    monthly, state = _ledgers(lake)
    whole = full or customers is not None or not (recorded_steps(spark, monthly) and recorded_steps(spark, state))
    orders = silver.parquet(paths["silver_orders"])
    orders = orders if whole else orders.where(F.col(EXPORT_COLUMN) == export_id)
    delivered = kpis.delivered_with_customers(orders, read_table(spark, paths["silver_customers"], lake.store), EXPORT_COLUMN)
    mean_days = F.try_divide(F.col("days_sum").cast("double"), F.col("days_count")).alias("avg_delivery_days")

    def bring_up_to_date(ledger: Ledger, rows: DataFrame, gold: Callable[[DataFrame], DataFrame], location: str) -> None:
        record(spark, ledger, rows, None if whole else export_id)
        replace_table(gold(group_figures(spark, ledger).select("*", mean_days)), location, store=lake.store)

    # Neither table needs the other, and their many short jobs leave cores idle.
    with ThreadPoolExecutor(2) as pool:
        for done in [pool.submit(bring_up_to_date, monthly, orders.withColumnRenamed(MONTH_COLUMN, "month_start"),
                                 kpis.monthly_gold, paths["monthly"]),
                     pool.submit(bring_up_to_date, state, delivered, kpis.state_gold, paths["state"])]:
            done.result()


def incremental_gold(spark: SparkSession, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Monthly and state gold of the incremental lake."""
    paths = _incremental_paths(lake)
    return read_table(spark, paths["monthly"], lake.store), read_table(spark, paths["state"], lake.store)
