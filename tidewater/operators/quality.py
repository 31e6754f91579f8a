"""Data-quality checks over the bronze, silver and gold layers.

Each check judges a few figures of one table and returns rows of ``(check,
observed, threshold, passed)``.  The figures are one global aggregate over the
stored table, or are taken while it is written (``Watch``), which saves the scan.
Thresholds are parameters.  An observation over no rows is null and fails, so an
empty table never passes a check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: The figures that the checks judge for each table, in the order of ``quality_suite``.
FIGURES = {
    "bronze_orders": {"n": "count(1)"},
    "silver_orders": {"n": "sum(if(order_id is null, 1, 0))"},
    "monthly_gold": {"months": "count(1)", "total": "sum(order_count)"},
    "state_gold": {"n": "count(1)"},
}

CHECK_SCHEMA = "check string, observed bigint, threshold bigint, passed boolean"


def _row(check: str, observed: Column, threshold: int, passed: Column) -> list[Column]:
    return [
        F.lit(check).alias("check"),
        observed.cast("long").alias("observed"),
        F.lit(threshold).cast("long").alias("threshold"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    ]


def _figures(table: str) -> list[Column]:
    return [F.expr(figure).cast("long").alias(name) for name, figure in FIGURES[table].items()]


def _judge_not_empty(counted: DataFrame, threshold: int) -> DataFrame:
    return counted.select(*_row("bronze_orders_not_empty", F.col("n"), threshold, F.col("n") > threshold))


def _judge_null_keys(counted: DataFrame, threshold: int) -> DataFrame:
    return counted.select(*_row("silver_null_order_ids", F.col("n"), threshold, F.col("n") == threshold))


def _judge_months(counted: DataFrame, min_months: int, min_total: int) -> DataFrame:
    months = counted.select(*_row("monthly_rows", F.col("months"), min_months, F.col("months") >= min_months))
    total = counted.select(*_row("monthly_order_total", F.col("total"), min_total, F.col("total") > min_total))
    return months.unionByName(total)


def _judge_states(counted: DataFrame, min_states: int) -> DataFrame:
    return counted.select(*_row("state_rows", F.col("n"), min_states, F.col("n") >= min_states))


def check_not_empty(bronze_orders: DataFrame, threshold: int = 0) -> DataFrame:
    """Bronze orders holds more than ``threshold`` rows."""
    return _judge_not_empty(bronze_orders.agg(*_figures("bronze_orders")), threshold)


def check_no_null_keys(silver_orders: DataFrame, threshold: int = 0) -> DataFrame:
    """Silver orders has exactly ``threshold`` null order ids; an empty table fails."""
    return _judge_null_keys(silver_orders.agg(*_figures("silver_orders")), threshold)


def check_monthly_coverage(monthly_gold: DataFrame, min_months: int = 24, min_total: int = 90000) -> DataFrame:
    """Monthly gold has at least ``min_months`` rows and its order counts total more than ``min_total``."""
    return _judge_months(monthly_gold.agg(*_figures("monthly_gold")), min_months, min_total)


def check_state_coverage(state_gold: DataFrame, min_states: int = 20) -> DataFrame:
    """State gold holds at least ``min_states`` rows (a null-state row counts)."""
    return _judge_states(state_gold.agg(*_figures("state_gold")), min_states)


def _judge_all(bronze_orders: DataFrame, silver_orders: DataFrame, monthly_gold: DataFrame, state_gold: DataFrame,
               min_months: int = 24, min_total: int = 90000, min_states: int = 20) -> DataFrame:
    return (_judge_not_empty(bronze_orders, 0)
            .unionByName(_judge_null_keys(silver_orders, 0))
            .unionByName(_judge_months(monthly_gold, min_months, min_total))
            .unionByName(_judge_states(state_gold, min_states)))


def quality_suite(bronze_orders: DataFrame, silver_orders: DataFrame, monthly_gold: DataFrame, state_gold: DataFrame,
                  **thresholds: int) -> DataFrame:
    """All five checks; every check is evaluated even when another fails.

    ``thresholds`` are ``min_months``, ``min_total`` and ``min_states`` of the single checks.
    """
    tables = zip(FIGURES, (bronze_orders, silver_orders, monthly_gold, state_gold))
    return _judge_all(*[table.agg(*_figures(name)) for name, table in tables], **thresholds)


class Watch:
    """Takes the checks' figures while the four tables are written.

    Write what ``over`` returns as it is: in the task that writes a row, the row is
    counted once, whereas a shuffle behind it could repeat a lost task and count twice.
    """

    def __init__(self) -> None:
        self._taken: dict[str, Observation] = {}

    def over(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` with its figures taken by the next action on it; a repeated write replaces them."""
        self._taken[table] = Observation()
        return df.observe(self._taken[table], *_figures(table))

    def results(self, spark: SparkSession, **thresholds: int) -> DataFrame:
        """The rows that ``quality_suite`` would return for the written tables."""
        return _judge_all(*[
            spark.createDataFrame([tuple(self._taken[table].get[name] for name in names)],
                                  ", ".join(f"{name} bigint" for name in names))
            for table, names in FIGURES.items()], **thresholds)


class QualityCheckFailed(RuntimeError):
    """Raised by ``enforce`` when at least one check fails."""


def enforce(results: DataFrame) -> DataFrame:
    """Raise ``QualityCheckFailed`` listing the failed checks; return ``results`` when all pass.

    Only the check rows (one per check) reach the driver.
    """
    failed = [r for r in results.where(~F.col("passed")).collect()]
    if failed:
        detail = "; ".join(f"{r['check']}: observed {r['observed']}, threshold {r['threshold']}" for r in failed)
        raise QualityCheckFailed(f"{len(failed)} quality check(s) failed: {detail}")
    return results
