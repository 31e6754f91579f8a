"""Written intermediate tables, row numbering and the checks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import work_root

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    The table cuts the lineage: a lost executor costs a reread, not a rerun, and
    values fixed by the write (such as running numbers) stay the same for every
    later use.
    """
    path = work_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows_json: str, schema: str) -> DataFrame:
    """A DataFrame of rows given as a JSON array (for tables of a fixed, small size)."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>")))


def usable_vector(column: str) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    vector = F.col(column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


#: Rows that one numbering window holds on average at most.
CELL_ROWS = 50_000


def numbered(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``nth``, numbering the rows of each group from 0 without gaps.

    Rows are dealt by a hash of ``order`` into cells, whose counts give each cell
    its first number, so that a group of any size is numbered by many tasks.
    ``df`` should be a written table, as it is read more than once.
    """
    cells = df.count() // CELL_ROWS + 1
    dealt = df.withColumn("cell", F.pmod(F.xxhash64(F.lit("cell"), *order), F.lit(cells)))
    counts = dealt.groupBy(*group, "cell").agg(F.count("*").alias("in_cell"))
    before = F.sum("in_cell").over(Window.partitionBy(*group).orderBy("cell")) - F.col("in_cell")
    bases = counts.withColumn("base", before).drop("in_cell")
    inside = F.row_number().over(Window.partitionBy(*group, "cell").orderBy(*order)) - 1
    return dealt.withColumn("inside", inside).join(bases, [*group, "cell"]).withColumn(
        "nth", F.col("base") + F.col("inside")).drop("cell", "base", "inside")
