"""Large CSV files whose quoted fields hold line breaks, read by many tasks.

Where a file is cut, a reader cannot see whether it stands inside a quoted field.
So each line is judged for both cases: does it end inside quotes if it began outside
them, and if it began inside?  Chaining these answers, first over the lines of each
file part and then over the parts, tells how every line really began.  That gives
each record a number within its file, the few records of several lines are put
together again, and Spark's own CSV parser reads the records.

The file is scanned twice, the first time for the parts' answers only, and its lines
are shuffled once by file part.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = ("file", "part")


def _ends_inside(line: Column, sep: str) -> Column:
    """Whether a line that begins outside quotes ends inside a quoted field."""
    quoted = '"[^"]*+(?:""[^"]*+)*+'
    rest = f"[^{re.escape(sep)}]*+"
    return line.rlike(f'\\A(?:(?:{quoted}"{rest}|(?!"){rest}){re.escape(sep)})*+{quoted}\\z')


def _follow(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add what the rows before each one say about its beginning; see ``_inside``.

    ``if_outside`` and ``if_inside`` say how a row ends after either beginning.  Equal
    answers settle the state, and reversing rows turn it over.
    """
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    reverses = F.col("if_outside") & ~F.col("if_inside")
    settles = F.col("if_outside") == F.col("if_inside")
    rows = rows.withColumn("turned", F.coalesce(F.count_if(reverses).over(before), F.lit(0)) % 2 == 1)
    settled = F.last(F.when(settles, F.col("if_outside") != F.col("turned")), ignorenulls=True).over(before)
    return rows.withColumn("settled", settled)


def _inside(first: Column) -> Column:
    """Whether a followed row begins inside quotes, if the first row of its window begins as ``first`` says."""
    return F.coalesce("settled", first) != F.col("turned")


def _ends(inside: Column) -> Column:
    return F.when(inside, F.col("if_inside")).otherwise(F.col("if_outside"))


def _part_starts(lines: DataFrame) -> DataFrame:
    """Per file part: whether it begins inside quotes, and how many records begin before it."""
    cases = {"if_outside": _inside(F.lit(False)), "if_inside": _inside(F.lit(True))}
    parts = _follow(lines, Window.partitionBy(*PART).orderBy("at")).groupBy(*PART).agg(
        *[F.max_by(_ends(inside), "at").alias(case) for case, inside in cases.items()],
        *[F.count_if(~inside & ~F.col("blank")).alias(f"records_{case}") for case, inside in cases.items()])
    in_file = Window.partitionBy("file").orderBy("part")
    parts = _follow(parts, in_file).withColumn("inside", _inside(F.lit(False)))
    begun = F.when(F.col("inside"), F.col("records_if_inside")).otherwise(F.col("records_if_outside"))
    file_ends_inside = F.last(_ends(F.col("inside"))).over(
        in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    unclosed = F.raise_error(F.concat(F.lit("a quoted field is never closed in "), F.col("file"))).cast("boolean")
    return parts.select(
        *PART, F.when(file_ends_inside, unclosed).otherwise(F.col("inside")).alias("part_inside"),
        F.coalesce(F.sum(begun).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))


def read_records(spark: SparkSession, path: str, sep: str = ",",
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """One row per CSV record: ``file``, ``record`` (its number there, from 1) and ``text``.

    Quotes inside quoted fields are doubled.  Lines end in a line feed, with or without
    a carriage return; blank lines between records are left out.  A field that is never
    closed fails the read.
    """
    value = F.col("value")
    lines = spark.read.options(**(options or {})).option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"), value,
        (F.length(F.rtrim(F.regexp_replace(value, "\r\\z", ""))) == 0).alias("blank"),
        _ends_inside(value, sep).alias("if_outside"),
        # Beginning inside a quoted field is the same as opening one first.
        _ends_inside(F.concat(F.lit('"'), value), sep).alias("if_inside"))
    # Left, so that a part which the first scan cut elsewhere is noticed, not lost.
    placed = lines.join(_part_starts(lines.drop("value")), list(PART), "left")
    recut = F.raise_error(F.lit("the file was cut differently in two scans; read it again")).cast("boolean")
    in_part = Window.partitionBy(*PART).orderBy("at")
    judged = _follow(placed, in_part).withColumn("inside", _inside(F.coalesce("part_inside", recut)))
    begins = ~F.col("inside") & ~F.col("blank")
    numbered = judged.withColumn("record", F.col("earlier") + F.count_if(begins).over(
        in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    whole = numbered.where(begins & ~F.col("if_outside")).select("file", "record", F.col("value").alias("text"))
    pieces = F.sort_array(F.collect_list(F.struct("part", "at", "value")))
    joined = (numbered.where(F.col("inside") | F.col("if_outside")).groupBy("file", "record")
              .agg(F.array_join(F.transform(pieces, lambda piece: piece["value"]), "\n").alias("text")))
    return whole.unionByName(joined)


def parse_records(records: DataFrame, schema: T.StructType | str, options: Mapping[str, str]) -> DataFrame:
    """The typed columns of ``read_records``' rows, without each file's header."""
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    fields = F.from_csv(F.regexp_replace("text", "\r\\z", ""), F.lit(ddl), dict(options))
    return records.where("record > 1").select(fields.alias("fields")).select("fields.*")
