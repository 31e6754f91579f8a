"""Raw CSV exports with a header line.

Exports quote fields that contain a comma, quote or line break and double the
quotes inside them; a null is an empty unquoted field and an empty string a
quoted empty field.  Spark's CSV defaults differ on three points, which the
reader fixes: quotes are escaped by doubling (``escape='"'``), an empty quoted
field stays an empty string (``emptyValue=''``), and codes such as zip prefixes
keep their leading zeros through per-column type overrides.  Malformed lines
fail the read (``FAILFAST``).

For large inputs pass ``schema``: inference costs an extra full scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.csv_parts import parse_records, read_records

NULL_MARKER = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    # The parser hands an unquoted empty field over as the null marker and a
    # quoted empty field as the empty value; a marker no export contains keeps
    # the two apart.
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             overrides: Mapping[str, str] | None = None, line_breaks: bool = True,
             whole_bytes: int = 2 << 30, **options: str) -> DataFrame:
    """Read a CSV export with a header into typed columns.

    With ``schema`` the types are declared and the file is read once.  Without
    it, types are inferred and ``overrides`` (column name -> Spark SQL type)
    pins the columns that must not be inferred, such as codes with leading zeros;
    if it names every column, nothing is inferred.

    ``line_breaks`` says that quoted text may hold line breaks.  One task reads such a
    file of up to ``whole_bytes``; if there are larger ones, all are read in parts
    (``csv_parts``), with the same rows but more work a byte.  Without ``line_breaks``
    a file is always split among tasks, and a stray line break fails the read.
    """
    opts = {**CSV_OPTIONS, "multiLine": str(line_breaks).lower(), **options}
    if schema is None:
        schema = _inferred_schema(spark, path, opts, overrides or {})
    if line_breaks and _largest_file(spark, path, options) > whole_bytes:
        return parse_records(read_records(spark, path, opts["sep"], options), schema, {**opts, "header": "false"})
    return spark.read.options(**opts).schema(schema).csv(path)


def _inferred_schema(spark: SparkSession, path: str, opts: Mapping[str, str], overrides: Mapping[str, str]) -> str:
    # The header alone gives the names; types are sought only if a column isn't pinned.
    fields = spark.read.options(**opts).csv(path).schema.fields
    if not {f.name for f in fields} <= set(overrides):
        fields = spark.read.options(**opts).option("inferSchema", "true").csv(path).schema.fields
    return ", ".join(f"`{f.name}` {overrides.get(f.name, f.dataType.simpleString())}" for f in fields)


def _largest_file(spark: SparkSession, path: str, options: Mapping[str, str]) -> int:
    # Only the files' lengths are read, not their content.
    return spark.read.options(**options).format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header in the export dialect (doubled quotes, null as empty)."""
    (df.write.mode("overwrite")
     .option("header", "true")
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("quoteAll", "false")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
     .option("encoding", "UTF-8")
     .csv(path))
    return path
