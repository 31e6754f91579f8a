"""CSV files with line breaks in quoted fields, read by many tasks."""

from __future__ import annotations

import random
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tidewater.sources.csv import read_csv, write_csv
from tidewater.sources.csv_parts import read_records

SCHEMA = "id int, note string, extra string"


@pytest.fixture
def small_parts(spark):
    """Cut files into parts of a few hundred bytes, so that many cuts fall inside quoted fields."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "701")
    yield
    spark.conf.set(name, before)


def _file(text: str) -> str:
    path = f"{tempfile.mkdtemp()}/made-up.csv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_rows_equal_those_of_one_task(spark, small_parts):
    # Deliberately awkward made-up text: quotes, separators and line breaks in every order.
    draw = random.Random(5)
    bits = ["a", '"', ",", "\n", "\r\n", " ", "é", "x,y", '""', "\n\n", '",\n"']
    rows = [(i, None if draw.random() < 0.1 else "".join(draw.choices(bits, k=draw.randrange(9))),
             draw.choice(["", None, 'z"', "\n"])) for i in range(1500)]
    rows.append((1500, 'line\n"quoted", and more\n' * 400, None))  # one field over many parts
    path = write_csv(spark.createDataFrame(rows, SCHEMA).repartition(2), f"{tempfile.mkdtemp()}/notes")
    parts = read_csv(spark, path, schema=SCHEMA, whole_bytes=0)
    assert _rows(parts) == _rows(read_csv(spark, path, schema=SCHEMA)) == sorted(rows, key=repr)


def test_records_are_numbered_in_file_order(spark, small_parts):
    path = _file("id,note\r\n" + "".join(f'{i},"first\r\nsecond {i}"\r\n\r\n' for i in range(200)))
    records = {row["record"]: row["text"] for row in read_records(spark, path).collect()}
    assert len(records) == 201
    assert records[1] == "id,note\r"
    assert all(records[i + 2] == f'{i},"first\r\nsecond {i}"\r' for i in range(200))


def test_long_lines_and_stray_quotes(spark, small_parts):
    wide = ",".join(['"a ""b"" c"'] * 50_000)
    records = read_records(spark, _file(f'h\n{wide}\n5" pipe,x\n"open\n{wide[1:]}\n'))
    assert [row["text"][:9] for row in records.orderBy("record").collect()] == ["h", wide[:9], '5" pipe,x', '"open\na "']


@pytest.mark.parametrize("text, reason", [
    ('id,note,extra\n1,"never closed,\n2,b,c\n', "never closed"),
    ("id,note,extra\n1,b,c\nx,b,c\n", "MALFORMED"),
    ("id,note,extra\n1,b\n", "MALFORMED"),
])
def test_malformed_files_fail_the_read(spark, text, reason):
    with pytest.raises((PySparkException, Py4JJavaError), match=reason):
        read_csv(spark, _file(text), schema=SCHEMA, whole_bytes=0).collect()


def test_file_without_records(spark):
    assert read_csv(spark, _file("id,note,extra\n"), schema=SCHEMA, whole_bytes=-1).collect() == []
    assert read_csv(spark, _file(""), schema=SCHEMA, whole_bytes=-1).collect() == []
