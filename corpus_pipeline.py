"""Prepare a document corpus for training: filter, deduplicate, mix and pack.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)``, where
``docs`` is what the stage before it kept and ``folder`` holds the raw tables, and
returns its result.  All but the last keep the columns of the documents; the last
returns the packed pieces.  ``run`` applies them to a folder's ``documents`` and
writes each result as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language_id, line_dedup, mixing, packing, simhash
from tidewater.llm.frames import stored

#: Probability below which a document is in no language that the corpus knows.
LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those that resemble no language of the corpus."""
    found = language_id.language(language_id.train(docs))
    return docs.withColumn("_found", found).where(
        (F.col("_found.lang_pred") != language_id.UNKNOWN) & (F.col("_found.score") >= LEAST_SCORE)).select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier document's or their own document's lines."""
    return line_dedup.without_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates: the smallest doc_id, null last.

    Every row counts as a document, also if it shares its doc_id or has none.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows, shingle_words=3, max_bits=2, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("version"), "_row")
    placed = stored(groups.join(rows.select("_row", place.alias("place")), "_row"), "document-groups")
    first = placed.groupBy("component_id").agg(F.min("place").alias("place")).select("place._row")
    dropped = placed.select("_row").join(first, "_row", "left_anti")
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    A document is told by its doc_id, source and text together, so those that share a doc_id or have none are mixed like any others.
    """
    values = [F.col("doc_id").isNull(), F.col("source").isNull(), F.col("doc_id"), F.col("source"), F.col("text")]
    keyed = docs.withColumn("_key", F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("b"), *values).alias("b")))
    mixed = mixing.mix(keyed, weights=(5, 2, 1), most_repeats=3, doc_id="_key")
    times = mixed.where("taken > 0").select(F.col("doc_id").alias("_key"), (F.col("taken") / F.col("size")).cast("int").alias("_times")).distinct()
    return keyed.join(times, "_key").withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of at most 1,024 tokens; every piece comes with its token ids."""
    return packing.packed_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", max_tokens=1024, end_id=2)


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near duplicates", one_of_each_group),
    ("mix", weighted_mix),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
