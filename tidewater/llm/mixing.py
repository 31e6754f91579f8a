"""Mix sources to target weights by hash thresholds.

Every document gets a fixed pseudo-random position from its id.  A source takes
all its documents as often as its target allows, and once more those below a
threshold position.  The threshold is found from histograms: tokens are summed
by source and leading hash digits, the digit in which the budget runs out is
refined by the next digits, and so on; nothing is sorted, and only the digit at
the boundary is looked at again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import WORD, stored

#: Hash bits of one histogram, and the histograms nested in each other.
DIGIT_BITS = 12
DIGITS = 3


def word_count(text: str = "text") -> Column:
    """Words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(totals: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Share the sum of all ``source_size`` among the sources.

    ``totals`` has one row per source (``source, source_size``).  The sources in
    order of code points (null last) get ``weights`` in turn.  A target ends at
    ``most_repeats`` times its source's size; what is over goes to the others by
    weight, until none is above.  Adds ``target`` (double).
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    weighed = stored(totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                              (place + 1).cast("int")))
                     .withColumn("most", F.col("source_size") * F.lit(float(most_repeats))), "mix-weights")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = F.col("most") <= F.lit(level) * F.col("weight")
        rest = weighed.agg(F.sum(F.when(capped, 1).otherwise(0)), F.sum(F.when(capped, F.col("most")).otherwise(0.0)),
                           F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        if rest[0] is None or rest[0] == full or not rest[2]:
            break
        full, level = rest[0], (total - rest[1]) / rest[2]
    return weighed.select("source", "source_size",
                          F.least(F.col("most"), F.lit(level) * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, doc_id: str = "doc_id",
        source: str = "source", text: str = "text") -> DataFrame:
    """Choose how often each document enters a mix whose sources meet their targets.

    Returns ``doc_id, source, size, source_size, target, taken`` with one row per
    input row: size in words, the source's words and target, and the words that
    the mix takes (0 to ``most_repeats`` times the size).  Null texts have size 0
    and null sources are one source.  A document's position depends on its id
    alone, so reruns agree and rows that repeat an id are taken alike.
    """
    place = F.xxhash64(F.lit("mix"), F.col(doc_id))
    digit = [F.shiftrightunsigned(place, 64 - DIGIT_BITS * (k + 1)).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")
             .alias(f"digit{k}") for k in range(DIGITS)]
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                               word_count(text).alias("size"), *digit), "mix-sizes")
    totals = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # What the whole passes leave of the target is the budget of the threshold.
    bounds = stored(totals.withColumn("passes", passes.cast("long"))
                    .withColumn("left", F.col("target") - F.col("passes") * F.col("source_size")), "mix-bounds")
    for k in range(DIGITS):
        upper = [f"digit{j}" for j in range(k)]
        inside = sized if not k else sized.join(
            bounds.select(F.col("source").alias("s"), *[F.col(f"bound{j}").alias(f"b{j}") for j in range(k)]),
            F.expr(" and ".join(["source <=> s", *[f"digit{j} = b{j}" for j in range(k)]])), "left_semi")
        histogram = inside.groupBy("source", *upper, f"digit{k}").agg(F.sum("size").alias("words"))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy(f"digit{k}"))
        reached = histogram.select(F.col("source").alias("s"), F.col(f"digit{k}").alias("d"), "words",
                                   so_far.alias("so_far"))
        # Digits that fit are taken whole; the first that does not is refined next.  The last
        # digit holds about one document, which is taken where that comes nearer to the target.
        joined = bounds.join(reached, F.expr("source <=> s"), "left")
        fits = F.col("so_far") <= F.col("left")
        found = joined.groupBy(*bounds.columns).agg(
            F.coalesce(F.min(F.when(~fits, F.col("d"))), F.lit(1 << DIGIT_BITS)).alias(f"bound{k}"),
            F.coalesce(F.max(F.when(fits, F.col("so_far"))), F.lit(0)).alias("used"),
            F.min(F.when(~fits, F.col("so_far"))).alias("next"))
        if k == DIGITS - 1:
            nearer = F.coalesce(F.col("next") - F.col("left") < F.col("left") - F.col("used"), F.lit(False))
            found = found.withColumn(f"bound{k}", F.col(f"bound{k}") + nearer.cast("int"))
        bounds = stored(found.withColumn("left", F.col("left") - F.col("used")).drop("used", "next"), "mix-bounds")
    below = F.lit(False)
    for k in reversed(range(DIGITS)):
        below = (F.col(f"digit{k}") < F.col(f"bound{k}")) | ((F.col(f"digit{k}") == F.col(f"bound{k}")) & below)
    taken = F.col("size") * (F.col("passes") + F.when(below, 1).otherwise(0))
    chosen = bounds.withColumnRenamed("source", "s")
    return (sized.join(chosen, F.expr("source <=> s"))
            .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")))
