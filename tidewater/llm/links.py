"""Connected components of links, within one task's arrays and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import stored


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked positions ``a`` and ``b``.

    ``labels[i]`` is the smallest position known to be connected to ``i``;
    starting from ``arange(n)``, calls with successive blocks of links give the
    components of all of them without keeping the links.
    """
    while len(a):
        left, right = labels[a], labels[b]
        open_links = left != right
        if not open_links.any():
            break
        a, b, left, right = a[open_links], b[open_links], left[open_links], right[open_links]
        smaller = np.minimum(left, right)
        np.minimum.at(labels, left, smaller)
        np.minimum.at(labels, right, smaller)
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels = shorter
    return labels


def connected(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (long columns ``a``, ``b``) to its component's smallest node.

    Returns ``node, root`` for the nodes that have a link to another node.  The
    large-star and small-star steps alternate: each links a node's neighbours to
    the smallest of them, so that every component shrinks to a star in a number
    of rounds that grows with the logarithm of its size.  Minima are aggregated
    before the shuffle, and a hub's links are split by the skew join.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                                               .alias("e")).select("e.a", "e.b")
        edges = stored(small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
