"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Vectors are compared only within their label.  Spherical k-means divides each
label's directions into cells.  A partner of a vector can lie in another cell only
if the vector is close enough to the boundary between the two, which follows from
the least cosine and the centroids; such vectors also visit the other cell (the
one with the smaller number of the two), so no pair is lost at a boundary.  Within
a cell, blocks of vectors are multiplied with each other, and only the number of
links and a spanning star of each group leave a task, never the pairs.

Equal vectors are compared once, as one vector with a number of copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import stored, usable_vector
from tidewater.llm.links import connected, join_labels

#: Vectors in a cell and in a block on average, sampled vectors per cell, and cells over all labels at most.
CELL = 4000
BLOCK = 2000
SAMPLE = 50
MOST_CELLS = 20_000
ROUNDS = 10
#: Vectors that are compared with all centroids at once.
ROWS = 512


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_centroids(directions: np.ndarray, cells: int, seed: int = 3) -> np.ndarray:
    """Unit centroids of at most ``cells`` groups of unit vectors."""
    random = np.random.default_rng(seed)
    centroids = directions[random.choice(len(directions), min(cells, len(directions)), replace=False)]
    for _ in range(ROUNDS):
        cell = np.concatenate([(directions[at: at + ROWS] @ centroids.T).argmax(axis=1) for at in range(0, len(directions), ROWS)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, cell, directions)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return np.unique(centroids, axis=0)


def visited_cells(directions: np.ndarray, cells: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which cells each unit vector belongs to: its own, and those of smaller numbers in which a partner may lie.

    Yields the vectors' places, their cells and whether they only visit them, for
    ``ROWS`` vectors at a time, so that memory grows with the number of cells alone.
    """
    for at in range(0, len(directions), ROWS):
        near = directions[at: at + ROWS] @ cells.T
        home = near.argmax(axis=1)
        apart = np.sqrt(np.maximum(2 - 2 * (cells[home] @ cells.T), 0))  # between unit centroids
        behind = near[np.arange(len(near)), home][:, None] - near
        # The last term covers rounding in ``apart``; it lets a few more vectors visit, never fewer.
        row, cell = np.nonzero((behind <= reach * apart + 1e-7) & (np.arange(len(cells)) <= home[:, None]))
        yield at + row, cell, cell != home[row]


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding",
                    label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine (in double precision) is at least ``least_cosine``.

    Returns ``vec_id, n_links, component_id, kept`` with one row per input row: the
    number of other vectors linked directly, the smallest vec_id that links reach,
    and whether the vector is its group's representative.  Vectors that are null,
    zero or hold null or non-finite components, and those without a label, link
    with nothing; so do vectors of different lengths.  Rows that repeat a vec_id are
    vectors of their own.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"),
                          F.col(embedding).cast("array<double>").alias("v"))
    usable = stored(rows.where(usable_vector("v") & F.col("label").isNotNull()).withColumns(
        {"h1": F.xxhash64("v"), "h2": F.xxhash64(F.lit("v"), "v"), "dims": F.size("v")}), "vectors")
    same = ["label", "dims", "h1", "h2"]
    distinct = stored(usable.groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                                                F.any_value("v").alias("v")), "distinct-vectors")
    links = stored(_compared(distinct, least_cosine), "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (distinct.drop("v").join(counts, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
             .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "id").alias("component_id")))
    linked = usable.select("vec_id", *same).join(found, same).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable_vector("v") | F.col("label").isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _compared(distinct: DataFrame, least_cosine: float) -> DataFrame:
    """``id, root, links``: per task and vector, its links and the first vector of its group there."""
    groups = distinct.groupBy("label", "dims").agg(F.count("*").alias("n"))
    share = F.greatest(F.lit(float(CELL)), F.lit(distinct.count() / MOST_CELLS))
    sized = groups.withColumn("cells", F.ceil(F.col("n") / share).cast("int"))
    chance = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = distinct.join(sized, ["label", "dims"]).where(
        (F.col("cells") > 1) & (chance < F.col("cells") * SAMPLE / F.col("n"))).select("label", "dims", "cells", "v")

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        centroids = spherical_centroids(unit(np.stack(frame["v"])), int(frame["cells"].iloc[0]))
        return pd.DataFrame({"label": frame["label"].iloc[0], "dims": frame["dims"].iloc[0], "centroid": list(centroids)})

    kind = dict(distinct.dtypes)["label"]
    # At most MOST_CELLS centroids and a few more, whatever the number of vectors.
    fitted = sample.groupBy("label", "dims").applyInPandas(fit, f"label {kind}, dims int, centroid array<double>").toPandas()
    centroids = {key: np.stack(part["centroid"]) for key, part in fitted.groupby(["label", "dims"])}
    reach = math.sqrt(max(0.0, 1 - least_cosine**2)) + 1e-9

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, part in frame.groupby(["label", "dims"]):
                cells = centroids.get(key)
                if cells is None:
                    yield part.assign(cell=0, visits=False)
                    continue
                for row, cell, visits in visited_cells(unit(np.stack(part["v"])), cells, reach):
                    yield part.iloc[row].assign(cell=cell, visits=visits)

    columns = distinct.select("label", "dims", "id", "copies", "v")
    schema = f"label {kind}, dims int, id long, copies long, v array<double>, cell int, visits boolean"
    dealt = stored(columns.mapInPandas(deal, schema), "vector-cells")
    # Blocks of a large cell meet in pairs, each pair in a task of its own.
    blocks = dealt.groupBy("label", "dims", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    paired = dealt.join(blocks, ["label", "dims", "cell"]).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id", ignore_index=True)
        directions, copies = unit(np.stack(frame["v"])), frame["copies"].to_numpy()
        block, visits = frame["own"].to_numpy(), frame["visits"].to_numpy()
        within = frame["low"].iloc[0] == frame["high"].iloc[0]
        counts, labels = np.zeros(len(frame), np.int64), np.arange(len(frame))
        for at in range(0, len(frame), 512):
            linked = directions[at: at + 512] @ directions.T >= least_cosine
            rows = np.arange(at, at + len(linked))
            linked[rows - at, rows] = False
            linked &= ~(visits[rows][:, None] & visits[None])
            if not within:
                linked &= block[rows][:, None] != block[None]
            counts[rows] = linked @ copies
            a, b = np.nonzero(linked)
            labels = join_labels(labels, a + at, b)
        some = counts > 0
        ids = frame["id"].to_numpy()
        return pd.DataFrame({"id": ids[some], "root": ids[labels[some]], "links": counts[some]})

    return (paired.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
            .groupBy("label", "dims", "cell", "low", "high").applyInPandas(compare, "id long, root long, links long"))
