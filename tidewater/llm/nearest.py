"""Approximate nearest neighbours with balanced posting lists.

Centroids come from splitting a bounded sample again and again into a few
clusters until all are of similar size.  Every vector is filed in the list of its
nearest centroid, and in the lists of others that are almost as near, so that
vectors at a boundary are found from either side.  For this it is compared with
all centroids, since no query finds a vector that is missing from its nearest lists.
A query reads the lists whose centroids are not much farther than its nearest one,
found by walking an in-memory graph that links each centroid to its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import stored, usable_vector

#: Vectors sampled for the centroids at most, and those of one list on average as long as the sample allows.
SAMPLE = 100_000
LIST = 1000
SAMPLED_PER_LIST = 40
#: Lists of a boundary vector at most, and how much farther than the nearest centroid theirs may be.
COPIES = 4
BOUNDARY = 1.03
#: How much farther than the nearest centroid the lists of a query may be.
SEARCH = 1.2
#: Lists that a query looks at in the graph at most.
BEAM = 512
#: Rows of a list that one task compares.
BLOCK = 4000


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of ``a`` and ``b``."""
    return np.maximum((a**2).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b**2).sum(axis=1), 0)


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 5) -> np.ndarray:
    """Centroids of about ``lists`` clusters, none much larger than the others."""
    random = np.random.default_rng(seed)
    todo, done, most = [sample], [], len(sample) / lists
    while todo:
        part = todo.pop()
        if len(part) <= 1.5 * most:
            done.append(part.mean(axis=0))
            continue
        ways = int(min(8, max(2, round(len(part) / most))))
        centres = part[random.choice(len(part), ways, replace=False)]
        for _ in range(8):
            nearest = distances(part, centres).argmin(axis=1)
            centres = np.stack([part[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(ways)])
        parts = [part[nearest == k] for k in range(ways) if (nearest == k).any()]
        if len(parts) == 1:  # equal vectors cannot be split
            done.append(part.mean(axis=0))
        else:
            todo += parts
    return np.unique(np.stack(done), axis=0)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and distances of the ``most`` centroids nearest to each vector, nearest first."""
    far = distances(vectors, centroids)
    ids = np.argpartition(far, most - 1, axis=1)[:, :most]
    ids = np.take_along_axis(ids, np.take_along_axis(far, ids, axis=1).argsort(axis=1, kind="stable"), axis=1)
    return ids, np.sqrt(np.take_along_axis(far, ids, axis=1))


class CentroidGraph:
    """Best-first search for the centroids nearest to many vectors at once."""

    def __init__(self, centroids: np.ndarray, degree: int = 16, seed: int = 9):
        self.centroids, count = centroids, len(centroids)
        random = np.random.default_rng(seed)
        near = np.concatenate([distances(centroids[at: at + 512], centroids).argsort(axis=1)[:, 1: degree + 1]
                               for at in range(0, count, 512)])
        # A few far links keep every centroid within reach; a repeated link becomes one to the centroid itself.
        links = np.concatenate([near, random.integers(0, count, (count, 4))], axis=1)
        for k in range(near.shape[1], links.shape[1]):
            known = (links[:, :k] == links[:, k: k + 1]).any(axis=1)
            links[known, k] = np.flatnonzero(known)
        self.links = links
        self.entries = np.unique(np.linspace(0, count - 1, 16).astype(int))

    def search(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of up to ``beam`` nearest centroids, nearest first (infinite where none)."""
        rows = np.arange(len(vectors))[:, None]
        ids = np.broadcast_to(self.entries, (len(vectors), len(self.entries))).copy()
        far = distances(vectors, self.centroids[self.entries])
        walked = np.zeros(ids.shape, bool)
        while True:
            open_far = np.where(walked, np.inf, far)
            step = open_far.argmin(axis=1)
            if not np.isfinite(open_far[rows[:, 0], step]).any():
                break
            walked[rows[:, 0], step] = True
            new = self.links[ids[rows[:, 0], step]]
            new_far = ((self.centroids[new] - vectors[:, None]) ** 2).sum(axis=2)
            new_far[(new[:, :, None] == ids[:, None]).any(axis=2)] = np.inf
            ids, far = np.concatenate([ids, new], axis=1), np.concatenate([far, new_far], axis=1)
            walked = np.concatenate([walked, ~np.isfinite(new_far)], axis=1)
            order = far.argsort(axis=1, kind="stable")[:, :beam]
            ids, far, walked = ids[rows, order], far[rows, order], walked[rows, order]
        return ids, np.sqrt(far)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id",
            embedding: str = "embedding") -> DataFrame:
    """The ``k`` vectors found nearest to each query (rows of the same table), by Euclidean distance.

    Returns ``query_id, rank, vec_id, score``: ranks from 1, ties to the smaller
    vec_id, the distance in double precision.  A query is no neighbour of itself.
    Vectors that are null, zero or hold null or non-finite components take no part,
    nor do vectors of other lengths than most.  With ``k`` candidates or fewer, a
    query gets all of them.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v")).where(
            usable_vector("v"))

    rows = stored(prepared(vectors), "search-vectors")
    sizes = rows.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    result = "query_id long, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims, total = sizes
    rows = rows.where(F.size("v") == dims)
    chance = F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = np.stack(rows.where(chance <= SAMPLE / total).select("v").toPandas()["v"])
    lists = max(1, min(total // LIST, len(sample) // SAMPLED_PER_LIST))
    graph = CentroidGraph(balanced_centroids(sample, lists))

    def filed(ratio: float, most: int, sizes: np.ndarray | None = None):
        """Lists within ``ratio`` of the nearest; with ``sizes``, more of them until they hold over ``k`` vectors."""
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for at in range(0, len(frame), 512):
                    part = frame.iloc[at: at + 512]
                    v = np.stack(part["v"])
                    ids, far = nearest_centroids(v, graph.centroids, most) if sizes is None else graph.search(v, most)
                    near = far <= ratio * far[:, :1]
                    near[:, 0] = True
                    if sizes is not None:
                        near |= np.cumsum(sizes[ids], axis=1) - sizes[ids] <= k
                    row, place = np.nonzero(near & np.isfinite(far))
                    yield part.iloc[row].assign(list=ids[row, place], home=place == 0)
        return run

    schema = "vec_id long, v array<double>, list int, home boolean"
    count = len(graph.centroids)
    postings = stored(rows.mapInPandas(filed(BOUNDARY, min(COPIES, count)), schema), "postings")
    sizes = np.zeros(count, np.int64)
    for number, homes in postings.where("home").groupBy("list").count().collect():  # one row per list
        sizes[number] = homes
    counts = stored(postings.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")), "posting-sizes")
    asked = prepared(queries).where(F.size("v") == dims).mapInPandas(filed(SEARCH, min(BEAM, count), sizes), schema)
    asked = asked.join(counts, "list").select("list", "vec_id", "v", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("block"))
    blocks = postings.join(counts.toDF("list", "of"), "list").select(
        "list", "vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.col("of")).cast("int").alias("block"))

    def compare(query: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if query.empty or part.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        part = part.sort_values("vec_id")
        ids, found = part["vec_id"].to_numpy(), []
        v = np.stack(part["v"])
        for query_id, q in zip(query["vec_id"], query["v"]):
            score = np.sqrt(((v - q) ** 2).sum(axis=1))
            score[ids == query_id] = np.inf
            # Ties go to the smaller vec_id, as the rows are in that order.
            best = np.argsort(score, kind="stable")[:k]
            best = best[np.isfinite(score[best])]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": score[best]}))
        return pd.concat(found)

    found = asked.groupBy("list", "block").cogroup(blocks.groupBy("list", "block")).applyInPandas(compare, result).distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
