"""Embedding whitening: leading components with equal variance and no correlation.

The covariance of all distinct vectors is summed by Spark; only this matrix, whose
size depends on the vectors' length alone, reaches the driver.  There its leading
eigenvalues are found one by one: the signs of the pivots of a shifted matrix tell how
many eigenvalues lie above the shift, which isolates each in an interval of its own,
Rayleigh quotient iteration then converges to it in a few steps, and two more
counts prove that it has the right number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import stored

#: Entries of this size or more, and infinite ones, make a vector unusable.
TOO_LARGE = float(1 << 40)
EPSILON = float(np.finfo(float).eps)


def fixed_point(embedding: str, steps: int, base: int = 0) -> Column:
    """A vector as whole numbers of ``1 / steps`` above ``-base``; null if an entry is null, not finite or too large.

    Sums of whole numbers are exact, so they don't depend on the order of the rows.
    """
    vector = F.col(embedding).cast("array<double>")
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE))
    return F.when(whole, F.transform(vector, lambda c: F.floor(c * steps) + base))


def whiten(vectors: DataFrame, components: int = 16, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Project vectors of whole numbers on their leading components, scaled to variance 1.

    The components are those of the distinct vectors, so that copies don't weigh more.
    Returns one row per vector and component: ``vec_id``, ``component`` (from 1),
    ``n`` (distinct vectors), ``deviation`` (sum of the squares of ``n`` times the
    vector less the sum of all, null if a long can't hold it), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``, the
    largest difference between the covariance of all whitened vectors and the identity.

    Null and empty vectors are left out, and so are those of another length than most.
    Vectors that vary in fewer directions than ``components`` have fewer of them, and
    equal vectors none.
    """
    rows = stored(vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<bigint>").alias("x")).where("size(x) > 0"),
                  "vectors")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dims = lengths["size"] if lengths else 1
    rows = rows.where(F.size("x") == dims)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n, sums = _totals(fit, dims)
    mean = np.array([s / n for s in sums]) if n else np.zeros(dims)
    covariance = _second_moments(fit, lambda x: x - mean, dims) / max(n, 1)
    values, axes = leading_components(covariance, components)
    scaled = axes / np.sqrt(values)
    kept = len(values)
    error = np.abs(_second_moments(fit, lambda x: (x - mean) @ scaled, kept) / n - np.eye(kept)).max() if kept else 0.0
    wrapped = np.array([(s + (1 << 63)) % (1 << 64) - (1 << 63) for s in sums], dtype=np.int64)

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        x = _matrix(x, dims)
        # Long arithmetic wraps around, so the total is exact wherever a long can hold it.
        apart = x * np.int64(n) - wrapped
        exact = pd.Series((apart * apart).sum(axis=1), dtype="Int64")
        fits = ((x - mean) ** 2).sum(axis=1) * float(n) ** 2 < 9.2e18
        return pd.DataFrame({"deviation": exact.where(fits), "whitened": list((x - mean) @ scaled)})

    shares = F.array(*[F.lit(float(v)) for v in values / max(np.trace(covariance), EPSILON)]).cast("array<double>")
    return rows.select("vec_id", project("x").alias("p")).select(
        "vec_id", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"))


def _matrix(x: pd.Series, dims: int) -> np.ndarray:
    return np.stack(x.to_list()) if len(x) else np.empty((0, dims), dtype=np.int64)


def _totals(fit: DataFrame, dims: int) -> tuple[int, list[int]]:
    """Number of vectors and their exact sum in each dimension."""
    sums = fit.select(F.posexplode("x").alias("place", "x")).groupBy("place").agg(
        F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("s")).orderBy("place").collect()
    return (sums[0]["n"], [int(r["s"]) for r in sums]) if sums else (0, [0] * dims)


def _second_moments(fit: DataFrame, change, size: int) -> np.ndarray:
    """Sum of the outer products of all changed vectors with themselves; tasks return one matrix each, Spark adds them."""
    dims_of = lambda batch: len(batch["x"].iloc[0])

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                changed = change(_matrix(batch["x"], dims_of(batch)).astype(float))
                total += changed.T @ changed
        yield pd.DataFrame({"place": np.arange(size * size), "value": total.ravel()})

    found = np.zeros(size * size)
    for row in fit.mapInPandas(products, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
        found[row["place"]] = row["value"]
    return found.reshape(size, size)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``.

    The shifted matrix is factored as L D L' with D made of blocks of one or two rows;
    it has as many positive eigenvalues as D.  The largest entry left leads each step.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        i, j = np.unravel_index(np.abs(a).argmax(), a.shape)
        largest = abs(a[i, j])
        if largest == 0:
            break
        if diagonal.max() >= 0.64 * largest:
            block = [int(diagonal.argmax())]
            above += a[block[0], block[0]] > 0
        else:  # such a block has one positive and one negative eigenvalue
            block = [int(i), int(j)]
            above += 1
        rest = np.delete(np.arange(len(a)), block)
        left = a[np.ix_(rest, block)]
        a = a[np.ix_(rest, rest)] - left @ np.linalg.solve(a[np.ix_(block, block)], left.T)
    return int(above)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding can't tell from zero are left out.  Each sign is such that
    the entry of largest size is positive.
    """
    size = len(matrix)
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    slack = 8 * size * EPSILON * norm
    if norm == 0:
        return np.zeros(0), np.zeros((size, 0))
    counts = {2 * norm: 0, slack: eigenvalues_above(matrix, slack)}
    values, axes = [], np.zeros((size, 0))
    for number in range(1, min(count, counts[slack]) + 1):
        value, axis = _component(matrix, number, counts, axes, slack)
        values.append(value)
        axes = np.column_stack([axes, axis * np.sign(axis[np.abs(axis).argmax()])])
    return np.array(values), axes


def _component(matrix: np.ndarray, number: int, counts: dict[float, int], found: np.ndarray, slack: float) -> tuple[float, np.ndarray]:
    """The eigenvalue of the given number and its eigenvector, apart from those ``found``."""
    random = np.random.default_rng(number)
    while True:
        low = max(s for s, c in counts.items() if c >= number)
        high = min(s for s, c in counts.items() if c < number)
        middle = (low + high) / 2
        alone = counts[low] == number and counts[high] == number - 1
        if alone or high - low <= slack:
            value, axis = _rayleigh(matrix, middle, random.normal(size=len(matrix)), found)
            if low - slack <= value <= high + slack and _certain(matrix, value, number, slack):
                return value, axis
            if high - low <= slack / 4:
                raise ArithmeticError(f"component {number} can't be told from its neighbours")
        counts[middle] = eigenvalues_above(matrix, middle)


def _certain(matrix: np.ndarray, value: float, number: int, slack: float) -> bool:
    return eigenvalues_above(matrix, value - slack) >= number > eigenvalues_above(matrix, value + slack)


def _rayleigh(matrix: np.ndarray, start: float, axis: np.ndarray, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration, begun with two steps at the fixed shift ``start``."""
    identity, shift = np.eye(len(matrix)), start
    best, least = axis, np.inf
    for step in range(12):
        try:
            axis = np.linalg.solve(matrix - shift * identity, axis)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            axis = np.linalg.solve(matrix - (shift * (1 + 4 * EPSILON) + EPSILON) * identity, axis)
        for _ in range(2):
            axis = axis - found @ (found.T @ axis)
            axis = axis / np.linalg.norm(axis)
        value = float(axis @ matrix @ axis)
        residual = float(np.linalg.norm(matrix @ axis - value * axis))
        if residual < least:
            best, least = axis, residual
        elif step > 3:
            break
        if step > 0:
            shift = value
    return float(best @ matrix @ best), best
