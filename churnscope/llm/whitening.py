"""Whiten vectors: project them on the leading components of their covariance, each scaled to variance one.

Signs of the pivots of shifted LDL' factors count the eigenvalues above the shift. Bisection by
these counts isolates each leading eigenvalue, Rayleigh quotient iteration finds it from there
with cubic convergence, and counts right above and below it certify its number. The covariance
is made tridiagonal first, which keeps its eigenvalues, so that a count is one pass over a diagonal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.common import checkpointed, read_table

GRID_STEPS, GRID_OFFSET = 64, 1_000_000
LARGEST = 2.0**40  # entries beyond this have no place on the grid
EPSILON = float(np.finfo(float).eps)


def on_grid(vector: str) -> Column:
    """The entries as whole numbers: steps of 1/64, moved up so that usual ones are positive."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * GRID_STEPS) + GRID_OFFSET)


def finite(vector: str) -> Column:
    """Whether a vector has entries and all of them are finite numbers that fit on the grid."""
    value = F.col(vector)
    return value.isNotNull() & (F.size(value) > 0) & F.forall(value, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))


def tridiagonal(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """The diagonal, and the squares beside it, of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        if not mirror[1:].any():
            continue
        mirror /= np.abs(mirror).max()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror /= np.linalg.norm(mirror)
        a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
    return np.diag(a).tolist(), (np.diag(a, 1) ** 2).tolist()


def eigenvalues_above(shift: float, diagonal: list[float], squares: list[float], tiny: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix's LDL' factors."""
    pivot, count = 1.0, 0
    for value, square in zip(diagonal, [0.0, *squares], strict=True):
        pivot = value - shift - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def rayleigh_iteration(matrix: np.ndarray, near: float, found: np.ndarray, slack: float) -> tuple[float, np.ndarray]:
    """The eigenvalue closest to ``near`` and its unit vector, at right angles to those in ``found``."""
    def towards(shift: float, vector: np.ndarray) -> np.ndarray:
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + slack) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        return vector / np.linalg.norm(vector)

    vector = np.random.default_rng(13).normal(size=len(matrix))
    for _ in range(3):  # steps with a fixed shift choose the eigenvalue, the others refine it
        vector = towards(near, vector)
    value = vector @ matrix @ vector
    for _ in range(8):
        if np.linalg.norm(matrix @ vector - value * vector) <= slack / 8:
            break
        vector = towards(value, vector)
        value = vector @ matrix @ vector
    return value, vector


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues, falling, and their unit vectors as columns.

    Directions without variance are left out. Equal eigenvalues get vectors at right angles.
    """
    size = len(covariance)
    top = np.abs(covariance).sum(1).max(initial=0)
    diagonal, squares = tridiagonal(covariance)
    slack = 8 * size * EPSILON * top

    def above(shift: float) -> int:
        return eigenvalues_above(shift, diagonal, squares, max(EPSILON**2 * top, 1e-300))

    values, vectors = [], np.zeros((size, 0))
    for number in range(1, min(count, above(slack) if top else 0) + 1):
        low, high = slack, top + slack
        while True:
            while above(low) - above(high) > 1 and high - low > slack:
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= number else (low, middle)
            value, vector = rayleigh_iteration(covariance, (low + high) / 2, vectors, slack)
            if high - low <= slack or above(value - slack) >= number > above(value + slack):
                break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


@dataclass(frozen=True)
class Whitener:
    """What whitens the vectors of one length: their number and sums, and the components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    def apply(self, points: np.ndarray) -> pd.DataFrame:
        centre = self.sums // self.n
        apart = self.n * (points - centre) - (self.sums - self.n * centre)  # n times the distance from the mean, exactly
        if (apart.astype(float) ** 2).sum(1).max(initial=0) < 2.0**62:
            deviation = (apart**2).sum(1).tolist()
        else:
            deviation = [d if d < 2**63 else None for d in (apart.astype(object) ** 2).sum(1)]
        return pd.DataFrame({
            "n": self.n, "deviation": pd.Series(deviation, dtype=object), "whitened": list(apart / self.n @ self.vectors / np.sqrt(self.values)),
            "explained": [self.values / (self.trace or 1)] * len(points), "identity_error": self.identity_error,
        })


def by_length(column: pd.Series) -> Iterator[tuple[int, pd.Index, np.ndarray]]:
    """The vectors of each length as a matrix, with the places they come from."""
    for size, part in column.groupby(column.map(len)):
        yield int(size), part.index, np.stack(part.to_numpy())


def summed(points: DataFrame, cells: Callable[[int, np.ndarray], np.ndarray], kind: str) -> pd.DataFrame:
    """Sums over all points of a matrix that ``cells`` gives for those of one length: (size, cell, n, total)."""

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[int, np.ndarray]] = {}
        for frame in frames:
            for size, _, block in by_length(frame["point"]):
                n, total = held.get(size, (0, 0))
                held[size] = n + len(block), total + cells(size, block)
        for size, (n, total) in held.items():
            yield pd.DataFrame({"size": size, "cell": np.arange(total.size), "n": n, "total": total.ravel()})

    parts = points.mapInPandas(partial, f"size int, cell int, n long, total {kind}")
    return parts.groupBy("size", "cell").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("size", "cell").toPandas()


def fit_whiteners(points: DataFrame, count: int) -> dict[int, Whitener]:
    """A whitener for each length of vector, fitted to the distinct rows of ``points``.

    Only sums leave the executors: one number per dimension, then one per pair of dimensions.
    """
    distinct = checkpointed(points.select("point").distinct())
    lists = {int(size): (int(part["n"].iloc[0]), part["total"].to_numpy()) for size, part in summed(distinct, lambda _, block: block.sum(0), "long").groupby("size")}

    def products(size: int, block: np.ndarray) -> np.ndarray:
        n, sums = lists[size]
        centred = (block - sums // n) - (sums % n) / n
        return centred.T @ centred

    fitted = {}
    for size, part in summed(distinct, products, "double").groupby("size"):
        n, sums = lists[int(size)]
        covariance = part["total"].to_numpy().reshape(size, size) / n
        covariance = (covariance + covariance.T) / 2
        values, vectors = leading_components(covariance, count)
        scaled = vectors / np.sqrt(values)
        error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0)
        fitted[int(size)] = Whitener(n, sums, values, vectors, float(np.trace(covariance)), float(error))
    return fitted


def whiten(vectors: DataFrame, count: int = 16) -> DataFrame:
    """The rows of ``vectors`` with a column ``white``: a struct of what whitening gives.

    ``vector`` holds numbers, which are put on a grid of whole numbers first. Mean and covariance
    are those of the distinct vectors, ``n`` of them, so copies weigh nothing. ``whitened`` has the
    projections on up to ``count`` components, by falling variance, and ``explained`` their shares
    of it; there are fewer where the vectors vary in fewer directions, and none for a single
    vector. ``deviation`` is the exact squared distance of n x vector from the sum of all (null
    beyond 64 bits), ``identity_error`` the largest error in the covariance of ``whitened``.
    Vectors of different length are whitened apart. Rows whose vector is null, empty or holds
    null, non-finite or huge entries (2^40 or more) are left out.
    """
    sound = vectors.where(finite("vector"))
    fitted = vectors.sparkSession.sparkContext.broadcast(fit_whiteners(sound.select(on_grid("vector").alias("point")), count))

    @F.pandas_udf("n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
    def white(point: pd.Series) -> pd.DataFrame:
        parts = [fitted.value[size].apply(block).set_index(at) for size, at, block in by_length(point)]
        return pd.concat(parts).reindex(point.index) if parts else pd.DataFrame(columns=["n", "deviation", "whitened", "explained", "identity_error"])

    return sound.withColumn("white", white(on_grid("vector")))


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per embedding and component: the whitened value and how far it can be trusted."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    white = whiten(vectors).select("vec_id", "white.*")
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return white.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )
