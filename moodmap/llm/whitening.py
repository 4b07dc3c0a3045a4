"""Whitening of vectors: uncorrelated components of variance one, from an accurate eigendecomposition.

Vectors hold whole numbers (fixed-point entries), so that sums and the
scatter are exact whatever the order in which tasks add them up. The centred
scatter is factored by pivoted Cholesky decomposition, and one-sided Jacobi
rotations make the factor's columns orthogonal: their norms give the
eigenvalues, also the small ones, to high relative accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "vec_id long, component int, deviation long, whitened double"
#: Vectors in a batch of results; bounds a task's memory.
ROWS = 2000


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``F`` with ``F @ F.T == matrix``: a triangular factor, rows in the matrix's order, a column per rank."""
    rest = matrix.copy()
    limit = len(rest) * np.finfo(float).eps * max(rest.diagonal().max(initial=0), 0)
    columns = []
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= limit:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0  # exactly, so that no pivot comes twice
        columns.append(column)
    return np.array(columns).reshape(-1, len(rest)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, which leaves ``factor @ factor.T`` as it is.

    A round rotates disjoint pairs at once; the rounds of a sweep meet every pair.
    """
    a = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order = np.arange(a.shape[1])
    for _ in range(sweeps):
        rotated = False
        for _ in range(len(order) - 1):
            p, q = order[:len(order) // 2], order[:len(order) // 2 - 1:-1]
            left, right = a[:, p], a[:, q]
            alpha, beta, gamma = (np.einsum("ij,ij->j", x, y) for x, y in ((left, left), (right, right), (left, right)))
            turn = np.abs(gamma) > 1e-15 * np.sqrt(alpha * beta)
            if turn.any():
                rotated = True
                zeta = (beta - alpha)[turn] / (2 * gamma[turn])
                tangent = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta))
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                x, y = left[:, turn], right[:, turn]
                a[:, p[turn]], a[:, q[turn]] = cosine * x - sine * y, sine * x + cosine * y
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not rotated:
            break
    return a


def eigenpairs(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above 0, falling, at most ``most`` of them, and their unit eigenvectors as rows."""
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    values = np.square(turned).sum(axis=0)
    best = [k for k in np.argsort(-values, kind="stable")[:most] if values[k] > 0]
    return values[best], (turned[:, best] / np.sqrt(values[best])).T


@dataclass(frozen=True)
class Whitening:
    """Number of vectors, sums by dimension, covariance's trace, eigenvalues, and eigenvectors as rows."""

    n: int
    sums: list[int]
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    def centred(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Differences from the mean rounded down, as whole numbers, and what the rounding left of it, times n."""
        return rows - np.array([s // self.n for s in self.sums]), np.array([s % self.n for s in self.sums])

    def project(self, rows: np.ndarray) -> np.ndarray:
        """The whitened components of each row."""
        apart, rest = self.centred(rows)
        return (apart - rest / self.n) @ self.vectors.T / np.sqrt(self.values)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Exact squared distances from the mean, times n squared; None where a 64-bit number can't hold it."""
        apart, rest = self.centred(rows)
        furthest = self.n * (int(np.abs(apart).max(initial=0)) + 1)
        if furthest ** 2 * max(1, len(self.sums)) < 2 ** 63:
            return np.square(self.n * apart - rest).sum(axis=1).tolist()
        exact = np.square(self.n * apart.astype(object) - rest).sum(axis=1)
        return [d if d < 2 ** 63 else None for d in exact]


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_scatter(vectors: DataFrame, centre: list[int]) -> np.ndarray:
    """Sums of products of centred entries, as Python integers."""
    upper = np.triu_indices(len(centre))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)), object)
        for batch in batches:
            rows = _matrix(batch.column(0)) - np.array(centre)
            # Doubles add whole numbers below 2**53 exactly, and fast.
            fits = int(np.abs(rows).max(initial=0)) ** 2 * len(rows) < 2 ** 53
            part = (lambda x: x.T @ x)(rows.astype(float if fits else object))
            total = total + (part.astype(np.int64) if fits else part).astype(object)
        yield pa.record_batch([pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()),
                               pa.array([Decimal(int(s)) for s in total[upper]], pa.decimal128(38))], ["i", "j", "s"])

    found = vectors.select("x").mapInArrow(products, "i int, j int, s decimal(38,0)").groupBy("i", "j").agg(F.sum("s").alias("s"))
    scatter = np.zeros((len(centre), len(centre)), object)
    for i, j, s in found.collect():
        scatter[i, j] = scatter[j, i] = int(s)
    return scatter


def usable(vectors: DataFrame) -> DataFrame:
    """``vectors`` whose ``x`` is as long as most; empty ones, and those null or with a null entry, are left out."""
    vectors = vectors.where(F.col("x").isNotNull() & (F.size("x") > 0) & ~F.exists("x", lambda c: c.isNull()))
    common = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.where(F.size("x") == (common["size"] if common else 0))


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn from all vectors; each must be ``usable``. None if there are none.

    Two passes: sums, then products of centred entries. The driver gets one
    number for each pair of dimensions.
    """
    sums = vectors.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.count("c").alias("n"), F.sum("c").alias("s"))
    rows = sorted(sums.collect())
    if not rows:
        return None
    n, sums = rows[0]["n"], [r["s"] for r in rows]
    scatter = _exact_scatter(vectors, [s // n for s in sums])
    rest = np.array([s % n for s in sums], object)
    # The mean isn't whole; taking its fraction out in whole numbers keeps all digits.
    covariance = ((n * scatter - np.outer(rest, rest)) / (n * n)).astype(float)
    return Whitening(n, sums, float(np.trace(covariance)), *eigenpairs(covariance, components))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity, measured on all of them."""
    size = len(model.values)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = model.project(_matrix(batch.column(0)))
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["at", "s"])

    found = vectors.select("x").mapInArrow(products, "at long, s double").groupBy("at").agg(F.sum("s").alias("s"))
    error = F.abs(F.col("s") / model.n - F.when(F.col("at") % (size + 1) == 0, 1.0).otherwise(0.0))
    return found.agg(F.max(error)).first()[0] or 0.0


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project vectors on their principal components, scaled to variance one.

    ``vectors`` holds vec_id and x, an array of whole numbers. Vectors that are
    null or empty, hold a null, or differ in length from most are left out.
    Repeated rows count as often as they occur, and other columns are ignored.
    An empty table gives an empty result.

    Returns one row per vector and component, numbered from 1 by falling
    eigenvalue; components without variance, up to rounding, are left out: vec_id, component, n
    (vectors), deviation (exact: n squared times the squared distance from the
    mean; null if too large for 64 bits), whitened, explained (share of all
    variance), identity_error (see there).
    """
    vectors = usable(vectors.select(F.col("vec_id").cast("long"), F.col("x").cast("array<long>")))
    model = fit_whitening(vectors, components)
    size = len(model.values) if model else 0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows if model else 0, ROWS):
                part = batch.slice(at, ROWS)
                rows = _matrix(part.column(1))
                repeat = pa.array(np.repeat(np.arange(len(rows)), size))
                yield pa.record_batch([part.column(0).take(repeat), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows))),
                                       pa.array(model.deviations(rows), pa.int64()).take(repeat),
                                       pa.array(model.project(rows).ravel())], ["vec_id", "component", "deviation", "whitened"])

    explained = F.array(*[F.lit(float(v)) for v in (model.values / model.trace if model else [0.0])])
    return vectors.mapInArrow(project, _ROW).select(
        "vec_id", "component", F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(explained, F.col("component")).alias("explained"),
        F.lit(identity_error(vectors, model) if model else 0.0).alias("identity_error"))
