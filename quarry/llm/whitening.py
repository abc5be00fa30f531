"""Whitening of embeddings: leading components scaled to unit variance.

Spark adds up the covariance of all distinct vectors; its leading eigenvectors are then found by
contour integration.  The part of the spectrum that holds the wanted components is cut into
intervals.  For each of them, solves with the covariance shifted by complex points around the
interval, weighted by a quadrature rule, project a few random vectors onto the interval's
eigenvectors, and a Rayleigh-Ritz step in their span extracts these.  The number of eigenvalues
above a shift follows from the inertia of the shifted matrix, which tells where to cut and
whether an interval's eigenvectors are complete.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_dir

SCHEMA = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
          "identity_error double")
NODES = 12            # quadrature points on the upper half of a contour
PER_INTERVAL = 4      # eigenvalues wanted in one interval at most
ROUNDING = 1e-13      # relative to the largest eigenvalue


class Inertia:
    """Counts the eigenvalues of a symmetric matrix above any shift."""

    def __init__(self, matrix: np.ndarray):
        a = matrix.copy()
        # Reflections that keep the inertia bring the matrix to three diagonals.
        for k in range(len(a) - 2):
            x = a[k + 1:, k].copy()
            x[0] += np.copysign(np.linalg.norm(x), x[0])
            length = np.linalg.norm(x)
            if length > 0:
                x /= length
                a[k + 1:] -= 2 * np.outer(x, x @ a[k + 1:])
                a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ x, x)
        self.diagonal, self.beside = np.diag(a).copy(), np.diag(a, 1) ** 2
        self.size = float(np.abs(a).sum(axis=1).max())  # no eigenvalue is larger
        self.tiny = max(self.size, 1.0) * np.finfo(float).eps ** 2

    def above(self, shift: float) -> int:
        count, pivot = 0, 1.0
        for i, value in enumerate(self.diagonal):
            pivot = value - shift - (self.beside[i - 1] / pivot if i else 0.0)
            if abs(pivot) < self.tiny:
                pivot = -self.tiny
            count += pivot > 0
        return count


def _intervals(inertia: Inertia, low: float, high: float) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues) of intervals with few eigenvalues each, cut where no eigenvalue is near."""
    count = inertia.above(low) - inertia.above(high)
    if count == 0:
        return []
    if count <= PER_INTERVAL or high - low <= 1e3 * ROUNDING * inertia.size:
        return [(low, high, count)]
    cuts = low + (high - low) * np.array([0.5, 0.47, 0.53, 0.43, 0.57, 0.39, 0.61])
    margin = (high - low) / (8 * count)
    free = [cut for cut in cuts if inertia.above(cut - margin) == inertia.above(cut + margin)]
    cut = float(free[0] if free else cuts[0])
    return _intervals(inertia, cut, high) + _intervals(inertia, low, cut)


def _contour_eigenpairs(matrix: np.ndarray, low: float, high: float, count: int, size: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high`` and their eigenvectors as columns."""
    points, weights = np.polynomial.legendre.leggauss(NODES)
    middle, radius = (low + high) / 2, (high - low) / 2
    around = radius * np.exp(0.5j * np.pi * (points + 1))
    shifted = [(middle + z) * np.eye(len(matrix)) - matrix for z in around]
    width = min(len(matrix), 2 * count + 2)
    while True:
        basis = np.random.default_rng(0).standard_normal((len(matrix), width))
        for _ in range(50):
            projected = sum(w / 2 * (z * np.linalg.solve(s, basis)).real for w, z, s in zip(weights, around, shifted))
            span = np.linalg.qr(projected)[0]
            values, inner = np.linalg.eigh(span.T @ matrix @ span)
            basis = span @ inner
            inside = (values > low) & (values <= high)
            found, vectors = values[inside], basis[:, inside]
            if len(found) == count and np.abs(matrix @ vectors - vectors * found).max() <= ROUNDING * size:
                return found, vectors
        if width == len(matrix):
            raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but {len(found)} were found")
        width = min(len(matrix), 2 * width)  # some were missed: search a larger span


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors as columns.

    ``matrix`` is symmetric without negative eigenvalues.  Eigenvalues that are zero but for rounding don't count.
    """
    inertia = Inertia(matrix)
    least = 100 * len(matrix) * np.finfo(float).eps * inertia.size
    wanted = min(wanted, inertia.above(least))
    if wanted == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    low, high = least, 1.01 * inertia.size
    top = high
    while inertia.above(low) > wanted and high - low > ROUNDING * inertia.size:
        middle = (low + high) / 2
        low, high = (middle, high) if inertia.above(middle) >= wanted else (low, middle)
    pairs = [_contour_eigenpairs(matrix, *interval, inertia.size) for interval in _intervals(inertia, low, top)]
    values = np.concatenate([v for v, _ in pairs])
    vectors = np.concatenate([v for _, v in pairs], axis=1)
    order = np.argsort(-values)[:wanted]
    return values[order], vectors[:, order]


def _matrix(column: pa.ListArray, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _totals(vectors: DataFrame, length: int, measure: Callable[[np.ndarray], np.ndarray], dtype: type) -> np.ndarray:
    """``measure`` of blocks of ``vectors`` (x), added up; each task sends one number per entry."""

    def run(batches):
        total = sum(measure(_matrix(batch.column(0), length)) for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "total"])

    kind = "bigint" if dtype is np.int64 else "double"
    rows = vectors.select("x").mapInArrow(run, f"at bigint, total {kind}").groupBy("at").agg(F.sum("total")).collect()
    return np.array([total for _, total in sorted(rows)], dtype)


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Per vector and component: its whitened coordinate and what the component explains.

    ``vectors`` has (vec_id, embedding).  An entry c becomes the whole number x = floor(64 * c) + 1,000,000.
    The ``n`` distinct x-vectors define mean and covariance.  ``whitened`` is the centred vector along
    the component's unit eigenvector, over the root of its eigenvalue; ``explained`` is the eigenvalue's share of all
    variance.  ``deviation`` is the exact sum of (n * x - sum of x)^2, null beyond 64 bits.  ``identity_error`` is
    how far the covariance of the whitened distinct vectors is from the identity at most.

    Vectors that are null or hold nulls or non-finite numbers are left out, and so are those that differ in length
    from most others (of equally frequent lengths, the longest counts).  Repeated rows are all returned.  There are
    as many components as ``components`` asks for and the variance allows: without any, as for an empty table or a
    single distinct vector, the result is empty.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))  # NaN is larger than that
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = vectors.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("bigint"), x.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return spark.createDataFrame([], SCHEMA)
    length = lengths["length"]
    rows = rows.where(F.size("x") == length)
    folder = work_dir(spark, "whitening")
    rows.select("x").distinct().write.parquet(folder)
    fit = spark.read.parquet(folder)
    n = fit.count()
    sums = _totals(fit, length, lambda x: x.sum(axis=0), np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    covariance = _totals(fit, length, products, np.float64).reshape(length, length) / n
    values, axes = leading_eigenpairs((covariance + covariance.T) / 2, components)
    if not len(values):
        return spark.createDataFrame([], SCHEMA)
    scaled, explained = axes / np.sqrt(values), values / np.trace(covariance)

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([np.ones(len(x)), (n * x - sums) / n @ scaled])
        return white.T @ white

    measured = _totals(fit, length, moments, np.float64).reshape(len(values) + 1, -1) / n
    spread = measured[1:, 1:] - np.outer(measured[0, 1:], measured[0, 1:])
    identity_error = float(np.abs(spread - np.eye(len(values))).max())

    def run(batches):
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        for batch in batches:
            offsets = n * _matrix(batch.column(1), length) - sums
            white, k = offsets / n @ scaled, len(values)
            rough = (offsets.astype(float) ** 2).sum(axis=1)
            exact = (offsets ** 2).sum(axis=1).tolist()
            for i in np.flatnonzero(rough > 2.0 ** 62):  # near the end of 64 bits, numpy may have wrapped around
                total = sum(int(o) ** 2 for o in offsets[i])
                exact[i] = total if total < 2 ** 63 else None
            at = np.repeat(np.arange(len(batch)), k)
            yield pa.record_batch([
                batch.column(0).take(pa.array(at)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(at), n)), pa.array(exact, pa.int64()).take(pa.array(at)), pa.array(white.ravel()),
                pa.array(np.tile(explained, len(batch))), pa.array(np.full(len(at), identity_error))], names=names)

    return rows.mapInArrow(run, SCHEMA)
