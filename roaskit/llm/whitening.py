"""Whitening of embeddings: decorrelated components of equal variance.

The covariance comes from variances alone, by polarisation: the covariance of two
dimensions is half of what the variance of their sum exceeds their own variances by.
Tasks add up the squares of centred whole numbers for every dimension and every sum
of two dimensions. These sums are exact, so the differences lose nothing, however
far from zero the vectors lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roaskit.session import scratch_path

#: Entries are rounded down to whole multiples of 1 / SCALE and moved by SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Entries beyond this size count as this size.
LARGEST = 2.0 ** 40
_SUM = pa.decimal128(38, 0)


def whole_entries(vector: Column) -> Column:
    """The entries of a vector as whole numbers."""
    return F.transform(vector, lambda c: F.floor(
        F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * SCALE).cast("long") + SHIFT)


def is_finite(vector: Column) -> Column:
    """Whether a vector has entries, none of them null, NaN or infinite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def squares(values: np.ndarray) -> np.ndarray:
    """Sum of the squares of every column, as exact Python numbers."""
    largest = int(np.abs(values).max(initial=0))
    if largest ** 2 * len(values) < 1 << 63:
        return np.einsum("ij,ij->j", values, values).astype(object)
    return (values.astype(object) ** 2).sum(axis=0)


def pair_squares(values: np.ndarray) -> np.ndarray:
    """Sums of squares of every column and then of every sum of two columns (a < b, by a)."""
    return np.concatenate([squares(values), *(
        squares(values[:, a + 1:] + values[:, a:a + 1]) for a in range(values.shape[1] - 1))])


def _add_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """``measure`` of all vectors: each task adds up its own, and Spark those of the tasks.

    What reaches the driver grows with the number of dimensions only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(_matrix(batch))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({
                "item": pa.array(range(len(total)), pa.int32()), "total": pa.array([Decimal(int(t)) for t in total], _SUM)})

    summed = vectors.mapInArrow(run, "item int, total decimal(38,0)").groupBy("item").agg(F.sum("total").alias("total"))
    return [int(r["total"]) for r in summed.orderBy("item").collect()]


def covariance(n: int, left: list[int], sums: list[int]) -> np.ndarray:
    """The covariance matrix from ``pair_squares`` of vectors whose entries add up to ``left``, by polarisation."""
    d = len(left)
    own = [n * s - t * t for s, t in zip(sums, left, strict=False)]
    matrix = np.diag([s / n ** 2 for s in own])
    pairs = iter(sums[d:])
    for a in range(d):
        for b in range(a + 1, d):
            both = n * next(pairs) - (left[a] + left[b]) ** 2
            matrix[a, b] = matrix[b, a] = (both - own[a] - own[b]) // 2 / n ** 2
    return matrix


@dataclass
class Whitening:
    """``n`` fitted vectors of whole numbers, whose mean is ``centre + left / n``.

    ``directions`` has one column per component, by falling ``variances``, and
    ``explained`` each one's share of the whole variance.
    """

    n: int
    centre: np.ndarray
    left: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, values: np.ndarray) -> np.ndarray:
        """The whitened components of whole-numbered vectors, one row each."""
        return (values - self.centre - self.left / self.n) @ self.directions / np.sqrt(self.variances)

    def deviations(self, values: np.ndarray) -> list[int | None]:
        """Squared distance of each vector to the mean, times n squared; null beyond 64 bits."""
        near = values - self.centre
        largest = int(np.abs(near).max(initial=0)) * self.n + self.n
        if largest ** 2 * near.shape[1] < 1 << 63:
            return ((near * self.n - self.left) ** 2).sum(axis=1).tolist()
        exact = ((near.astype(object) * self.n - self.left.astype(object)) ** 2).sum(axis=1)
        return [x if x < 1 << 63 else None for x in exact]


def fit(vectors: DataFrame, components: int = 16) -> tuple[Whitening, float] | None:
    """(whitening, identity error) of the distinct vectors in ``x``, arrays of whole numbers; None if there are none.

    The identity error is the largest difference between the covariance of the
    whitened vectors and the identity matrix. Of vectors of several lengths, those of
    the commonest are fitted (the shorter on a tie). Directions without variance are no
    components.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "whitening")
    vectors.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    common = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return None
    d, n = common
    distinct = distinct.where(F.size("x") == d)
    totals = _add_up(distinct, lambda x: x.sum(axis=0).astype(object))
    centre = [(2 * s + n) // (2 * n) for s in totals]
    left = [s - n * c for s, c in zip(totals, centre, strict=True)]
    middle = np.array(centre)
    matrix = covariance(n, left, _add_up(distinct, lambda x: pair_squares(x - middle)))
    variances, directions = np.linalg.eigh(matrix)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > d * np.finfo(float).eps * max(variances.max(), 0)]
    found = Whitening(n, middle, np.array(left), directions[:, order], variances[order], variances[order] / np.trace(matrix))
    return found, _identity_error(distinct, found)


def _identity_error(distinct: DataFrame, whitening: Whitening) -> float:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(whitening.variances)
        total = np.zeros((k + 1, k))
        for batch in batches:
            white = whitening.apply(_matrix(batch))
            total += np.vstack([white.T @ white, white.sum(axis=0)])
        yield pa.RecordBatch.from_pydict({"item": np.arange(total.size), "total": total.ravel()})

    k = len(whitening.variances)
    rows = distinct.mapInArrow(run, "item long, total double").groupBy("item").agg(F.sum("total")).orderBy("item").collect()
    if not rows:
        return 0.0
    means = np.array([r[1] for r in rows]).reshape(k + 1, k) / whitening.n
    return float(np.abs(means[:k] - np.outer(means[k], means[k]) - np.eye(k)).max())


def whiten(rows: DataFrame, whitening: Whitening) -> DataFrame:
    """(vec_id, component, deviation, whitened, explained) for every row (vec_id, x) and component."""
    k = len(whitening.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and k:
                values = _matrix(batch)
                each = np.repeat(np.arange(batch.num_rows), k)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"].take(pa.array(each)),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows),
                    "deviation": pa.array(whitening.deviations(values), pa.int64()).take(pa.array(each)),
                    "whitened": whitening.apply(values).ravel(), "explained": np.tile(whitening.explained, batch.num_rows)})

    fitting = rows.where(F.size("x") == len(whitening.centre)).select("vec_id", "x")
    return fitting.mapInArrow(run, "vec_id long, component int, deviation long, whitened double, explained double")


def whitened_vectors(vectors: DataFrame, components: int = 16) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for the rows of ``vectors`` (vec_id, embedding).

    Fits on the distinct vectors and whitens every row, repeated ones included. Null
    and empty vectors, those with null, NaN or infinite entries, and those of another
    length than the commonest have no rows.
    """
    rows = vectors.where(is_finite(F.col("embedding"))).select("vec_id", whole_entries(F.col("embedding")).alias("x"))
    fitted = fit(rows, components)
    if fitted is None:
        fitted = Whitening(0, *[np.zeros(0)] * 5), 0.0
    whitening, error = fitted
    return whiten(rows, whitening).select(
        "vec_id", "component", F.lit(whitening.n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
