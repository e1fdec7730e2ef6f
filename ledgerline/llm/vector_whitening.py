"""Whitening of embedding vectors with exact covariances from bit-sliced products.

Entries become whole numbers. Each dimension is cut into bit planes that are
packed across rows into 64-bit words, so that the sum of products of two
dimensions is a weighted count of the bits that their planes share. Counts add
up exactly in any order; only the centred covariance is a floating-point matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import list_ends
from ledgerline.session import checkpointed, ship_library

STEPS = 64
ORIGIN = 1_000_000
COMPONENTS = 16
_DIGITS = 10**38
_LOW = 1 << 60
_SUMS = "a int, b int, high decimal(38,0), low decimal(38,0)"


class Whitening(NamedTuple):
    """A fitted transform of whole-number vectors; ``rows`` distinct ones with sums ``sums`` per dimension."""

    rows: int
    sums: list[int]
    axes: np.ndarray  # one column per component, over the root of its variance; NaN without variance
    explained: list[float | None]

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Whole distances from the rounded mean, and what the mean still lies beyond it, times ``rows``."""
        middle = [(2 * s + self.rows) // (2 * self.rows) for s in self.sums]
        return x - np.array(middle, np.int64), [s - self.rows * m for s, m in zip(self.sums, middle)]

    def project(self, x: np.ndarray) -> np.ndarray:
        near, rest = self.centred(x)
        return (near - np.array([r / self.rows for r in rest])) @ self.axes

    def deviation(self, x: np.ndarray) -> list[int]:
        """Sum over dimensions of (rows * x - sums) squared."""
        near, rest = self.centred(x)
        widest = max(int(np.abs(near).max(initial=0)), *map(abs, rest))
        kind = np.int64 if widest**2 * len(rest) < 1 << 63 else object
        near, n = near.astype(kind), self.rows
        squares, crossed = (near * near).sum(1).tolist(), (near * np.array(rest, kind)).sum(1).tolist()
        own = sum(r * r for r in rest)
        return [n * n * s - 2 * n * c + own for s, c in zip(squares, crossed)]


def matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of one length as rows."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def whole_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``x``, the vector in whole steps; without vectors that are null or hold an entry
    that is null, not finite or beyond a long."""
    kind = vectors.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(1)))
            lists = batch.column(1).cast(pa.list_(pa.float64()))
            steps = np.floor(STEPS * pc.fill_null(lists.flatten(), np.nan).to_numpy(zero_copy_only=False))
            fits = np.abs(steps) < 1 << 62
            unfit, ends = np.append(0, np.cumsum(~fits)), list_ends(lists)
            whole = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.where(fits, steps, 0).astype(np.int64) + ORIGIN))
            found = pa.RecordBatch.from_arrays([batch.column(0), whole], [key, "x"])
            yield found.filter(pa.array(unfit[ends[1:]] == unfit[ends[:-1]]))

    return vectors.select(key, vector).mapInArrow(run, f"`{key}` {kind}, x array<long>")


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the products of any two columns; a column of ones comes first, so the
    first row holds the number of rows and the columns' sums."""
    least = np.append(0, x.min(0))
    shifted = np.column_stack([np.ones(len(x), np.int64), x - least[1:]])
    shifted = np.pad(shifted, ((0, -len(x) % 64), (0, 0)))
    planes, weights, starts = [], [], []
    for column in shifted.T:
        starts.append(len(planes))
        for bit in range(max(1, int(column.max()).bit_length())):
            planes.append(np.packbits((column >> bit & 1).astype(np.uint8)))
            weights.append(1 << bit)
    words = np.array(planes).view(np.uint64)
    shared = np.array([np.bitwise_count(words & plane).sum(1, dtype=np.int64) for plane in words])
    weight = np.array(weights, object)
    products = np.add.reduceat(np.add.reduceat(shared * weight * weight[:, None], starts, 0), starts, 1)
    least, total = least.astype(object), products[0]
    return products + np.outer(least, total) + np.outer(total, least) + total[0] * np.outer(least, least)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's cross products, each in two parts so that no sum of parts overflows."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            total = total + cross_products(matrix(batch.column(0)))
    if isinstance(total, np.ndarray):
        a, b = np.indices(total.shape, np.int32).reshape(2, -1)
        parts = zip(*(divmod(v, _LOW) for v in total.reshape(-1)))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *(pa.array(map(Decimal, p), pa.decimal128(38, 0)) for p in parts)], ["a", "b", "high", "low"])


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Principal axes of the whole vectors ``x``, all of one length; None without rows."""
    sums = distinct.select("x").mapInArrow(_summed, _SUMS).groupBy("a", "b").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    cells = sums.collect()  # the square of the number of dimensions
    if not cells:
        return None
    size = max(c.a for c in cells) + 1
    products = np.zeros((size, size), object)
    for c in cells:
        products[c.a, c.b] = int(c.high) * _LOW + int(c.low)
    n, total = products[0, 0], products[0, 1:]
    covariance = ((n * products[1:, 1:] - np.outer(total, total)) / (n * n)).astype(float)
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])])
    varies = variance > size * np.finfo(float).eps * max(variance[0], 0)
    whole = covariance.trace()
    return Whitening(n, total.tolist(), axes / np.sqrt(np.where(varies, variance, np.nan)), [max(v, 0) / whole if whole else None for v in variance.tolist()])


def identity_error(distinct: DataFrame, transform: Whitening) -> float | None:
    """Largest difference between the covariance of the whitened vectors and the identity matrix; None if nothing varies."""
    shared = distinct.sparkSession.sparkContext.broadcast(transform)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z = shared.value.project(matrix(batch.column(0)))
                z = np.column_stack([np.ones(len(z)), z[:, ~np.isnan(z[0])]])
                a, b = np.indices((z.shape[1],) * 2, np.int32).reshape(2, -1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array((z.T @ z).reshape(-1))], ["a", "b", "s"])

    cells = distinct.select("x").mapInArrow(run, "a int, b int, s double").groupBy("a", "b").agg(F.sum("s").alias("s")).collect()
    means = {c.b: c.s / transform.rows for c in cells if c.a == 0}
    return max((abs(c.s / transform.rows - means[c.a] * means[c.b] - (c.a == c.b)) for c in cells if c.a and c.b), default=None)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector on the first principal components, scaled to unit variance.

    One row per vector and component: ``key``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors, over which all statistics run),
    ``deviation`` (sum of (n * x - sum of x) squared; null beyond 38 digits),
    ``whitened``, ``explained`` (share of all variance) and ``identity_error``.

    Vectors that are null or hold an entry that is null, not finite or too large
    for a long are left out, and so are vectors of another length than most
    have. Repeated rows and null keys stay. ``whitened`` is null on components
    without variance. A table without vectors gives no rows.
    """
    ship_library(vectors.sparkSession)
    kind = vectors.schema[key].dataType.simpleString()
    whole = checkpointed(whole_vectors(vectors, key, vector))
    usual = whole.where("size(x) > 0").groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    whole = whole.where(F.size("x") == (usual["size"] if usual else -1))
    distinct = checkpointed(whole.select("x").distinct())
    transform = fit(distinct, components)
    error = transform and identity_error(distinct, transform)
    shared = vectors.sparkSession.sparkContext.broadcast(transform)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1))
            z = shared.value.project(x)
            row, component = np.indices(z.shape, np.int32).reshape(2, -1)
            deviation = pa.array([Decimal(v) if v < _DIGITS else None for v in shared.value.deviation(x)], pa.decimal128(38, 0))
            columns = [batch.column(0).take(pa.array(row)), pa.array(component + 1), deviation.take(pa.array(row)), pa.array(z.reshape(-1), from_pandas=True)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(shared.value.explained * len(x), pa.float64())], [key, "component", "deviation", "whitened", "explained"])

    found = whole.mapInArrow(run, f"`{key}` {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    own = {"n": F.lit(transform.rows if transform else 0).cast("long"), "identity_error": F.lit(error).cast("double")}
    return found.withColumns(own).select(key, "component", "n", "deviation", "whitened", "explained", "identity_error")
