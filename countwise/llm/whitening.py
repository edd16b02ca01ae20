"""Whitening of embeddings through shifted CholeskyQR.

The covariance is never formed from raw sums. The centred rows ``X`` are made
orthonormal in several passes over the table: each pass adds up the Gram matrix
of the rows as they are so far, and its Cholesky factor ``R`` turns the next
pass's rows by a triangular solve. A small shift keeps the first factor from
breaking down when some directions hardly vary. The factors' product is the
``R`` of ``X``, whose singular values and vectors give the principal components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.llm.tables import stored
from countwise.llm.task_sums import sum_over_tasks
from countwise.llm.vectors import usable_vectors, whole_numbers

OFFSET = 100_000
PASSES = 3
# Components whose share of the largest variance is below this do not vary.
LEAST_VARIANCE = 1e-13

_EPS = np.finfo(np.float64).eps
_BLOCK = 8192


class Whitening(NamedTuple):
    """What a table of vectors is whitened with."""

    rows: int
    sums: np.ndarray  # of each dimension
    axes: np.ndarray  # a unit vector in each column, by falling variance
    variances: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``rows * x - sums``, exact."""
        return self.rows * x - self.sums

    def projected(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.rows @ self.axes / np.sqrt(self.variances)


def _blocks(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK):
            yield whole_numbers(batch.column(column).slice(at, _BLOCK)) + OFFSET


def _gram(vectors: DataFrame, size: int, turn) -> np.ndarray:
    """Gram matrix of the rows that ``turn`` makes of blocks of vectors; ``size`` is their length."""

    def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        gram = np.zeros((size, size))
        for x in _blocks(batches):
            rows = turn(x)
            gram += rows.T @ rows
        return gram.ravel()

    return sum_over_tasks(vectors.select("embedding"), partial, size * size).reshape(size, size)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Fit to all rows of ``vectors``, as ``usable_vectors`` gives them.

    The table is read once for the sums and once per pass. Directions without
    variance give no component, so there may be fewer than asked for.
    """
    first = vectors.select(F.size("embedding").alias("size")).first()
    if first is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    size = first["size"]

    def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(size + 1, np.int64)
        for x in _blocks(batches):
            sums += np.append(x.sum(axis=0), len(x))
        return sums

    *sums, rows = sum_over_tasks(vectors.select("embedding"), partial, size + 1, "long")
    rows, sums = int(rows), np.array(sums)
    factors: list[np.ndarray] = []

    def turned(x: np.ndarray) -> np.ndarray:
        q = (rows * x - sums) / rows
        for factor in factors:
            q = np.linalg.solve(factor.T, q.T).T
        return q

    for step in range(PASSES):
        gram = _gram(vectors, size, turned)
        scale = np.trace(gram)
        if not scale:
            return Whitening(rows, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
        shift = 11 * (rows * size + size * (size + 1)) if step == 0 else 16 * size
        # The first shift covers the rounding of all rows; later ones only that of the factors.
        shift = min(shift * _EPS, 1e-3) * scale / (1 if step == 0 else size)
        factors.append(np.linalg.cholesky(gram + shift * np.eye(size)).T)
    r = np.linalg.multi_dot(factors[::-1])
    _, values, axes = np.linalg.svd(r)
    variances = values**2 / rows
    kept = min(components, int((variances > LEAST_VARIANCE * variances[0]).sum()))
    axes = axes[:kept].T
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(kept)])
    return Whitening(rows, sums, axes * signs, variances[:kept], float(variances.sum()))


def whitening_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest entry, by size, of the whitened rows' covariance minus the identity."""
    size = len(fitted.variances)
    if not size:
        return 0.0
    covariance = _gram(vectors, size, fitted.projected) / fitted.rows
    return float(np.abs(covariance - np.eye(size)).max())


def _square_sums(rows: np.ndarray) -> pa.Array:
    largest = float(np.abs(rows).max(initial=0))
    if largest**2 * rows.shape[1] < 2**62:
        return pa.array((rows * rows).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = (rows.astype(object) ** 2).sum(axis=1)
    return pa.array([int(x) if x < 10**38 else None for x in exact], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of every usable row of ``vectors`` (``vec_id`` and ``embedding``).

    Components become whole numbers, ``floor(1024 * c) + 100000``, so that sums
    are exact. Returns a row per vector and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (vectors fitted to),
    ``deviation`` (the squared distance from the mean, times n squared, exact;
    null from 38 digits on), ``whitened``, ``explained`` (the component's share
    of all variance) and ``identity_error`` (how far the whitened covariance is
    from the identity, at most).

    See ``usable_vectors`` for what takes part. Repeated rows count each time. A
    table whose vectors are all equal, or that is empty, gives no rows.
    """
    kept = stored(usable_vectors(vectors).select("vec_id", "embedding"), "whitening-vectors")
    fitted = fit_whitening(kept, components)
    error, count = whitening_error(kept, fitted), len(fitted.variances)
    schema = T.StructType(
        [
            T.StructField("vec_id", vectors.schema["vec_id"].dataType),
            T.StructField("component", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("deviation", T.DecimalType(38, 0)),
            T.StructField("whitened", T.DoubleType()),
            T.StructField("explained", T.DoubleType()),
            T.StructField("identity_error", T.DoubleType()),
        ]
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows if count else 0, _BLOCK):
                part = batch.slice(at, _BLOCK)
                x = whole_numbers(part.column(1)) + OFFSET
                row = pa.array(np.repeat(np.arange(len(x)), count))
                component = np.tile(np.arange(count), len(x))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(row),
                        pa.array(component + 1, pa.int32()),
                        pa.array(np.full(len(row), fitted.rows)),
                        _square_sums(fitted.centred(x)).take(row),
                        pa.array(fitted.projected(x).ravel()),
                        pa.array((fitted.variances / (fitted.trace or 1.0))[component]),
                        pa.array(np.full(len(row), error)),
                    ],
                    names=schema.names,
                )

    return kept.mapInArrow(project, schema)
