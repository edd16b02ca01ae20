"""Sums of fixed-size arrays over all tasks, such as Gram matrices or model weights."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WIDTH = 64


def sum_over_tasks(
    df: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int, kind: str = "double"
) -> np.ndarray:
    """Add up what ``partial`` makes of each task's batches: an array of ``size`` numbers.

    ``kind`` is ``double`` or ``long``. Tasks send their arrays in short rows
    that Spark sums, so the driver receives one array, however many tasks there
    are. Without any rows the sums are 0.
    """
    dtype = np.float64 if kind == "double" else np.int64
    rows = -(-size // _WIDTH)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(rows * _WIDTH, dtype)
        sums[:size] = partial(batches)
        used = np.flatnonzero(sums.reshape(rows, _WIDTH).any(axis=1))
        values = pa.array(sums.reshape(rows, _WIDTH)[used].ravel())
        edges = pa.array(np.arange(len(used) + 1) * _WIDTH, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64()), pa.ListArray.from_arrays(edges, values)], names=["row", "sums"]
        )

    totals = [F.sum(F.col("sums")[i]) for i in range(_WIDTH)]
    summed = (
        df.mapInArrow(emit, f"row long, sums array<{kind}>")
        .groupBy("row")
        .agg(F.array(*totals).alias("sums"))
    )
    found = np.zeros((rows, _WIDTH), dtype)
    for row in summed.collect():
        found[row["row"]] = row.sums
    return found.ravel()[:size]
