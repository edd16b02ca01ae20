"""Vectors of whole numbers from a table of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
# Components from here on take no part: their sums and squares would leave 64 bits.
_TOO_LARGE = float(1 << 17)


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds numbers alone, none of them null or infinite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is finite and as long as most, the longer length on a tie.

    Empty vectors and those with a component of 131072 or more, either sign,
    are left out.
    """
    valid = vectors.where(
        finite(F.col("embedding"))
        & (F.size("embedding") > 0)
        & ~F.exists("embedding", lambda x: F.abs(x) >= _TOO_LARGE)
    )
    sizes = valid.groupBy(F.size("embedding").alias("size")).count()
    # One row per length.
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return valid.where(F.size("embedding") == (most["size"] if most else 0))


def whole_numbers(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows of ``floor(1024 * component)``."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).astype(np.int64).reshape(len(column), len(values) // max(1, len(column)))
