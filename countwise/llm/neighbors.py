"""Approximate nearest neighbours over several shifted Hilbert orderings.

Vectors are projected to a few dimensions and ordered along a Hilbert curve, so
that vectors close in space tend to be close in the order. Many projections,
each with a shift of its own, make up for pairs that one curve tears apart. A
query looks through a narrow window of every ordering; what the windows find is
merged and ranked by the exact inner product.

How wide the windows must be depends on the data. It is measured: the exact
neighbours of a few hundred queries show which width finds enough of them.

Vectors are searched in bands of similar length, each with orderings of its own,
so that a few long vectors do not crowd the others into a corner of the curve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.tables import stored

CURVES = 16
CURVE_DIMENSIONS = 6
CURVE_BITS = 10
# Consecutive vectors of an ordering that one task compares with the queries near them.
TILE_ROWS = 8192
# Queries compared at once; they share the window that covers all of theirs.
QUERY_ROWS = 32
# Queries whose exact neighbours show how wide the windows must be, and the share to be found.
SAMPLE_QUERIES = 256
SAMPLE_RECALL = 0.93


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of non-negative cell numbers."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for axis in x:
            upper = (axis & bit) > 0
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for before, axis in zip(x, x[1:]):
        axis ^= before
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


def _curve_keys(dimensions: int, largest: float, seed: int):
    """A function from vectors to their keys on every curve.

    Stored vectors get one more component that makes all of them equally long,
    and queries are scaled to that length. The largest inner product then belongs
    to the smallest angle.
    """

    @F.arrow_udf("array<long>")
    def keys(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
        asks = is_query.to_numpy(zero_copy_only=False)
        rows /= np.where(asks, np.sqrt(np.square(rows).sum(axis=1)), largest)[:, None]
        missing = np.sqrt(np.maximum(0.0, 1.0 - np.square(rows).sum(axis=1)))
        missing[asks] = 0.0
        rows = np.column_stack([rows, missing])
        random = np.random.default_rng(seed)
        found = []
        for _ in range(CURVES):
            axes = np.linalg.qr(random.normal(size=(dimensions + 1, dimensions + 1)))[0]
            axes = axes[:, :CURVE_DIMENSIONS]
            shift = 0.5 + random.uniform(-0.06, 0.06, axes.shape[1])
            spread = np.sqrt(dimensions) / 8  # four deviations to either side
            cells = np.clip((rows @ axes * spread + shift) * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
            found.append(hilbert_keys(cells, CURVE_BITS))
        edges = pa.array(np.arange(len(rows) + 1) * CURVES, pa.int32())
        return pa.ListArray.from_arrays(edges, pa.array(np.stack(found, axis=1).ravel()))

    return keys


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _places(points: DataFrame) -> DataFrame:
    """``curve, point, place``: how many stored vectors come before each point on each curve."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            stored_vectors = ~batch["is_query"].to_numpy(zero_copy_only=False)
            after = before + np.cumsum(stored_vectors)
            columns = [batch["curve"], batch["point"], batch["is_query"]]
            columns += [pa.array(np.full(len(after), part)), pa.array(after - stored_vectors)]
            yield pa.RecordBatch.from_arrays(columns, names=["curve", "point", "is_query", "part", "at"])
            before = int(after[-1]) if len(after) else before

    ordered = (
        points.select("point", "is_query", F.posexplode("keys").alias("curve", "key"))
        .repartitionByRange("curve", "key", "point")
        .sortWithinPartitions("curve", "key", "point")
        .select("curve", "point", "is_query")
        .mapInArrow(count, "curve int, point long, is_query boolean, part long, at long")
    )
    ordered = stored(ordered, "curve-order")
    # Partitions follow the order, so each begins where those before it end.
    parts = ordered.groupBy("curve", "part").agg(
        F.count_if(~F.col("is_query")).alias("rows"), F.min("at").alias("first")
    )
    so_far = F.sum("rows").over(Window.partitionBy("curve").orderBy("part"))
    bases = parts.select("curve", "part", (so_far - F.col("rows") - F.col("first")).alias("base"))
    return ordered.join(bases, ["curve", "part"]).select(
        "curve", "point", (F.col("at") + F.col("base")).alias("place")
    )


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = SAMPLE_RECALL,
    seed: int = 0,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` selects the
    queries among its rows. Nearest is the largest inner product, in double
    precision; ties go to the smaller ``vec_id``. All other vectors with as many
    components as the query are candidates. Vectors that are null, zero or hold a
    null or non-finite component take no part. Repeated rows count once. Windows
    are as wide as a sample of queries needs to find a share ``recall`` of its
    neighbours. Of equal vectors, only the ``k + 1`` smallest ids can ever
    be among the nearest, so one point stands for all of them.
    """
    valid = vectors.where(_usable(F.col("embedding"))).select(
        "vec_id", "embedding", is_query.alias("is_query")
    )
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    valid = valid.distinct()
    first = F.row_number().over(Window.partitionBy("embedding", "is_query").orderBy("vec_id"))
    equal = valid.withColumn("copy", first).where(F.col("copy") <= k + 1)
    smallest = F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1)
    classes = equal.groupBy("embedding").agg(smallest.alias("ids"), F.max("is_query").alias("asked"))
    # Lengths within a band differ by a factor of two at most.
    band = F.coalesce(F.round(F.log2(norm)), F.lit(float("-inf")))
    classes = stored(
        classes.select("*", F.size("embedding").alias("size"), norm.alias("norm"), band.alias("band")),
        "vector-classes",
    )
    # One row per number of components and power of two.
    bands = classes.groupBy("size", "band").agg(F.max("norm").alias("norm"), F.count("*").alias("rows"))
    asked = valid.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding")
    found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for row in bands.collect():
        same_size = classes.where(F.col("size") == row["size"])
        members = same_size.where(F.col("band") == row.band)
        sides = members.select("embedding", "ids", F.lit(False).alias("is_query")).union(
            same_size.where("asked").select("embedding", F.array().cast("array<long>"), F.lit(True))
        )
        keys = _curve_keys(row["size"], row.norm, seed)
        numbered = stored(sides.withColumn("point", F.monotonically_increasing_id()), "points")
        points = stored(numbered.withColumn("keys", keys("embedding", "is_query")), "points")
        places = stored(_places(points), "places")
        width = _window_width(points, places, row.rows, k, recall)
        near = stored(_search_windows(points, places, row.rows, width, k), "found")
        queries = asked.join(points.where("is_query").select("embedding", "point"), "embedding")
        found = found.union(queries.join(near, "point").select("query_id", "vec_id", "score"))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.where("vec_id <> query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def _window_width(points: DataFrame, places: DataFrame, total: int, k: int, recall: float) -> int:
    """Stored vectors that a window must hold to find a share ``recall`` of the neighbours.

    Compares at most ``SAMPLE_QUERIES`` queries with all vectors. A window always
    holds enough vectors for ``k`` neighbours.
    """
    sample = points.where("is_query").orderBy(F.xxhash64("embedding"), "point").limit(SAMPLE_QUERIES)
    asks = sample.select("point", "embedding").toArrow().combine_chunks()
    names = asks["point"].to_numpy()
    queries = _matrix(asks["embedding"].combine_chunks()) if len(names) else np.empty((0, 0))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not len(names):
                continue
            members = _matrix(batch["embedding"])
            scores = queries @ members.T
            kept = min(k + 1, len(members))
            best = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
            others = (members[best] != queries[:, None]).any(axis=2)
            columns = [
                np.repeat(names, kept)[others.ravel()],
                batch["point"].to_numpy()[best[others]],
                np.take_along_axis(scores, best, axis=1)[others],
            ]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query", "near", "score"])

    compared = points.where("not is_query").select("point", "embedding")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "near"))
    pairs = compared.mapInArrow(nearest, "query long, near long, score double").withColumn("rank", rank)
    # At most k rows for each query of the sample.
    pairs = F.broadcast(stored(pairs.where(F.col("rank") <= k).select("query", "near"), "sample-pairs"))
    asked = places.join(pairs.select(F.col("query").alias("point")).distinct(), "point").select(
        "curve", F.col("point").alias("query"), F.col("place").alias("from")
    )
    found = places.join(pairs, F.col("point") == F.col("near")).join(asked, ["curve", "query"])
    ahead = F.col("place") - F.col("from")
    # Windows end at the ends of the order and are moved inwards there.
    needed = F.when(ahead >= 0, F.least(2 * ahead + 2, F.col("place") + 1)).otherwise(
        F.least(2 - 2 * ahead, total - F.col("place"))
    )
    widths = found.groupBy("query", "near").agg(F.min(needed).alias("width"))
    width = widths.agg(F.percentile("width", F.lit(recall))).first()[0]
    return min(total, max(int(np.ceil(width or 0)), 2 * (k + 1)))


def _search_windows(points: DataFrame, places: DataFrame, total: int, width: int, k: int) -> DataFrame:
    """``point, vec_id, score``: the nearest of each query point in its window of each curve.

    A task compares one tile of an ordering with the queries of another, so its
    size is bound whatever the table's and the windows'.
    """
    placed = points.select("point", "embedding", "ids", "is_query").join(places, "point")
    place, half = F.col("place"), width // 2

    def tile(at: Column) -> Column:
        return F.floor(at / TILE_ROWS).cast("int")

    # Queries can outnumber the vectors of a small band; then each tile's are split.
    splits = 1 + points.where("is_query").count() // max(total, TILE_ROWS)
    start = F.greatest(F.lit(0), F.least(place - half, F.lit(total - width)))
    asking = placed.where("is_query").select(
        "*",
        start.alias("start"),
        F.pmod("point", F.lit(splits)).alias("split"),
        tile(place).alias("queries"),
        F.explode(F.sequence(tile(start), tile(start + width - 1))).alias("searched"),
    )
    first = F.when(place < width, 0).otherwise(place - (width - half))
    last = F.when(place >= total - width, total).otherwise(place + half)
    answering = placed.where("not is_query").select(
        "*",
        F.lit(0).cast("long").alias("start"),
        tile(place).alias("searched"),
        F.explode(F.sequence(tile(first), tile(last))).alias("queries"),
    )
    answering = answering.withColumn("split", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(splits - 1))))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        is_query = table["is_query"].to_numpy()
        asks = table.filter(pa.array(is_query)).sort_by("start").combine_chunks()
        tiles = table.filter(pa.array(~is_query)).sort_by("place").combine_chunks()
        rows = []
        if len(asks) and len(tiles):
            queries, members = (_matrix(t["embedding"].combine_chunks()) for t in (asks, tiles))
            names, starts = asks["point"].to_pylist(), asks["start"].to_numpy()
            at, ids = tiles["place"].to_numpy(), tiles["ids"].to_pylist()
            for begin in range(0, len(names), QUERY_ROWS):
                some = slice(begin, begin + QUERY_ROWS)
                low, high = np.searchsorted(at, [starts[some][0], starts[some][-1] + width])
                kept = min(k + 1, high - low)
                if not kept:
                    continue
                scores = queries[some] @ members[low:high].T
                least = np.partition(scores, -kept, axis=1)[:, -kept]
                for name, row, bound in zip(names[some], scores, least):
                    near = np.flatnonzero(row >= bound)
                    found = sorted((-row[i], vec_id) for i in near.tolist() for vec_id in ids[low + i])
                    rows += [(name, vec_id, -score) for score, vec_id in found[: k + 1]]
        columns = list(zip(*rows)) or [(), (), ()]
        types = (pa.int64(), pa.int64(), pa.float64())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
        return pa.Table.from_arrays(arrays, names=["point", "vec_id", "score"])

    return (
        asking.unionByName(answering)
        .groupBy("curve", "queries", "searched", "split")
        .applyInArrow(compare, "point long, vec_id long, score double")
    )
