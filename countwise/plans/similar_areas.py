"""Areas with the most similar mix of incident categories.

Areas are compared by the cosine of the angle between their totals per category.
They are dealt into clusters around sampled areas. Each area is compared with
its nearest clusters first; the angles to the other clusters and how wide those
are then tell which of them could still hold a clearly more similar area, and
only those are searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.session import work_path

# Clusters that every area is compared with, and members of one compared in a task.
FIRST_CLUSTERS = 3
BLOCK_AREAS = 2048

_MIX = "array<struct<category:int,share:double>>"


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def category_mixes(facts: DataFrame) -> tuple[DataFrame, int]:
    """``lsoa_code, mix`` and the number of categories.

    A mix lists the shares of an area's categories, scaled to length 1. Null
    values are skipped, and so are areas whose totals are all 0.
    """
    pair = ["major_category", "minor_category"]
    totals = _stored(
        facts.where("value is not null").groupBy("lsoa_code", *pair).agg(F.sum("value").alias("total")).where("total <> 0"),
        "area-categories",
    )
    # One row per category.
    names = _stored(
        totals.select(*pair).distinct().withColumn("category", F.row_number().over(Window.orderBy(*pair)) - 1),
        "categories",
    )
    same = [totals[name].eqNullSafe(names[name]) for name in pair]
    length = F.sqrt(F.sum(F.col("total").cast("double") * F.col("total")).over(Window.partitionBy("lsoa_code")))
    shares = totals.join(names, same).select(
        "lsoa_code", F.struct("category", F.round(F.col("total") / length, 14).alias("share")).alias("part")
    )
    mixes = shares.groupBy("lsoa_code").agg(F.sort_array(F.collect_list("part")).cast(_MIX).alias("mix"))
    return mixes, names.count()


def _rows(mixes: pa.Array, categories: int) -> np.ndarray:
    rows = np.zeros((len(mixes), categories))
    owner = np.repeat(np.arange(len(mixes)), mixes.value_lengths().to_numpy(zero_copy_only=False))
    parts = mixes.flatten()
    rows[owner, parts.field(0).to_numpy(zero_copy_only=False)] = parts.field(1).to_numpy(zero_copy_only=False)
    return rows


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _compared(asking: DataFrame, members: DataFrame, categories: int, k: int) -> DataFrame:
    """``id, other, similarity``: the ``k`` best members of each cluster an area asks (``id, mix, cluster``)."""

    def parts(rows: DataFrame, name: str) -> DataFrame:
        count = F.ceil(F.count("*") / BLOCK_AREAS).cast("int")
        return rows.groupBy("cluster").agg(count.alias(name))

    sizes = parts(asking, "ask_parts").join(parts(members, "member_parts"), "cluster")
    own_ask, own_member = (F.pmod(F.xxhash64("id"), F.col(n)).cast("int") for n in ("ask_parts", "member_parts"))
    all_asks, all_members = (F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("ask_parts", "member_parts"))
    sides = (
        asking.join(sizes, "cluster")
        .select("cluster", own_ask.alias("ask"), all_members.alias("part"), F.lit(True).alias("asks"), "id", "mix")
        .union(
            members.join(sizes, "cluster").select(
                "cluster", all_asks.alias("ask"), own_member.alias("part"), F.lit(False), "id", "mix"
            )
        )
    )

    def best(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks, ids = table["asks"].to_numpy(), table["id"].to_numpy()
        rows = _rows(table["mix"].combine_chunks(), categories)
        mine, others = rows[asks], rows[~asks]
        count = min(k, len(others)) if len(mine) else 0
        cosines = mine @ others.T
        near = np.argpartition(-cosines, count - 1, axis=1)[:, :count] if count else np.zeros((len(mine), 0), int)
        found = np.take_along_axis(cosines, near, axis=1)
        columns = np.repeat(ids[asks], count), ids[~asks][near.ravel()], found.ravel()
        return pa.Table.from_arrays([pa.array(c) for c in columns], names=["id", "other", "similarity"])

    return sides.groupBy("cluster", "ask", "part").applyInArrow(best, "id long, other long, similarity double")


def comparable_areas(facts: DataFrame, k: int = 10, slack: float = 0.02) -> DataFrame:
    """``lsoa_code, similar_area, similarity``: ``k`` other areas with the most similar mix.

    The similarity of each pair is exact. Sorted by it, none is more than
    ``slack`` below what a comparison with all areas would give at its place.
    """
    spark = facts.sparkSession
    mixes, categories = category_mixes(facts)
    mixes = _stored(mixes, "area-mixes")
    # Areas with the same mix are compared as one; more than k + 1 names of them are never needed.
    first = F.row_number().over(Window.partitionBy("mix").orderBy("lsoa_code"))
    alike = mixes.withColumn("place", first).where(F.col("place") <= k + 1).groupBy("mix")
    groups = alike.agg(F.sort_array(F.collect_list("lsoa_code")).alias("areas"))
    groups = _stored(groups.withColumn("id", F.monotonically_increasing_id()), "area-groups")
    # The centres grow with the square root of the areas.
    centres = groups.orderBy(F.xxhash64("id")).limit(math.isqrt(groups.count()) + 1).select("mix").toArrow()
    centres = _rows(centres["mix"].combine_chunks(), categories) if len(centres) else np.zeros((0, categories))
    nearest = min(FIRST_CLUSTERS, len(centres))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_rows(batch.column(1), categories) @ centres.T)
            near = np.argsort(angles, axis=1)[:, :nearest]
            edges = pa.array(np.arange(len(near) + 1) * nearest, pa.int32())
            lists = pa.ListArray.from_arrays(edges, pa.array(near.ravel()))
            columns = [*batch.columns, lists, pa.array(angles.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "mix", "near", "angle"])

    dealt = groups.select("id", "mix").mapInArrow(deal, f"id long, mix {_MIX}, near array<long>, angle double")
    dealt = _stored(dealt, "area-clusters")
    members = dealt.select("id", "mix", F.col("near")[0].alias("cluster"))
    widths = np.full(len(centres), -np.inf)
    for row in dealt.groupBy(F.col("near")[0].alias("cluster")).agg(F.max("angle").alias("width")).collect():
        widths[row.cluster] = row.width

    asking = dealt.select("id", "mix", F.explode("near").alias("cluster"))
    found = _stored(_compared(asking, members, categories, k + 1), "similar-areas")
    sizes = groups.select(F.col("id").alias("other"), F.size("areas").alias("areas"))
    so_far = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    reached = (
        found.join(sizes, "other")
        .withColumn("reached", F.sum("areas").over(so_far))
        .where(F.col("reached") > k)  # the area itself is among them
        .groupBy("id")
        .agg(F.max("similarity").alias("least"))
    )

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_rows(batch.column(1), categories) @ centres.T)
            within = np.cos(np.clip(angles - widths, 0, math.pi))
            within[:, np.isinf(widths)] = -2  # no area is there
            open_ = within > batch.column(3).to_numpy(zero_copy_only=False)[:, None] + slack
            near = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, nearest)
            np.put_along_axis(open_, near, False, axis=1)
            row, cluster = np.nonzero(open_)
            columns = [c.take(pa.array(row)) for c in batch.columns[:2]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cluster)], names=["id", "mix", "cluster"])

    bounded = dealt.join(reached, "id", "left").select("id", "mix", "near", F.coalesce("least", F.lit(-9.0)).alias("least"))
    more = _stored(bounded.mapInArrow(further, f"id long, mix {_MIX}, cluster long"), "area-questions")
    found = found.union(_compared(more, members, categories, k + 1))

    # Of each group's best others, only as many are kept as any of its areas can need.
    best = F.row_number().over(so_far)
    kept = _stored(found.withColumn("place", best).where(F.col("place") <= k + 1), "similar-areas")
    named = kept.join(groups.select(F.col("id").alias("other"), "areas"), "other")
    mine = mixes.join(groups.select("id", F.col("mix").alias("group_mix")), F.col("mix") == F.col("group_mix"))
    order = Window.partitionBy("lsoa_code").orderBy(F.desc("similarity"), "similar_area")
    return (
        mine.select("lsoa_code", "id")
        .join(named.select("id", "similarity", F.explode("areas").alias("similar_area")), "id")
        .where("similar_area <> lsoa_code")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k)
        .select("lsoa_code", "similar_area", "similarity")
    )
