"""Approximate aggregates with stated error bounds.

Spark's sketches merge partially on the map side, so hot groups cost no more
than others: HyperLogLog++ for distinct counts and the Greenwald-Khanna
summary behind ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 5% bounds are five deviations away.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Estimated number of distinct non-null ``column`` values per key."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd=DISTINCT_RSD).cast("double").alias(name)
    )


def approx_quantiles_by(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: dict[str, float]
) -> DataFrame:
    """Per key: exact count of non-null values and approximate quantiles,
    each a value that occurs in the group, within rank error 1/accuracy."""
    probs = list(quantiles.values())
    summary = F.percentile_approx(column, probs, QUANTILE_ACCURACY)
    grouped = df.where(F.col(column).isNotNull()).groupBy(*keys).agg(
        F.count(column).alias("rows"), summary.alias("_q")
    )
    return grouped.select(
        *keys, "rows", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)]
    )


def key_totals(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Exact total of ``measure`` per key: a grouped sum with partial
    aggregation, whose size is the number of keys."""
    return df.groupBy(key).agg(F.sum(measure).alias("total"))


def above_fraction(totals: DataFrame, key: str, fraction: float) -> DataFrame:
    """Keys whose total exceeds ``fraction`` of the grand total, which a
    scalar subquery takes from the same totals."""
    grand = totals.agg(F.sum("total")).scalar()
    return totals.where(F.col("total") > grand * F.lit(fraction)).select(
        key, F.col("total").cast("double").alias("total_estimate")
    )


def heavy_hitters(df: DataFrame, key: str, measure: str, fraction: float) -> DataFrame:
    """Keys whose total of ``measure`` exceeds ``fraction`` of the grand total.

    Lazy form: when the result is collected the subquery reuses the totals'
    shuffle; to scan the input once under any action, write
    :func:`key_totals` first and apply :func:`above_fraction` to the written
    table (as the registered job does)."""
    return above_fraction(key_totals(df, key, measure), key, fraction)
