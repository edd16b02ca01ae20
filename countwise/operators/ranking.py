"""Ranking within groups.

``top_with_ties`` filters on ``rank() <= k``; Spark plans that as a partial
window-group limit before the shuffle and a final one after it, so each task
ships at most about k rows per group however large or skewed the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(
    df: DataFrame, within: Sequence[str], by: str, k: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows whose rank by ``by`` (largest first) within ``within`` is at most
    ``k``; rank = 1 + the number of rows in the group with a strictly larger
    value, so ties at the cut are kept."""
    window = Window.partitionBy(*within).orderBy(F.desc(by))
    ranked = df.withColumn(rank_name, F.rank().over(window))
    return ranked.where(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("int"))


def dense_rank_within(
    df: DataFrame, within: Sequence[str], by: str, rank_name: str = "rank"
) -> DataFrame:
    """Dense rank by ``by``, largest first (nulls after every value), within
    ``within``; equal values share a rank and ranks have no gaps."""
    window = Window.partitionBy(*within).orderBy(F.desc_nulls_last(by))
    return df.withColumn(rank_name, F.dense_rank().over(window).cast("int"))
