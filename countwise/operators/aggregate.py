"""General aggregation operators: distinct keys, sums by keys, shares of a total.

All three stay inside Spark's built-in expressions, so partial (map-side)
aggregation runs before every shuffle and absorbs hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_columns(spec: Sequence[str]) -> list[Column]:
    """Sort order from names; a leading ``-`` means descending (nulls last),
    otherwise ascending (nulls first)."""
    return [F.desc(name[1:]) if name.startswith("-") else F.asc(name) for name in spec]


def distinct_over(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``keys``; null is a value of its own."""
    return df.select(*keys).distinct()


def sum_by(
    df: DataFrame, keys: Sequence[str], total: str = "total", measure: str = "value"
) -> DataFrame:
    """Sum of ``measure`` per key combination as a long; null only when every
    value in the group is null."""
    return df.groupBy(*keys).agg(F.sum(measure).cast("long").alias(total))


def share(amount: Column, whole: Column) -> Column:
    """Percentage of ``whole`` on a 0-100 scale: multiply first, then divide,
    unrounded; null when the whole is zero or null."""
    return F.try_divide(amount * F.lit(100), whole)


def with_share_of_total(
    df: DataFrame, amount: str, within: Sequence[str] = (), name: str = "percentage"
) -> DataFrame:
    """Adds ``amount``'s share of its total over the rows that share ``within``.

    Use on already aggregated rows: the window gathers each ``within`` group
    (or, with no keys, the whole input) into one task."""
    whole = F.sum(amount).over(Window.partitionBy(*within))
    return df.withColumn(name, share(F.col(amount), whole))
