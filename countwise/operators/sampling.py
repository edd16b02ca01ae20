"""Weighted samples from which totals of any group can be estimated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _uniform(*columns: Column) -> Column:
    """A number strictly between 0 and 1 that depends on the columns alone."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def priority_sample(
    df: DataFrame, columns: Sequence[str], measure: str, size: int = 1000, seed: int = 0
) -> DataFrame:
    """``*columns, estimate``: ``size`` rows drawn by priority sampling, larger amounts being likelier.

    A row's priority is its absolute ``measure`` over a random number, and the
    highest priorities are drawn. The next one is the threshold: smaller amounts
    count as much as it. Any group's sum of ``estimate`` is then an unbiased
    estimate of its sum of ``measure``. With at most ``size`` rows all are
    returned as they are. Rows whose ``measure`` is null or 0 take no part.

    The random numbers follow from the rows and ``seed``, so neither order nor
    partitions matter. Equal rows are counted, not listed: only the smallest of
    their random numbers can be drawn, and these are made one after the other.
    """
    rows = df.where(F.col(measure) != 0).groupBy(*columns).agg(F.count("*").alias("copies"))
    # A hash skips nulls, so which columns are null is hashed as well.
    whole = [*map(F.col, columns), *[F.col(c).isNull() for c in columns], F.lit(seed)]

    def next_smallest(found: Column, copy: Column) -> Column:
        # The least of the numbers left, which lie evenly between the last one and 1.
        last, left = F.element_at(found, -1), F.col("copies") - copy + 1
        step = -F.expm1(F.log1p(-_uniform(*whole, copy)) / left)
        return F.concat(found, F.array(last + (1 - last) * step))

    copies = F.sequence(F.lit(1).cast("long"), F.least("copies", F.lit(size + 1)))
    numbers = F.slice(F.aggregate(copies, F.array(F.lit(0.0)), next_smallest), 2, size + 1)
    amount = F.abs(F.col(measure).cast("double"))
    drawn = (
        rows.select(*columns, F.explode(numbers).alias("number"))
        .withColumn("priority", amount / F.col("number"))
        .orderBy(F.desc("priority"), *columns)
        .limit(size + 1)
    )
    # At most size + 1 rows from here on.
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.desc("priority"), *columns))
    ranked = drawn.select(
        "*",
        place.alias("place"),
        F.count("*").over(everything).alias("rows"),
        F.min("priority").over(everything).alias("threshold"),
    )
    estimate = F.when(F.col("rows") <= size, F.col(measure).cast("double")).otherwise(
        F.signum(F.col(measure).cast("double")) * F.greatest(amount, F.col("threshold"))
    )
    return ranked.where(F.col("place") <= size).select(*columns, estimate.alias("estimate"))
