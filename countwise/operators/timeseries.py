"""Period-over-period, rolling and trend operators on aggregated series.

They run on rows already summed per (entity, period), so each window holds one
entity's periods (a few hundred rows at most), never raw fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.operators.aggregate import share


def with_previous(
    df: DataFrame, entity: Sequence[str], period: str, measure: str, name: str
) -> DataFrame:
    """Adds ``name`` = the entity's ``measure`` at ``period - 1``; null when
    the entity has no row for that period."""
    window = Window.partitionBy(*entity).orderBy(period)
    previous_period = F.lag(period).over(window)
    previous_value = F.lag(measure).over(window)
    return df.withColumn(
        name, F.when(previous_period == F.col(period) - 1, previous_value)
    )


def change_columns(current: str, previous: str) -> tuple[Column, Column]:
    """Absolute change and change in percent of the previous value."""
    change = F.col(current) - F.col(previous)
    return change, share(change, F.col(previous))


def month_index(year: Column, month: Column) -> Column:
    return year * 12 + month


def with_trailing_sum(
    df: DataFrame, entity: Sequence[str], index: str, measure: str, width: int,
    total: str, present: str,
) -> DataFrame:
    """Adds the sum of ``measure`` over the entity's rows whose ``index`` lies
    in the ``width`` values ending at this row's index, and how many rows
    (periods present) fall in that range."""
    window = Window.partitionBy(*entity).orderBy(index).rangeBetween(-(width - 1), 0)
    return df.withColumn(total, F.sum(measure).over(window)).withColumn(
        present, F.count(F.lit(1)).over(window).cast("int")
    )


def _exact(column: Column) -> Column:
    return column.cast("decimal(38,0)")


def _ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as doubles; null when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def with_standard_scores(
    df: DataFrame, entity: Sequence[str], measure: str
) -> DataFrame:
    """Adds n, mean, sd (sample, divisor n - 1) of an integer ``measure`` over
    the entity's rows and each row's z = (measure - mean) / sd.

    The moments are exact integer sums, so the result does not depend on the
    order in which rows reach the window."""
    window = Window.partitionBy(*entity)
    n = F.count(measure).over(window)
    s1 = F.sum(_exact(F.col(measure))).over(window)
    s2 = F.sum(_exact(F.col(measure)) * _exact(F.col(measure))).over(window)
    return (
        df.withColumn("n", n)
        .withColumn("mean", _ratio(s1, n))
        .withColumn("sd", F.sqrt(_ratio(n * s2 - s1 * s1, n * (n - 1))))
        .withColumn("z", F.try_divide(F.col(measure) - F.col("mean"), F.col("sd")))
    )


def least_squares_trend(
    df: DataFrame, entity: Sequence[str], x: str, y: str
) -> DataFrame:
    """Per entity: number of points, mean of y and the ordinary least-squares
    slope of y against x, from exact integer sums in one aggregate (partial
    aggregation applies, and the result does not depend on row order)."""
    xs, ys = _exact(F.col(x)), _exact(F.col(y))
    n = F.count(y)
    sx, sy = F.sum(xs), F.sum(ys)
    sxy, sxx = F.sum(xs * ys), F.sum(xs * xs)
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*entity).agg(
        n.cast("int").alias("points"),
        _ratio(sy, n).alias("mean_y"),
        _ratio(n * sxy - sx * sy, n * sxx - sx * sx).alias("slope"),
    )
