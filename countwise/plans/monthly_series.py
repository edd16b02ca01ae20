"""Reports on complete monthly series: season, lasting shifts and forecasts.

A series has a total for every month between the table's first and last, zero
where no row was delivered. The facts are summed before a series is gathered,
so a task holds one series' months, never fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.plans.modeling import is_seasonal, seasonal_fit

SHORTEST_PERIOD = 12
# A new period must save this many typical monthly changes, times the log of the series' length.
SHIFT_PENALTY = 3
# Months above this quantile of a series count as much as the quantile.
CLIP_QUANTILE = 0.9
# Forecasts are whole multiples of this, so that sums of them are exact in any order.
FORECAST_STEP = 1 / 1024


def complete_months(facts: DataFrame, keys: Sequence[str], at_least: int = 1) -> DataFrame:
    """``*keys, at, total, first``: a row per key and month from the table's first month to its last.

    ``at`` counts months (year * 12 + month - 1). Rows with a month outside 1-12
    take no part. Where the table spans fewer than ``at_least`` months, series
    begin that many months before its end; ``first`` is the table's first month.
    """
    dated = facts.where(F.col("month").between(1, 12)).withColumn("at", F.expr("year * 12 + month - 1"))
    span = dated.agg(F.struct(F.min("at").alias("first"), F.max("at").alias("last"))).scalar()
    sums = dated.groupBy(*keys, "at").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("total"))
    by_month = F.map_from_entries(F.collect_list(F.struct("at", "total")))
    series = sums.groupBy(*keys).agg(by_month.alias("by_month")).withColumn("span", span)
    start = F.least(F.col("span.first"), F.col("span.last") - (at_least - 1))
    months = series.select("*", F.explode(F.sequence(start, F.col("span.last"))).alias("at"))
    total = F.coalesce(F.try_element_at("by_month", F.col("at")), F.lit(0))
    return months.select(*keys, "at", total.cast("long").alias("total"), F.col("span.first").alias("first"))


def _year(at: str = "at") -> Column:
    return F.floor(F.col(at) / 12).cast("int").alias("year")


def _month(at: str = "at") -> Column:
    return (F.col(at) % 12 + 1).cast("int").alias("month")


def seasonally_adjusted_totals(facts: DataFrame) -> DataFrame:
    """Per category and month: total, centred twelve-month trend and the total without its season.

    A calendar month's season is its mean distance from the trend, less the mean
    of all twelve. Adjusted totals need 24 months of data and are null before.
    """
    series = Window.partitionBy("major_category")
    ordered = series.orderBy("at")
    # Whole numbers up to the last division: 24 times the trend.
    inner = F.sum("total").over(ordered.rowsBetween(-5, 5))
    trend = 2 * inner + F.lag("total", 6).over(ordered) + F.lead("total", 6).over(ordered)
    same_month = Window.partitionBy("major_category", F.col("at") % 12)
    with_trend = complete_months(facts, ["major_category"]).withColumn("trend", trend)
    apart = with_trend.withColumn("apart", 24 * F.col("total") - F.col("trend"))
    counted = apart.select(
        "*",
        F.sum("apart").over(same_month).alias("month_apart"),
        F.count("apart").over(same_month).alias("month_trends"),
        F.count("*").over(series).alias("months"),
    )
    all_year = F.sum(F.try_divide("apart", "month_trends")).over(series) / 12
    season = (F.try_divide("month_apart", "month_trends") - all_year) / 24
    return counted.select(
        "major_category",
        _year(),
        _month(),
        "total",
        (F.col("trend") / 24).alias("trend"),
        F.when(F.col("months") >= 24, F.col("total") - season).alias("adjusted"),
    ).orderBy("major_category", "year", "month")


def spreads(totals: Sequence[int]) -> list[int]:
    """For each leading stretch of ``totals``, the sum of distances from its median."""
    low: list[int] = []  # the smaller half, negated; an odd stretch has its median here
    high: list[int] = []
    below = above = 0
    found = []
    for total in totals:
        if len(low) == len(high):
            moved = heappushpop(high, total)
            heappush(low, -moved)
            below, above = below + moved, above + total - moved
        else:
            moved = -heappushpop(low, -total)
            heappush(high, moved)
            below, above = below + total - moved, above + moved
        found.append(above - below + (-low[0] if len(low) > len(high) else 0))
    return found


def steady_periods(totals: Sequence[int]) -> list[tuple[int, int]]:
    """The cheapest split of a series into periods, as (first, stop) positions.

    A split costs the distance of all totals from their period's median, and a
    penalty for each period after the first. Among equals, the earliest end of
    the first period counts, then of the second, and so on.
    """
    n = len(totals)
    typical = max(1.0, float(np.median(np.abs(np.diff(totals))))) if n > 1 else 1.0
    penalty = SHIFT_PENALTY * typical * np.log(n)
    # For each start: distance, number of periods and end of the first one, of the best split from there.
    best = {n: (0, 0, n)}
    for start in range(max(0, n - SHORTEST_PERIOD), -1, -1):
        distances = spreads(totals[start:])
        ends = [*range(start + SHORTEST_PERIOD, n - SHORTEST_PERIOD + 1), n]
        splits = [(distances[end - start - 1] + best[end][0], best[end][1] + 1, end) for end in ends]
        best[start] = min(splits, key=lambda split: (split[0] + penalty * split[1], split[2]))
    periods, start = [], 0
    while start < n:
        periods.append((start, best[start][2]))
        start = best[start][2]
    return periods


def district_level_shifts(facts: DataFrame) -> DataFrame:
    """Each district's periods of steady monthly level: (borough, first_month,
    last_month, level, change); ``level`` is the period's median, ``change``
    its distance from the one before."""

    def periods(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("at")
        at, totals = months["at"].tolist(), months["total"].tolist()
        found = steady_periods(totals)
        levels = [float(np.median(totals[start:stop])) for start, stop in found]
        return pd.DataFrame({
            "borough": months["borough"].iloc[0],
            "first": [at[start] for start, _ in found],
            "last": [at[stop - 1] for _, stop in found],
            "level": levels,
            "change": [None, *np.diff(levels).tolist()],
        })

    schema = "borough string, first long, last long, level double, change double"
    split = complete_months(facts, ["borough"]).groupBy("borough").applyInPandas(periods, schema)
    return split.select(
        "borough",
        F.make_date(_year("first"), _month("first"), F.lit(1)).alias("first_month"),
        F.make_date(_year("last"), _month("last"), F.lit(1)).alias("last_month"),
        "level",
        "change",
    ).orderBy("borough", "first_month")


def _foretell(at: np.ndarray, totals: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Forecast of the months ``ahead``: trend and season where they help, else a mean of clipped months."""
    if not len(totals):
        return np.zeros(len(ahead))
    if is_seasonal(at, totals):
        slope, _, levels = seasonal_fit(at, totals)
        found = levels[ahead % 12] + slope * ahead
    else:
        found = np.full(len(ahead), np.minimum(totals, np.quantile(totals, CLIP_QUANTILE)).mean())
    return np.round(np.maximum(found, 0.0) / FORECAST_STEP) * FORECAST_STEP


def consistent_forecasts(facts: DataFrame) -> DataFrame:
    """Monthly forecasts by district, by category, by both and overall, whose parts add up.

    Covers the table's last twelve months, foretold from earlier ones alone and
    shown beside the actual totals, and the twelve months after them. Each pair
    of district and category is foretold by itself; sums of these forecasts are
    those of the other levels.
    """

    def foretell(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("at")
        at, totals = months["at"].to_numpy(), months["total"].to_numpy(np.float64)
        known = at >= months["first"].iloc[0]
        before = known & (at <= at[-1] - 12)
        test, coming = at[-12:], at[-1] + np.arange(1, 13)
        return pd.DataFrame({
            "borough": months["borough"].iloc[0],
            "major_category": months["major_category"].iloc[0],
            "at": np.concatenate([test, coming]),
            "forecast": np.concatenate([
                _foretell(at[before], totals[before], test), _foretell(at[known], totals[known], coming)
            ]),
            "actual": pd.array([*months["total"].iloc[-12:], *[None] * 12], "Int64"),
        })

    keys = ["borough", "major_category"]
    schema = "borough string, major_category string, at long, forecast double, actual long"
    pairs = complete_months(facts, keys, at_least=12).groupBy(*keys).applyInPandas(foretell, schema)
    levels = [["at"], ["at", "borough"], ["at", "major_category"], ["at", *keys]]
    level = (
        F.when(F.grouping("borough") + F.grouping("major_category") == 2, "total")
        .when(F.grouping("major_category") == 1, "borough")
        .when(F.grouping("borough") == 1, "major_category")
        .otherwise("both")
    )
    summed = pairs.groupingSets([[F.col(c) for c in one] for one in levels], "at", *keys).agg(
        level.alias("level"), F.sum("forecast").alias("forecast"), F.sum("actual").alias("actual")
    )
    return summed.select("level", *keys, _year(), _month(), "forecast", "actual").orderBy(
        "level", *keys, "year", "month"
    )
