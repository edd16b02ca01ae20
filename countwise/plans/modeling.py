"""Forecasts and clusters built from the fact table.

Forecast: each district's monthly totals, summed in Spark first, are fitted
with medians, so single months with huge counts cannot steer the result.

Clusters: each area is described by its mix of top-level categories (share
of its incidents per category) and grouped with MLlib's distributed k-means.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.operators.aggregate import sum_by
from countwise.session import work_path

HORIZON = 12
# The seasonal model must beat the plain median by this much on the last year.
SEASONAL_GAIN = 0.1

FORECAST_SCHEMA = (
    "borough string, year int, month int, horizon int, forecast double, "
    "trend double, seasonal double, history_months int"
)


def seasonal_fit(t: np.ndarray, totals: np.ndarray) -> tuple[float, float, np.ndarray]:
    """Slope per month, base level and the level of each calendar month.

    The slope is the median change from a month to the same month a year
    later; levels are medians of what it leaves. A calendar month that never
    occurs gets the base level."""
    later = dict(zip(t + 12, totals))
    changes = [total - later[at] for at, total in zip(t, totals) if at in later]
    slope = float(np.median(changes)) / 12 if changes else 0.0
    rest = totals - slope * t
    levels = [np.median(rest[t % 12 == month]) if (t % 12 == month).any() else np.nan for month in range(12)]
    base = float(np.median(rest))
    return slope, base, np.where(np.isnan(levels), base, levels)


def is_seasonal(t: np.ndarray, totals: np.ndarray) -> bool:
    """Whether trend and season foretell the last twelve months clearly better than a median."""
    last = t > t.max() - 12
    if (~last).sum() < 24:
        return False
    slope, _, levels = seasonal_fit(t[~last], totals[~last])
    seasonal = np.abs(levels[t[last] % 12] + slope * t[last] - totals[last]).mean()
    plain = np.abs(np.median(totals[~last]) - totals[last]).mean()
    return seasonal < (1 - SEASONAL_GAIN) * plain


def borough_monthly_forecast(facts: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast of each district's monthly totals for the ``horizon`` months
    after its last month with data: (borough, year, month, horizon, forecast,
    trend, seasonal, history_months); the forecast is trend + seasonal, never
    below zero. Months outside 1-12 and months whose total is null are left
    out of the fit.

    A district whose last year follows its trend and season is forecast by
    them (:func:`seasonal_fit`); any other, by the median of its months. The
    facts are summed to one row per district and month before the fit, so a
    task holds one district's months at a time."""
    monthly = (
        sum_by(facts.where(F.col("month").between(1, 12)), ("borough", "year", "month"))
        .where(F.col("total").isNotNull())
    )

    def forecast(history: pd.DataFrame) -> pd.DataFrame:
        t = (history["year"] * 12 + history["month"] - 1).to_numpy(np.int64)
        totals = history["total"].to_numpy(np.float64)
        slope, base, levels = 0.0, float(np.median(totals)), np.full(12, np.median(totals))
        if is_seasonal(t, totals):
            slope, base, levels = seasonal_fit(t, totals)
        ahead = np.arange(1, horizon + 1)
        future = t.max() + ahead
        trend, season = base + slope * future, levels[future % 12] - base
        return pd.DataFrame({
            "borough": history["borough"].iloc[0], "year": future // 12, "month": future % 12 + 1,
            "horizon": ahead, "forecast": np.maximum(trend + season, 0.0), "trend": trend,
            "seasonal": season, "history_months": len(t),
        })

    return monthly.groupBy("borough").applyInPandas(forecast, FORECAST_SCHEMA).orderBy(
        "borough", "year", "month"
    )


def category_mix(facts: DataFrame) -> DataFrame:
    """Per area: (lsoa_code, total, shares), where ``total`` is the sum of all
    its values and ``shares`` lists (category, share) by category. A category
    whose sum is not above zero has no share; an area may have none at all.

    The sums per (area, category) are written to the shared work folder, so
    the facts are read once however often the mix is used."""
    path = work_path(facts.sparkSession, "area-category-sums")
    sum_by(facts, ("lsoa_code", "major_category")).write.parquet(path)
    sums = facts.sparkSession.read.parquet(path)
    counted = F.when(F.col("total") > 0, F.col("total"))
    area = sums.groupBy("lsoa_code").agg(
        F.sum("total").alias("total"),
        F.sum(counted).alias("counted"),
        F.array_sort(F.collect_list(F.when(F.col("total") > 0, F.struct("major_category", "total")))).alias("sums"),
    )
    shares = F.transform("sums", lambda s: F.struct(
        s["major_category"].alias("category"), (s["total"] / F.col("counted")).alias("share")
    ))
    return area.select("lsoa_code", "total", shares.alias("shares"))


def area_category_clusters(facts: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Areas grouped by category mix with k-means: (lsoa_code, cluster, total,
    dominant_category, dominant_share, distance to the cluster centre). Every
    area appears; one without a category above zero has no cluster."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    mix = category_mix(facts)
    # Categories are data: each gets a position in the vectors by its order.
    names = mix.select(F.explode("shares.category").alias("category")).distinct()
    places = names.select(
        "category", (F.row_number().over(Window.orderBy("category")) - 1).alias("place")
    )
    size = places.count()
    flat = mix.select("lsoa_code", F.explode("shares").alias("s")).select("lsoa_code", "s.*")
    placed = flat.withColumnRenamed("category", "of").join(
        places, F.col("of").eqNullSafe(F.col("category"))
    )
    by_place = F.map_from_entries(F.collect_list(F.struct("place", "share")))
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(max(size, 1) - 1)),
        lambda place: F.coalesce(F.try_element_at("by_place", place), F.lit(0.0)),
    )
    vectors = placed.groupBy("lsoa_code").agg(by_place.alias("by_place")).select(
        F.col("lsoa_code").alias("area"), dense.alias("point")
    )
    top = F.array_max(F.transform("shares", lambda s: F.struct(s["share"], s["category"])))
    areas = mix.select(
        "lsoa_code", "total", top["category"].alias("dominant_category"), top["share"].alias("dominant_share")
    )
    if not size:
        return areas.select(
            "lsoa_code", F.lit(None).cast("int").alias("cluster"), "total", "dominant_category",
            "dominant_share", F.lit(None).cast("double").alias("distance"),
        ).orderBy("lsoa_code")
    features = vectors.withColumn("features", array_to_vector("point"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in centre]) for centre in model.clusterCenters()])
    squares = F.zip_with("point", F.get(centres, F.col("cluster")), lambda a, b: (a - b) * (a - b))
    assigned = model.transform(features).select(
        "area", "cluster", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("distance")
    )
    return areas.join(assigned, F.col("lsoa_code").eqNullSafe(F.col("area")), "left").select(
        "lsoa_code", "cluster", "total", "dominant_category", "dominant_share", "distance"
    ).orderBy("cluster", "lsoa_code")
