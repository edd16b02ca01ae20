"""Approximate summaries against exact answers; forecasts and clusters
against brute-force fits and planted structure."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from countwise.plans import analytics as A
from countwise.plans import modeling as M
from countwise.tables import load_facts

from .conftest import data_root, fact_frame


@pytest.fixture(scope="module")
def facts(spark):
    import os

    return load_facts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


def test_approx_distinct_within_five_percent(spark, facts):
    exact = {r.borough: r.n for r in facts.groupBy("borough").agg(F.count_distinct("lsoa_code").alias("n")).collect()}
    got = {r.borough: r.areas for r in A.approx_distinct_areas_by_borough(facts).collect()}
    assert set(got) == set(exact)
    for borough, n in exact.items():
        assert abs(got[borough] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, facts):
    values = {}
    for r in facts.where(F.col("value").isNotNull()).select("major_category", "value").toLocalIterator():
        values.setdefault(r.major_category, []).append(r.value)
    for r in A.approx_value_quantiles_by_major(facts).collect():
        group = np.array(values[r.major_category])
        n = len(group)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in group
            assert (group <= v).sum() >= (q - 0.01) * n
            assert (group < v).sum() <= (q + 0.01) * n


def test_heavy_hitters_bounds(spark, facts):
    totals = {r.lsoa_code: r.t for r in facts.groupBy("lsoa_code").agg(F.sum("value").alias("t")).collect()}
    grand = sum(t for t in totals.values() if t is not None)
    got = {r.lsoa_code: r.total_estimate for r in A.heavy_hitter_areas(facts).collect()}
    for area, t in totals.items():
        if t is not None and t > 0.001 * grand:
            assert area in got
            assert abs(got[area] - t) <= 0.0005 * grand
        if t is None or t < 0.0005 * grand:
            assert area not in got


def _series(spark, slope, season, noise=0.0, seed=1):
    rng = random.Random(seed)
    rows = []
    for t in range(2015 * 12, 2019 * 12):
        year, month = divmod(t, 12)
        total = 100 + slope * (t - 2015 * 12) + season[month] + (rng.gauss(0, noise) if noise else 0)
        rows.append(("Q1", "North", "Theft", "Bike", int(round(total)), year, month + 1))
    return fact_frame(spark, rows)


def test_forecast_recovers_trend_and_season(spark):
    season = [10, -10, 5, -5, 0, 0, 3, -3, 8, -8, 0, 0]
    forecast = M.borough_monthly_forecast(_series(spark, 2, season)).collect()
    assert len(forecast) == 12
    for row in forecast:
        t = row.year * 12 + row.month - 1 - 2015 * 12
        assert row.forecast == pytest.approx(100 + 2 * t + season[row.month - 1], abs=1e-6)
    assert forecast[0].year == 2019 and forecast[0].month == 1 and forecast[0].horizon == 1


def test_forecast_ignores_single_huge_months(spark):
    df = _series(spark, 2, [10, -10, 5, -5, 0, 0, 3, -3, 8, -8, 0, 0])
    clean = {(r.year, r.month): r.forecast for r in M.borough_monthly_forecast(df).collect()}
    huge = (F.col("year") == 2016) & (F.col("month") == 5)
    spiked = df.withColumn("value", F.when(huge, F.lit(1_000_000)).otherwise(F.col("value")).cast("int"))
    for row in M.borough_monthly_forecast(spiked).collect():
        assert row.forecast == pytest.approx(clean[(row.year, row.month)], rel=0.02)


def test_forecast_is_no_worse_than_the_median_on_a_held_out_year(spark):
    facts = load_facts(spark, data_root("sf0.1"))
    months = facts.where(F.col("month").between(1, 12)).groupBy("borough", "year", "month").agg(
        F.sum("value").alias("total")
    ).where("total is not null").toPandas()
    history, held = months[months.year < 2019], months[months.year == 2019]
    known = history.groupby("borough").total.agg(["median", "size"])
    held = held.join(known[known["size"] >= 60], on="borough", how="inner")
    predicted = M.borough_monthly_forecast(facts.where("year < 2019")).toPandas()
    both = held.merge(predicted, on=["borough", "year", "month"])
    assert len(both) > 100
    error = (both.forecast - both.total).abs().mean()
    assert error <= (both["median"] - both.total).abs().mean() * 1.001


def test_forecast_beats_flat_mean_on_held_out_year(spark):
    season = [12, -9, 4, -6, 1, 0, 7, -2, 9, -11, 3, -8]
    df = _series(spark, 0.8, season, noise=2.0, seed=9)
    train = df.where(F.col("year") < 2018)
    held = {(r.year, r.month): r.value for r in df.where(F.col("year") == 2018).collect()}
    predicted = {(r.year, r.month): r.forecast for r in M.borough_monthly_forecast(train).collect()}
    mean = np.mean([r.value for r in train.collect()])
    model_error = np.mean([abs(predicted[k] - v) for k, v in held.items()])
    flat_error = np.mean([abs(mean - v) for v in held.values()])
    assert model_error < flat_error / 3


def test_clusters_recover_planted_groups(spark):
    rng = random.Random(5)
    profiles = {"theft": {"Theft": 90, "Assault": 5, "Fraud": 5},
                "assault": {"Theft": 5, "Assault": 90, "Fraud": 5},
                "fraud": {"Theft": 5, "Assault": 5, "Fraud": 90}}
    rows, planted = [], {}
    for g, profile in profiles.items():
        for i in range(20):
            area = f"{g}{i}"
            planted[area] = g
            for category, weight in profile.items():
                rows.append((area, "D", category, "x", weight + rng.randint(0, 3), 2019, 1))
    clusters = M.area_category_clusters(fact_frame(spark, rows), k=3).collect()
    assert len(clusters) == 60
    by_group = {}
    for r in clusters:
        by_group.setdefault(planted[r.lsoa_code], set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_group.values())
    assert len(set().union(*by_group.values())) == 3
    assert all(not math.isnan(r.distance) and r.dominant_share > 0.8 for r in clusters)


def test_clusters_keep_every_area_and_its_total(spark):
    rows = [
        ("a", "D", "Theft", "x", 5, 2019, 1), ("a", "D", "theft", "x", 3, 2019, 1),
        ("a", "D", "total", "x", 2, 2019, 1), ("a", "D", "Theft", "x", -1, 2019, 2),
        ("b", "D", "total", "x", 9, 2019, 1), ("b", "D", "Theft", "x", -4, 2019, 1),
        ("zero", "D", "Theft", "x", 0, 2019, 1), ("none", "D", "Theft", "x", None, 2019, 1),
    ]
    found = {r.lsoa_code: r for r in M.area_category_clusters(fact_frame(spark, rows), k=2).collect()}
    assert {area: r.total for area, r in found.items()} == {"a": 9, "b": 5, "zero": 0, "none": None}
    assert found["a"].dominant_category == "Theft" and found["a"].dominant_share == pytest.approx(4 / 9)
    assert found["b"].dominant_share == 1.0
    assert found["zero"].cluster is None and found["none"].cluster is None
    only_zero = fact_frame(spark, rows[-2:])
    assert sorted(r.lsoa_code for r in M.area_category_clusters(only_zero).collect()) == ["none", "zero"]


def test_heavy_hitter_job_equals_lazy_form(spark, root):
    from countwise import jobs

    lazy = [tuple(r) for r in A.heavy_hitter_areas(load_facts(spark, root)).collect()]
    assert [tuple(r) for r in jobs.heavy_hitter_areas(spark, root).collect()] == lazy
