"""Complete monthly series: shifts against all splits, season and forecasts by their laws."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from countwise.plans import monthly_series as M
from countwise.tables import load_facts

from .conftest import fact_frame


def _rows(borough, totals, category="m", first=2012 * 12):
    return [(f"{borough}1", borough, category, "x", v, (first + i) // 12, (first + i) % 12 + 1) for i, v in enumerate(totals)]


def _all_splits(n):
    """Every split into periods of at least twelve, in order of their ends."""
    def after(start):
        for end in [*range(start + 12, n - 11), n]:
            yield from ([end, *rest] for rest in (after(end) if end < n else [[]]))

    return list(after(0))


def test_periods_equal_the_cheapest_of_all_splits():
    random = np.random.default_rng(4)
    for n in (1, 5, 12, 23, 24, 30, 47, 52):
        for scale in (1, 4, 30):
            totals = (random.poisson(5, n) + scale * (np.arange(n) > n // 2)).tolist()
            s = max(1, statistics.median(abs(b - a) for a, b in zip(totals, totals[1:]))) if n > 1 else 1

            def cost(ends):
                periods = [totals[a:b] for a, b in zip([0, *ends], ends)]
                far = sum(abs(v - statistics.median(p)) for p in periods for v in p)
                return far + 3 * s * math.log(n) * (len(ends) - 1)

            best = min(_all_splits(n), key=lambda ends: (round(cost(ends), 6), ends))
            assert [stop for _, stop in M.steady_periods(totals)] == best


def test_planted_shifts_are_found_and_flat_districts_stay_whole(spark):
    random = np.random.default_rng(1)
    noise = random.integers(-3, 4, 60)
    rows = _rows("Up", (50 + noise + 40 * (np.arange(60) >= 25)).tolist()) + _rows("Flat", (50 + noise).tolist())
    # A district without a name, with two months of data; month 13 and null values count for nothing.
    rows += [("n", None, "m", "x", 7, 2012, 1), ("n", None, "m", "x", None, 2016, 12), ("n", "Flat", "m", "x", 9999, 2012, 13)]
    found = [tuple(r) for r in M.district_level_shifts(fact_frame(spark, rows)).collect()]
    assert [(r[0], r[1], r[2]) for r in found] == [
        (None, dt.date(2012, 1, 1), dt.date(2016, 12, 1)),
        ("Flat", dt.date(2012, 1, 1), dt.date(2016, 12, 1)),
        ("Up", dt.date(2012, 1, 1), dt.date(2014, 1, 1)),
        ("Up", dt.date(2014, 2, 1), dt.date(2016, 12, 1)),
    ]
    assert found[0][3:] == (0.0, None) and found[3][4] == found[3][3] - found[2][3] > 35
    assert M.district_level_shifts(fact_frame(spark, [])).collect() == []


def test_adjusted_totals_lose_the_season_and_keep_every_years_sum(spark):
    season = [10, -10, 5, -5, 0, 0, 3, -3, 8, -8, 0, 0]
    rows = _rows("B", [100 + 2 * t + season[t % 12] for t in range(48)])
    found = M.seasonally_adjusted_totals(fact_frame(spark, rows)).collect()
    assert [r.adjusted for r in found] == pytest.approx([100 + 2 * t for t in range(48)])
    assert [r.trend is None for r in found] == [t < 6 or t > 41 for t in range(48)]
    for at in range(37):
        year = found[at : at + 12]
        assert sum(r.adjusted for r in year) == pytest.approx(sum(r.total for r in year))
    short = M.seasonally_adjusted_totals(fact_frame(spark, rows[:23])).collect()
    assert len(short) == 23 and all(r.adjusted is None for r in short)


def _check_levels(found):
    sums = defaultdict(float)
    for r in found:
        if r.level == "both":
            for key in (("total", None, None), ("borough", r.borough, None), ("major_category", None, r.major_category)):
                sums[(*key, r.year, r.month)] += r.forecast
    others = {tuple(r)[:5]: r.forecast for r in found if r.level != "both"}
    assert others == dict(sums)


@pytest.mark.parametrize("name", ["root", "small_root", "odd_root"])
def test_forecasts_add_up_and_beat_last_years_figures(spark, request, name):
    facts = load_facts(spark, request.getfixturevalue(name))
    found = M.consistent_forecasts(facts).collect()
    _check_levels(found)
    months = {tuple(r)[:3]: [] for r in found}
    for r in found:
        months[tuple(r)[:3]].append(r)
    assert all(len(of) == 24 and all((r.actual is None) == (i > 11) for i, r in enumerate(of)) for of in months.values())
    if name == "odd_root":
        return
    sums = facts.where("month between 1 and 12").groupBy("borough", "major_category", "year", "month").agg({"value": "sum"})
    actual = defaultdict(int)
    for borough, major, year, month, total in sums.collect():
        for key in (("total", None, None), ("borough", borough, None), ("major_category", None, major), ("both", borough, major)):
            actual[(*key, year, month)] += total or 0
    tested = [r for r in found if r.actual is not None]
    assert all(r.actual == actual[tuple(r)[:5]] for r in tested)
    repeated = sum(abs(actual[(*tuple(r)[:3], r.year - 1, r.month)] - r.actual) for r in tested)
    assert sum(abs(r.forecast - r.actual) for r in tested) < repeated


def test_forecasts_use_earlier_months_alone_and_follow_a_season(spark):
    season = [10, -10, 5, -5, 0, 0, 3, -3, 8, -8, 0, 0]
    rows = _rows("B", [100 + 2 * t + season[t % 12] for t in range(60)])
    found = [r for r in M.consistent_forecasts(fact_frame(spark, rows)).collect() if r.level == "total"]
    assert [r.forecast for r in found] == pytest.approx([100 + 2 * t + season[t % 12] for t in range(48, 72)], abs=0.01)
    changed = rows[:48] + [(*r[:4], 10_000, *r[5:]) for r in rows[48:]]
    again = [r for r in M.consistent_forecasts(fact_frame(spark, changed)).collect() if r.level == "total"]
    assert [r.forecast for r in again[:12]] == [r.forecast for r in found[:12]]


def test_forecasts_of_one_month_and_of_nothing(spark):
    found = M.consistent_forecasts(fact_frame(spark, _rows(None, [4]))).collect()
    _check_levels(found)
    total = [(r.forecast, r.actual) for r in found if r.level == "total"]
    assert total == [(0.0, 0)] * 11 + [(0.0, 4)] + [(4.0, None)] * 12
    assert M.consistent_forecasts(fact_frame(spark, [])).collect() == []
