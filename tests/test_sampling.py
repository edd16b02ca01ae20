"""Weighted samples: exact size, one threshold, no bias and no dependence on row order."""

from __future__ import annotations

import numpy as np
import pytest

from countwise.operators.sampling import priority_sample
from countwise.tables import FACT_COLUMNS, load_facts

from .conftest import fact_frame


def _sample(df, **options):
    return priority_sample(df, FACT_COLUMNS, "value", **options)


def test_a_small_table_is_returned_whole(spark):
    rows = [("a", None, "m", None, 3, 2015, 1)] * 3 + [("a", "B", "m", "x", -2, 2015, 1)]
    none = [("a", "B", "m", "x", 0, 2015, 1), ("a", "B", "m", "x", None, 2015, 1)]
    found = _sample(fact_frame(spark, rows + none), size=4).collect()
    assert sorted(r.estimate for r in found) == [-2.0, 3.0, 3.0, 3.0]
    assert all(r.estimate == r.value for r in found)
    assert _sample(fact_frame(spark, none)).collect() == []


def test_the_sample_has_its_size_one_threshold_and_a_close_total(spark, root):
    facts = load_facts(spark, root)
    found = _sample(facts).collect()
    assert len(found) == 1000
    raised = {abs(r.estimate) for r in found if r.estimate != r.value}
    assert len(raised) == 1
    threshold = raised.pop()
    assert all((abs(r.value) >= threshold) == (r.estimate == r.value) for r in found)
    whole = facts.selectExpr("sum(abs(value))").first()[0]
    assert sum(abs(r.estimate) for r in found) == pytest.approx(whole, rel=0.15)
    again = _sample(facts.repartition(13, "month")).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_group_totals_are_right_on_average(spark):
    # A hot row that occurs 300 times, rows that differ in a null only, and negative values.
    rows = [("hot", "B", "m", "x", 2, 2015, 1)] * 300
    rows += [(f"a{i}", None if i % 2 else "B", "m", None, i % 9 + 1, 2015, 1) for i in range(200)]
    rows += [(f"b{i}", "B", "n", "x", -5, 2015, 1) for i in range(40)] + [("big", "B", "n", "x", 900, 2015, 1)]
    facts = fact_frame(spark, rows).repartition(4).cache()
    groups = {"hot": 600, "a": sum(i % 9 + 1 for i in range(200)), "b": -200 + 900}
    sums = {name: [] for name in groups}
    for seed in range(60):
        found = _sample(facts, size=60, seed=seed).collect()
        assert len(found) == 60
        for name in groups:
            own = [r for r in found if (r.lsoa_code if r.lsoa_code == "hot" else r.lsoa_code[0]) == name]
            sums[name].append(sum(r.estimate for r in own))
    for name, total in groups.items():
        error = np.std(sums[name]) / np.sqrt(len(sums[name]))
        assert abs(np.mean(sums[name]) - total) < 4 * error + 1e-6
        assert error > 0
