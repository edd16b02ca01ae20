"""Comparable areas against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from countwise.plans import similar_areas

from .conftest import fact_frame


def _check(spark, facts, totals, k=10, slack=0.02):
    found = {}
    for row in similar_areas.comparable_areas(facts, k, slack).collect():
        found.setdefault(row.lsoa_code, {})[row.similar_area] = row.similarity
    names = [name for name, mix in totals.items() if any(mix)]
    if len(names) < 2:
        assert not found
        return
    rows = np.array([totals[name] for name in names], float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    cosines = rows @ rows.T
    assert sorted(found) == sorted(names)
    for at, name in enumerate(names):
        others = found[name]
        assert name not in others and len(others) == min(k, len(names) - 1)
        for other, similarity in others.items():
            assert similarity == pytest.approx(cosines[at, names.index(other)], abs=1e-10)
        best = sorted(np.delete(cosines[at], at), reverse=True)[: len(others)]
        assert all(got >= want - slack - 1e-9 for got, want in zip(sorted(others.values(), reverse=True), best))


def test_similar_areas_equal_brute_force_within_the_slack(spark, monkeypatch):
    monkeypatch.setattr(similar_areas, "BLOCK_AREAS", 16)
    random = np.random.default_rng(1)
    kinds = random.dirichlet(np.ones(8) * 0.4, 6) * 60
    totals = {f"a{i}": random.poisson(kinds[i % 6]).tolist() for i in range(150)}
    # A third of the areas have one mix, in several sizes; one has nothing, one a negative total.
    totals |= {f"b{i}": [3 * (i % 4 + 1), i % 4 + 1, 0, 0, 0, 0, 0, 0] for i in range(70)}
    totals |= {"zero": [0] * 8, "minus": [-5, 1, 0, 0, 0, 0, 0, 0]}
    rows = [
        (area, "B", f"m{c // 2}", None if c % 2 else "x", value, 2015 + c % 2, 1)
        for area, mix in totals.items()
        for c, value in enumerate(mix)
    ]
    rows += [("a0", "B", "m0", "x", None, 2015, 1), ("none", "B", "m0", "x", None, 2015, 1)]
    _check(spark, fact_frame(spark, rows), totals)


def test_few_areas_and_none(spark):
    rows = [("a", "B", "m", "x", 2, 2015, 1), ("b", "B", "m", "y", 3, 2015, 1), ("b", "B", "m", "x", 3, 2015, 1)]
    _check(spark, fact_frame(spark, rows), {"a": [2, 0], "b": [3, 3]})
    _check(spark, fact_frame(spark, rows[:1]), {"a": [2]})
    _check(spark, fact_frame(spark, []), {})
