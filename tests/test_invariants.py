"""Laws that tie the reports together, on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countwise.plans import analytics as A
from countwise.plans import reports as R
from countwise.tables import load_facts


@pytest.fixture(scope="module")
def facts(spark, root):
    return load_facts(spark, root)


def _sum(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_every_grouped_total_adds_to_one_grand_total(facts):
    grand = _sum(facts, "value")
    for report in R.SUITE_REPORTS:
        column = "total_crimes" if report is R.TOTAL_BY_BOROUGH else "total"
        if column in report.build(facts).columns:
            assert _sum(report.build(facts), column) == grand, report.name
    assert _sum(A.month_of_year_profile(facts), "total") == grand
    for level in ("year_borough_major", "year_borough", "year", "all"):
        assert _sum(A.rollup_totals(facts).where(F.col("level") == level), "total") == grand


def test_shares_add_to_one_hundred_per_year(facts):
    for frame, group in ((R.category_share_by_year(facts), "year"),
                         (A.borough_share_by_year(facts), "year"),
                         (A.minor_share_by_major_year(facts), ["year", "major_category"])):
        sums = frame.where(F.col("percentage").isNotNull()).groupBy(group).agg(F.sum("percentage").alias("s"))
        for row in sums.collect():
            assert row.s == pytest.approx(100.0, abs=1e-9)


def test_all_years_filtered_to_one_year_equal_the_one_year_query(facts):
    all_years = R.category_share_by_year(facts)
    for (year,) in facts.select("year").distinct().collect():
        one = [tuple(r) for r in R.category_share_for_year(facts, year).collect()]
        filtered = [tuple(r)[1:] for r in all_years.where(F.col("year") == year).collect()]
        assert one == filtered


def test_matrix_values_add_to_district_year_totals(facts):
    totals = {(r.borough, r.year): r.total for r in R.TOTAL_BY_BOROUGH_YEAR.build(facts).collect()}
    for row in A.borough_major_matrix(facts).collect():
        values = [v for v in row.totals.values() if v is not None]
        assert (sum(values) if values else None) == totals[(row.borough, row.year)]
