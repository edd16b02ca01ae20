"""Ordered results of the report set on small hand-made tables."""

from __future__ import annotations

import pytest

from countwise.plans import analytics as A
from countwise.plans import reports as R

from .conftest import fact_frame

# Three years, ties within a year, a null district, sub-category and value.
ORDER_ROWS = [
    ("p1", "Ash", "Noise", "Party", 4, 2020, 3),
    ("p2", "Ash", "Noise", "Party", 1, 2020, 4),
    ("p3", None, "Noise", None, 5, 2020, 4),
    ("p1", "Ash", "Litter", "Park", 5, 2019, 3),
    ("p4", "Elm", "Noise", "Party", 5, 2019, 12),
    ("p4", "Elm", "Litter", "Street", None, 2021, 1),
    ("p2", "Ash", "Litter", "Park", 2, 2021, 1),
]

# A duplicate, ties, a name under two majors, an area in two districts, a
# zero-sum category, a zero-total year, two-digit months and a 64-bit sum.
EDGE_ROWS = [
    ("a1", "North", "Theft", "Other", 2, 2015, 1),
    ("a1", "North", "Theft", "Other", 2, 2015, 1),
    ("a2", "North", "Drugs", "Other", 2, 2015, 10),
    ("b1", "South", "Arson", "Vehicle", 2, 2015, 2),
    ("b1", "South", "Theft", "Bike", 4, 2016, 12),
    ("a1", "South", "Drugs", "Supply", 0, 2016, 12),
    ("c1", "West", "Theft", "Bike", 0, 2017, 1),
    ("d1", "East", "Fraud", "Card", 2147483647, 2018, 1),
    ("d1", "East", "Fraud", "Card", 2147483647, 2018, 2),
]


def rows(df):
    return [tuple(r) for r in df.collect()]


ORDER_EXPECTED = {
    R.DISTINCT_YEARS: [(2021,), (2020,), (2019,)],
    R.DISTINCT_CATEGORY_PAIRS: [("Litter", "Park"), ("Litter", "Street"), ("Noise", None), ("Noise", "Party")],
    R.TOTAL_BY_YEAR: [(2021, 2), (2020, 10), (2019, 10)],
    R.TOTAL_BY_MAJOR_YEAR: [("Litter", 2021, 2), ("Noise", 2020, 10), ("Litter", 2019, 5), ("Noise", 2019, 5)],
    R.TOTAL_BY_MINOR_YEAR: [("Litter", "Park", 2021, 2), ("Litter", "Street", 2021, None),
                            ("Noise", None, 2020, 5), ("Noise", "Party", 2020, 5),
                            ("Litter", "Park", 2019, 5), ("Noise", "Party", 2019, 5)],
    R.TOTAL_BY_YEAR_AREA: [(2021, "Ash", "p2", 2), (2021, "Elm", "p4", None), (2020, None, "p3", 5),
                           (2020, "Ash", "p1", 4), (2020, "Ash", "p2", 1),
                           (2019, "Ash", "p1", 5), (2019, "Elm", "p4", 5)],
}


@pytest.mark.parametrize("report", list(ORDER_EXPECTED), ids=lambda r: r.name)
def test_newest_year_comes_first(spark, report):
    assert rows(report.frame(fact_frame(spark, ORDER_ROWS))) == ORDER_EXPECTED[report]


def test_share_reports_keep_their_order(spark):
    facts = fact_frame(spark, ORDER_ROWS)
    assert rows(A.borough_share_by_year(facts)) == [
        (2021, "Ash", 2, 100.0), (2021, "Elm", None, None), (2020, None, 5, 50.0),
        (2020, "Ash", 5, 50.0), (2019, "Ash", 5, 50.0), (2019, "Elm", 5, 50.0),
    ]
    assert rows(A.minor_share_by_major_year(facts)) == [
        (2021, "Litter", "Park", 2, 100.0), (2021, "Litter", "Street", None, None),
        (2020, "Noise", None, 5, 50.0), (2020, "Noise", "Party", 5, 50.0),
        (2019, "Litter", "Park", 5, 100.0), (2019, "Noise", "Party", 5, 100.0),
    ]
    assert [(r[0], r[1]) for r in rows(A.month_of_year_profile(facts))] == [(1, 2), (3, 9), (4, 6), (12, 5)]


EDGE_EXPECTED = {
    R.DISTINCT_BOROUGH_AREAS: [("East", "d1"), ("North", "a1"), ("North", "a2"),
                               ("South", "a1"), ("South", "b1"), ("West", "c1")],
    R.DISTINCT_MINOR_CATEGORIES: [("Bike",), ("Card",), ("Other",), ("Supply",), ("Vehicle",)],
    R.TOTAL_BY_BOROUGH: [("East", 4294967294), ("North", 6), ("South", 6), ("West", 0)],
    R.TOTAL_BY_MINOR: [("Fraud", "Card", 4294967294), ("Theft", "Bike", 4), ("Theft", "Other", 4),
                       ("Arson", "Vehicle", 2), ("Drugs", "Other", 2), ("Drugs", "Supply", 0)],
    R.TOTAL_BY_BOROUGH_YEAR: [("North", 2015, 6), ("South", 2015, 2), ("South", 2016, 4),
                              ("West", 2017, 0), ("East", 2018, 4294967294)],
    R.TOTAL_BY_YEAR_MONTH: [(2018, 2, 2147483647), (2018, 1, 2147483647), (2017, 1, 0),
                            (2016, 12, 4), (2015, 10, 2), (2015, 2, 2), (2015, 1, 4)],
}


@pytest.mark.parametrize("report", list(EDGE_EXPECTED), ids=lambda r: r.name)
def test_edge_rows(spark, report):
    assert rows(report.frame(fact_frame(spark, EDGE_ROWS))) == EDGE_EXPECTED[report]


def test_zero_total_year_gives_null_share(spark):
    facts = fact_frame(spark, EDGE_ROWS)
    assert rows(R.category_share_by_year(facts)) == [
        (2018, "Fraud", 100.0), (2017, "Theft", None), (2016, "Theft", 100.0),
        (2016, "Drugs", 0.0), (2015, "Theft", 50.0), (2015, "Arson", 25.0), (2015, "Drugs", 25.0),
    ]


def test_nulls_are_groups_and_sort_first(spark):
    facts = fact_frame(spark, [
        ("a", None, "X", None, None, 2001, 1),
        ("b", "B", "X", "y", 5, 2001, 1),
        ("c", None, "X", "y", 2, 2001, 1),
    ])
    assert rows(R.DISTINCT_BOROUGHS.frame(facts)) == [(None,), ("B",)]
    assert rows(R.TOTAL_BY_BOROUGH.frame(facts)) == [("B", 5), (None, 2)]
    only_null = fact_frame(spark, [("a", "A", "X", "y", None, 2001, 1)])
    assert rows(R.TOTAL_BY_BOROUGH.frame(only_null)) == [("A", None)]


@pytest.mark.parametrize("report", R.SUITE_REPORTS + (R.DISTINCT_YEARS,), ids=lambda r: r.name)
def test_empty_input_gives_no_rows(spark, report):
    assert rows(report.frame(fact_frame(spark, []))) == []


@pytest.mark.parametrize("report", R.SUITE_REPORTS + (R.DISTINCT_YEARS,), ids=lambda r: r.name)
def test_sort_keys_are_output_columns(spark, report):
    columns = report.build(fact_frame(spark, ORDER_ROWS)).columns
    assert all(key.lstrip("-") in columns for key in report.order)


def test_export_stems_are_unique():
    stems = [r.stem for r in R.SUITE_REPORTS]
    assert len(stems) == len(set(stems))
    assert not any(s.startswith(R.SHARE_STEM) for s in stems)
