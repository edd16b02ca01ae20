"""The named report set: distinct lists, grouped totals and category shares.

Each report is a declaration over one of three operators (distinct, sum by
keys, share of a total). A report's ``build`` works on any frame that holds its
key columns and a ``value`` column, so it runs unchanged on the raw fact table
and on a pre-aggregated base whose ``value`` is already a partial sum: sums of
partial sums equal the sums of the rows, and every key present in the rows is
present in the base.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.operators.aggregate import (
    distinct_over,
    sort_columns,
    sum_by,
    with_share_of_total,
)

# The two shared aggregates the whole report set can be derived from.
GEOGRAPHY_KEYS = ("year", "borough", "lsoa_code")
CATEGORY_KEYS = ("year", "month", "major_category", "minor_category")

DEFAULT_SHARE_YEAR = 2016


@dataclass(frozen=True)
class Report:
    """A named report: its export folder stem, the shared aggregate that can
    feed it, how to build its rows and its sort order (``-`` = descending)."""

    name: str
    stem: str
    base: str  # "geography" or "category": the shared aggregate that can feed it
    build: Callable[[DataFrame], DataFrame]
    order: Sequence[str]

    def frame(self, df: DataFrame) -> DataFrame:
        """The report's rows over ``df``, in the report's order."""
        return self.build(df).orderBy(*sort_columns(self.order))


def _distinct(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: distinct_over(df, keys)


def _total(*keys: str, total: str = "total") -> Callable[[DataFrame], DataFrame]:
    return lambda df: sum_by(df, keys, total=total)


def category_shares_by_year(df: DataFrame) -> DataFrame:
    """(year, major_category, percentage, occurrences): each category's share of
    its year's total; the occurrences column carries the sort key."""
    sums = sum_by(df, ("year", "major_category"), total="occurrences")
    return with_share_of_total(sums, "occurrences", within=("year",))


def category_share_by_year(df: DataFrame) -> DataFrame:
    """(year, major_category, percentage) for every year, newest first, the
    largest category first within a year."""
    order = sort_columns(("-year", "-occurrences", "major_category"))
    return category_shares_by_year(df).orderBy(*order).select(
        "year", "major_category", "percentage"
    )


def category_share_for_year(df: DataFrame, year: int = DEFAULT_SHARE_YEAR) -> DataFrame:
    """One year's category shares; the year filter runs before the aggregate
    so it reaches the scan."""
    one_year = df.where(F.col("year") == F.lit(year))
    sums = sum_by(one_year, ("major_category",), total="occurrences")
    shares = with_share_of_total(sums, "occurrences")
    return shares.orderBy(*sort_columns(("-occurrences", "major_category"))).select(
        "major_category", "percentage"
    )


# The report declarations. The second field of each is the report's output
# folder stem, the name its export folders carry: <stem>_csv, <stem>_parquet.
DISTINCT_BOROUGHS = Report("distinct_boroughs", "borough", "geography",
                           _distinct("borough"), ("borough",))
DISTINCT_BOROUGH_AREAS = Report("distinct_borough_areas", "lsoa", "geography",
                                _distinct("borough", "lsoa_code"), ("borough", "lsoa_code"))
DISTINCT_MAJOR_CATEGORIES = Report("distinct_major_categories", "major_category", "category",
                                   _distinct("major_category"), ("major_category",))
DISTINCT_MINOR_CATEGORIES = Report("distinct_minor_categories", "minor_category", "category",
                                   _distinct("minor_category"), ("minor_category",))
DISTINCT_CATEGORY_PAIRS = Report("distinct_category_pairs", "categories", "category",
                                 _distinct("major_category", "minor_category"),
                                 ("major_category", "minor_category"))
DISTINCT_YEARS = Report("distinct_years", "year", "category", _distinct("year"), ("-year",))

TOTAL_BY_BOROUGH = Report("total_by_borough", "total_crimes_by_borough", "geography",
                          _total("borough", total="total_crimes"), ("-total_crimes", "borough"))
TOTAL_BY_MAJOR = Report("total_by_major", "total_crimes_by_major_category", "category",
                        _total("major_category"), ("-total", "major_category"))
TOTAL_BY_MINOR = Report("total_by_minor", "total_crimes_by_minor_category", "category",
                        _total("major_category", "minor_category"),
                        ("-total", "major_category", "minor_category"))
TOTAL_BY_BOROUGH_YEAR = Report("total_by_borough_year", "total_crimes_by_borough_year",
                               "geography", _total("borough", "year"), ("year", "borough"))
TOTAL_BY_MAJOR_YEAR = Report("total_by_major_year", "total_crimes_by_major_category_year",
                             "category", _total("major_category", "year"),
                             ("-year", "-total", "major_category"))
TOTAL_BY_MINOR_YEAR = Report("total_by_minor_year", "total_crimes_by_minor_category_year",
                             "category", _total("major_category", "minor_category", "year"),
                             ("-year", "-total", "major_category", "minor_category"))
TOTAL_BY_YEAR = Report("total_by_year", "total_crimes_by_year", "category",
                       _total("year"), ("-year",))
TOTAL_BY_YEAR_MONTH = Report("total_by_year_month", "total_crimes_by_year_month", "category",
                             _total("year", "month"), ("-year", "-month"))
TOTAL_BY_YEAR_AREA = Report("total_by_year_area", "total_crimes_by_year_lsoa_code", "geography",
                            _total("year", "borough", "lsoa_code"),
                            ("-year", "borough", "lsoa_code"))

# The exported set, in export order. The yearly category shares are exported
# between TOTAL_BY_YEAR_MONTH and TOTAL_BY_YEAR_AREA, one folder pair per year.
SUITE_REPORTS = (
    DISTINCT_BOROUGHS,
    DISTINCT_BOROUGH_AREAS,
    DISTINCT_MAJOR_CATEGORIES,
    DISTINCT_MINOR_CATEGORIES,
    DISTINCT_CATEGORY_PAIRS,
    TOTAL_BY_BOROUGH,
    TOTAL_BY_MAJOR,
    TOTAL_BY_MINOR,
    TOTAL_BY_BOROUGH_YEAR,
    TOTAL_BY_MAJOR_YEAR,
    TOTAL_BY_MINOR_YEAR,
    TOTAL_BY_YEAR,
    TOTAL_BY_YEAR_MONTH,
    TOTAL_BY_YEAR_AREA,
)

SHARE_STEM = "crime_percentage"
