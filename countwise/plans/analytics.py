"""Analytic and audit reports over the fact table.

Every function takes the fact table (or any frame with its columns) and
returns a lazy DataFrame. Sums follow one rule throughout: null values are
skipped, a sum is null only when every value it covers is null, and repeated
rows add up each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.operators.aggregate import share, sort_columns, sum_by, with_share_of_total
from countwise.operators.quality import (
    column_profile as profile_columns,
    conflicting_keys,
    multi_parent_children,
    out_of_range,
    repeated_rows,
    spelling_variants as variants_of,
)
from countwise.operators.ranking import dense_rank_within, top_with_ties
from countwise.operators.sketches import (
    above_fraction,
    approx_distinct_by,
    approx_quantiles_by,
    heavy_hitters,
    key_totals,
)
from countwise.operators.timeseries import (
    change_columns,
    least_squares_trend,
    month_index,
    with_previous,
    with_standard_scores,
    with_trailing_sum,
)
from countwise.plans.reports import category_shares_by_year
from countwise.tables import FACT_COLUMNS, NATURAL_KEY


def _in_calendar(df: DataFrame) -> DataFrame:
    return df.where(F.col("month").between(1, 12))


# Shares.

def borough_share_by_year(facts: DataFrame) -> DataFrame:
    """(year, borough, total, percentage): each district's share of its year's incidents."""
    totals = sum_by(facts, ("year", "borough"))
    return with_share_of_total(totals, "total", within=("year",)).orderBy(
        *sort_columns(("-year", "-total", "borough"))
    )


def minor_share_by_major_year(facts: DataFrame) -> DataFrame:
    """(year, major, minor, total, percentage): each sub-category's share of its top-level category in that year."""
    totals = sum_by(facts, ("year", "major_category", "minor_category"))
    shares = with_share_of_total(totals, "total", within=("year", "major_category"))
    return shares.orderBy(*sort_columns(("-year", "major_category", "-total", "minor_category")))


def month_of_year_profile(facts: DataFrame) -> DataFrame:
    """Totals per month number across all years (at most a handful of rows),
    with each month's share of the grand total."""
    totals = sum_by(facts, ("month",))
    return with_share_of_total(totals, "total").orderBy("month")


def share_change_by_major(facts: DataFrame) -> DataFrame:
    """(year, major, percentage, previous_percentage, change_points): yearly category shares against the year before."""
    shares = category_shares_by_year(facts).select("year", "major_category", "percentage")
    with_prev = with_previous(shares, ("major_category",), "year", "percentage", "previous_percentage")
    return with_prev.withColumn(
        "change_points", F.col("percentage") - F.col("previous_percentage")
    ).orderBy(*sort_columns(("-year", "major_category")))


# Audits.

def exact_duplicate_rows(facts: DataFrame) -> DataFrame:
    """Full rows occurring more than once (null equal to null), with their copies."""
    return repeated_rows(facts, FACT_COLUMNS)


def natural_key_conflicts(facts: DataFrame) -> DataFrame:
    """(area, category pair, month) keys carrying more than one distinct value."""
    return conflicting_keys(facts, NATURAL_KEY, "value").select(
        *NATURAL_KEY, "rows", "values", "min_value", "max_value"
    )


def area_borough_conflicts(facts: DataFrame) -> DataFrame:
    """Areas found under more than one non-null district."""
    return multi_parent_children(facts, "lsoa_code", "borough", "boroughs", "n_boroughs")


def shared_minor_categories(facts: DataFrame) -> DataFrame:
    """Sub-category names found under more than one top-level category."""
    return multi_parent_children(
        facts, "minor_category", "major_category", "majors", "n_majors", rows_of="all"
    )


def out_of_range_rows(facts: DataFrame) -> DataFrame:
    """Rows whose month is outside 1-12 or whose value is negative, with the problem."""
    return out_of_range(facts.select(*FACT_COLUMNS))


def column_profile(facts: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values and extremes of each of the seven fact columns."""
    return profile_columns(facts, FACT_COLUMNS)


def spelling_variants(facts: DataFrame) -> DataFrame:
    """District spellings sharing a canonical form with another spelling."""
    return variants_of(facts, "borough").orderBy("canonical", "borough")


# Trends and rankings.

def year_over_year_by_borough(facts: DataFrame) -> DataFrame:
    """Each district's yearly total with the previous year's, and the change."""
    totals = sum_by(facts, ("borough", "year"))
    with_prev = with_previous(totals, ("borough",), "year", "total", "previous_total")
    change, change_pct = change_columns("total", "previous_total")
    return with_prev.withColumn("change", change).withColumn("change_pct", change_pct).orderBy(
        "borough", "year"
    )


def rolling_12_month_by_borough(facts: DataFrame) -> DataFrame:
    """Each district's monthly total with its trailing twelve-month total."""
    monthly = sum_by(_in_calendar(facts), ("borough", "year", "month"), total="month_total")
    indexed = monthly.withColumn("month_index", month_index(F.col("year"), F.col("month")))
    rolled = with_trailing_sum(
        indexed, ("borough",), "month_index", "month_total", 12, "rolling_total", "months_present"
    )
    return rolled.select(
        "borough", "year", "month", "month_total", "rolling_total", "months_present"
    ).orderBy("borough", "year", "month")


def top_areas_by_year(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` areas with the most incidents per year, ties at the cut kept."""
    totals = sum_by(facts, ("year", "lsoa_code")).where(F.col("total").isNotNull())
    return top_with_ties(totals, ("year",), "total", k).orderBy(
        *sort_columns(("-year", "rank", "lsoa_code"))
    )


def top_minor_per_borough(facts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest category pairs per district over all years, ties kept."""
    totals = sum_by(facts, ("borough", "major_category", "minor_category")).where(
        F.col("total").isNotNull()
    )
    return top_with_ties(totals, ("borough",), "total", k).orderBy(
        *sort_columns(("borough", "rank", "major_category", "minor_category"))
    )


def major_rank_by_year(facts: DataFrame) -> DataFrame:
    """Dense rank of top-level categories by yearly total, largest first."""
    totals = sum_by(facts, ("year", "major_category"))
    return dense_rank_within(totals, ("year",), "total").orderBy(
        *sort_columns(("-year", "rank", "major_category"))
    )


ROLLUP_LEVELS = {0: "year_borough_major", 1: "year_borough", 3: "year", 7: "all"}


def rollup_totals(facts: DataFrame) -> DataFrame:
    """Totals at four levels from one rollup; the grouping id, not a null key,
    tells the levels apart."""
    level = F.coalesce(*[F.when(F.col("gid") == gid, F.lit(name)) for gid, name in ROLLUP_LEVELS.items()])
    rolled = facts.rollup("year", "borough", "major_category").agg(
        F.sum("value").cast("long").alias("total"), F.grouping_id().alias("gid")
    )
    return rolled.select(level.alias("level"), "year", "borough", "major_category", "total").orderBy(
        "level", "year", "borough", "major_category"
    )


def borough_major_matrix(facts: DataFrame) -> DataFrame:
    """One map per (borough, year) from category to total: a pivot whose
    columns come from the data, kept as map entries."""
    cells = sum_by(facts, ("borough", "year", "major_category"))
    return cells.groupBy("borough", "year").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct("major_category", "total")))
        ).alias("totals")
    ).orderBy("borough", "year")


def area_month_spikes(facts: DataFrame, threshold: float = 3.0, min_months: int = 12) -> DataFrame:
    """Area-months whose total is more than ``threshold`` sample deviations above the area's mean."""
    monthly = sum_by(_in_calendar(facts), ("lsoa_code", "year", "month")).where(
        F.col("total").isNotNull()
    )
    scored = with_standard_scores(monthly, ("lsoa_code",), "total")
    return scored.where(
        (F.col("n") >= min_months) & (F.col("sd") > 0) & (F.col("z") > threshold)
    ).select("lsoa_code", "year", "month", "total", "mean", "sd", "z").orderBy(
        "lsoa_code", "year", "month"
    )


def trend_slope_by_borough(facts: DataFrame) -> DataFrame:
    """Least-squares slope of each district's yearly totals against year."""
    yearly = sum_by(facts, ("borough", "year")).where(F.col("total").isNotNull())
    trend = least_squares_trend(yearly, ("borough",), "year", "total")
    return trend.where(F.col("points") >= 2).select(
        "borough", F.col("points").alias("years"), F.col("mean_y").alias("mean_total"), "slope"
    ).orderBy("borough")


# Approximate summaries.

def approx_distinct_areas_by_borough(facts: DataFrame) -> DataFrame:
    """Estimated number of distinct areas per district (HyperLogLog++)."""
    return approx_distinct_by(facts, ("borough",), "lsoa_code", "areas").orderBy("borough")


def approx_value_quantiles_by_major(facts: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of counts per top-level category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return approx_quantiles_by(facts, ("major_category",), "value", quantiles).orderBy("major_category")


HEAVY_HITTER_FRACTION = 0.001


def heavy_hitter_areas(facts: DataFrame, fraction: float = HEAVY_HITTER_FRACTION) -> DataFrame:
    """Areas holding more than ``fraction`` of all incidents, with exact totals."""
    return heavy_hitters(facts, "lsoa_code", "value", fraction).orderBy(F.desc("total_estimate"), "lsoa_code")


def area_totals(facts: DataFrame) -> DataFrame:
    """Exact incidents per area, whatever the district."""
    return key_totals(facts, "lsoa_code", "value")


def heavy_hitter_areas_from_totals(totals: DataFrame, fraction: float = HEAVY_HITTER_FRACTION) -> DataFrame:
    """Heavy hitters from already computed per-area totals."""
    return above_fraction(totals, "lsoa_code", fraction).orderBy(F.desc("total_estimate"), "lsoa_code")


# Delivery gaps.

def missing_months_by_borough(facts: DataFrame) -> DataFrame:
    """(borough, year, month) for every calendar month between a district's
    first and last month with rows that has no row at all: a gap in delivery,
    as opposed to a month whose counts are zero. Months outside 1-12 are
    ignored; a null district is a group of its own.

    One aggregate per district keeps the set of months seen (at most twelve
    per year of data, whatever the row count); the span is exploded from it
    and filtered, so the plan has one scan and no join."""
    months = _in_calendar(facts).select(
        "borough", month_index(F.col("year"), F.col("month")).alias("idx")
    )
    spans = months.groupBy("borough").agg(
        F.collect_set("idx").alias("seen"), F.min("idx").alias("lo"), F.max("idx").alias("hi")
    )
    expected = spans.select("borough", "seen", F.explode(F.sequence("lo", "hi")).alias("idx"))
    gaps = expected.where(~F.array_contains("seen", F.col("idx")))
    return gaps.select(
        "borough",
        F.floor((F.col("idx") - 1) / 12).cast("int").alias("year"),
        ((F.col("idx") - 1) % 12 + 1).cast("int").alias("month"),
    ).orderBy("borough", "year", "month")


def category_mix_drift(facts: DataFrame) -> DataFrame:
    """Per (borough, year) with a previous year: how far the district's
    category mix moved, as half the sum over categories of |share this year -
    share last year| (0 = same mix, 1 = no category in common when counts are
    non-negative). Shares are category totals over the district-year total;
    district-years whose total is not positive are left out; a category absent
    in one of the two years has share 0 there.

    With category totals c_now, c_before and year totals y_now, y_before, the
    drift is sum |c_now * y_before - c_before * y_now| / (2 * y_now * y_before):
    exact integer sums and one division, so the result does not depend on row
    order. Each category total
    is emitted as "now" in its year and "before" in the next by one explode,
    so the plan has one scan, no join, and a null district stays a group."""
    cells = sum_by(facts, ("borough", "year", "major_category"))
    year_total = F.sum("total").over(Window.partitionBy("borough", "year"))
    totals = cells.withColumn("year_total", year_total).where(F.col("year_total") > 0)
    amount = F.coalesce(F.col("total"), F.lit(0)).cast("decimal(38,0)")
    whole = F.col("year_total").cast("decimal(38,0)")
    zero = F.lit(0).cast("decimal(38,0)")
    as_now = F.struct(F.col("year").alias("year"), amount.alias("cat_now"), zero.alias("cat_before"),
                      whole.alias("year_now"), zero.alias("year_before"))
    as_before = F.struct((F.col("year") + 1).alias("year"), zero.alias("cat_now"), amount.alias("cat_before"),
                         zero.alias("year_now"), whole.alias("year_before"))
    stacked = totals.select(
        "borough", "major_category", F.explode(F.array(as_now, as_before)).alias("side")
    ).select("borough", "major_category", "side.*")
    per_category = stacked.groupBy("borough", "year", "major_category").agg(
        *[F.sum(c).alias(c) for c in ("cat_now", "cat_before")],
        *[F.max(c).alias(c) for c in ("year_now", "year_before")],
    )
    per_year = Window.partitionBy("borough", "year")
    per_category = per_category.withColumn("year_now", F.max("year_now").over(per_year)).withColumn(
        "year_before", F.max("year_before").over(per_year)
    )
    difference = F.abs(
        F.col("cat_now") * F.col("year_before") - F.col("cat_before") * F.col("year_now")
    )
    drift = per_category.groupBy("borough", "year").agg(
        F.sum(difference).alias("numerator"),
        F.max("year_now").alias("year_now"), F.max("year_before").alias("year_before"),
        F.count(F.lit(1)).cast("int").alias("categories"),
    )
    denominator = (2 * F.col("year_now") * F.col("year_before")).cast("double")
    return (
        drift.where((F.col("year_now") > 0) & (F.col("year_before") > 0))
        .select(
            "borough", "year",
            F.try_divide(F.col("numerator").cast("double"), denominator).alias("drift"),
            "categories",
        )
        .orderBy("borough", "year")
    )


def area_district_moves(facts: DataFrame) -> DataFrame:
    """(lsoa_code, year, previous_boroughs, boroughs) for every year in which
    an area's set of (non-null) districts differs from the set it had the
    year before; both sets are sorted by code point. Years without rows for
    the area, or with only null districts, are not compared."""
    pairs = facts.where(F.col("borough").isNotNull()).groupBy("lsoa_code", "year", "borough").agg(
        F.count(F.lit(1)).alias("n")
    )
    sets = pairs.groupBy("lsoa_code", "year").agg(F.array_sort(F.collect_list("borough")).alias("boroughs"))
    with_prev = with_previous(sets, ("lsoa_code",), "year", "boroughs", "previous_boroughs")
    return (
        with_prev.where(F.col("previous_boroughs").isNotNull() & (F.col("previous_boroughs") != F.col("boroughs")))
        .select("lsoa_code", "year", "previous_boroughs", "boroughs")
        .orderBy("lsoa_code", "year")
    )


def borough_data_freshness(facts: DataFrame) -> DataFrame:
    """(borough, last_year, last_month, months_behind): each district's latest
    month with rows and how many months it lags the latest month in the whole
    table. Months outside 1-12 are ignored; a null district is a group of its
    own. The lag compares per-district maxima (one row per district), so the
    window over all of them stays small."""
    latest = _in_calendar(facts).groupBy("borough").agg(
        F.max(month_index(F.col("year"), F.col("month"))).alias("idx")
    )
    overall = F.max("idx").over(Window.partitionBy())
    return latest.select(
        "borough",
        F.floor((F.col("idx") - 1) / 12).cast("int").alias("last_year"),
        ((F.col("idx") - 1) % 12 + 1).cast("int").alias("last_month"),
        (overall - F.col("idx")).cast("int").alias("months_behind"),
    ).orderBy(F.desc("months_behind"), "borough")


def hotspot_concentration(facts: DataFrame) -> DataFrame:
    """Per year and top-level category: the fewest areas that hold half of its
    incidents, and their share of the year's areas.

    Areas with equal totals are counted together first, so the running sum
    goes over distinct totals instead of areas."""
    per_area = sum_by(facts, ("year", "major_category", "lsoa_code"))
    v, n = F.coalesce(F.greatest("total", F.lit(0)), F.lit(0)), F.col("n")
    sizes = per_area.groupBy("year", "major_category", v.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("year", "major_category")
    larger = group.orderBy(F.desc("v"))
    running = sizes.select(
        "year", "major_category", "v", "n",
        F.sum(F.col("v") * n).over(group).alias("total"),
        (F.sum(F.col("v") * n).over(larger) - F.col("v") * n).alias("before"),
        (F.sum("n").over(larger) - n).alias("areas_before"),
    )
    # Areas of this size that are still needed to reach half.
    needed = F.expr("areas_before + (total - 2 * before + 2 * v - 1) div (2 * v)")
    crossing = (F.col("v") > 0) & (2 * F.col("before") < F.col("total"))
    reached = crossing & (2 * (F.col("before") + F.col("v") * n) >= F.col("total"))
    halves = running.groupBy("year", "major_category").agg(
        F.max("total").alias("total"),
        F.coalesce(F.max(F.when(reached, needed)), F.lit(0)).alias("areas_for_half"),
    )
    areas = facts.select("year", "lsoa_code").distinct().groupBy(F.col("year").alias("of_year")).agg(
        F.count(F.lit(1)).alias("areas")
    )
    return halves.join(areas, F.col("year").eqNullSafe(F.col("of_year"))).select(
        "year", "major_category", "total", "areas_for_half", "areas",
        (100 * F.col("areas_for_half") / F.col("areas")).alias("pct_of_areas"),
    ).orderBy("year", "major_category")


def district_merge_candidates(facts: DataFrame) -> DataFrame:
    """Pairs of stored districts that share more than half of the area-years of
    the one that has fewer.

    Area-years with the same set of districts are counted together, so pairs
    are formed once per distinct set."""
    area_years = facts.where("borough is not null").select("borough", "lsoa_code", "year").distinct()
    sets = area_years.groupBy("lsoa_code", "year").agg(F.array_sort(F.collect_set("borough")).alias("districts"))
    sets = sets.groupBy("districts").agg(F.count(F.lit(1)).alias("n"))
    one = sets.select(F.explode("districts").alias("borough"), "n").groupBy("borough").agg(F.sum("n").alias("size"))
    several = sets.where(F.size("districts") > 1)
    pairs = (
        several.select("districts", "n", F.posexplode("districts").alias("place", "borough_a"))
        .select("borough_a", "n", F.explode(F.expr("slice(districts, place + 2, size(districts))")).alias("borough_b"))
        .groupBy("borough_a", "borough_b").agg(F.sum("n").alias("shared_area_years"))
    )
    a = one.select(F.col("borough").alias("borough_a"), F.col("size").alias("area_years_a"))
    b = one.select(F.col("borough").alias("borough_b"), F.col("size").alias("area_years_b"))
    smaller = F.least("area_years_a", "area_years_b")
    return pairs.join(a, "borough_a").join(b, "borough_b").where(2 * F.col("shared_area_years") > smaller).select(
        "borough_a", "borough_b", "area_years_a", "area_years_b", "shared_area_years",
        (F.col("shared_area_years") / smaller).alias("overlap"),
    ).orderBy("borough_a", "borough_b")
