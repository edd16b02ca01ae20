"""Entry points: one function per query, each taking ``(spark, root)``.

``root`` is a folder holding the input tables as ``<root>/<table>.parquet``.
Every function reads whole tables and returns a lazy DataFrame; the export and
stream jobs first write their folders (under the shared folder named by
``spark.checkpoint.dir``) and return what reading those folders back gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators.sampling import priority_sample
from countwise.plans import analytics as A
from countwise.plans import modeling as M
from countwise.plans import monthly_series as MS
from countwise.plans import releases as RL
from countwise.plans import reports as R
from countwise.plans import similar_areas as SA
from countwise.plans import suite as S
from countwise.session import work_path
from countwise.sinks.writers import read_csv, write_csv, write_parquet
from countwise.sources.archives import zip_fact_rows
from countwise.sources.lines import (
    accepted_rows,
    file_summary,
    header_schema,
    rejected_lines,
)
from countwise.streaming import feed as FD
from countwise.tables import FACT_COLUMNS, load_facts, load_table


def _report(report: R.Report, spark: SparkSession, root: str) -> DataFrame:
    return report.frame(load_facts(spark, root))


# Distinct lists.

def distinct_boroughs(spark: SparkSession, root: str) -> DataFrame:
    """Districts present, ascending (null first); spellings that differ are separate."""
    return _report(R.DISTINCT_BOROUGHS, spark, root)


def distinct_borough_areas(spark: SparkSession, root: str) -> DataFrame:
    """(district, area) pairs present, showing how areas sit in districts; an area under two districts appears twice."""
    return _report(R.DISTINCT_BOROUGH_AREAS, spark, root)


def distinct_major_categories(spark: SparkSession, root: str) -> DataFrame:
    """Top-level categories present, ascending."""
    return _report(R.DISTINCT_MAJOR_CATEGORIES, spark, root)


def distinct_minor_categories(spark: SparkSession, root: str) -> DataFrame:
    """Sub-category names present, ascending; a name used under several top-level categories appears once."""
    return _report(R.DISTINCT_MINOR_CATEGORIES, spark, root)


def distinct_category_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(top-level, sub-category) pairs present, ascending."""
    return _report(R.DISTINCT_CATEGORY_PAIRS, spark, root)


def distinct_years(spark: SparkSession, root: str) -> DataFrame:
    """Years present, newest first."""
    return _report(R.DISTINCT_YEARS, spark, root)


# Grouped totals.

def total_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per district, largest first."""
    return _report(R.TOTAL_BY_BOROUGH, spark, root)


def total_by_major(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per top-level category, largest first."""
    return _report(R.TOTAL_BY_MAJOR, spark, root)


def total_by_minor(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per (top-level, sub-category) pair, largest first."""
    return _report(R.TOTAL_BY_MINOR, spark, root)


def total_by_borough_year(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per district and year, by year then district."""
    return _report(R.TOTAL_BY_BOROUGH_YEAR, spark, root)


def total_by_major_year(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per top-level category and year, newest year first, largest first within it."""
    return _report(R.TOTAL_BY_MAJOR_YEAR, spark, root)


def total_by_minor_year(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per category pair and year, newest year first, largest first within it."""
    return _report(R.TOTAL_BY_MINOR_YEAR, spark, root)


def total_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per year, newest first."""
    return _report(R.TOTAL_BY_YEAR, spark, root)


def total_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per year and month, newest first; months 0 and 13 are kept as delivered."""
    return _report(R.TOTAL_BY_YEAR_MONTH, spark, root)


def total_by_year_area(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per year, district and area, newest year first."""
    return _report(R.TOTAL_BY_YEAR_AREA, spark, root)


# Shares.

def category_share_for_year(spark: SparkSession, root: str, year: int = R.DEFAULT_SHARE_YEAR) -> DataFrame:
    """Each top-level category's percentage of one year's incidents, largest first."""
    return R.category_share_for_year(load_facts(spark, root), year)


def category_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each top-level category's percentage of its year's incidents, every year, in one table."""
    return R.category_share_by_year(load_facts(spark, root))


# Analytics and audits.

def borough_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each district's total and percentage of its year's incidents."""
    return A.borough_share_by_year(load_facts(spark, root))


def minor_share_by_major_year(spark: SparkSession, root: str) -> DataFrame:
    """Each sub-category's total and percentage of its top-level category in the same year."""
    return A.minor_share_by_major_year(load_facts(spark, root))


def month_of_year_profile(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal profile: incidents per month number over all years, with each month's percentage."""
    return A.month_of_year_profile(load_facts(spark, root))


def share_change_by_major(spark: SparkSession, root: str) -> DataFrame:
    """Change of each top-level category's yearly share against the year before, in percentage points."""
    return A.share_change_by_major(load_facts(spark, root))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows delivered more than once, with their number of copies."""
    return A.exact_duplicate_rows(load_facts(spark, root))


def natural_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """(area, category pair, month) keys whose rows disagree on the count."""
    return A.natural_key_conflicts(load_facts(spark, root))


def area_borough_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Areas filed under more than one district."""
    return A.area_borough_conflicts(load_facts(spark, root))


def shared_minor_categories(spark: SparkSession, root: str) -> DataFrame:
    """Sub-category names used under more than one top-level category."""
    return A.shared_minor_categories(load_facts(spark, root))


def out_of_range_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a month outside 1-12 or a negative count, labelled by problem."""
    return A.out_of_range_rows(load_facts(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per fact column: rows, nulls, distinct values, smallest and largest value."""
    return A.column_profile(load_facts(spark, root))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """District spellings that differ only in case, surrounding white space or Unicode form."""
    return A.spelling_variants(load_facts(spark, root))


def year_over_year_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Each district's yearly total against the previous year, with absolute and percentage change."""
    return A.year_over_year_by_borough(load_facts(spark, root))


def rolling_12_month_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Each district's monthly total and its total over the twelve months ending that month."""
    return A.rolling_12_month_by_borough(load_facts(spark, root))


def top_areas_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The ten areas with the most incidents in each year, ties at the cut kept."""
    return A.top_areas_by_year(load_facts(spark, root))


def top_minor_per_borough(spark: SparkSession, root: str) -> DataFrame:
    """The three largest category pairs in each district over all years, ties at the cut kept."""
    return A.top_minor_per_borough(load_facts(spark, root))


def major_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of the top-level categories by incidents within each year."""
    return A.major_rank_by_year(load_facts(spark, root))


def rollup_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals at (year, district, category), (year, district), year and overall levels, in one table."""
    return A.rollup_totals(load_facts(spark, root))


def borough_major_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per district and year, a map from top-level category to incidents (a pivot with data-driven columns)."""
    return A.borough_major_matrix(load_facts(spark, root))


def area_month_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Area-months more than three standard deviations above the area's own monthly mean."""
    return A.area_month_spikes(load_facts(spark, root))


def trend_slope_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Each district's least-squares trend of yearly incidents, in incidents per year."""
    return A.trend_slope_by_borough(load_facts(spark, root))



# Ingest of landed lines and archives.

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "incident_lines")


def parse_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed fact rows of the landed data lines the line rules accept, with each line's id."""
    return accepted_rows(_lines(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines, written to a quarantine table of their own and read back."""
    target = work_path(spark, "rejected_lines")
    write_parquet(rejected_lines(_lines(spark, root)), target)
    return spark.read.parquet(target)


def ingest_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: header check and counts of accepted, rejected and blank data lines."""
    return file_summary(_lines(spark, root))


def csv_header_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's column names from its own header, with the type bound to each position."""
    return header_schema(_lines(spark, root))


def zip_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed fact rows of every data line of every CSV member of the ZIP archives."""
    return zip_fact_rows(load_table(spark, root, "incident_archives"))


# Sinks.

def csv_sink(spark: SparkSession, root: str, files: int = 4) -> DataFrame:
    """The district-area report written as ``files`` sorted CSV files and read back."""
    report = R.TOTAL_BY_YEAR_AREA
    frame = report.build(load_facts(spark, root))
    target = work_path(spark, report.stem + "_csv")
    write_csv(frame, target, report.order, files=files)
    return read_csv(spark, target, frame.schema)


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """The district-area report written as Parquet and read back."""
    report = R.TOTAL_BY_YEAR_AREA
    target = work_path(spark, report.stem + "_parquet")
    write_parquet(report.build(load_facts(spark, root)), target, report.order)
    return spark.read.parquet(target)


def per_year_sink(spark: SparkSession, root: str, flat: bool = False) -> DataFrame:
    """Category shares written per year in both formats; the Parquet folders
    read back as one table with the year taken from the folder names."""
    destination = work_path(spark, "per_year")
    roots = S.write_category_shares_by_year(spark, load_facts(spark, root), destination, flat=flat)
    if flat:
        return S.read_flat_category_shares(spark, destination, "parquet")
    return S.read_category_shares_by_year(spark, roots["parquet"], "parquet")


# The shared scan and the export suite.

def shared_scan(spark: SparkSession, root: str) -> DataFrame:
    """District-by-year and category-by-year totals from one scan of the facts, stacked."""
    return S.stacked_totals(load_facts(spark, root))


def report_suite(spark: SparkSession, root: str, files: int = 1) -> DataFrame:
    """Exports every report as CSV and Parquet folders; returns the rows read back per folder."""
    destination = work_path(spark, "reports")
    return S.export_reports(spark, load_facts(spark, root), destination, files=files)


def landed_csv_report_suite(spark: SparkSession, root: str, files: int = 1) -> DataFrame:
    """Exports every report from landed CSV lines, quarantining rejected lines instead of failing."""
    destination = work_path(spark, "landed-reports")
    return S.export_landed_lines(spark, _lines(spark, root), destination, files=files)


def archive_report_suite(spark: SparkSession, root: str, files: int = 1) -> DataFrame:
    """Exports every report from the CSV members of ZIP archives."""
    destination = work_path(spark, "archive-reports")
    facts = zip_fact_rows(load_table(spark, root, "incident_archives")).select(*FACT_COLUMNS)
    return S.export_reports(spark, facts, destination, files=files)


def uri_publish(spark: SparkSession, root: str, store: str | None = None,
                bucket: str = "reports", prefix: str = "incidents/latest") -> DataFrame:
    """Every report folder published under ``<store>/<bucket>/<prefix>``,
    written by the executors. Without ``store``, a folder in the shared work
    folder stands in for object storage."""
    if store is None:
        store = work_path(spark, "store")
    return S.publish_reports(spark, load_facts(spark, root), store, bucket, prefix)


# Feed audits.

def _feed(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "incident_feed")


def feed_late_submissions(spark: SparkSession, root: str, late_days: int = 60) -> DataFrame:
    """Submissions received more than ``late_days`` days after their data month ended."""
    return FD.late_submissions(_feed(spark, root), late_days)


def feed_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Submissions delivered more than once, with their copy count."""
    return FD.redeliveries(_feed(spark, root))


def feed_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Keys corrected after their first submission: versions, first and current values."""
    return FD.corrections(_feed(spark, root))


# Approximate summaries, forecasts and clusters.

def approx_distinct_areas_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct areas per district (HyperLogLog++, within 5 %)."""
    return A.approx_distinct_areas_by_borough(load_facts(spark, root))


def approx_value_quantiles_by_major(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly counts per top-level category."""
    return A.approx_value_quantiles_by_major(load_facts(spark, root))


def heavy_hitter_areas(spark: SparkSession, root: str) -> DataFrame:
    """Areas holding more than a thousandth of all incidents, with their totals.

    The per-area totals are written to the shared work folder first, so the
    facts are scanned once; the grand total and the filter read that table."""
    target = work_path(spark, "area-totals")
    A.area_totals(load_facts(spark, root)).write.parquet(target)
    return A.heavy_hitter_areas_from_totals(spark.read.parquet(target))


def borough_monthly_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each district's monthly totals forecast for the next twelve months."""
    return M.borough_monthly_forecast(load_facts(spark, root))


def area_category_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Areas grouped by the mix of top-level categories they record (k-means)."""
    return M.area_category_clusters(load_facts(spark, root))


# Further audits.

def missing_months_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Months with no rows inside each district's delivered span: gaps, not zero counts."""
    return A.missing_months_by_borough(load_facts(spark, root))


def feed_revision_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per data month: how far current totals moved from the totals as first submitted."""
    return FD.revision_impact(_feed(spark, root))


def category_mix_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each district's category mix moved against the previous year (0 to 1)."""
    return A.category_mix_drift(load_facts(spark, root))


def area_district_moves(spark: SparkSession, root: str) -> DataFrame:
    """Years in which an area's set of districts changed from the year before."""
    return A.area_district_moves(load_facts(spark, root))


def borough_data_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Each district's latest month with data and its lag behind the latest month overall."""
    return A.borough_data_freshness(load_facts(spark, root))


def hotspot_concentration(spark: SparkSession, root: str) -> DataFrame:
    """The fewest areas that hold half of each category's incidents in a year."""
    return A.hotspot_concentration(load_facts(spark, root))


def district_merge_candidates(spark: SparkSession, root: str) -> DataFrame:
    """District spellings or names that share most of their areas in the same years."""
    return A.district_merge_candidates(load_facts(spark, root))


# Releases.

def clean_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per area, category and month with one spelling per district; rows
    that contradict each other go to a table of their own."""
    return RL.clean_facts(load_facts(spark, root))[0]


def monthly_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Merges the feed into the facts, writes them and exports every report from them."""
    target = work_path(spark, "merged-facts")
    RL.merged_facts(load_facts(spark, root), _feed(spark, root)).write.parquet(target)
    merged = spark.read.parquet(target)
    S.export_reports(spark, merged.select(*FACT_COLUMNS), work_path(spark, "reports"))
    return merged


def release_changes(spark: SparkSession, root: str) -> DataFrame:
    """Reported totals that the feed's submissions add, remove or change."""
    return RL.merge_changes(load_facts(spark, root), _feed(spark, root))


def feed_vintage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each data month's total as it stood at the end of every later month."""
    return RL.vintage_totals(_feed(spark, root))


def early_total_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Each data month's final total, estimated one month after it ends from what has arrived."""
    return RL.early_totals(_feed(spark, root))


def comparable_areas(spark: SparkSession, root: str) -> DataFrame:
    """For every small area, the ten other areas with the most similar mix of categories."""
    return SA.comparable_areas(load_facts(spark, root))


def district_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Each district's history as periods of steady incident level, to find lasting shifts."""
    return MS.district_level_shifts(load_facts(spark, root))


def seasonally_adjusted_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each category's monthly totals with the season taken out, beside their trend."""
    return MS.seasonally_adjusted_totals(load_facts(spark, root))


def consistent_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts by district, category and overall that add up, with last year's actual totals."""
    return MS.consistent_forecasts(load_facts(spark, root))


def weighted_fact_sample(spark: SparkSession, root: str) -> DataFrame:
    """A thousand fact rows that estimate any total without bias."""
    return priority_sample(load_facts(spark, root), FACT_COLUMNS, "value")


def report_suite_with_publish(spark: SparkSession, root: str) -> DataFrame:
    """Exports every report to a destination and a publish location from one
    scan; returns the rows read back per place and folder."""
    places = {"destination": work_path(spark, "reports"), "publish": work_path(spark, "published")}
    counts = S.export_to_places(spark, load_facts(spark, root), tuple(places.values()))
    both = [frame.select(F.lit(place).alias("place"), "*") for place, frame in zip(places, counts)]
    return both[0].unionByName(both[1])
