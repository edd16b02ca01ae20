"""Physical plan properties that keep the queries cheap at scale."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from countwise import jobs
from countwise.plans import releases
from countwise.plans.reports import CATEGORY_KEYS
from countwise.tables import NATURAL_KEY, load_facts, load_table


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan")[0]


@pytest.mark.parametrize("name", ["shared_scan", "borough_monthly_forecast", "missing_months_by_borough",
                                  "total_by_year_area", "category_mix_drift", "rollup_totals"])
def test_one_scan_of_the_facts(spark, root, name):
    assert final_plan(getattr(jobs, name)(spark, root)).count("FileScan") == 1


@pytest.mark.parametrize("name", ["top_areas_by_year", "top_minor_per_borough"])
def test_top_k_limits_before_the_shuffle(spark, root, name):
    plan = final_plan(getattr(jobs, name)(spark, root))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_year_filter_reaches_the_scan(spark, root):
    plan = final_plan(jobs.category_share_for_year(spark, root))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(year,2016\)", plan)


def test_scans_read_only_needed_columns(spark, root):
    plan = final_plan(jobs.total_by_borough(spark, root))
    assert "ReadSchema: struct<borough:string,value:int>" in plan


@pytest.mark.parametrize("name", ["total_by_year_area", "natural_key_conflicts", "exact_duplicate_rows"])
def test_no_broadcast_of_growing_data(spark, root, name):
    assert "BroadcastExchange" not in final_plan(getattr(jobs, name)(spark, root))


def test_file_summary_sorts_headers_only(spark, root):
    plan = final_plan(jobs.ingest_file_summary(spark, root))
    sorting = [line for line in plan.splitlines() if "SortAggregate(" in line]
    assert not any("count(" in line for line in sorting)
    assert any("HashAggregate(" in line and "partial_count(" in line for line in plan.splitlines())
    # Header text comes from a scan of first lines alone.
    assert "EqualTo(line_no,1)" in plan


@pytest.mark.parametrize("name", ["feed_corrections", "feed_revision_impact"])
def test_feed_audits_exchange_submissions_once(spark, root, name):
    plan = final_plan(getattr(jobs, name)(spark, root))
    by_key = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert sum("lsoa_code" in keys or "submission_id" in keys for keys in by_key) == 1


def test_late_submissions_are_filtered_before_repeats_are_removed(spark, root):
    plan = final_plan(jobs.feed_late_submissions(spark, root))
    assert plan.rindex("Filter") > plan.rindex("Exchange hashpartitioning(submission_id")


def test_rows_set_aside_come_from_one_read_of_the_facts(spark, root):
    facts = load_facts(spark, root)
    flags = "lsoa_code, major_category, minor_category, year, month, value > 9 as values_differ, false as districts_differ"
    contents = facts.selectExpr(*flags.split(", ")).where("month = 1").distinct()
    plan = final_plan(releases._set_aside(facts, contents))
    assert plan.count("FileScan") == 2  # the facts and the keys


def test_merging_a_feed_lists_only_its_own_keys(spark, root):
    plan = final_plan(releases.merged_facts(load_facts(spark, root), load_table(spark, root, "incident_feed")))
    # Facts and feed are dealt out together, once; no other step lists the keys of the facts.
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(lsoa_code" in plan
    assert plan.count("FileScan") == 2 and "Join" not in plan and "Aggregate" not in plan


def test_replaced_facts_are_found_by_numbers_instead_of_text(spark, root, scratch):
    facts, feed = load_facts(spark, root), load_table(spark, root, "incident_feed")
    numbers = F.monotonically_increasing_id().alias("number")
    facts.select(*CATEGORY_KEYS).distinct().select("*", numbers).write.parquet(f"{scratch}/categories")
    found = releases._replaced_facts(facts, feed, spark.read.parquet(f"{scratch}/categories"))
    assert found.count() == facts.join(feed, list(NATURAL_KEY), "left_semi").count() > 0
    dealt_by = re.findall(r"Exchange hashpartitioning\((.*)\)", final_plan(found))
    assert len(dealt_by) == 2 and all(re.match(r"lsoa_code#\d+, number#\d+L, \d+", by) for by in dealt_by)
