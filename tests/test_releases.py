"""Merged facts, clean facts and release changes on small tables."""

from __future__ import annotations

import datetime as dt

from countwise.plans import releases as RL
from countwise.streaming.feed import FEED_SCHEMA
from countwise.tables import FACT_COLUMNS

from .conftest import fact_frame

FACTS = [
    ("a", "North", "Theft", "Bike", 4, 2020, 1),
    ("a", "North", "Theft", "Bike", 4, 2020, 1),
    ("a", "north ", "Theft", None, 2, 2020, 1),
    ("b", "South", "Theft", "Bike", 5, 2020, 2),
    ("b", "South", "Theft", "Bike", 6, 2020, 2),
    ("c", "South", "Drugs", "Other", 1, 2020, 13),
]


def _feed(spark, rows):
    at = dt.datetime(2020, 3, 1)
    return spark.createDataFrame(
        [(n, at + dt.timedelta(days=n), *row) for n, row in enumerate(rows)], FEED_SCHEMA
    )


def test_contradicting_rows_are_set_aside(spark):
    clean, aside = RL.clean_facts(fact_frame(spark, FACTS))
    assert sorted(map(tuple, clean.collect()), key=str) == [
        ("a", "North", "Theft", "Bike", 4, 2020, 1), ("a", "North", "Theft", None, 2, 2020, 1),
    ]
    assert sorted((r.lsoa_code, r.value, r.reason) for r in aside.collect()) == [
        ("b", 5, "values differ"), ("b", 6, "values differ"), ("c", 1, "month out of range"),
    ]
    again, left = RL.clean_facts(clean)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)
    assert left.count() == 0


def test_release_changes_follow_the_feed(spark):
    facts = fact_frame(spark, FACTS)
    none = RL.merged_facts(facts, _feed(spark, [])).select(*FACT_COLUMNS)
    assert RL.total_changes(facts, none).count() == 0
    feed = _feed(spark, [("a", "North", "Theft", "Bike", 7, 2020, 1), ("z", "West", "Theft", "Bike", None, 2021, 1)])
    merged = RL.merged_facts(facts, feed)
    assert sorted(r.origin for r in merged.collect()) == ["added", "kept", "kept", "kept", "kept", "replaced"]
    changes = {
        (r.report, r.year, r.borough): (r.old_total, r.new_total, r.change)
        for r in RL.total_changes(facts, merged.select(*FACT_COLUMNS)).collect()
        if r.report == "total_crimes_by_borough"
    }
    assert changes == {
        ("total_crimes_by_borough", None, "North"): (8, 7, "changed"),
        ("total_crimes_by_borough", None, "West"): (None, None, "added"),
    }


def test_changes_of_a_merge_equal_those_between_whole_tables(spark):
    facts = fact_frame(spark, [*FACTS, ("d", "East", "Theft", "Bike", None, 2020, 3), (None, "East", "Theft", "Bike", 3, 2020, 3)])
    rows = [
        ("a", "West", "Theft", "Bike", 7, 2020, 1), ("a", "South", "Theft", "Bike", 9, 2020, 1), ("b", "South", "Theft", "Bike", None, 2020, 2),
        ("d", None, "Theft", "Bike", 2, 2020, 3), (None, "East", "Theft", "Bike", 8, 2020, 3), ("z", "West", "Fraud", "Card", None, 2021, 1),
    ]
    feed = _feed(spark, rows)
    feed = feed.union(feed.where("submission_id < 2"))
    merged = RL.merged_facts(facts, feed).select(*FACT_COLUMNS)
    expected = sorted(map(str, RL.total_changes(facts, merged).collect()))
    assert len(expected) > 20
    assert sorted(map(str, RL.merge_changes(facts, feed).collect())) == expected
    assert RL.merge_changes(facts, _feed(spark, [])).count() == 0


def test_submissions_with_a_missing_key_replace_no_facts(spark):
    rows = [("a", "North", "Theft", None, 3, 2020, 1), ("a", "North", None, "Bike", 3, None, 1), ("b", "North", "Theft", "Bike", 3, 2020, None)]
    facts = fact_frame(spark, [*FACTS, *rows, *rows])
    feed = _feed(spark, [*rows, ("b", "South", "Theft", "Bike", 1, 2020, 2), *rows])
    merged = RL.merged_facts(facts, feed.where("submission_id > 2")).select(*FACT_COLUMNS)
    expected = sorted(map(str, RL.total_changes(facts, merged).collect()))
    assert sorted(map(str, RL.merge_changes(facts, feed.where("submission_id > 2")).collect())) == expected != []


def _made_up_feed(spark, months=30, late=0.2, after=None):
    """Submissions for each month from 2018 on; a share arrives months late. ``after`` adds rows from then on."""
    rows, number = [], 0
    for at in range(months):
        year, month = 2018 + at // 12, at % 12 + 1
        start = dt.datetime(year + month // 12, month % 12 + 1, 1)
        for area in range(20):
            delay = 70 + 10 * area if area < 20 * late else 5
            number += 1
            rows.append((number, start + dt.timedelta(days=delay), f"a{area}", "N", "T", "B", 10 + area % 3, year, month))
    if after:
        rows = [row for row in rows if row[1] < after]
        rows += [(10_000 + n, after + dt.timedelta(days=n), f"z{n}", "N", "T", "B", 500, 2018, 1 + n) for n in range(9)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_early_estimates_are_closer_than_what_was_received(spark):
    rows = RL.early_totals(_made_up_feed(spark)).collect()
    assert len(rows) == 30
    assert {r.final_total for r in rows} == {sum(10 + area % 3 for area in range(20))}
    received = sum(abs(r.received_total - r.final_total) for r in rows)
    assert sum(abs(r.estimated_total - r.final_total) for r in rows) < 0.5 * received


def test_later_submissions_never_change_an_estimate(spark):
    cut_off = dt.datetime(2019, 8, 1)
    before = RL.early_totals(_made_up_feed(spark)).collect()
    after = RL.early_totals(_made_up_feed(spark, after=cut_off)).collect()
    known = [(r.year, r.month, r.received_total, round(r.estimated_total, 9)) for r in before if (r.year, r.month) <= (2019, 6)]
    assert known == [(r.year, r.month, r.received_total, round(r.estimated_total, 9)) for r in after][: len(known)]
    assert RL.early_totals(_made_up_feed(spark, months=0)).count() == 0


def test_vintages_are_utc_months_in_any_time_zone(spark):
    edge = dt.datetime(2020, 3, 1, 0, 30, tzinfo=dt.timezone.utc)
    rows = [
        (1, edge - dt.timedelta(hours=1), "a", "N", "T", "B", 4, 2020, 1),
        (2, edge, "a", "N", "T", "B", 6, 2020, 1),
        (3, edge + dt.timedelta(days=31), "b", "N", "T", "B", 1, 2020, 2),
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    try:
        for other in ("UTC", "America/Los_Angeles", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", other)
            found = [(r.month, str(r.vintage), r["keys"], r.total) for r in RL.vintage_totals(feed).collect()]
            assert found == [(1, "2020-02-01", 1, 4), (1, "2020-03-01", 1, 6), (1, "2020-04-01", 1, 6), (2, "2020-04-01", 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_spellings_of_a_district_share_a_number(spark):
    names = {r.stored: (r.chosen, r.number) for r in RL.district_names(fact_frame(spark, FACTS)).collect()}
    assert {stored: chosen for stored, (chosen, _) in names.items()} == {"North": "North", "north ": "North", "South": "South"}
    assert names["North"] == names["north "] and names["North"][1] != names["South"][1]
