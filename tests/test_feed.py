"""The submission feed: batch audits and the streaming merge agree with the
definitions, survive a restart and ignore replays."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from countwise.session import list_folder
from countwise.streaming import feed as FD
from countwise.streaming import snapshots as SN
from countwise.tables import load_table

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2020, 1, 1, tzinfo=UTC) + dt.timedelta(days=day, hours=hour)


# Made-up submissions: a key corrected twice (once with a null value), a
# re-delivered submission, a tie on arrival time and a late arrival.
ROWS = [
    (1, ts(0), "a1", "North", "Theft", "Bike", 5, 2019, 12),
    (2, ts(3), "a1", "North", "Theft", "Bike", 7, 2019, 12),
    (2, ts(3), "a1", "North", "Theft", "Bike", 7, 2019, 12),
    (3, ts(9), "a1", "South", "Theft", "Bike", None, 2019, 12),
    (4, ts(1), "b1", "North", "Arson", "Car", 2, 2019, 11),
    (5, ts(1), "b1", "North", "Arson", "Car", 4, 2019, 11),
    (6, ts(200), "c1", "East", "Theft", "Bike", 9, 2019, 1),
]


def feed_frame(spark, rows=ROWS):
    return spark.createDataFrame(rows, FD.FEED_SCHEMA)


def test_latest_versions(spark):
    got = {r.lsoa_code: (r.borough, r.value, r.submission_id, r.versions)
           for r in FD.latest_versions(feed_frame(spark)).collect()}
    assert got == {"a1": ("South", None, 3, 3), "b1": ("North", 4, 5, 2), "c1": ("East", 9, 6, 1)}


def test_redeliveries_and_corrections(spark):
    assert [tuple(r)[:2] for r in FD.redeliveries(feed_frame(spark)).collect()] == [(2, 2)]
    got = {r.lsoa_code: (r.versions, r.first_value, r.last_value) for r in FD.corrections(feed_frame(spark)).collect()}
    assert got == {"a1": (3, 5, None), "b1": (2, 2, 4)}


def test_late_submissions_count_whole_days_from_month_end(spark):
    rows = [
        (1, dt.datetime(2019, 3, 2, 23, 59, tzinfo=UTC), "a", "N", "T", "B", 1, 2019, 1),
        (2, dt.datetime(2019, 4, 2, 0, 0, tzinfo=UTC), "a", "N", "T", "B", 1, 2019, 1),
        (3, dt.datetime(2020, 3, 1, 0, 0, tzinfo=UTC), "a", "N", "T", "B", 1, 2019, 12),
    ]
    got = {r.submission_id: r.days_late for r in FD.late_submissions(feed_frame(spark, rows), 29).collect()}
    assert got == {2: 60, 3: 60}


def _run(spark, tmp, deliveries, start):
    landing, tables, checkpoint = (os.path.join(tmp, n) for n in ("landing", "tables", "checkpoint"))
    for delivery in deliveries:
        delivery.write.mode("append").parquet(landing)
        stream = FD.read_feed_stream(spark, landing, max_files_per_trigger=1)
        for query in start(stream, tables, checkpoint):
            query.awaitTermination()
    return tables


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_stream_matches_batch_after_restart_and_replay(spark, scratch, small_root):
    feed = load_table(spark, small_root, "incident_feed").select(*FD.FEED_SCHEMA.fieldNames())
    first, second = feed.randomSplit([0.5, 0.5], seed=3)
    deliveries = [first.repartition(2), second.repartition(2), first.repartition(1)]
    tables = _run(spark, scratch, deliveries, lambda s, t, c: [FD.start_current_tables(s, t, c)])
    latest = FD.latest_versions(feed)
    cols = FD.LATEST_SCHEMA.fieldNames()
    assert _as_set(FD.read_current_table(spark, tables, "latest").select(*cols)) == _as_set(latest.select(*cols))
    assert _as_set(FD.read_current_table(spark, tables, "monthly_totals")) == _as_set(FD.monthly_totals(latest))
    assert _as_set(FD.read_current_table(spark, tables, "borough_year")) == _as_set(FD.borough_year_totals(latest))


def test_totals_follow_withdrawn_values_and_changed_districts(spark, scratch):
    feed = feed_frame(spark)
    deliveries = [feed.where("submission_id in (1, 2, 4)"), feed.where("submission_id > 2")]
    tables = _run(spark, scratch, deliveries, lambda s, t, c: [FD.start_current_tables(s, t, c)])
    assert _as_set(FD.read_current_table(spark, tables, "borough_year")) == {
        ("South", 2019, None), ("North", 2019, 4), ("East", 2019, 9)
    }
    assert _as_set(FD.read_current_table(spark, tables, "monthly_totals")) == {
        (2019, 12, "Theft", None, 1), (2019, 11, "Arson", 4, 1), (2019, 1, "Theft", 9, 1)
    }


def _files_of_a_micro_batch(spark, scratch, table):
    """Data files of ``table`` after one micro-batch of submissions from 40 districts in one month."""
    rows = [(i, ts(i % 9), f"a{i}", f"d{i % 40}", f"m{i % 40}", "Bike", i, 2019, 12) for i in range(400)]
    tables = _run(spark, scratch, [feed_frame(spark, rows).coalesce(1)], lambda s, t, c: [FD.start_current_tables(s, t, c)])
    assert FD.read_current_table(spark, tables, "latest").count() == 400
    return [f for folder, _, files in os.walk(os.path.join(tables, table)) if "_manifest" not in folder
            for f in files if f.startswith("part-")]


def test_a_micro_batch_writes_few_files_per_month(spark, scratch):
    assert len(_files_of_a_micro_batch(spark, scratch, "latest")) == 1


def test_a_micro_batch_writes_monthly_totals_as_one_file(spark, scratch):
    assert len(_files_of_a_micro_batch(spark, scratch, "monthly_totals")) == 1


def test_a_micro_batch_writes_district_totals_as_one_file(spark, scratch):
    assert len(_files_of_a_micro_batch(spark, scratch, "borough_year")) == 1


def test_a_micro_batch_deals_submissions_out_once(spark):
    feed = feed_frame(spark)
    months = {(r.year, r.month): r["count"] for r in feed.groupBy("year", "month").count().collect()}
    merged = FD._merge_versions(spark.createDataFrame([], FD.STORED_SCHEMA), feed, months)
    written = merged.withColumn("part_year", F.col("year")).withColumn("part_month", F.col("month"))
    plan = written.sortWithinPartitions("part_year", "part_month")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert merged.where("is_current").count() == FD.latest_versions(feed).count()


def _run_in_three_deliveries(spark, scratch):
    """Tables after a correction that moves a1 to another district, and a re-delivery."""
    rows = [(1, ts(1), "a1", "North", "Theft", "Bike", 5, 2019, 12), (2, ts(2), "a2", "North", "Theft", "Bike", 3, 2019, 12),
            (3, ts(3), "a1", "South", "Theft", "Bike", 7, 2019, 12)]
    deliveries = [feed_frame(spark, part).coalesce(1) for part in (rows[:2], rows[2:], rows[:1])]
    return _run(spark, scratch, deliveries, lambda s, t, c: [FD.start_current_tables(s, t, c)])


def _folders_named_state(scratch):
    return [folder for folder, names, _ in os.walk(scratch) if "state" in names]


def test_monthly_totals_need_no_state_beside_the_tables(spark, scratch):
    tables = _run_in_three_deliveries(spark, scratch)
    assert _as_set(FD.read_current_table(spark, tables, "monthly_totals")) == {(2019, 12, "Theft", 10, 2)}
    versions = FD.read_current_table(spark, tables, "latest").select("lsoa_code", "versions")
    assert _as_set(versions) == {("a1", 2), ("a2", 1)}
    assert _folders_named_state(scratch) == []


def test_district_totals_need_no_state_beside_the_tables(spark, scratch):
    tables = _run_in_three_deliveries(spark, scratch)
    assert _as_set(FD.read_current_table(spark, tables, "borough_year")) == {("South", 2019, 7), ("North", 2019, 3)}
    assert _folders_named_state(scratch) == []


def test_a_micro_batch_lists_only_the_epoch_before(spark, scratch, monkeypatch):
    for epoch in range(3):
        SN.write_snapshot(spark.range(epoch), scratch, "t", epoch)
    listed = []
    monkeypatch.setattr(SN, "list_folder", lambda s, folder: listed.append(folder) or list_folder(s, folder))
    schema = spark.range(0).schema
    assert SN.read_latest(spark, scratch, "t", schema, before=3).count() == 2
    assert [os.path.basename(folder) for folder in listed] == ["epoch=000000000002"]
    assert SN.read_latest(spark, scratch, "t", schema, before=0).count() == 0
    assert SN.read_latest(spark, scratch, "t", schema).count() == 2


def test_daily_arrivals_stream_matches_batch(spark, scratch):
    feed = feed_frame(spark)
    deliveries = [feed.where("submission_id <= 3"), feed.where("submission_id > 3"), feed.where("submission_id = 1")]
    tables = _run(spark, scratch, deliveries, FD.start_daily_arrivals)
    assert _as_set(FD.read_daily_arrivals(spark, tables)) == _as_set(FD.daily_arrivals(feed))
    by_day = {r.window_start.date(): (r.submissions, r.keys, r.value_sum) for r in FD.daily_arrivals(feed).collect()}
    assert by_day[dt.date(2020, 1, 2)] == (2, 1, 6)
    assert by_day[dt.date(2020, 1, 10)] == (1, 1, None)


def test_day_tables_are_written_without_reading_them_again(spark, scratch, monkeypatch):
    # Made-up submissions with missing keys, a missing arrival time and a day that only the first delivery has.
    odd = [
        (7, ts(3), None, None, "Theft", None, 1, None, 12), (8, ts(3, 5), None, "North", "Theft", None, 2, None, 12),
        (None, ts(9), "a1", "South", "Theft", "Bike", None, 2019, 12), (9, None, "a1", "South", "Theft", "Bike", 4, 2019, 12),
    ]
    feed = feed_frame(spark, ROWS + odd)
    deliveries = [feed.where("received_at < '2020-01-04'"), feed.where("not received_at < '2020-01-04' or received_at is null")]
    read = []
    with monkeypatch.context() as during:
        during.setattr(FD, "read_latest", lambda *given, **named: read.append(given) or SN.read_latest(*given, **named))
        tables = _run(spark, scratch, [part.coalesce(1) for part in deliveries], FD.start_daily_arrivals)
    assert read == []
    assert {(r.window_start.day, r.submissions, r["keys"], r.value_sum) for r in FD.read_daily_arrivals(spark, tables).collect()} == {
        (1, 1, 1, 5), (2, 2, 1, 6), (4, 3, 2, 10), (10, 2, 1, None), (19, 1, 1, 9)
    }


def test_stream_recovers_from_a_batch_that_failed_half_way(spark, scratch, small_root, monkeypatch):
    feed = load_table(spark, small_root, "incident_feed").select(*FD.FEED_SCHEMA.fieldNames())
    landing, tables, checkpoint = (os.path.join(scratch, n) for n in ("landing", "tables", "checkpoint"))
    feed.repartition(3).write.parquet(landing)
    real_write = FD.write_snapshot
    calls = {"n": 0}

    def failing_write(df, root, table, epoch):
        # Fails once, after `latest` of the second batch is already written.
        if table == "borough_year" and epoch == 1 and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("stopped part way through the batch")
        return real_write(df, root, table, epoch)

    monkeypatch.setattr(FD, "write_snapshot", failing_write)
    stream = FD.read_feed_stream(spark, landing, max_files_per_trigger=1)
    query = FD.start_current_tables(stream, tables, checkpoint)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert calls["n"] == 1
    query = FD.start_current_tables(FD.read_feed_stream(spark, landing, max_files_per_trigger=1), tables, checkpoint)
    query.awaitTermination()
    latest = FD.latest_versions(feed)
    cols = FD.LATEST_SCHEMA.fieldNames()
    assert _as_set(FD.read_current_table(spark, tables, "latest").select(*cols)) == _as_set(latest.select(*cols))
    assert _as_set(FD.read_current_table(spark, tables, "borough_year")) == _as_set(FD.borough_year_totals(latest))
    assert _as_set(FD.read_current_table(spark, tables, "monthly_totals")) == _as_set(FD.monthly_totals(latest))


def test_daily_arrivals_recover_without_double_counting(spark, scratch, small_root, monkeypatch):
    feed = load_table(spark, small_root, "incident_feed").select(*FD.FEED_SCHEMA.fieldNames())
    landing, tables, checkpoint = (os.path.join(scratch, n) for n in ("landing", "tables", "checkpoint"))
    feed.repartition(3).write.parquet(landing)
    real_write = FD.write_snapshot
    calls = {"n": 0}

    def failing_write(df, root, table, epoch):
        # Fails once, on the second batch of the distinct-keys stream.
        if table == "day_keys" and epoch == 1 and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("stopped part way through the batch")
        return real_write(df, root, table, epoch)

    monkeypatch.setattr(FD, "write_snapshot", failing_write)
    for query in FD.start_daily_arrivals(FD.read_feed_stream(spark, landing, 1), tables, checkpoint):
        try:
            query.awaitTermination()
        except Exception:
            pass
    assert calls["n"] == 1
    for query in FD.start_daily_arrivals(FD.read_feed_stream(spark, landing, 1), tables, checkpoint):
        query.awaitTermination()
    assert _as_set(FD.read_daily_arrivals(spark, tables)) == _as_set(FD.daily_arrivals(feed))
