"""The monthly submission feed: audits in batch, current tables as a stream.

A submission is identified by ``submission_id``; re-deliveries are identical
rows and count once. A natural key (area, category pair, month) may receive
several submissions over time; its current version is the one with the
latest ``received_at``, the larger ``submission_id`` breaking ties.

Streaming design
----------------
* The ``latest`` table is the stream's only memory: beside each key's current
  version it keeps the versions before, so a re-delivery counts once
  however late it arrives. Nothing is held in Spark's state store.
* ``foreachBatch`` merges the submissions received into ``latest``, rewriting
  only the data months they belong to, and adds the difference to
  the derived tables (``monthly_totals``, ``borough_year``). Tables are epoch-versioned snapshots (see
  :mod:`countwise.streaming.snapshots`), so a replayed batch changes nothing,
  and the checkpoint restarts the stream where it stopped.
* Daily arrivals are two windowed streaming aggregations (distinct
  submissions and value sums; distinct keys per day) without a watermark,
  so no row is ever dropped as late; each keeps a row per day in its state
  and emits them all, which are the new version of a small day table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from countwise.streaming.snapshots import (
    has_epoch,
    has_partitioned_epoch,
    read_latest,
    read_manifest,
    read_partitions,
    write_partitions,
    write_snapshot,
)
from countwise.tables import NATURAL_KEY

KEY = list(NATURAL_KEY)
FEED_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lsoa_code", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("major_category", T.StringType()),
    T.StructField("minor_category", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])
LATEST_SCHEMA = T.StructType(
    [FEED_SCHEMA[name] for name in KEY]
    + [FEED_SCHEMA["borough"], FEED_SCHEMA["value"], FEED_SCHEMA["submission_id"],
       FEED_SCHEMA["received_at"], T.StructField("versions", T.LongType())]
)
# ``latest`` stores every submission once; readers get the current ones.
STORED_SCHEMA = T.StructType([*LATEST_SCHEMA, T.StructField("is_current", T.BooleanType())])
DAILY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("submissions", T.LongType()),
    T.StructField("keys", T.LongType()), T.StructField("value_sum", T.LongType()),
])


def unique_submissions(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates(["submission_id"])


# Batch audits.

def unique_by_key(feed: DataFrame) -> DataFrame:
    """Distinct submissions, already partitioned by natural key: repeats share
    their key, so one exchange serves this step and a grouping by key."""
    return feed.repartition(*KEY).dropDuplicates([*KEY, "submission_id"])


def month_end_micros(year: Column, month: Column) -> Column:
    """00:00 UTC on the first day of the month after (year, month), in
    microseconds since the epoch."""
    next_month = F.add_months(F.make_date(year, month, F.lit(1)), 1)
    return F.unix_date(next_month).cast("long") * F.lit(86_400_000_000)


def late_submissions(feed: DataFrame, late_days: int = 60) -> DataFrame:
    """Submissions received more than ``late_days`` whole days after the end
    of their data month."""
    elapsed = F.unix_micros("received_at") - month_end_micros(F.col("year"), F.col("month"))
    days_late = F.floor(elapsed / F.lit(86_400_000_000)).cast("int")
    # Repeats are identical rows, so they are removed from the few late rows only.
    return (
        unique_submissions(feed.withColumn("days_late", days_late).where(F.col("days_late") > late_days))
        .select("submission_id", *KEY, "received_at", "days_late")
    )


def redeliveries(feed: DataFrame) -> DataFrame:
    """Submissions present in more than one row, with their copy count."""
    return (
        feed.groupBy("submission_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("received_at"))
        .where(F.col("copies") > 1)
    )


def _version_order() -> Column:
    return F.struct("received_at", "submission_id")


def corrections(feed: DataFrame) -> DataFrame:
    """Keys with more than one distinct submission: version count, and the
    first and current versions' values and arrival times."""
    first = F.min_by(F.struct("value", "received_at"), _version_order())
    last = F.max_by(F.struct("value", "received_at"), _version_order())
    return (
        unique_by_key(feed)
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("versions"), first.alias("first"), last.alias("last"))
        .where(F.col("versions") > 1)
        .select(
            *KEY, "versions",
            F.col("first.value").alias("first_value"),
            F.col("first.received_at").alias("first_received_at"),
            F.col("last.value").alias("last_value"),
            F.col("last.received_at").alias("last_received_at"),
        )
    )


def revision_impact(feed: DataFrame) -> DataFrame:
    """Per data month: keys, keys revised after their first submission, and
    the month's total as first submitted against its current total."""
    first = F.min_by("value", _version_order())
    current = F.max_by("value", _version_order())
    per_key = unique_by_key(feed).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"), first.alias("first_value"), current.alias("current_value")
    )
    per_month = per_key.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("revised_keys"),
        F.sum("first_value").cast("long").alias("first_total"),
        F.sum("current_value").cast("long").alias("current_total"),
    )
    return per_month.withColumn(
        "change", F.col("current_total") - F.col("first_total")
    ).orderBy("year", "month")


def _key_state(submissions: DataFrame) -> DataFrame:
    """Per key: number of distinct submissions and the current version."""
    current = F.max(F.struct("received_at", "submission_id", "borough", "value"))
    return submissions.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"), current.alias("current")
    )


def _flatten_state(state: DataFrame) -> DataFrame:
    return state.select(
        *KEY,
        F.col("current.borough").alias("borough"),
        F.col("current.value").alias("value"),
        F.col("current.submission_id").alias("submission_id"),
        F.col("current.received_at").alias("received_at"),
        "versions",
    )


def latest_versions(feed: DataFrame) -> DataFrame:
    """The current version of every key, computed in one batch."""
    return _flatten_state(_key_state(unique_submissions(feed)))


def monthly_totals(latest: DataFrame) -> DataFrame:
    return latest.groupBy("year", "month", "major_category").agg(
        F.sum("value").cast("long").alias("total"), F.count(F.lit(1)).alias("keys")
    )


def borough_year_totals(latest: DataFrame) -> DataFrame:
    return latest.groupBy("borough", "year").agg(F.sum("value").cast("long").alias("total"))


def daily_arrivals(feed: DataFrame) -> DataFrame:
    """Arrivals per UTC day, computed in one batch."""
    day = F.window("received_at", "1 day").start
    return (
        unique_submissions(feed)
        .groupBy(day.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count_distinct(F.struct(*KEY)).alias("keys"),
            F.sum("value").cast("long").alias("value_sum"),
        )
    )


# Streaming.

def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files arriving in ``landing``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


# Derived tables: group keys, and the columns that readers get beside them.
DERIVED = {
    "monthly_totals": (["year", "month", "major_category"], ["total", "keys"]),
    "borough_year": (["borough", "year"], ["total"]),
}
# What is stored per group. Values that are not null are counted, so that a
# total is known to be null again once the last of them is withdrawn.
SUMS = ("total", "known_values", "keys")


def _sums_schema(groups: list[str]) -> T.StructType:
    return T.StructType([FEED_SCHEMA[name] for name in groups] + [T.StructField(name, T.LongType()) for name in SUMS])


def _parts(versions: DataFrame, groups: list[str], sign: int) -> DataFrame:
    """What each version adds to its group's sums, or takes from them with a ``sign`` of -1."""
    value = F.col("value").cast("long")
    return versions.select(
        *groups,
        (F.coalesce(value, F.lit(0)) * sign).alias("total"),
        (value.isNotNull().cast("long") * sign).alias("known_values"),
        F.lit(sign).cast("long").alias("keys"),
    )


def _parts_per_month(months: dict[tuple[int, int], int], tasks: int) -> Column:
    """Into how many parts a row's month is dealt out, so that all ``tasks`` have work
    and a month that received a large share of the submissions has as many of the parts."""
    if not months:
        return F.lit(1)
    total = sum(months.values())
    parts = [(100 * year + month, -(-tasks * rows // total)) for (year, month), rows in months.items()]
    return F.create_map(*[F.lit(number) for pair in parts for number in pair])[100 * F.col("year") + F.col("month")]


def _merge_versions(previous: DataFrame, received: DataFrame, months: dict[tuple[int, int], int]) -> DataFrame:
    """Stored rows of ``latest`` after submissions were received, repeats among them or not.

    ``months`` counts the submissions received per (year, month). Rows are dealt out by
    month and area, once, and come in order of months, as ``write_partitions`` needs them."""
    columns = FEED_SCHEMA.fieldNames()
    tasks = int(received.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("lsoa_code"), _parts_per_month(months, tasks))
    submissions = previous.select(*columns).unionByName(received.select(*columns)).withColumn("part", part)
    submissions = submissions.repartition("year", "month", "part")
    areas = [name for name in KEY if name not in ("year", "month")]
    by_arrival = Window.partitionBy("year", "month", "part", *areas).orderBy("received_at", "submission_id")
    following = F.lead(F.struct("submission_id")).over(by_arrival)
    numbered = submissions.select(
        "*", F.dense_rank().over(by_arrival).cast("long").alias("versions"), following.alias("following")
    )
    is_current = F.col("following").isNull()
    is_repeated = ~is_current & F.col("following.submission_id").eqNullSafe(F.col("submission_id"))
    return numbered.where(~is_repeated).withColumn("is_current", is_current).select(*STORED_SCHEMA.fieldNames())


class CurrentTablesMerge:
    """foreachBatch handler: merges the submissions received into ``latest`` and
    carries the change into the derived tables under ``root``.

    ``latest`` is partitioned by data month and only the months of the
    submissions are rewritten. The derived tables are small (one row per
    group): those months' new versions are added to their sums and the former
    ones taken off, so other months are not read again for them.

    A micro-batch's own session has no adaptive execution, so there every task
    would write a file into every month. The submissions are therefore
    written first, and merged in ``spark``, the session that started the stream."""

    def __init__(self, root: str, spark: SparkSession):
        self.root, self.spark = root, spark

    def __call__(self, submissions: DataFrame, epoch: int) -> None:
        spark = self.spark
        done = has_partitioned_epoch(spark, self.root, "latest", epoch) and all(
            has_epoch(spark, self.root, name, epoch) for name in DERIVED
        )
        if done:
            return
        received = spark.read.schema(submissions.schema).parquet(write_snapshot(submissions, self.root, "received", epoch))
        # One row per data month received: bounded by the months in the data.
        months = {(r.year, r.month): r["count"] for r in received.groupBy("year", "month").count().collect()}
        touched = sorted(months)
        manifest = read_manifest(spark, self.root, "latest", before=epoch)
        previous = read_partitions(spark, manifest, STORED_SCHEMA, set(touched))
        merged = _merge_versions(previous, received, months)
        written = write_partitions(merged, self.root, "latest", epoch, manifest, touched)
        current = read_partitions(spark, written, STORED_SCHEMA, set(touched))
        for name, (groups, _) in DERIVED.items():
            before = read_latest(spark, self.root, name, _sums_schema(groups), before=epoch)
            parts = before.unionByName(_parts(current.where("is_current"), groups, 1)).unionByName(
                _parts(previous.where("is_current"), groups, -1)
            )
            sums = parts.groupBy(*groups).agg(*[F.sum(column).alias(column) for column in SUMS])
            write_snapshot(sums.where(F.col("keys") > 0), self.root, name, epoch)


def start_current_tables(
    stream: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the merge of a feed stream into ``latest``, ``monthly_totals``
    and ``borough_year`` under ``root``."""
    writer = (
        stream.writeStream
        .foreachBatch(CurrentTablesMerge(root, stream.sparkSession))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class DaySnapshot:
    """foreachBatch handler: writes all days' rows as the new version of a day table."""

    def __init__(self, root: str, table: str, schema: T.StructType):
        self.root, self.table, self.schema = root, table, schema

    def __call__(self, days: DataFrame, epoch: int) -> None:
        if not has_epoch(days.sparkSession, self.root, self.table, epoch):
            write_snapshot(days.select(*self.schema.fieldNames()), self.root, self.table, epoch)


ARRIVAL_SCHEMA = T.StructType([DAILY_SCHEMA["window_start"], DAILY_SCHEMA["submissions"], DAILY_SCHEMA["value_sum"]])
DAY_KEYS_SCHEMA = T.StructType([DAILY_SCHEMA["window_start"], DAILY_SCHEMA["keys"]])


def start_daily_arrivals(
    stream: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Starts the two windowed aggregations behind :func:`read_daily_arrivals`."""
    day = F.window("received_at", "1 day").start
    arrivals = unique_submissions(stream).groupBy(day.alias("window_start")).agg(
        F.count(F.lit(1)).alias("submissions"), F.sum("value").cast("long").alias("value_sum")
    )
    day_keys = (
        stream.withColumn("window_start", day)
        .dropDuplicates(["window_start", *KEY])
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("keys"))
    )
    queries = []
    for name, frame, schema in (("arrivals", arrivals, ARRIVAL_SCHEMA), ("day_keys", day_keys, DAY_KEYS_SCHEMA)):
        writer = (
            frame.writeStream.outputMode("complete")
            .foreachBatch(DaySnapshot(root, name, schema))
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def read_current_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The newest committed version of ``latest``, ``monthly_totals`` or
    ``borough_year``."""
    if table == "latest":
        stored = read_partitions(spark, read_manifest(spark, root, "latest"), STORED_SCHEMA)
        return stored.where("is_current").select(*LATEST_SCHEMA.fieldNames())
    groups, columns = DERIVED[table]
    sums = read_latest(spark, root, table, _sums_schema(groups))
    total = F.when(F.col("known_values") > 0, F.col("total"))
    return sums.withColumn("total", total).select(*groups, *columns)


def read_daily_arrivals(spark: SparkSession, root: str) -> DataFrame:
    arrivals = read_latest(spark, root, "arrivals", ARRIVAL_SCHEMA)
    keys = read_latest(spark, root, "day_keys", DAY_KEYS_SCHEMA)
    return arrivals.join(keys, ["window_start"]).select(*DAILY_SCHEMA.fieldNames())
