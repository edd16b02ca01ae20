"""Bringing the facts up to date and checking a release before it is published.

The clean fact table, the facts merged with the submission feed, the totals that
a merge changes, and each data month's total as it stood in every later month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.functions.text import canonical_spelling_udf
from countwise.plans import reports as R
from countwise.plans.suite import shared_aggregate, split_bases
from countwise.session import work_path
from countwise.streaming.feed import unique_by_key
from countwise.tables import FACT_COLUMNS, NATURAL_KEY

KEY = list(NATURAL_KEY)
REPORT_KEYS = ("year", "month", "borough", "lsoa_code", "major_category", "minor_category")
_KEY_TYPES = {name: "int" if name in ("year", "month") else "string" for name in REPORT_KEYS}


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def district_names(facts: DataFrame) -> DataFrame:
    """(stored, chosen, number) per district as stored: the most frequent of the
    spellings that share its canonical form, and a number for all of them; ties
    go to the first by code point. Written, so that numbers stay and joins know its small size."""
    counts = facts.where("borough is not null").groupBy("borough").agg(F.count(F.lit(1)).alias("rows"))
    order = F.struct((-F.col("rows")).alias("rows"), "borough")
    named = _stored(counts, "spellings").withColumn("canonical", canonical_spelling_udf("borough"))
    chosen = named.groupBy("canonical").agg(F.min(order)["borough"].alias("chosen"))
    numbered = chosen.withColumn("number", F.monotonically_increasing_id())
    names = named.join(numbered, "canonical").select(F.col("borough").alias("stored"), "chosen", "number")
    return _stored(names, "district-names")


def clean_facts(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, set aside): one row per natural key, and the rows left out.

    Rows with a month outside 1-12 are set aside, and so are all rows of a key
    that states more than one value or district. Rows set aside keep their
    stored district and get a ``reason``. Both tables are written to the
    shared work folder."""
    names = district_names(facts)
    in_year = facts.where(F.col("month").between(1, 12))
    numbered = in_year.join(names, F.col("borough") == F.col("stored"), "left").select(*KEY, "value", "number")
    # Few keys repeat, so rows are dealt out before they are grouped. Numbers
    # instead of text let Spark group them without sorting.
    contents = _stored(
        numbered.repartition(*KEY).groupBy(*KEY).agg(
            F.max("number").alias("number"),
            F.max("value").alias("value"),
            F.coalesce(F.min("value") != F.max("value"), F.lit(False)).alias("values_differ"),
            F.coalesce(F.min("number") != F.max("number"), F.lit(False)).alias("districts_differ"),
        ),
        "fact-keys",
    )
    districts = names.where("stored = chosen").select("number", F.col("chosen").alias("borough"))
    agreed = contents.where("not values_differ and not districts_differ")
    clean = agreed.join(districts, "number", "left").select(*FACT_COLUMNS)
    disputed = _stored(contents.where("values_differ or districts_differ"), "disputed-keys")
    return _stored(clean, "clean-facts"), _stored(_set_aside(facts, disputed), "facts-set-aside")


def _set_aside(facts: DataFrame, contents: DataFrame) -> DataFrame:
    """The fact columns and ``reason`` of every row left out, from one read of ``facts``."""
    reason = F.when(F.col("values_differ"), "values differ").otherwise("districts differ")
    disputed = contents.where("values_differ or districts_differ").select(
        *[F.col(name).alias(f"of_{name}") for name in KEY], reason.alias("disputed")
    )
    same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in KEY]
    # Disputed keys only have months of the year, so no row has both reasons.
    reason = F.when(F.col("month").between(1, 12), F.col("disputed")).otherwise("month out of range")
    return facts.join(disputed, same, "left").withColumn("reason", reason).where(
        "reason is not null"
    ).select(*FACT_COLUMNS, "reason")


def merged_facts(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """The seven fact columns and ``origin``: facts with the feed's current versions.

    All fact rows of a key in the feed are ``replaced`` by one row with the
    current version's district and value; keys only in the feed are ``added``;
    other rows are ``kept``, repeats included. A key with a null matches none."""
    version = F.struct("received_at", "submission_id")
    stated = facts.select(*FACT_COLUMNS, F.lit(None).cast("struct<received_at: timestamp, submission_id: bigint>").alias("version"))
    rows = stated.unionByName(feed.select(*FACT_COLUMNS, version.alias("version")))
    unmatched = F.greatest(*[F.col(name).isNull() for name in KEY])
    # Dealt out by area and year, which also keeps the rows of most reports' groups together.
    rows = rows.withColumn("only", F.when(unmatched, F.col("version").isNull())).repartition("lsoa_code", "year")
    newest = Window.partitionBy(*KEY, "only").orderBy(F.desc_nulls_last("version"))
    of_key = newest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    judged = rows.select(
        *FACT_COLUMNS,
        F.row_number().over(newest).alias("place"),
        F.max(F.col("version").isNotNull()).over(of_key).alias("in_feed"),
        F.max(F.col("version").isNull()).over(of_key).alias("in_facts"),
    )
    origin = F.when(~F.col("in_feed"), "kept").when(F.col("in_facts"), "replaced").otherwise("added")
    return judged.where("not in_feed or place = 1").select(*FACT_COLUMNS, origin.alias("origin"))


def total_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every row of the grouped totals that differs between two fact tables:
    (report, its keys, old_total, new_total, change)."""
    return _changed_reports([_stored(shared_aggregate(facts), "release-bases") for facts in (old, new)])


def _signed_totals(rows: DataFrame) -> DataFrame:
    """Report bases with the sum, the known values and the rows of each group, a row counting ``sign`` times."""
    amounts = {
        "total": F.coalesce("value", F.lit(0)).cast("long"), "known": F.col("value").isNotNull().cast("int"), "rows": F.lit(1)
    }
    return shared_aggregate(rows, [F.sum(amount * F.col("sign")).alias(name) for name, amount in amounts.items()])


def _replaced_facts(facts: DataFrame, versions: DataFrame, categories: DataFrame) -> DataFrame:
    """The facts whose key is among ``versions``.

    ``categories`` numbers every category group of the facts. All facts are dealt out to
    find their key, so they carry that number instead of the four columns it stands for."""
    group = list(R.CATEGORY_KEYS)
    numbered = facts.join(categories, group).select("lsoa_code", "number", "borough", "value")
    keys = versions.join(categories, group).select("lsoa_code", "number")
    # Hashing the feed's keys spares a sort of all facts.
    found = numbered.join(keys.hint("shuffle_hash"), ["lsoa_code", "number"], "left_semi")
    return found.join(categories, "number").select(*FACT_COLUMNS)


def merge_changes(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """``total_changes`` from ``facts`` to ``merged_facts(facts, feed)``, without merging them.

    To the facts' own totals, the current versions are added and the rows they
    replace taken off, so only rows whose key is in the feed are grouped by key."""
    current = F.max_by(F.struct("borough", "value"), F.struct("received_at", "submission_id"))
    versions = _stored(
        feed.repartition(*KEY).groupBy(*KEY).agg(current.alias("current")).select(*KEY, "current.*"), "current-versions"
    )
    before = _stored(_signed_totals(facts.withColumn("sign", F.lit(1))), "release-bases")
    # Written, so that numbers stay and joins know the small size: it grows with months and categories, not with facts.
    groups = before.where("is_category").select(*R.CATEGORY_KEYS, F.monotonically_increasing_id().alias("number"))
    replaced = _replaced_facts(facts, versions, _stored(groups, "category-groups"))
    difference = _signed_totals(
        versions.select(*FACT_COLUMNS, F.lit(1).alias("sign")).unionByName(replaced.withColumn("sign", F.lit(-1)))
    )
    sums = [F.sum(name).alias(name) for name in ("total", "known", "rows")]
    after = before.unionByName(difference).groupBy(*REPORT_KEYS, "is_category").agg(*sums).where("rows > 0")
    value = F.when(F.col("known") > 0, F.col("total"))
    return _changed_reports([bases.withColumn("value", value) for bases in (before, _stored(after, "release-bases"))])


def _changed_reports(bases: list[DataFrame]) -> DataFrame:
    """The rows of ``total_changes`` between two fact tables, given by their report bases."""
    sides = [split_bases(aggregate) for aggregate in bases]
    changes = []
    for report in R.SUITE_REPORTS:
        frames = [report.build(geography if report.base == "geography" else category) for geography, category in sides]
        total = next((name for name in frames[0].columns if name.startswith("total")), None)
        if total is None:  # a distinct list
            continue
        keys = [name for name in frames[0].columns if name != total]
        missing = F.lit(None).cast("long")
        before = frames[0].select(*keys, F.col(total).alias("old"), missing.alias("new"), F.lit(1).alias("side"))
        after = frames[1].select(*keys, missing.alias("old"), F.col(total).alias("new"), F.lit(2).alias("side"))
        both = before.union(after).groupBy(*keys).agg(
            F.max("old").alias("old_total"), F.max("new").alias("new_total"), F.sum("side").alias("sides")
        )
        changes.append(
            both.where((F.col("sides") < 3) | ~F.col("old_total").eqNullSafe(F.col("new_total"))).select(
                F.lit(report.stem).alias("report"),
                *[(F.col(k) if k in keys else F.lit(None).cast(_KEY_TYPES[k])).alias(k) for k in REPORT_KEYS],
                "old_total", "new_total",
                F.when(F.col("sides") == 1, "removed").when(F.col("sides") == 2, "added")
                .otherwise("changed").alias("change"),
            )
        )
    result = changes[0]
    for frame in changes[1:]:
        result = result.unionByName(frame)
    return result


def _vintage_steps(feed: DataFrame) -> DataFrame:
    """(year, month, vintage, keys, total, known): what each calendar month's
    submissions change in each data month. Months are those of UTC."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    monthly = unique_by_key(feed).groupBy(*KEY, F.trunc(day, "month").alias("vintage")).agg(
        F.max_by(F.struct("value"), F.struct("received_at", "submission_id"))["value"].alias("value")
    )
    earlier = Window.partitionBy(*KEY).orderBy("vintage")
    before = F.lag(F.struct("value")).over(earlier)
    steps = monthly.withColumn("before", before).groupBy("year", "month", "vintage").agg(
        F.count(F.when(F.col("before").isNull(), 1)).alias("keys"),
        F.sum(F.coalesce("value", F.lit(0)).cast("long") - F.coalesce("before.value", F.lit(0))).alias("total"),
        F.sum(F.col("value").isNotNull().cast("int") - F.coalesce(F.col("before.value").isNotNull(), F.lit(False)).cast("int")).alias("known"),
    )
    return _stored(steps, "vintage-steps")


def _running_vintages(steps: DataFrame, last: Column) -> DataFrame:
    """The steps summed up to every calendar month until ``last``."""
    months = F.explode(F.sequence(F.col("first"), last, F.expr("interval 1 month"))).alias("vintage")
    grid = steps.groupBy("year", "month").agg(F.min("vintage").alias("first")).select("year", "month", months)
    so_far = Window.partitionBy("year", "month").orderBy("vintage")
    return grid.join(steps, ["year", "month", "vintage"], "left").select(
        "year", "month", "vintage",
        *[F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(name) for name in ("keys", "total", "known")],
    )


def vintage_totals(feed: DataFrame) -> DataFrame:
    """(year, month, vintage, keys, total): each data month's total as known at
    the end of every later calendar month, up to the feed's last.

    Each key adds the difference that its newest submission of a month makes;
    running sums over months then give every vintage."""
    steps = _vintage_steps(feed)
    running = _running_vintages(steps, steps.agg(F.max("vintage").alias("last")).scalar())
    return running.select(
        "year", "month", "vintage", "keys", F.when(F.col("known") > 0, F.col("total")).alias("total")
    ).orderBy("year", "month", "vintage")


def early_totals(feed: DataFrame) -> DataFrame:
    """(year, month, received_total, estimated_total, final_total) per data month,
    as known and as estimated at the end of the calendar month after it.

    Totals grow as late submissions arrive. How much they grew from each age to
    the next, over all earlier data months and up to the cut-off only, gives a
    factor per age; the received total times all factors is the estimate."""
    steps = _vintage_steps(feed)
    cut_off = F.add_months(F.make_date("year", "month", F.lit(1)), 1)
    # The table reaches every month's cut-off, whatever arrives after it.
    last = steps.agg(F.greatest(F.max("vintage"), F.max(cut_off)).alias("last")).scalar()
    running = _stored(_running_vintages(steps, last).withColumn("cut_off", cut_off), "vintages")
    age = F.months_between("vintage", "cut_off").cast("int")
    of_month = Window.partitionBy("year", "month").orderBy("vintage")
    growth = (
        running.select("vintage", age.alias("age"), "total", F.lag("total").over(of_month).alias("before"))
        .where("age > 0 and before > 0")
        .groupBy("age", "vintage")
        .agg(F.sum("total").alias("total"), F.sum("before").alias("before"))
    )
    by_age = Window.partitionBy("age").orderBy("vintage")
    ratio = F.sum("total").over(by_age) / F.sum("before").over(by_age)
    factors = growth.select("vintage", ratio.alias("ratio")).where("ratio > 0").groupBy("vintage").agg(
        F.exp(F.sum(F.log("ratio"))).alias("factor")
    )
    received = running.where("vintage = cut_off").join(factors, "vintage", "left").select(
        "year", "month", F.col("total").alias("received_total"),
        (F.col("total") * F.coalesce("factor", F.lit(1.0))).alias("estimated_total"),
    )
    final = steps.groupBy("year", "month").agg(F.sum("total").alias("final_total"))
    return final.join(received, ["year", "month"], "left").select(
        "year", "month",
        F.coalesce("received_total", F.lit(0)).alias("received_total"),
        F.coalesce("estimated_total", F.lit(0.0)).alias("estimated_total"),
        "final_total",
    ).orderBy("year", "month")
