"""Data-quality audits: repeats, conflicting keys, broken hierarchies,
out-of-range rows, column profiles and spelling variants.

Each audit aggregates before it compares: a first group-by reduces rows to
distinct (key, value) pairs with counts (partial aggregation absorbs repeats
and hot keys), and a second group-by over those pairs decides the finding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.functions.text import canonical_spelling_udf


def repeated_rows(df: DataFrame, columns: Sequence[str], copies: str = "copies") -> DataFrame:
    """Distinct full rows occurring more than once, with their number of copies.

    Rows are dealt out before they are grouped: few repeat, so a scanning task
    would else hold nearly all rows of its compressed files in memory."""
    return (
        df.repartition(*columns)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(copies))
        .where(F.col(copies) > 1)
    )


def conflicting_keys(df: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Keys whose rows carry more than one distinct value (null counts as a
    value): rows, values, and the smallest and largest non-null value.

    Rows are dealt out by key first, as in :func:`repeated_rows`; both
    groupings then need no further exchange."""
    pairs = df.repartition(*key).groupBy(*key, value).agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy(*key)
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .where(F.col("values") > 1)
    )


def multi_parent_children(
    df: DataFrame, child: str, parent: str, parents: str, n_parents: str, rows_of: str = "parent"
) -> DataFrame:
    """Children that sit under more than one distinct non-null parent.

    ``parents`` lists those parents sorted by code point and ``n_parents``
    counts them; ``rows`` counts the child's rows whose parent is not null
    (``rows_of="parent"``) or all of the child's rows (``rows_of="all"``)."""
    pairs = df.where(F.col(child).isNotNull()).groupBy(child, parent).agg(
        F.count(F.lit(1)).alias("n")
    )
    counted = F.sum("n") if rows_of == "all" else F.sum(F.when(F.col(parent).isNotNull(), F.col("n")))
    return (
        pairs.groupBy(child)
        .agg(
            F.array_sort(F.collect_list(parent)).alias(parents),
            counted.cast("long").alias("rows"),
        )
        .withColumn(n_parents, F.size(parents).cast("int"))
        .where(F.col(n_parents) > 1)
        .select(child, n_parents, parents, "rows")
    )


def out_of_range(df: DataFrame) -> DataFrame:
    """Rows with a month outside 1-12 or a negative count, labelled by problem."""
    bad_month = ~F.col("month").between(1, 12)
    bad_value = F.col("value") < 0
    problem = (
        F.when(bad_month & bad_value, "month_and_value")
        .when(bad_month, "month")
        .when(bad_value, "value")
    )
    return df.withColumn("problem", problem).where(F.col("problem").isNotNull())


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values, and the smallest and
    largest non-null value as text (integers compared as numbers).

    The columns are stacked into (column, value) cells, reduced to distinct
    cells with counts, and then profiled, so one scan and two small shuffles
    serve all columns."""
    numeric = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
    kinds = {f.name: isinstance(f.dataType, numeric) for f in df.schema.fields}
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(name).cast("string").alias("text"),
                    (F.col(name).cast("long") if kinds[name] else F.lit(None).cast("long")).alias("number"),
                )
                for name in columns
            ]
        )
    )
    distinct_cells = (
        df.select(cells.alias("cell"))
        .select("cell.*")
        .groupBy("column_name", "text", "number")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return distinct_cells.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("text").isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.count("text").alias("distinct_values"),
        F.coalesce(F.min("number").cast("string"), F.min("text")).alias("min_value"),
        F.coalesce(F.max("number").cast("string"), F.max("text")).alias("max_value"),
    )


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Stored spellings of ``column`` that share a canonical form (NFC, trimmed,
    lower-cased) with another stored spelling, with their row counts.

    Rows are first reduced to distinct spellings, so the Python normaliser
    only sees each spelling once."""
    spellings = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("rows")
    )
    with_canonical = spellings.withColumn("canonical", canonical_spelling_udf(F.col(column)))
    per_canonical = Window.partitionBy("canonical")
    return (
        with_canonical.withColumn("spellings", F.count(F.lit(1)).over(per_canonical))
        .where(F.col("spellings") > 1)
        .select("canonical", column, "rows")
    )
