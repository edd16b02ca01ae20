"""Standard CSV files into the typed fact table, with Spark's CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.functions.lines import fail_unless
from countwise.tables import FACT_SCHEMA, INT_COLUMNS, TEXT_COLUMNS


def positional_schema(names: list[str]) -> T.StructType:
    """The fact types bound by position to the given column names."""
    if len(names) < len(FACT_SCHEMA.fields):
        raise ValueError(f"a header needs seven names, got {len(names)}: {names}")
    return T.StructType(
        [T.StructField(name, field.dataType, True) for name, field in zip(names, FACT_SCHEMA.fields)]
    )


def read_fact_csv(
    spark: SparkSession, path: str, schema: T.StructType = FACT_SCHEMA, name_filter: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Comma-separated files with one header line each, as typed fact rows.

    Quoted fields lose their quotes, empty text reads as an empty string,
    spaces inside fields stay, blank lines are skipped. A line with another
    number of fields or an integer field that is empty, padded, decimal or out
    of range fails the read. Every column is read, so the field-count check
    cannot be pruned away. ``name_filter`` (a glob such as ``*.csv``) skips
    other files in a folder. ``multi_line`` reads quoted text that holds line
    breaks; each file is then read by one task, so it is off by default and
    such a file fails the read."""
    reader = spark.read.option("pathGlobFilter", name_filter) if name_filter else spark.read
    raw = (
        reader.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    names = [f.name for f in schema.fields]
    texts, ints = names[: len(TEXT_COLUMNS)], names[len(TEXT_COLUMNS): len(TEXT_COLUMNS) + len(INT_COLUMNS)]
    all_ints = F.lit(True)
    for name in ints:
        all_ints = all_ints & F.col(name).isNotNull()
    # Showing every field keeps all columns in the scan, so a line with extra
    # fields fails even when a later step reads only some columns.
    checked = raw.where(
        fail_unless(all_ints, "a CSV line has an empty integer field", *[F.col(n) for n in names])
    )
    return checked.select(
        *[F.coalesce(F.col(n), F.lit("")).alias(n) for n in texts], *[F.col(n) for n in ints]
    )


def read_csv_under_own_header(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_fact_csv`, with column names taken from the header by
    position, so a renamed header keeps its new names."""
    names = spark.read.option("header", True).csv(path).columns
    return read_fact_csv(spark, path, positional_schema(names))
