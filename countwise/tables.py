"""Table layout: the fact schema and how tables are found under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The seven fact columns, bound by position when text is parsed.
FACT_COLUMNS = (
    "lsoa_code",
    "borough",
    "major_category",
    "minor_category",
    "value",
    "year",
    "month",
)
TEXT_COLUMNS = FACT_COLUMNS[:4]
INT_COLUMNS = FACT_COLUMNS[4:]

FACT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in TEXT_COLUMNS]
    + [T.StructField(name, T.IntegerType(), True) for name in INT_COLUMNS]
)

# The header a landed CSV file is expected to start with.
EXPECTED_HEADER = ",".join(FACT_COLUMNS)

# Natural key of a monthly count: one area, one category pair, one month.
NATURAL_KEY = ("lsoa_code", "major_category", "minor_category", "year", "month")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def load_facts(spark: SparkSession, root: str) -> DataFrame:
    """The typed fact table ``incident_counts``, restricted to the seven columns."""
    return load_table(spark, root, "incident_counts").select(*FACT_COLUMNS)
