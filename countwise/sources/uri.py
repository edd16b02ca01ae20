"""Objects named as ``bucket/key`` under a storage root, read in place.

The storage root is a Hadoop URI prefix: ``s3a://`` on a cluster (the first
path segment of the location is then the bucket), or a folder such as
``file:///data/store`` that holds one sub-folder per bucket. Executors read the
object directly; nothing is copied to a single machine first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.sources.archives import read_archives, zip_fact_rows
from countwise.sources.lines import accepted_rows, read_numbered_lines
from countwise.tables import FACT_COLUMNS


def split_location(location: str) -> tuple[str, str]:
    """('bucket', 'key/of/object') from 'bucket/key/of/object'."""
    bucket, _, key = location.strip("/").partition("/")
    if not bucket or not key:
        raise ValueError(f"expected 'bucket/key', got {location!r}")
    return bucket, key


def object_uri(store: str, location: str) -> str:
    """The URI of ``bucket/key`` under the storage root ``store``."""
    bucket, key = split_location(location)
    prefix = store if store.endswith("://") else store.rstrip("/") + "/"
    return f"{prefix}{bucket}/{key}"


def scan_object(spark: SparkSession, store: str, location: str) -> DataFrame:
    """Typed fact rows of one object: a key ending in ``.zip`` is read as an
    archive of CSV members, any other key as one landed CSV file parsed with
    the line rules. Returns (member, line_no, seven fact columns) for accepted
    lines; ``member`` names the archive's member and is null for a CSV file."""
    uri = object_uri(store, location)
    if location.endswith(".zip"):
        rows = zip_fact_rows(read_archives(spark, uri))
        return rows.select("member", F.col("line_no").cast("long").alias("line_no"), *FACT_COLUMNS)
    lines = read_numbered_lines(spark, uri)
    rows = accepted_rows(lines, keep=("line_no",))
    return rows.select(F.lit(None).cast("string").alias("member"), "*")
