"""Epoch-versioned snapshot tables for stream merges.

A stream's ``foreachBatch`` handler writes each table it maintains as a new
Parquet folder ``<root>/<table>/epoch=<epoch>/<attempt>``. A folder counts
once its Spark job committed (``_SUCCESS``); readers take the newest committed
epoch. A batch replayed after a failure finds the previous epoch's snapshot,
recomputes the same result and writes it under a new attempt name, so
nothing is applied twice and no folder is ever rewritten in place.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.session import is_complete, list_folder

_FOLDER = re.compile(r"^epoch=(\d+)$")


def _committed(spark: SparkSession, base: str, epoch: int, marker: str = "") -> str | None:
    """The committed attempt at ``epoch``, if there is one."""
    folder = f"{base}/epoch={epoch:012d}"
    attempts = (f"{folder}/{name}" for name in list_folder(spark, folder))
    return next((path for path in attempts if is_complete(spark, f"{path}{marker}")), None)


def _newest_committed(
    spark: SparkSession, base: str, marker: str = "", before: int | None = None
) -> str | None:
    """The newest committed version folder, or the newest older than ``before``.

    A running stream knows its epoch and steps back from there, so what a
    micro-batch lists does not grow with the number of past epochs.
    """
    if before is None:
        matches = map(_FOLDER.match, list_folder(spark, base))
        epochs = sorted((int(match[1]) for match in matches if match), reverse=True)
    else:
        epochs = range(before - 1, -1, -1)
    versions = (_committed(spark, base, epoch, marker) for epoch in epochs)
    return next((path for path in versions if path), None)


def has_epoch(spark: SparkSession, root: str, table: str, epoch: int) -> bool:
    """True when a committed version of ``table`` exists for ``epoch``."""
    return _committed(spark, f"{root.rstrip('/')}/{table}", epoch) is not None


def latest_path(spark: SparkSession, root: str, table: str, before: int | None = None) -> str | None:
    return _newest_committed(spark, f"{root.rstrip('/')}/{table}", before=before)


def _new_version(root: str, table: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/{table}/epoch={epoch:012d}/{uuid.uuid4().hex[:12]}"


def read_latest(
    spark: SparkSession, root: str, table: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """The newest committed snapshot (older than epoch ``before``), or an
    empty table of ``schema`` when there is none."""
    path = latest_path(spark, root, table, before)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_snapshot(df: DataFrame, root: str, table: str, epoch: int) -> str:
    path = _new_version(root, table, epoch)
    df.write.parquet(path)
    return path


# Month-partitioned snapshots: each epoch writes only the (year, month)
# partitions it changes, plus a manifest naming the current folder of every
# partition. The manifest has one row per data month, so it is read on the
# driver; the epoch counts once its manifest job has committed.

_PARTITIONS = ("part_year", "part_month")
_MANIFEST = "year int, month int, path string"


def has_partitioned_epoch(spark: SparkSession, root: str, table: str, epoch: int) -> bool:
    return _committed(spark, f"{root.rstrip('/')}/{table}", epoch, "/_manifest") is not None


def read_manifest(
    spark: SparkSession, root: str, table: str, before: int | None = None
) -> dict[tuple[int, int], str]:
    """(year, month) -> folder of the newest committed version (older than
    epoch ``before``); empty when there is none."""
    folder = _newest_committed(spark, f"{root.rstrip('/')}/{table}", "/_manifest", before=before)
    if folder is None:
        return {}
    rows = spark.read.schema(_MANIFEST).parquet(f"{folder}/_manifest").collect()
    return {(row.year, row.month): row.path for row in rows}


def read_partitions(
    spark: SparkSession,
    manifest: dict[tuple[int, int], str],
    schema: T.StructType,
    months: set[tuple[int, int]] | None = None,
) -> DataFrame:
    """The table's rows in ``months`` (all months when None)."""
    paths = [path for month, path in sorted(manifest.items()) if months is None or month in months]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


def write_partitions(
    df: DataFrame,
    root: str,
    table: str,
    epoch: int,
    manifest: dict[tuple[int, int], str],
    touched: list[tuple[int, int]],
) -> dict[tuple[int, int], str]:
    """Writes the rows of the ``touched`` months (``df`` must hold all of
    them and nothing else) and a new manifest, which it returns. Every task
    writes a file per month it has rows of, so ``df`` should come dealt out by month."""
    spark = df.sparkSession
    folder = _new_version(root, table, epoch)
    (
        df.withColumn(_PARTITIONS[0], F.col("year"))
        .withColumn(_PARTITIONS[1], F.col("month"))
        .write.partitionBy(*_PARTITIONS)
        .parquet(folder)
    )
    current = dict(manifest)
    for year, month in touched:
        current[(year, month)] = f"{folder}/{_PARTITIONS[0]}={year}/{_PARTITIONS[1]}={month}"
    rows = [(year, month, path) for (year, month), path in sorted(current.items())]
    spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.parquet(
        f"{folder}/_manifest"
    )
    return current
