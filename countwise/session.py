"""Session helpers: the shared work folder and a few file-system checks.

Jobs that write intermediate tables (the suite's shared aggregates, stream
snapshots, stand-in files) put them under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, read from the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="countwise-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/countwise/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a folder was written by a job that committed (``_SUCCESS`` present)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``; empty when it is absent."""
    fs, hpath = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))
