"""CSV members of ZIP archives, decoded on the executors.

Archives arrive as rows of (path, content), as ``spark.read.format("binaryFile")``
gives them or as a landing table does. Each task opens the archives of its
partition with :mod:`zipfile` and streams the lines of every ``.csv`` member
out in bounded Arrow batches; parsing and checking then run as built-in column
expressions. Only the unzip step is Python.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from countwise.sources.lines import strictly_parsed

# Executors run this module's functions; ship them with the task so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_LINE_SCHEMA = "path string, member string, line_no int, line string"
_ARROW_SCHEMA = pa.schema(
    [("path", pa.string()), ("member", pa.string()), ("line_no", pa.int32()), ("line", pa.string())]
)
BATCH_LINES = 16384


def _member_lines(path: str, data: bytes) -> Iterator[tuple[str, int, str]]:
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        for info in archive.infolist():
            if info.is_dir() or not info.filename.endswith(".csv"):
                continue
            with archive.open(info) as member:
                for number, raw in enumerate(member, start=1):
                    if raw.endswith(b"\n"):
                        raw = raw[:-1]
                    yield info.filename, number, raw.decode("utf-8")


def explode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (path, content) batches in, member line batches out."""
    for batch in batches:
        paths = batch.column("path")
        contents = batch.column("content")
        for i in range(batch.num_rows):
            path = paths[i].as_py()
            rows: dict[str, list] = {"path": [], "member": [], "line_no": [], "line": []}
            for member, number, line in _member_lines(path, contents[i].as_py()):
                rows["path"].append(path)
                rows["member"].append(member)
                rows["line_no"].append(number)
                rows["line"].append(line)
                if len(rows["line"]) >= BATCH_LINES:
                    yield pa.RecordBatch.from_pydict(rows, schema=_ARROW_SCHEMA)
                    rows = {k: [] for k in rows}
            if rows["line"]:
                yield pa.RecordBatch.from_pydict(rows, schema=_ARROW_SCHEMA)


def archive_member_lines(archives: DataFrame) -> DataFrame:
    """(path, member, line_no, line) for every line of every CSV member."""
    return archives.select("path", "content").mapInArrow(explode_archives, MEMBER_LINE_SCHEMA)


def read_archives(spark: SparkSession, uri: str) -> DataFrame:
    """ZIP objects at ``uri`` (a file, folder or glob on any Hadoop file system)
    as (path, content) rows, read in place by the executors. Only names
    ending in ``.zip`` are read, so other objects in a folder are skipped."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .load(uri)
        .select("path", "content")
    )


def zip_fact_rows(archives: DataFrame) -> DataFrame:
    """Typed rows of every data line of every CSV member: (path, member,
    line_no, seven fact columns). Each member's line 1 is its header and is
    skipped; a line that breaks the line rules fails the job."""
    lines = archive_member_lines(archives).withColumnRenamed("member", "file_name")
    rows = strictly_parsed(lines, keep=("path", "file_name", "line_no"))
    return rows.withColumnRenamed("file_name", "member")
