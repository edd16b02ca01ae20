"""Token ids as Parquet list columns that can be read selectively.

One row per document in ascending ``doc_id`` order. Token ids are dictionary
encoded and the document columns delta encoded. Row groups and pages are kept
small and carry page indexes, so a reader fetches the tokens of a few documents,
or the document columns alone, without the rest of a file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.llm.tables import stored
from countwise.llm.tokens import packed, text_encoder

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenise whole texts and write them to a new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``. Each text is followed by ``end_id``;
    a null text counts as empty. Rows with equal ``doc_id`` are all kept, next
    to each other; a null ``doc_id`` comes first. Columns written: ``doc_id``,
    ``file_part`` and ``part_start`` (the file's place in the order and the ids
    before the document within it), ``n_tokens`` and ``tokens``.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("part_start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("tokens", T.ArrayType(T.IntegerType(), False)),
        ]
    )

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, before = text_encoder(tokenizer).encode, packed([end_id]), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [encode(text.as_py()) + end for text in part.column(1)]
                edges = np.cumsum([0] + [len(row) // 4 for row in rows])
                tokens = pa.ListArray.from_arrays(
                    pa.array(edges, pa.int32()),
                    pa.array(np.frombuffer(b"".join(rows), "<u4").astype(np.int32)),
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(before + edges[:-1]),
                        pa.array(np.diff(edges)),
                        tokens,
                    ],
                    names=schema.names,
                )
                before += int(edges[-1])

    # Texts are put in order before they are tokenised, so that each is encoded
    # once and its ids go straight to a file.
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(encoded, schema)
    rows.select(
        "doc_id", F.spark_partition_id().alias("file_part"), "part_start", "n_tokens", "tokens"
    ).write.options(
        **{
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#tokens.list.element": "true",
            "parquet.block.size": str(ROW_GROUP_BYTES),
            "parquet.page.size": str(PAGE_BYTES),
            "parquet.page.row.count.limit": str(PAGE_ROWS),
        }
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` from a folder of token files.

    ``start`` counts the ids of all documents before. It comes from the
    document columns, so tokens are only read when they are selected.
    """
    rows = spark.read.parquet(path)
    # One row per file, written first: Spark then knows its size and need not
    # shuffle the tokens to join it.
    parts = rows.groupBy("file_part").agg(F.sum("n_tokens").alias("part_tokens"))
    parts = stored(parts, "token-parts")
    so_far = F.sum("part_tokens").over(Window.orderBy("file_part"))
    bases = parts.select("file_part", (so_far - F.col("part_tokens")).alias("base"))
    return rows.join(bases, "file_part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


def tokens_crc32(tokens: str) -> Column:
    """CRC-32 of a list column's ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        data = lists.flatten().to_numpy().astype("<u4", copy=False).view(np.uint8)
        edges = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]) * 4
        spans = zip(edges[:-1].tolist(), edges[1:].tolist())
        return pa.array([zlib.crc32(data[i:j]) for i, j in spans], pa.int64())

    return checksum(F.col(tokens))
