"""Best-fit packing of tokenised documents into fixed-length training sequences.

The plan is made over a histogram of lengths, not over documents: best-fit
places whole runs of equally long pieces at once. Pieces then take the planned
slots by their rank among the pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.llm.tables import stored
from countwise.llm.tokens import packed, text_encoder

# Pieces of one length are ranked in this many independent buckets, so that no
# task sorts all pieces of a frequent length.
RANK_BUCKETS = 1024

PLAN_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, offset long"


def token_pieces(
    docs: DataFrame, tokenizer: str, max_tokens: int, end_id: int, by_byte: bool = False
) -> DataFrame:
    """Tokenise every document and cut those longer than ``max_tokens``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each text
    is followed by ``end_id``; a null text counts as empty and is one piece
    holding ``end_id`` alone. A longer document becomes full pieces of
    ``max_tokens`` after a first piece with the remainder. Repeated rows stay
    separate documents.

    Returns ``doc_id, piece, start, length, ids``: ``start`` counts the
    document's ids before the piece and ``ids`` holds them as little-endian
    unsigned 32-bit integers. With ``by_byte`` it holds the lowest byte of every id,
    then the next of every id, and so on: the upper bytes are mostly zero, and side by
    side they compress to almost nothing wherever pieces are shuffled or stored.
    """
    end, width = packed([end_id]), 4 * max_tokens
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    document = encode(text) + end
                    first = len(document) % width or width
                    edges = [0, *range(first, len(document) + 1, width)]
                    for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start // 4)
                        lengths.append((stop - start) // 4)
                        held = document[start:stop]
                        ids.append(b"".join(held[k::4] for k in range(4)) if by_byte else held)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=schema.names,
                )

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing over a histogram ``length -> number of pieces``.

    Returns slots ``(length, first_rank, end_rank, first_sequence, offset)``:
    the pieces of that length with ranks from ``first_rank`` up to ``end_rank``
    go to consecutive sequences from ``first_sequence`` on, each at ``offset``.
    The number of slots depends on the lengths that occur, not on the counts.
    """
    runs = [[] for _ in range(capacity + 1)]  # (first sequence, how many) by room left
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left, room = 0, counts[length], length
        while left:
            while room <= capacity and not runs[room]:
                room += 1
            if room > capacity:
                room = capacity
                opened = -(-left // (capacity // length))
                runs[capacity].append((sequences, opened))
                sequences += opened
            first, free = runs[room].pop()
            each = room // length
            # As many sequences as the pieces can fill, then one for the rest.
            for here, per in ((min(free, left // each), each), (1, left % each)):
                here = min(here, free)
                per = min(per, left)
                if here and per:
                    for k in range(per):
                        offset = capacity - room + k * length
                        slots.append((length, rank, rank + here, first, offset))
                        rank += here
                    runs[room - per * length].append((first, here))
                    first, free, left = first + here, free - here, left - per * here
            if free:
                runs[room].append((first, free))
    return slots


def assign_slots(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``max_tokens`` ids.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``; it is read twice, so
    pass a written table. Every row gets a place of its own, repeated rows too.
    Only the histogram, at most ``max_tokens`` rows, reaches the driver.
    """
    spark = pieces.sparkSession
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)).cast("int")
    bucketed = pieces.withColumn("slot_bucket", bucket)
    counts = stored(
        bucketed.groupBy("length", "slot_bucket").agg(F.count("*").alias("pieces")), "lengths"
    )
    histogram = counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()
    plan = spark.createDataFrame(
        best_fit_plan({r.length: r.pieces for r in histogram}, max_tokens), PLAN_SCHEMA
    )
    before = Window.partitionBy("length").orderBy("slot_bucket")
    bases = counts.select(
        "length",
        "slot_bucket",
        (F.sum("pieces").over(before) - F.col("pieces")).alias("slot_base"),
    )
    within = Window.partitionBy("length", "slot_bucket").orderBy("doc_id", "piece")
    ranked = bucketed.withColumn("slot_rank", F.row_number().over(within)).join(
        bases, ["length", "slot_bucket"]
    )
    rank = F.col("slot_base") + F.col("slot_rank") - 1
    # The plan's size is bound by max_tokens alone, whatever the number of pieces.
    slots = F.broadcast(
        plan.withColumnsRenamed({"length": "slot_length", "offset": "slot_offset"})
    )
    fits = (
        (F.col("length") == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    return ranked.join(slots, fits).select(
        *pieces.columns,
        (F.col("first_sequence") + rank - F.col("first_rank")).alias("sequence_id"),
        F.col("slot_offset").alias("offset"),
    )


def sequences(placed: DataFrame, by_byte: bool = False) -> DataFrame:
    """The packed sequences themselves, a row each.

    ``placed`` are pieces with their ``ids`` and the places of ``assign_slots``;
    ``by_byte`` is as it was for ``token_pieces``.
    Returns ``sequence_id``, ``tokens`` (all ids in order) and ``pieces``: the
    ``doc_id``, ``piece``, ``start``, ``length`` and ``offset`` of each.
    """
    place = ("offset", "doc_id", "piece", "start", "length")
    grouped = placed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct(*place, "ids")), lambda a, b: (a["offset"] - b["offset"]).cast("int")).alias("all")
    )
    parts = grouped.select(
        "sequence_id", F.transform("all", lambda p: F.struct(*[p[name].alias(name) for name in place])).alias("pieces"), "all.ids"
    )
    schema = T.StructType([*parts.schema.fields[:2], T.StructField("tokens", T.ArrayType(T.IntegerType(), False))])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            held = ids.flatten().to_pylist()
            if by_byte:
                held = [np.frombuffer(piece, np.uint8).reshape(4, -1).T.tobytes() for piece in held]
            tokens = np.frombuffer(b"".join(held), "<u4").astype(np.int32)
            sizes = [sum(map(len, row)) // 4 for row in ids.to_pylist()]
            edges = pa.array(np.cumsum([0, *sizes]), pa.int32())
            columns = [*batch.columns[:2], pa.ListArray.from_arrays(edges, pa.array(tokens))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return parts.mapInArrow(joined, schema)
