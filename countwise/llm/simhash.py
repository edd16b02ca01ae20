"""Near-duplicate documents by SimHash, searched through pivot distance tables.

Every distinct fingerprint gets its Hamming distances to a fixed set of
reference fingerprints, the pivots. Two fingerprints that differ in d bits have
distances to any pivot that differ by d at most, so a pair is discarded as soon
as one coordinate differs by more. Only the surviving pairs are compared bit by
bit.

Fingerprints meet in groups first, as comparing all with all would not scale: of
six blocks of bits, at least three agree when no more than three bits differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.llm.components import connected_components
from countwise.llm.tables import stored

# Seed of XXH64, for shingles and pivots alike.
HASH_SEED = 42
PIVOTS = 16
# Fingerprints compared in one task at most; larger groups meet in parts.
GROUP_PART = 2048


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as an unsigned 64-bit integer; 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space. A bit is 1
    if it is set in over half of the shingles' hashes, repeats included. A
    text of fewer words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = (ends - [len(word) + 1 for word in words]).tolist()
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    hashes = [xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in zip(starts, stops)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[at : at + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` for every row of ``docs``; the bits as a signed long."""
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("fingerprint", T.LongType()),
        ]
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            values = pa.array(np.array(bits, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(hashed, schema)


def _pivot_table(bits: Column) -> Column:
    """Distances to all pivots, a byte each, eight to a long."""
    packed = []
    for first in range(0, PIVOTS, 8):
        distances = [
            F.shiftleft(F.bit_count(bits.bitwiseXOR(F.xxhash64(F.lit(pivot)))).cast("long"), 8 * at)
            for at, pivot in enumerate(range(first, first + 8))
        ]
        packed.append(sum(distances[1:], distances[0]))
    return F.array(*packed)


def _block_masks(max_bits: int) -> list[int]:
    """Masks of the blocks that may agree: ``max_bits`` of twice as many can differ."""
    edges = np.linspace(0, 64, 2 * max_bits + 1).round().astype(int).tolist()
    blocks = [(1 << stop) - (1 << start) for start, stop in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, max_bits)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def links_within(bits: np.ndarray, table: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within ``max_bits``.

    ``table`` holds the pivot distances, a row each. Returns at most one link
    per fingerprint: from each that is reached to the one its search began at.
    """
    links, rest = [], np.arange(len(bits))
    unsigned = bits.view(np.uint64)  # bits of negative numbers are counted as they are
    table = table.astype(np.int16)
    while len(rest) > 1:
        start, rest = rest[0], rest[1:]
        reached = [start]
        while reached and len(rest):
            at = reached.pop()
            near = np.abs(table[rest] - table[at]).max(axis=1) <= max_bits
            near[near] = np.bitwise_count(unsigned[rest[near]] ^ unsigned[at]) <= max_bits
            if near.any():
                found = rest[near].tolist()
                links += [(int(bits[start]), int(bits[i])) for i in found]
                reached += found
                rest = rest[~near]
    return links


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links between the values of column ``fingerprint`` that differ in ``max_bits`` at most.

    Returns enough pairs ``a, b`` to connect whatever such pairs connect.
    A group of many fingerprints is compared part by part, each pair of parts
    in a task of its own, so no task holds more than two parts.
    """
    bits = F.col("fingerprint")
    masks = F.array(*[F.lit(mask).cast("long") for mask in _block_masks(max_bits)])
    keyed = distinct.select("fingerprint", F.posexplode(masks).alias("blocks", "mask")).select(
        "fingerprint", "blocks", bits.bitwiseAND(F.col("mask")).alias("agreed")
    )
    groups = stored(
        keyed.groupBy("blocks", "agreed")
        .agg(F.count("*").alias("members"))
        .where("members > 1")
        .withColumn("parts", F.ceil(F.col("members") / GROUP_PART).cast("int"))
        .drop("members"),
        "fingerprint-groups",
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    met = (
        keyed.join(groups, ["blocks", "agreed"])
        .withColumn("part", part)
        .withColumn("other", others)
        .groupBy("blocks", "agreed", F.least("part", "other"), F.greatest("part", "other"))
        .agg(F.collect_list(F.struct(bits, _pivot_table(bits).alias("table"))).alias("members"))
        .select("members")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            members = groups.flatten()
            values = members.field(0).to_numpy(zero_copy_only=False)
            table = members.field(1).flatten().to_numpy(zero_copy_only=False)
            table = table.astype("<i8").view(np.uint8).reshape(-1, PIVOTS)
            edges = np.concatenate([[0], np.cumsum(groups.value_lengths().to_numpy(zero_copy_only=False))])
            links = []
            for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
                links += links_within(values[start:stop], table[start:stop], max_bits)
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"]
            )

    return met.mapInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``. Documents are linked when their
    fingerprints differ in ``max_bits`` at most; ``component_id`` is the
    smallest ``doc_id`` reachable over such links, the document's own included.
    Documents without a word, null texts too, share fingerprint 0 and link like
    any others. A null ``doc_id`` never names a component unless all are null.
    """
    hashed = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "fingerprints"
    )
    links = stored(link_fingerprints(distinct.select("fingerprint"), max_bits), "links")
    roots = connected_components(links)
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    named = stored(rooted, "fingerprint-roots")
    components = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return hashed.join(named.join(components, "root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one row of each group of near-duplicates: the smallest ``doc_id``.

    Returns the columns of ``docs``. Rows are told apart by ``doc_id`` and text,
    so documents that share an id by mistake are still judged by their texts,
    and of fully equal rows one stays.
    """
    row_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    # Columns travel as one, so their names can't clash with others.
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key)
    groups = near_duplicates(docs.select(row_key.alias("doc_id"), "text"), shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    # The join and the window deal rows by the same key, so texts move once.
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.join(kept, "key").withColumn("copy", copy).where("copy = 1").select("row.*")
