"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted with Lloyd's algorithm on two trees, one over the parts of
a block of vectors and one over the entries. Bounds on the distance between two
tree nodes rule out entries for many parts at once. Parts whose node has one
entry left take it together and add to its mean with the node's cached sum;
only leaves that stay uncertain compare parts with entries. All distances
are of whole numbers, so results do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.llm.task_sums import sum_over_tasks
from countwise.llm.vectors import whole_numbers

# Entries of a codebook at most, as a code has one byte for each part.
MAX_ENTRIES = 256

_BLOCK = 8192  # vectors in a tree
_PART_LEAF, _ENTRY_LEAF = 128, 1


class Tree:
    """Rows split at the median of their widest dimension, down to leaves of ``leaf`` rows.

    ``order`` puts the rows in tree order, where each node is a range from
    ``starts`` to ``stops``. ``below`` holds a node's two children; for leaves
    it is the leaf itself, twice.
    """

    def __init__(self, rows: np.ndarray, leaf: int):
        order = np.arange(len(rows))
        starts, stops, below, lows, highs = [0], [len(rows)], [], [], []
        node = 0
        while node < len(starts):
            start, stop = starts[node], stops[node]
            own = rows[order[start:stop]]
            low, high = own.min(axis=0), own.max(axis=0)
            lows.append(low)
            highs.append(high)
            widest = (high - low).argmax()
            if stop - start > leaf and high[widest] > low[widest]:
                middle = (stop - start) // 2
                order[start:stop] = order[start:stop][np.argpartition(own[:, widest], middle)]
                below.append((len(starts), len(starts) + 1))
                starts += [start, start + middle]
                stops += [start + middle, stop]
            else:
                below.append((node, node))
            node += 1
        self.order, self.rows = order, rows[order]
        self.starts, self.stops, self.below = np.array(starts), np.array(stops), np.array(below)
        self.lows, self.highs = np.array(lows), np.array(highs)


def _compare(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Place of each part's nearest entry; the first of equally near ones."""
    largest = max(int(np.abs(parts).max()), int(np.abs(entries).max()))
    # Doubles hold whole numbers below 2**53 exactly, and multiply faster.
    if 4 * largest**2 * parts.shape[1] < 2**53:
        parts, entries = parts.astype(np.float64), entries.astype(np.float64)
    return ((entries * entries).sum(axis=1) - 2 * (parts @ entries.T)).argmin(axis=1)


def nearest_entries(parts: Tree, entries: Tree) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The nearest entry of each part, in the order of the parts' tree.

    Also returns the nodes that took one entry as a whole: start, stop, entry.
    """
    labels, whole = np.empty(len(parts.rows), np.int64), []
    left = [(0, np.zeros(1, np.int64))]
    while left:
        node, near = left.pop()
        low, high = parts.lows[node], parts.highs[node]
        start, stop = parts.starts[node], parts.stops[node]
        near = near[_may_be_nearest(low, high, entries.lows[near], entries.highs[near])]
        is_leaf = parts.below[node][0] == node
        if not is_leaf and (len(near) > 1 or entries.below[near[0]][0] != near[0]):
            finer = np.unique(entries.below[near])
            left += [(child, finer) for child in parts.below[node]]
            continue
        places = np.concatenate([np.arange(entries.starts[n], entries.stops[n]) for n in near])
        places = places[_may_be_nearest(low, high, entries.rows[places], entries.rows[places])]
        places = places[np.argsort(entries.order[places])]
        if len(places) == 1:
            labels[start:stop] = entries.order[places[0]]
            whole.append((start, stop, entries.order[places[0]]))
        else:
            nearest = _compare(parts.rows[start:stop], entries.rows[places])
            labels[start:stop] = entries.order[places][nearest]
    return labels, whole


def _may_be_nearest(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Which of several boxes may hold the nearest entry of some part between ``low`` and ``high``."""
    apart = np.maximum(np.maximum(lows - high, low - highs), 0)
    reach = np.maximum(highs - low, high - lows)
    return (apart * apart).sum(axis=1) <= (reach * reach).sum(axis=1).min()


def _sums_by_entry(parts: Tree, entries: Tree) -> np.ndarray:
    """Row per entry: the sum of its parts, then how many there are."""
    labels, whole = nearest_entries(parts, entries)
    width, count = parts.rows.shape[1], len(entries.rows)
    ahead = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(parts.rows, axis=0)])
    sums, single = np.zeros((count, width + 1), np.int64), np.ones(len(labels), bool)
    for start, stop, entry in whole:
        sums[entry] += np.append(ahead[stop] - ahead[start], stop - start)
        single[start:stop] = False
    labels, rows = labels[single], parts.rows[single]
    order = np.argsort(labels, kind="stable")
    found, starts = np.unique(labels[order], return_index=True)
    if len(found):
        sums[found, :width] += np.add.reduceat(rows[order], starts, axis=0)
        sums[found, width] += np.diff(np.append(starts, len(labels)))
    return sums


def _cut(vectors: pa.Array, parts: int) -> np.ndarray:
    """``floor(1024 * component)``, as (part, vector, place); zeros fill up the last part."""
    x = whole_numbers(vectors)
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % parts)))
    return x.reshape(len(x), parts, x.shape[1] // parts).transpose(1, 0, 2)


def _first_vectors(vectors: DataFrame, count: int) -> pa.Array:
    """The vectors of the ``count`` smallest ids, ascending; repeated ids take a place each."""
    ids = vectors.select("vec_id").where("vec_id is not null").orderBy("vec_id").limit(count).collect()
    if not ids:
        return pa.array([], pa.list_(pa.float64()))
    # As many rows as asked for, and those that repeat the last id.
    rows = vectors.where(F.col("vec_id") <= ids[-1].vec_id).select("vec_id", "embedding").collect()
    return pa.array([row.embedding for row in sorted(rows)[:count]], pa.list_(pa.float64()))


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = MAX_ENTRIES, rounds: int = 4) -> np.ndarray:
    """Codebooks of whole numbers, as (part, entry, place within the part).

    ``vectors`` are rows as ``usable_vectors`` gives them. A codebook starts as
    the parts of the vectors with the smallest ids; fewer vectors than
    ``entries`` make a smaller codebook. Each round gives every part of the
    table to its nearest entry, the first of equally near ones, and moves each
    entry to ``floor(sum / count)`` of its parts. Entries without parts stay.
    """
    if not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(f"entries is between 1 and {MAX_ENTRIES}")
    books = _cut(_first_vectors(vectors, entries), parts)
    if not books.size:
        return books
    for _ in range(rounds):

        def partial(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> np.ndarray:
            trees = [Tree(book, _ENTRY_LEAF) for book in books]
            sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, _BLOCK):
                    for n, rows in enumerate(_cut(batch.column(0).slice(at, _BLOCK), parts)):
                        sums[n] += _sums_by_entry(Tree(rows, _PART_LEAF), trees[n])
            return sums.ravel()

        size = books.shape[0] * books.shape[1] * (books.shape[2] + 1)
        sums = sum_over_tasks(vectors.select("embedding"), partial, size, "long")
        sums = sums.reshape(*books.shape[:2], -1)
        counts = sums[:, :, -1:]
        books = np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``code`` and ``error`` to ``vectors``, rows as ``usable_vectors`` gives them.

    ``code`` has a byte per part, the number of its nearest entry. ``error`` is
    the squared distance to the entries, summed over the parts. The columns of
    ``vectors`` stay, but for earlier ones of these names and ``embedding``.
    """
    kept = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    schema = T.StructType(
        [vectors.schema[c] for c in kept]
        + [T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(book, _ENTRY_LEAF) for book in books if len(book)]
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(at, _BLOCK)
                codes = np.empty((part.num_rows, len(books)), np.uint8)
                errors = np.zeros(part.num_rows, np.int64)
                for n, rows in enumerate(_cut(part.column(len(kept)), len(books))):
                    tree = Tree(rows, _PART_LEAF)
                    codes[tree.order, n] = nearest_entries(tree, trees[n])[0]
                    errors += np.square(rows - books[n][codes[:, n]]).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(kept)], pa.array(list(map(bytes, codes)), pa.binary()), pa.array(errors)],
                    names=schema.names,
                )

    return vectors.select(*kept, "embedding").mapInArrow(encode, schema)
