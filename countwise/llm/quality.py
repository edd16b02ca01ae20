"""Quality rules: word and line counts, and compression bands.

Text that repeats itself compresses far better than prose, and text without
structure, such as encoded data, hardly compresses. The zstandard ratio of the
whole text and of fixed chunks is held against limits for texts of that length,
as longer texts always compress better. The last chunk ends with the text, so
every byte is checked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZSTD_LEVEL = 3

# From this many bytes on: lowest and highest ratio of the whole text.
WHOLE_BANDS = (
    (0, 0.0, 3.0),
    (256, 1.1, 3.0),
    (1024, 1.3, 3.5),
    (4096, 1.5, 4.0),
    (32768, 1.5, 5.0),
)
# Chunk sizes with their lowest and highest ratio; a text is cut by the largest that fits.
CHUNK_BANDS = (
    (128, 1.0, 3.0),
    (256, 1.1, 3.0),
    (1024, 1.3, 3.5),
    (4096, 1.4, 4.0),
)
# Share of a text that may lie in chunks outside their band.
ODD_CHUNKS = 0.2

_SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found more than once."""
    if len(words) < 4:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    mixed = ids[:-2] * np.uint64(0x9E3779B97F4A7C15) + ids[1:-1]
    mixed = mixed * np.uint64(0xC2B2AE3D27D4EB4F) + ids[2:]
    mixed.sort()
    if not (mixed[1:] == mixed[:-1]).any():  # equal windows have equal hashes
        return 0
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    again = np.fromiter((found[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def text_counts(text: str | None) -> dict[str, int]:
    """Counts over one text; words are runs without ASCII white space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    white = len(data) - sum(map(len, words))
    return {
        "n_words": len(words),
        "word_chars": len(text or "") - white,
        "n_symbols": sum(data.count(symbol) for symbol in _SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _repeated(words),
    }


def compression(text: str | None, compressor) -> tuple[float, float]:
    """The whole text's ratio and the share of its bytes in chunks outside their band.

    The last chunk overlaps the one before; bytes in both count once. A text
    shorter than the smallest chunk has none.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return 0.0, 0.0
    whole = len(data) / len(compressor.compress(data))
    odd = reached = 0
    for size, low, high in reversed(CHUNK_BANDS):
        if len(data) >= size:
            for at in range(0, len(data), size):
                start = min(at, len(data) - size)
                ratio = size / len(compressor.compress(data[start : start + size]))
                if not low <= ratio <= high:
                    odd += start + size - max(start, reached)
                    reached = start + size
            break
    return whole, odd / len(data)


def in_band(size: int, whole: float, odd_chunks: float) -> bool:
    """Whether ratios lie within the limits for a text of ``size`` bytes."""
    low, high = next((low, high) for at, low, high in reversed(WHOLE_BANDS) if size >= at)
    return low <= whole <= high and odd_chunks <= ODD_CHUNKS


def judge(text: str | None, compressor) -> dict:
    """Counts, compression and verdict for one text."""
    counts = text_counts(text)
    ratio, odd = compression(text, compressor)
    size = len((text or "").encode("utf-8", "surrogatepass"))
    failed = counts["n_words"] < 50 or 100 * counts["n_repeat_words"] > 50 * counts["n_words"]
    kept = not failed and in_band(size, ratio, odd)
    return counts | {"ratio": ratio, "odd_chunks": odd, "base_failed": failed, "kept": kept}


def quality_rules(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id`` and ``text``) by counts and compression.

    Returns ``doc_id``, the counts, ``ratio`` and ``odd_chunks``, ``base_failed``
    (under 50 words, or over half of them in repeated 3-word windows) and
    ``kept``. A null text counts as empty and fails, as any text without words.
    """
    verdict = T.StructType(
        [T.StructField(name, T.LongType()) for name in _COUNTS]
        + [T.StructField(name, T.DoubleType()) for name in ("ratio", "odd_chunks")]
        + [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]
    )
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *verdict])
    types = pa.struct(
        [(name, pa.int64()) for name in _COUNTS]
        + [(name, pa.float64()) for name in ("ratio", "odd_chunks")]
        + [(name, pa.bool_()) for name in ("base_failed", "kept")]
    )

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL)
        for batch in batches:
            rows = pa.array([judge(text.as_py(), compressor) for text in batch.column(1)], types)
            yield pa.RecordBatch.from_arrays([batch.column(0), *rows.flatten()], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(judged, schema)


def passes_rules(text: str) -> Column:
    """Whether a text column's value is kept by the quality rules."""

    @F.arrow_udf("boolean")
    def kept(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import zstandard

        compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL)
        for batch in batches:
            yield pa.array([judge(value.as_py(), compressor)["kept"] for value in batch], pa.bool_())

    return kept(F.col(text))
