"""Toxicity scores from a small bidirectional recurrent network.

Texts are read in overlapping windows of words. Each word enters as two vectors,
one for the word and one for its groups of three characters. A gated recurrent
network reads each window in both directions, attention pools its states, and
the most toxic window gives the text's score. The network is trained here with
numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 64
STRIDE = 48
HIDDEN = 8
WORD_SIZE = 8
CHAR_SIZE, CHAR_SLOTS = 8, 1 << 12
# A word gets a vector of its own when this share of the training texts has it.
KNOWN_WORD_SHARE = 0.03
# Labelled texts of each class that the network learns from at most, and
# windows of each, spread evenly over the text.
TRAINING_TEXTS = 1200
TRAINING_WINDOWS = 64

DECAY = 0.005
# Windows in a training step, and the least epochs and steps.
BATCH, EPOCHS, STEPS = 128, 4, 400

_BLANK = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
Weights = dict[str, np.ndarray]


class Model(NamedTuple):
    """The rows of words with a vector of their own, and all weights."""

    known: dict[bytes, int]
    weights: Weights


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, as UTF-8."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_BLANK).split()


def window_starts(words: int) -> list[int]:
    """Starts of overlapping windows that cover all words; the last ends with the text."""
    return [*range(0, words - WINDOW, STRIDE), max(0, words - WINDOW)]


class WordInputs:
    """Numbers distinct words and finds their rows in the two embedding tables."""

    def __init__(self, known: dict[bytes, int]):
        self.known = known
        self.ids = {b"": 0}  # number 0 fills short windows

    def numbers(self, words: list[bytes]) -> np.ndarray:
        ids = self.ids
        return np.fromiter((ids.setdefault(word, len(ids)) for word in words), np.int32, len(words))

    def slots(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word rows, character-group rows of all words in turn, and where each word's begin."""
        known = np.fromiter((self.known.get(word, 0) for word in self.ids), np.int32, len(self.ids))
        data = np.frombuffer(b"^" + b"$^".join(self.ids) + b"$^", np.uint8).astype(np.uint32)
        sizes = np.fromiter(map(len, self.ids), np.int64, len(self.ids)) + 2
        ends = np.cumsum(sizes)
        groups = np.zeros(ends[-1], np.uint32)
        groups[:-1] = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761) >> 20
        groups[ends - 1] = 0  # would reach into the next word
        return known, groups, ends - sizes


def _vectors(weights: Weights, slots: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    words, groups, starts = slots
    sums = np.add.reduceat(weights["chars"][groups], starts, axis=0)
    sizes = np.diff(np.append(starts, len(groups)))[:, None]
    return np.concatenate([weights["words"][words], sums / sizes], axis=1, dtype=np.float32)


def new_weights(known_words: int = 0, seed: int = 0) -> Weights:
    """Row 0 of ``words`` stands for all words without a vector of their own."""
    random, inputs = np.random.default_rng(seed), WORD_SIZE + CHAR_SIZE

    def table(*shape, scale):
        return (random.normal(size=shape) * scale).astype(np.float32)

    return {
        "words": np.zeros((known_words + 1, WORD_SIZE), np.float32),
        "chars": np.zeros((CHAR_SLOTS, CHAR_SIZE), np.float32),
        "inputs": table(2, inputs, 3 * HIDDEN, scale=inputs**-0.5),
        "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
        "states": table(2, HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5),
        "attend": table(2 * HIDDEN, scale=0.1),
        "out": table(2 * HIDDEN, scale=0.1),
        "level": np.full(1, -1.0, np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(projected: np.ndarray, states: np.ndarray, ids: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one direction after each word, as (steps, windows, HIDDEN)."""
    state = np.zeros((ids.shape[1], HIDDEN), np.float32)
    out = np.empty((len(ids), *state.shape), np.float32)
    for step, words in enumerate(ids):
        given, past = projected[words], state @ states
        gates = _sigmoid(given[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(given[:, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
        if keep is not None:
            keep.append((state, update, reset, fresh, past[:, 2 * HIDDEN :]))
        state = fresh + update * (state - fresh)
        out[step] = state
    return out


def _logits(weights: Weights, vectors: np.ndarray, ids: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """A logit per column of ``ids`` (steps, windows)."""
    both = []
    for way, order in enumerate((ids, ids[::-1])):
        projected = vectors @ weights["inputs"][way] + weights["bias"][way]
        kept = None if keep is None else keep.setdefault(way, [])
        read = _read(projected, weights["states"][way], order, kept)
        both.append(read if way == 0 else read[::-1])
    states = np.concatenate(both, axis=2)
    attention = states @ weights["attend"]
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tw,twh->wh", attention, states)
    if keep is not None:
        keep.update(states=states, attention=attention, pooled=pooled)
    return pooled @ weights["out"] + weights["level"]


def _sums_by(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum ``values`` by their row in a table of ``size`` rows."""
    order = np.argsort(rows, kind="stable")
    found, starts = np.unique(rows[order], return_index=True)
    sums = np.zeros((size, values.shape[1]), values.dtype)
    sums[found] = np.add.reduceat(values[order], starts, axis=0)
    return sums


def gradients(weights: Weights, slots, ids: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean logistic loss of windows and its gradient by every weight."""
    vectors, keep = _vectors(weights, slots), {}
    logits = _logits(weights, vectors, ids, keep)
    loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
    error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    states, attention = keep["states"], keep["attention"]
    grads = {"out": keep["pooled"].T @ error, "level": error.sum(keepdims=True)}
    pooled = error[:, None] * weights["out"]
    drawn = np.einsum("twh,wh->tw", states, pooled)
    scores = attention * (drawn - (attention * drawn).sum(axis=0))
    grads["attend"] = np.einsum("tw,twh->h", scores, states)
    states = attention[:, :, None] * pooled + scores[:, :, None] * weights["attend"]

    by_vector = np.zeros_like(vectors)
    grads |= {name: np.zeros_like(weights[name]) for name in ("inputs", "bias", "states")}
    for way in range(2):
        order = ids if way == 0 else ids[::-1]
        arriving = states[:, :, :HIDDEN] if way == 0 else states[::-1, :, HIDDEN:]
        recurrent = weights["states"][way]
        arrived = np.empty((*ids.shape, 3 * HIDDEN), np.float32)
        back = np.zeros((ids.shape[1], HIDDEN), np.float32)
        for step in range(len(order) - 1, -1, -1):
            before, update, reset, fresh, past = keep[way][step]
            back = back + arriving[step]
            new = back * (1 - update) * (1 - fresh * fresh)
            gate = back * (before - fresh) * update * (1 - update)
            clear = new * past * reset * (1 - reset)
            arrived[step] = np.concatenate([gate, clear, new], axis=1)
            through = np.concatenate([gate, clear, new * reset], axis=1)
            grads["states"][way] += before.T @ through
            back = back * update + through @ recurrent.T
        by_word = _sums_by(order.ravel(), arrived.reshape(-1, 3 * HIDDEN), len(vectors))
        grads["inputs"][way] = vectors.T @ by_word
        grads["bias"][way] = by_word.sum(axis=0)
        by_vector += by_word @ weights["inputs"][way].T

    words, groups, starts = slots
    sizes = np.diff(np.append(starts, len(groups)))
    by_group = np.repeat(by_vector[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0)
    grads["words"] = _sums_by(words, by_vector[:, :WORD_SIZE], len(weights["words"]))
    grads["chars"] = _sums_by(groups, by_group, CHAR_SLOTS)
    return loss, grads


def train(texts: list[list[str]], labels: list[int], seed: int = 0) -> Model:
    """Fit the network to texts given as lists of windows.

    In a toxic text only some windows need to be toxic. The first epoch takes
    all of them; later ones take the third of each that scores highest.
    """
    if len(set(labels)) < 2:
        weights = new_weights()
        weights["level"][:] = 4.0 if 1 in labels else -4.0
        weights["out"][:] = 0
        return Model({}, weights)
    windows = [(text, window) for text, parts in enumerate(texts) for window in parts]
    owner = np.array([text for text, _ in windows])
    toxic = np.array(labels, np.float32)[owner]
    words = [words_of(window)[:WINDOW] for _, window in windows]
    often = Counter(word for _, word in {(text, word) for text, w in zip(owner, words) for word in w})
    least = max(3, KNOWN_WORD_SHARE * len(texts))
    often = sorted(word for word, n in often.items() if n >= least)
    known = {word: row for row, word in enumerate(often, 1)}
    weights, random = new_weights(len(known), seed), np.random.default_rng(seed)
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    scores, steps = np.zeros(len(windows)), 0
    for epoch in range(max(EPOCHS, -(-STEPS * BATCH // len(windows)))):
        chosen = np.arange(len(windows))
        if epoch:
            order = np.lexsort((-scores, owner))
            place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
            third = (np.bincount(owner)[owner[order]] + 2) // 3
            chosen = order[(toxic[order] == 0) | (place < third)]
        random.shuffle(chosen)
        for at in range(0, len(chosen), BATCH):
            batch = chosen[at : at + BATCH]
            slots, ids = _batch(known, [words[i] for i in batch])
            _, grads = gradients(weights, slots, ids, toxic[batch])
            steps += 1
            for name, grad in grads.items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                size = np.sqrt(square / (1 - 0.99**steps)) + 1e-8
                weights[name] -= 0.01 * (mean / (1 - 0.9**steps) / size).astype(np.float32)
            for name in ("words", "chars"):  # vectors that nothing supports fade
                weights[name] *= 1 - DECAY
        for at in range(0, len(windows), 1024):
            slots, ids = _batch(known, words[at : at + 1024])
            scores[at : at + 1024] = _logits(weights, _vectors(weights, slots), ids)
    # A text is as toxic as its worst window, so 0.5 is set between whole texts.
    # Some texts are labelled toxic by mistake; the lowest tenth has no say.
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, owner, scores)
    is_toxic = np.array(labels) == 1
    low, high = np.quantile(worst[~is_toxic], 0.99), np.quantile(worst[is_toxic], 0.1)
    weights["level"] -= np.float32((low + high) / 2)
    return Model(known, weights)


def _batch(known: dict[bytes, int], words: list[list[bytes]]):
    inputs = WordInputs(known)
    ids = np.zeros((WINDOW, len(words)), np.int32)
    for column, window in enumerate(words):
        ids[: len(window), column] = inputs.numbers(window)
    return inputs.slots(), ids


def score_texts(model: Model, texts: list[str | None]) -> np.ndarray:
    """Each text's score between 0 and 1: that of its most toxic window."""
    weights = model.weights
    inputs, columns, first = WordInputs(model.known), [], []
    for text in texts:
        numbers = inputs.numbers(words_of(text))
        starts = window_starts(len(numbers))
        numbers = np.pad(numbers, (0, max(0, WINDOW - len(numbers))))
        first.append(sum(map(len, columns[-1:])) + (first[-1] if first else 0))
        columns.append(numbers[np.add.outer(starts, np.arange(WINDOW))])
    if not texts:
        return np.zeros(0)
    ids, vectors = np.concatenate(columns).T, _vectors(weights, inputs.slots())
    logits = [_logits(weights, vectors, ids[:, at : at + 4096]) for at in range(0, ids.shape[1], 4096)]
    return _sigmoid(np.maximum.reduceat(np.concatenate(logits), first).astype(np.float64))


def training_windows(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> tuple[list, list]:
    """Windows and labels of a bounded sample: ``texts`` of each class at most.

    Labels of 0 and 1 count; among them the sample takes the smallest hashes
    of ``doc_id``. Texts that repeat a ``doc_id`` are learnt once each.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    order = F.xxhash64("doc_id")
    sampled = known.where("toxic = 1").orderBy(order, "doc_id").limit(texts).union(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(texts)
    )

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                starts = window_starts(len(words))
                taken = np.linspace(0, len(starts) - 1, min(len(starts), TRAINING_WINDOWS)).astype(int)
                chosen = [words[starts[i] : starts[i] + WINDOW] for i in taken]
                parts.append([b" ".join(window).decode("utf-8", "replace") for window in chosen])
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.list_(pa.string())), batch.column(1)], names=["windows", "toxic"]
            )

    # The sample has a fixed bound, so its ids fit every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id").select(
        "text", F.col("toxic").cast("int")
    )
    rows = rows.mapInArrow(spread, "windows array<string>, toxic int").collect()
    rows.sort()
    return [row.windows for row in rows], [row.toxic for row in rows]


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, from its whole text.

    ``docs`` needs ``doc_id`` and ``text``. A null or empty text is scored as
    one empty window.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("score", T.DoubleType()),
        ]
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                # As many texts as make about 4 MB.
                size, stop = 0, at
                while stop < batch.num_rows and size < 4 << 20:
                    size += len(batch.column(1)[stop].as_py() or "") + 100
                    stop += 1
                part = batch.slice(at, stop - at)
                scores = score_texts(shared.value, part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], names=schema.names)
                at = stop

    return docs.select("doc_id", "text").mapInArrow(scored, schema)
