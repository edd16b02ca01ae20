"""Document log-likelihood under a small gated recurrent language model.

Words are counted over all training documents first. The network then learns
from the same documents by truncated backpropagation in numpy: in each round,
every task trains on its share, starting from common weights, and the new
weights are the mean of what the tasks reach. The output is factored: the state
gives a distribution over classes of words, and frequent words a second one
within their class. Rare words have classes by their last letters, within which
their corpus counts decide. A document is read from start to end with its state
carried on, whatever its length.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.llm.tables import stored
from countwise.llm.task_sums import sum_over_tasks

# Stands for the end of a document; no word is empty.
END = b""
# Words that the network tells apart, with the classes they are in.
NETWORK_WORDS, WORD_CLASSES = 1024, 16
# Classes of all other words, by their last two bytes.
RARE_CLASSES = 16
# The most frequent words have their counts sent to every task. The counts of
# all others are joined.
SHARED_COUNTS = 1 << 17

HIDDEN = 16
# Words between updates, and lanes of text read side by side at most.
STEPS, LANES = 16, 256
ROUNDS = 4
# Words that a training task learns from at once, and its least updates in a round.
TASK_WORDS, UPDATES = 400_000, 100
LEARNING_RATE = 0.01

# Words held at once while scoring.
_GROUP_WORDS = 4_000_000
_OUTPUT_ROWS = 65_536

Weights = dict[str, np.ndarray]


class Words(NamedTuple):
    """The words of several texts: the distinct ones, and the place and text of each."""

    distinct: pa.Array
    places: np.ndarray
    texts: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """Words between ASCII white space, as UTF-8 with A-Z lower-cased; null has none."""
    found = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    sizes = pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False)
    words = found.flatten().dictionary_encode()
    places, owners = words.indices.to_numpy(zero_copy_only=False), np.repeat(np.arange(len(texts)), sizes)
    # White space at either end of a text leaves an empty word there.
    empty = words.dictionary.index("").as_py()
    if empty >= 0:
        real = places != empty
        places, owners = places[real], owners[real]
    return Words(words.dictionary.cast(pa.binary()), places, owners)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, times`` over all rows of ``docs`` (``text``); ``END`` counts the rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch.column(0))
            times = np.bincount(words.places, minlength=len(words.distinct))
            used = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([words.distinct.take(pa.array(used)), pa.array([END], pa.binary())]),
                    pa.array(np.append(times[used], batch.num_rows)),
                ],
                names=["word", "times"],
            )

    return docs.select("text").mapInArrow(counted, "word binary, times long").groupBy("word").agg(
        F.sum("times").alias("times")
    )


class Vocabulary(NamedTuple):
    """What a task needs to know of the word counts.

    ``words`` are the most frequent ones with their ``counts``, after ``END``;
    the network knows the first ``known`` of them.
    """

    tokens: int
    distinct: int
    words: list[bytes]
    counts: np.ndarray
    known: int
    edges: np.ndarray  # where each class of known words begins, and the end
    rare_sizes: np.ndarray  # tokens of each class of rare words
    rare_totals: np.ndarray  # and what their counts are divided by


def _rare_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % RARE_CLASSES


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Gather totals and the most frequent words of ``counts`` (``word`` and ``times``)."""
    # A bin for each step of 1/64 of a power of two, so there are few bins.
    bins = counts.withColumn("bin", F.floor(F.log2("times") * 64))
    sizes = bins.groupBy("bin").agg(F.count("*").alias("words"), F.sum("times").alias("times")).collect()
    least, taken = float("inf"), 0
    for row in sorted(sizes, reverse=True):
        taken += row.words
        if taken > SHARED_COUNTS:
            break
        least = row.bin
    # At most SHARED_COUNTS words, and the end.
    often = bins.where((F.col("bin") >= least) | (F.col("word") == F.lit(END))).select("word", "times")
    times = {bytes(row.word): row.times for row in often.collect()}
    words = [END, *sorted(times.keys() - {END}, key=lambda word: (-times[word], word))]
    shared = np.array([times.get(word, 0) for word in words])
    known = min(NETWORK_WORDS, len(words))
    # Classes hold about as many tokens each, so frequent words share theirs with few.
    before = np.cumsum(shared[:known]) - shared[:known]
    place = (before / max(1, shared[:known].sum()) * WORD_CLASSES).astype(int)
    edges = np.searchsorted(place, np.arange(WORD_CLASSES + 1))

    ending = F.pmod(F.crc32(F.expr("substring(word, -2, 2)")), F.lit(RARE_CLASSES)).alias("ending")
    found, tokens = np.zeros(RARE_CLASSES), np.zeros(RARE_CLASSES)
    for row in counts.groupBy(ending).agg(F.count("*").alias("words"), F.sum("times").alias("times")).collect():
        found[row.ending], tokens[row.ending] = row.words, row.times
    for word, count in zip(words[:known], shared[:known]):
        tokens[_rare_class(word)] -= count
        found[_rare_class(word)] -= count > 0
    return Vocabulary(
        sum(row.times for row in sizes),
        sum(row.words for row in sizes),
        words,
        shared,
        known,
        edges,
        tokens,
        # Each rare word counts once more than it was found, and so does a new one.
        tokens + found + 1,
    )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Words as numbers of the network, for every row of ``docs``.

    Returns the columns of ``docs`` but ``text``, with ``words`` (16-bit
    numbers, the end last), ``n_tokens``, ``n_shared`` (tokens with a shared
    count), the summed log10 of such counts plus one, for words that the
    network knows (``network_counts``) and for others (``other_counts``), and
    ``rare``: the words without a shared count and how often each occurs.
    """
    kept = [c for c in docs.columns if c != "text"]
    rare = T.ArrayType(
        T.StructType([T.StructField("word", T.BinaryType()), T.StructField("times", T.IntegerType())])
    )
    schema = T.StructType(
        [docs.schema[c] for c in kept]
        + [
            T.StructField("words", T.BinaryType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("n_shared", T.LongType()),
            T.StructField("network_counts", T.DoubleType()),
            T.StructField("other_counts", T.DoubleType()),
            T.StructField("rare", rare),
        ]
    )
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, known = shared.value.words, shared.value.known
        shared_place = dict(zip(words, range(len(words)))).get
        # The last rows are for words without a shared count, found by negative numbers.
        classes = [*map(_rare_class, words[known:]), *reversed(range(RARE_CLASSES))]
        in_network = np.concatenate([np.arange(known), np.array(classes) + known]).astype("<u2")
        counts = np.append(shared.value.counts, np.zeros(RARE_CLASSES))
        count_logs = np.log10(counts + 1)
        for batch in batches:
            rows, found = batch.num_rows, words_of(batch.column(len(kept)))
            distinct = found.distinct.to_pylist()
            number = np.fromiter((shared_place(w, -1) for w in distinct), np.int64, len(distinct))
            others = np.flatnonzero(number < 0)
            number[others] = [-1 - _rare_class(distinct[i]) for i in others.tolist()]
            number = number[found.places]
            network, logs = in_network[number], count_logs[number]

            def by_text(values: np.ndarray, texts: np.ndarray = found.texts, rows: int = rows) -> np.ndarray:
                return np.bincount(texts, values, rows).astype(np.float64)

            sizes = np.bincount(found.texts, minlength=rows)
            # An end, which has number 0, follows each text.
            ends = np.cumsum(sizes)
            ids = np.insert(network, ends, 0)
            edges = np.append(0, 2 * (ends + np.arange(1, rows + 1))).astype(np.int32)
            unshared = number < 0
            pairs = found.texts[unshared] * len(distinct) + found.places[unshared]
            pairs, times = np.unique(pairs, return_counts=True)
            owners, places = np.divmod(pairs, max(1, len(distinct)))
            rare_edges = np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32)
            rare_words = pa.StructArray.from_arrays(
                [found.distinct.take(pa.array(places)), pa.array(times, pa.int32())], ["word", "times"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[: len(kept)],
                    pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(edges), pa.py_buffer(ids)]),
                    pa.array(sizes + 1),
                    pa.array((by_text(counts[number] > 0) + (counts[0] > 0)).astype(np.int64)),
                    pa.array(by_text(logs * (network < known)) + count_logs[0]),
                    pa.array(by_text(logs * (network >= known))),
                    pa.ListArray.from_arrays(pa.array(rare_edges), rare_words),
                ],
                names=schema.names,
            )

    return docs.select(*kept, "text").mapInArrow(encoded, schema)


def first_weights(vocabulary: Vocabulary, seed: int = 0) -> Weights:
    """Weights of a network that gives each word its share of the training tokens."""
    random, words = np.random.default_rng(seed), vocabulary.known
    times, classes = vocabulary.counts[:words] + 0.5, np.repeat(np.arange(WORD_CLASSES), np.diff(vocabulary.edges))
    # A class without words has no share.
    classes = np.append(np.bincount(classes, times, WORD_CLASSES) + 1e-30, vocabulary.rare_sizes + 0.1)

    def table(*shape, scale):
        return (random.normal(size=shape) * scale).astype(np.float32)

    return {
        "inputs": table(words + RARE_CLASSES, 3 * HIDDEN, scale=0.5),
        "states": table(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5),
        "classes": table(HIDDEN, len(classes), scale=0.05),
        "class_level": np.log(classes).astype(np.float32),
        "words": np.zeros((HIDDEN, words), np.float32),
        "word_level": np.log(times).astype(np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _step(given: np.ndarray, state: np.ndarray, states: np.ndarray, keep: list | None = None) -> np.ndarray:
    """The state after one word in each lane; ``given`` holds what the words put in."""
    past = state @ states
    gates = _sigmoid(given[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
    update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    fresh = np.tanh(given[:, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
    if keep is not None:
        keep.append((state, update, reset, fresh, past[:, 2 * HIDDEN :]))
    return fresh + update * (state - fresh)


def _chosen(states: np.ndarray, table: np.ndarray, level: np.ndarray, wanted: np.ndarray):
    """Log-probability of the wanted outcome in each row; all outcomes' shares, and their sum."""
    x = states @ table
    x += level
    # States lie between -1 and 1, which bounds what could overflow.
    if np.abs(table).sum(axis=0).max() + level.max() > 80:
        x -= x.max(axis=1, keepdims=True)
    found = x[np.arange(len(x)), wanted]
    np.exp(x, out=x)
    total = x.sum(axis=1)
    return found - np.log(total), x, total[:, None]


def _output(weights: Weights, edges: np.ndarray, states: np.ndarray, words: np.ndarray, grads: Weights | None = None):
    """Log-probability (base e) of each word after its state.

    With ``grads``, adds the loss's gradients to it and returns also that by
    the states.
    """
    known, row = len(weights["word_level"]), np.arange(len(words))
    of_word = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    classes = np.where(words < known, of_word[np.minimum(words, known - 1)], words - known + len(edges) - 1)
    found, likely, total = _chosen(states, weights["classes"], weights["class_level"], classes)
    if grads is not None:
        likely /= total
        likely[row, classes] -= 1
        grads["classes"] += states.T @ likely
        grads["class_level"] += likely.sum(axis=0)
        back = likely @ weights["classes"].T
    order = np.argsort(classes.astype(np.uint8), kind="stable")
    begins = np.searchsorted(classes[order], np.arange(len(edges)))
    for start, stop, first, end in zip(edges[:-1], edges[1:], begins[:-1], begins[1:]):
        if stop - start > 1 and end > first:
            rows, own = order[first:end], slice(start, stop)
            inside, wanted = states[rows], words[rows] - start
            logs, likely, total = _chosen(inside, weights["words"][:, own], weights["word_level"][own], wanted)
            found[rows] += logs
            if grads is not None:
                likely /= total
                likely[np.arange(len(rows)), wanted] -= 1
                grads["words"][:, own] += inside.T @ likely
                grads["word_level"][own] += likely.sum(axis=0)
                back[rows] += likely @ weights["words"][:, own].T
    return found if grads is None else (found, back)


def gradients(
    weights: Weights,
    edges: np.ndarray,
    state: np.ndarray,
    read: np.ndarray,
    wanted: np.ndarray,
    fresh: np.ndarray,
) -> tuple[float, Weights, np.ndarray]:
    """Mean loss of a window, its gradient by every weight, and the state after it.

    ``read`` and ``wanted`` hold the words read and those that follow, as
    (steps, lanes). The state is cleared where ``fresh`` marks a new stretch of
    text; beyond the window's start nothing is traced back.
    """
    grads = {name: np.zeros_like(value) for name, value in weights.items()}
    kept, states = [], np.empty((*read.shape, HIDDEN), np.float32)
    for step, words in enumerate(read):
        state = _step(weights["inputs"].take(words, axis=0), state * (~fresh[step])[:, None], weights["states"], kept)
        states[step] = state
    logs, arriving = _output(weights, edges, states.reshape(-1, HIDDEN), wanted.ravel(), grads)
    arriving = arriving.reshape(states.shape)
    given, back = np.empty((*read.shape, 3 * HIDDEN), np.float32), np.zeros_like(state)
    for step in range(len(read) - 1, -1, -1):
        before, update, reset, offered, past = kept[step]
        back = back + arriving[step]
        new = back * (1 - update) * (1 - offered * offered)
        gate = back * (before - offered) * update * (1 - update)
        clear = new * past * reset * (1 - reset)
        given[step] = np.concatenate([gate, clear, new], axis=1)
        through = np.concatenate([gate, clear, new * reset], axis=1)
        grads["states"] += before.T @ through
        back = (back * update + through @ weights["states"].T) * (~fresh[step])[:, None]
    words, given = read.ravel(), given.reshape(-1, 3 * HIDDEN)
    order = np.argsort(words, kind="stable")
    found, starts = np.unique(words[order], return_index=True)
    grads["inputs"][found] = np.add.reduceat(given[order], starts, axis=0)
    for grad in grads.values():
        grad /= read.size
    return -float(logs.mean()), grads, state


class Trainer:
    """Improves its own copy of the weights by one stretch of documents after another."""

    def __init__(self, weights: Weights, edges: np.ndarray):
        self.weights = {name: value.copy() for name, value in weights.items()}
        self.edges, self.steps = edges, 0
        self.moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}

    def learn(self, read: np.ndarray, wanted: np.ndarray, fresh: np.ndarray) -> None:
        """Learn from stretches of text, one after another, in lanes of equal length."""
        lanes = max(1, min(LANES, len(read) * LANES // TASK_WORDS))
        length = len(read) // lanes
        read, wanted, fresh = (x[: lanes * length].reshape(lanes, length).T for x in (read, wanted, fresh))
        state = np.zeros((lanes, HIDDEN), np.float32)
        for at in range(0, length, STEPS):
            window = slice(at, at + STEPS)
            _, grads, state = gradients(
                self.weights, self.edges, state, read[window], wanted[window], fresh[window]
            )
            self._update(grads)

    def _update(self, grads: Weights) -> None:
        self.steps += 1
        for name, grad in grads.items():
            mean, square = self.moments[name]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            size = np.sqrt(square / (1 - 0.99**self.steps)) + 1e-6
            self.weights[name] -= np.float32(LEARNING_RATE / (1 - 0.9**self.steps)) * mean / size


def stretches(words: np.ndarray) -> np.ndarray:
    """What is learnt from a document, all of it: rows of the word before, the word, and whether a text begins."""
    return np.stack([np.append(0, words[:-1]), words, np.arange(len(words)) == 0])


def train(encoded: DataFrame, vocabulary: Vocabulary, seed: int = 0) -> Weights:
    """Fit the network to all rows of ``encoded``, as ``encode_documents`` gives them.

    Each round takes another part of the rows, with all their words; a small
    table is read several times, until a task has made ``UPDATES`` updates. A
    round's weights are the tasks' mean, weighted by the words that each has read.
    """
    weights = first_weights(vocabulary, seed)
    shapes = {name: value.shape for name, value in weights.items()}
    size = sum(value.size for value in weights.values())
    tasks = max(1, round(vocabulary.tokens / ROUNDS / TASK_WORDS))
    turn = F.pmod(F.xxhash64("words"), F.lit(ROUNDS))
    for now in range(ROUNDS):
        shared = encoded.sparkSession.sparkContext.broadcast((weights, vocabulary.edges))

        def partial(batches: Iterator[pa.RecordBatch], shared=shared) -> np.ndarray:
            trainer, held, read, waiting = Trainer(*shared.value), [], 0, 0
            for batch in batches:
                for row in batch.column(0):
                    held.append(stretches(np.frombuffer(row.as_buffer(), "<u2").astype(np.int64)))
                    waiting += held[-1].shape[1]
                    if waiting >= TASK_WORDS:
                        given, wanted, fresh = np.concatenate(held, axis=1)
                        trainer.learn(given, wanted, fresh > 0)
                        held, read, waiting = [], read + waiting, 0
            while held and (waiting or trainer.steps < UPDATES):
                given, wanted, fresh = np.concatenate(held, axis=1)
                trainer.learn(given, wanted, fresh > 0)
                read, waiting = read + waiting, 0
            flat = np.concatenate([value.ravel() for value in trainer.weights.values()])
            return np.append(flat.astype(np.float64) * read, read)

        rows = encoded.where(turn == now).select("words").coalesce(tasks)
        *flat, read = sum_over_tasks(rows, partial, size + 1)
        if read:
            flat, at = (np.array(flat) / read).astype(np.float32), 0
            for name, shape in shapes.items():
                weights[name] = flat[at : at + math.prod(shape)].reshape(shape)
                at += math.prod(shape)
    return weights


def document_logs(weights: Weights, vocabulary: Vocabulary, documents: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each document's words and end, as far as the network gives it.

    Of rare words that is the probability of their class, divided by the
    class's total. Their counts plus one are still to be multiplied.
    """
    sizes = np.array(list(map(len, documents)))
    order = np.argsort(-sizes, kind="stable")
    starts, words = (np.cumsum(sizes) - sizes)[order], np.concatenate(documents)
    known = vocabulary.known
    running = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")
    rare_logs = np.log(vocabulary.rare_totals)
    logs = np.zeros(len(documents))
    state, read = np.zeros((len(documents), HIDDEN), np.float32), np.zeros(len(documents), np.int64)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0
    for step, lanes in enumerate(running.tolist()):
        state = _step(weights["inputs"].take(read[:lanes], axis=0), state[:lanes], weights["states"])
        read = words[starts[:lanes] + step]
        held.append((state, read))
        waiting += lanes
        if step + 1 == len(running) or waiting >= _OUTPUT_ROWS:
            wanted = np.concatenate([w for _, w in held])
            found = _output(weights, vocabulary.edges, np.concatenate([s for s, _ in held]), wanted)
            found = found - np.where(wanted >= known, rare_logs[np.maximum(wanted - known, 0)], 0.0)
            lane = np.concatenate([np.arange(len(w)) for _, w in held])
            logs += np.bincount(lane, found, len(documents))
            held, waiting = [], 0
    scores = np.empty(len(documents))
    scores[order] = logs / math.log(10)
    return scores


def network_logs(encoded: DataFrame, weights: Weights, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``words``, the last column of ``encoded``, by ``network_log``, see ``document_logs``."""
    schema = T.StructType([*encoded.schema.fields[:-1], T.StructField("network_log", T.DoubleType())])
    shared = encoded.sparkSession.sparkContext.broadcast((weights, vocabulary._replace(words=[], counts=np.zeros(0))))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, words = batch.columns
            lengths = np.cumsum([len(row.as_buffer()) // 2 for row in words])
            groups = np.flatnonzero(np.diff(lengths // _GROUP_WORDS, append=-1))
            for start, stop in zip([0, *(groups[:-1] + 1)], groups + 1):
                rows = [np.frombuffer(row.as_buffer(), "<u2").astype(np.int64) for row in words[start:stop]]
                yield pa.RecordBatch.from_arrays(
                    [*(c[start:stop] for c in kept), pa.array(document_logs(*shared.value, rows))],
                    names=schema.names,
                )

    return encoded.mapInArrow(scored, schema)


def score_documents(docs: DataFrame, is_training: Column) -> DataFrame:
    """Log10 probability of every row of ``docs`` under counts and under the network.

    ``docs`` needs ``text``; its other columns are returned. Counts and network
    come from the rows for which ``is_training`` holds. Words are split at ASCII
    white space, with A-Z lower-cased; each document ends with a token of its
    own, so a null or empty text has one. Repeated rows count each time.

    Adds ``n_tokens``, ``n_known`` (tokens that the training rows hold),
    ``train_tokens`` (how many those have), ``base_score`` (each token's count
    plus one, out of all tokens, distinct tokens and one) and ``score``, the
    network's. Earlier columns of these names are replaced.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in docs.columns if c not in (*added, "text")]
    counts = stored(count_words(docs.where(is_training)), "word-counts")
    vocabulary = learn_vocabulary(counts)
    # The input's columns travel as one, so their names can't clash with others.
    given = docs.select(
        F.monotonically_increasing_id().alias("number"),
        F.struct(F.lit(0).alias("_"), *kept).alias("row"),
        F.coalesce(is_training, F.lit(False)).alias("learnt"),
        "text",
    )
    encoded = stored(encode_documents(given, vocabulary), "encoded-documents")
    weights = train(encoded.where("learnt"), vocabulary)

    count_log = F.log10(F.col("times") + 1.0)
    rare = (
        encoded.select("number", F.explode("rare").alias("rare"))
        .select("number", F.col("rare.word").alias("word"), F.col("rare.times").alias("here"))
        .join(counts.select("word", count_log.alias("log")), "word")
        .groupBy("number")
        .agg(F.sum("here").alias("n_rare"), F.sum(F.col("here") * F.col("log")).alias("rare_log"))
    )
    numbers = encoded.select(
        "number", "row", "n_tokens", "n_shared", "network_counts", "other_counts", "words"
    )
    scored = network_logs(numbers, weights, vocabulary)
    outside = F.col("other_counts") + F.coalesce("rare_log", F.lit(0.0))
    smoothed = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    return scored.join(rare, "number", "left").select(
        *[F.col("row")[c].alias(c) for c in kept],
        "n_tokens",
        (F.col("n_shared") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("network_counts") + outside - F.col("n_tokens") * smoothed).alias("base_score"),
        (F.col("network_log") + outside).alias("score"),
    )
