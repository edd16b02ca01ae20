"""Language-model scores: counts against plain ones, gradients, and held-out gain."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from countwise.llm import language_model


def _texts(count: int, seed: int) -> list[str]:
    """Made-up sentences in which each word but the first follows from the one before."""
    random, texts = np.random.default_rng(seed), []
    for _ in range(count):
        start = int(random.integers(40))
        texts.append(" ".join(f"w{(start + 7 * i) % 40}" for i in range(int(random.integers(5, 60)))))
    return texts


@pytest.fixture(scope="module")
def scored(spark):
    long = "long " * 200_000
    texts = [*_texts(600, 1), None, "", " \t\n", "New WORD x", "\U0001f600 é É", long]
    rows = [(i, text, i % 5 != 0, "kept") for i, text in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string")
    found = language_model.score_documents(docs.repartition(3), F.col("learn")).collect()
    return rows, found


def test_counts_and_base_scores_equal_plain_ones(scored):
    rows, found = scored
    split = [(*row, [*(row[1] or "").encode().lower().split(), b""]) for row in rows]
    counts = Counter(word for row in split if row[2] for word in row[4])
    tokens, places = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for doc_id, _, _, _, words in split:
        got = by_id[doc_id]
        assert (got.n_tokens, got.train_tokens) == (len(words), tokens)
        assert got.n_known == sum(counts[word] > 0 for word in words)
        plain = sum(math.log10((counts[word] + 1) / places) for word in words)
        assert got.base_score == pytest.approx(plain, rel=1e-9)


def test_the_network_predicts_held_out_documents_better_than_counts(scored):
    _, found = scored
    held_out = [r for r in found if not r.learn and 5 < r.n_tokens < 100]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)


def test_words_without_a_shared_count_are_joined(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(_texts(50, 4))], "doc_id long, text string")
    everywhere = {r.doc_id: r for r in language_model.score_documents(docs, F.lit(True)).collect()}
    monkeypatch.setattr(language_model, "SHARED_COUNTS", 5)
    for row in language_model.score_documents(docs, F.lit(True)).collect():
        assert row.base_score == pytest.approx(everywhere[row.doc_id].base_score, rel=1e-9)
        assert row.n_known == row.n_tokens and row.score < 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = language_model.score_documents(docs, F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in found] == [(0, 0, 0.0)] * 2
    assert language_model.score_documents(docs.limit(0), F.lit(True)).count() == 0


def _small_vocabulary():
    words = [b"", *(b"w%d" % i for i in range(9))]
    counts = np.arange(20, 10, -1)
    edges = np.clip(np.arange(language_model.WORD_CLASSES + 1) * 3, 0, 10)
    sizes = np.ones(language_model.RARE_CLASSES)
    return language_model.Vocabulary(200, 50, words, counts, 10, edges, sizes, 2 * sizes + 1)


def test_gradients_equal_differences_of_the_loss():
    vocabulary, random = _small_vocabulary(), np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in language_model.first_weights(vocabulary).items()}
    weights["words"] += random.normal(size=weights["words"].shape) * 0.3
    read, wanted = random.integers(0, 14, (2, 6, 5))
    state, fresh = np.zeros((5, language_model.HIDDEN)), random.random((6, 5)) < 0.2

    def loss():
        return language_model.gradients(weights, vocabulary.edges, state, read, wanted, fresh)

    grads = loss()[1]
    for name, grad in grads.items():
        place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        weights[name][place] += 1e-3
        above = loss()[0]
        weights[name][place] -= 2e-3
        below = loss()[0]
        weights[name][place] += 1e-3
        assert (above - below) / 2e-3 == pytest.approx(grad[place], rel=1e-2), name


def test_probabilities_of_the_next_word_add_up_to_one():
    vocabulary = _small_vocabulary()
    weights = language_model.first_weights(vocabulary)
    words = np.arange(10 + language_model.RARE_CLASSES)
    states = np.tile(np.random.default_rng(1).normal(size=language_model.HIDDEN), (len(words), 1))
    logs = language_model._output(weights, vocabulary.edges, states, words)
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-5)


def test_every_document_gives_a_stretch_with_the_words_before():
    for size in (1, 64, 65, 700, 5000):
        words = np.append(np.random.default_rng(size).integers(1, 40, size - 1), 0)
        before, word, begins = language_model.stretches(words)
        # Every word is learnt, and the state is carried on to the end of the text.
        assert (word == words).all()
        assert np.flatnonzero(begins).tolist() == [0]
        assert (before == np.append(0, words[:-1])).all()


def test_a_document_scores_the_same_alone_and_among_others():
    vocabulary, random = _small_vocabulary(), np.random.default_rng(6)
    weights = language_model.first_weights(vocabulary)
    documents = [np.append(random.integers(1, 26, n), 0) for n in (3, 0, 90, 41, 3)]
    together = language_model.document_logs(weights, vocabulary, documents)
    alone = [language_model.document_logs(weights, vocabulary, [document])[0] for document in documents]
    assert together == pytest.approx(alone, rel=1e-5)
