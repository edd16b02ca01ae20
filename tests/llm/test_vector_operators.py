"""Whitening and vector codes against plain computations."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from countwise.llm import queries, vector_codes, whitening
from countwise.llm.vectors import usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def _write(df, folder):
    df.write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def _numbers(rows):
    return np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)


@pytest.fixture
def rows():
    random = np.random.default_rng(3)
    base = random.normal(size=(400, 12)) @ np.diag(np.geomspace(1, 1e-2, 12))
    return [(i, [float(np.float32(x)) for x in v], i % 3 or None) for i, v in enumerate(base.tolist())]


ODD = [
    (900, None, 1),
    (901, [1.0, None] + [0.0] * 10, 1),
    (902, [float("nan")] * 12, 1),
    (903, [float("-inf")] * 12, 1),
    (904, [], 1),
    (905, [1.0], 1),
    (906, [1e30] * 12, 1),
]


def test_whitening_equals_an_eigenvalue_decomposition(spark, rows, tmp_path):
    root = _write(spark.createDataFrame(rows + ODD, SCHEMA).repartition(7), tmp_path / "in")
    found = {(r.vec_id, r.component): r for r in queries.whitened_embeddings(spark, root).collect()}
    x = _numbers(rows) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :8] / np.sqrt(values[:8])
    got = np.array([[found[i, c].whitened for c in range(1, 9)] for i in range(n)])
    signs = np.sign((got * expected).sum(axis=0))
    assert len(found) == 8 * n
    assert np.abs(got * signs - expected).max() < 1e-8
    first = [found[0, c] for c in range(1, 9)]
    assert np.allclose([r.explained for r in first], values[:8] / values.sum(), rtol=1e-10)
    assert first[0].identity_error < 1e-9 and first[0].n == n
    assert [found[i, 1].deviation for i in range(n)] == np.square(n * x - sums).sum(axis=1).tolist()


def test_whitening_keeps_directions_that_hardly_vary_apart_from_those_that_do_not(spark):
    random = np.random.default_rng(5)
    wide = random.normal(size=300) * 90
    # The second dimension repeats the first, the fourth is constant, the third differs in one row.
    vectors = [(i, [float(a), float(a), float(i == 7) / 1024, 5.0]) for i, a in enumerate(wide)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = whitening.whiten(df).collect()
    assert {r.component for r in found} == {1, 2}
    assert found[0].identity_error < 1e-4
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0


def _plain_codes(x, rounds, entries):
    parts = x.reshape(len(x), 4, -1).transpose(1, 0, 2)
    books = parts[:, :entries].copy()

    def assign():
        return [np.square(p[:, None] - b[None]).sum(axis=2).argmin(axis=1) for p, b in zip(parts, books)]

    for _ in range(rounds):
        for labels, part, book in zip(assign(), parts, books):
            for entry in np.unique(labels):
                own = part[labels == entry]
                book[entry] = own.sum(axis=0) // len(own)
    codes = assign()
    errors = sum(np.square(p - b[c]).sum(axis=1) for p, b, c in zip(parts, books, codes))
    return np.array(codes).T, errors, books


def test_codes_equal_plain_lloyd_rounds(spark, rows, tmp_path):
    # A third of the vectors are equal, among the first ones too.
    rows = [(i, rows[0][1] if i % 3 == 0 else v, label) for i, v, label in rows]
    root = _write(spark.createDataFrame(rows + ODD, SCHEMA).repartition(7), tmp_path / "in")
    found = {r.vec_id: r for r in queries.embedding_codes(spark, root).collect()}
    codes, errors, books = _plain_codes(_numbers(rows), 4, 256)
    assert [found[i].code for i, _, _ in rows] == [bytes(c.astype(np.uint8)).hex() for c in codes]
    assert [found[i].error for i, _, _ in rows] == errors.tolist()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in found.values()} == {digest}
    for label in (None, 1, 2):
        total = sum(int(e) for e, row in zip(errors, rows) if row[2] == label)
        assert {found[i].label_error for i, _, own in rows if own == label} == {total}


def test_trees_give_the_nearest_entry_and_share_it_among_equal_parts():
    random = np.random.default_rng(2)
    parts = np.concatenate([random.integers(-40, 40, (700, 3)), np.tile([[90, 90, 90]], (900, 1))])
    entries = np.concatenate([random.integers(-40, 40, (30, 3)), [[88, 90, 90]], [[-1, 0, 0]] * 3])
    tree, of_entries = vector_codes.Tree(parts, 64), vector_codes.Tree(entries, 1)
    labels, whole = vector_codes.nearest_entries(tree, of_entries)
    plain = np.square(tree.rows[:, None] - entries[None]).sum(axis=2).argmin(axis=1)
    assert labels.tolist() == plain.tolist()
    assert sum(stop - start for start, stop, _ in whole) >= 800


def test_codes_of_small_and_odd_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, code int, embedding array<float>")
    kept = usable_vectors(empty)
    assert vector_codes.encode_vectors(kept, vector_codes.fit_codebooks(kept)).count() == 0
    # Five components do not divide by four, ids repeat or are null, and a column is named like a result.
    rows = [(1, 7, [1.0] * 5), (1, 7, [1.0] * 5), (None, 8, [2.0] * 5)]
    few = usable_vectors(spark.createDataFrame(rows, empty.schema))
    coded = vector_codes.encode_vectors(few, vector_codes.fit_codebooks(few, rounds=0)).collect()
    assert sorted((r.vec_id or 0, bytes(r.code), r.error) for r in coded) == [
        (0, bytes(4), 5 * 1024**2),
        (1, bytes(4), 0),
        (1, bytes(4), 0),
    ]
