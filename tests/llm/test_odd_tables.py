"""Odd tables and texts: clashing columns, very long runs, repeated files, and the pipeline on them."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from countwise.llm import licenses, mixing, simhash
from countwise.llm.tokens import text_encoder, tokenizer_file


def test_a_million_spaces_are_encoded():
    path = tokenizer_file("byte_bpe_50k.json")
    text = "a" + " " * 1_000_000 + "b"
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert text_encoder(path).encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)


@pytest.fixture
def clashing(spark):
    rows = [(i, "one two three four " * (1 + i % 2), "s", i, i, i, i, i) for i in range(6)] + [(1, None, None, 0, 0, 0, 0, 0)]
    names = "doc_id long, text string, source string, mix_epoch int, kept_copy int, key int, copy int, row int"
    return spark.createDataFrame(rows + rows[:2], names)


def test_columns_named_like_working_columns_stay(clashing):
    mixed = mixing.mix_sources(clashing, max_repeats=1.0)
    assert sorted(mixed.columns) == sorted([*clashing.columns, "mix_position"])
    assert mixed.count() == clashing.count()
    kept = simhash.drop_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    # Repeats count in the hashes but hardly change them; empty texts are a group of their own.
    assert sorted((r.doc_id, r.kept_copy) for r in kept.collect() if r.text)[0] == (0, 0)
    assert len([r for r in kept.collect() if r.text is None]) == 1


def test_repeated_files_score_a_line_once(spark):
    line = "released under the mit zebra quokka fandango"
    once = spark.createDataFrame([("a/x.txt", line), ("b/LICENSE", "Released under the MIT License.")], "path string, text string")
    twice = once.union(once).union(once)
    expected = {(r.path, r.license) for r in licenses.scan_licenses(once).collect()}
    found = licenses.scan_licenses(twice).collect()
    assert {(r.path, r.license) for r in found} == expected
    assert all(r.cosine is None or r.cosine <= 1 for r in found)


def test_the_pipeline_ends_in_sequences_that_decode_to_its_texts(spark, tmp_path):
    # Made-up words; every text has its own.
    def text(i):
        choose = random.Random(i)
        return " ".join("".join(choose.choices("aeiounrstlmdk", k=choose.randint(2, 9))) for _ in range(200))

    rows = [(i, text(i), "en", f"s{i % 2}", 1) for i in range(12)] + [(50, text(3), "en", "s0", 1), (51, None, "en", None, 0)]
    names = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer, found = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), set()
    for row in result:
        assert len(row.tokens) <= 2048 and sum(p.length for p in row.pieces) == len(row.tokens)
        at = 0
        for piece in row.pieces:
            assert piece.offset == at
            *ids, end = row.tokens[at : at + piece.length]
            assert end == 0
            found.add((piece.doc_id, tokenizer.decode(ids)))
            at += piece.length
    assert found and found <= {(i, t) for i, t, *_ in rows}
    assert len({i for i, _ in found}) == 12
