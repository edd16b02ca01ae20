"""Packing, token files and the token encoder, against naive versions and round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from countwise.llm import packing, token_files
from countwise.llm.tables import stored
from countwise.llm.tokens import text_encoder, tokenizer_file
from countwise.session import work_path

# Made-up texts with odd characters; the last one is long.
TEXTS = [
    "The quick brown fox's 2 dogs.",
    None,
    "",
    "  tabs\tand\n\nnew lines  ",
    "Élève ÇA İstanbul ß ﬁ 中文字 \U0001f600 <|endoftext|>",
    "control \x1c\x85​ characters",
    "word " * 3000,
]
# Made-up texts that hold the marks of the vocabularies.
MARKED = ["one<|endoftext|>two", "<|startoftext|> Three <|endoftext|>", "<|ENDOFTEXT|> <|endoftext"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "other") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "repeat"), (None, "x", "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string, piece string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_tokenizers_library(name):
    encoder = text_encoder(tokenizer_file(name))
    library = Tokenizer.from_file(tokenizer_file(name))
    chosen = random.Random(5)
    letters = [chr(i) for i in range(0x200)] + list(" \n\t'  stredvmll") * 8
    texts = [text for text in TEXTS if text] + MARKED + [
        "".join(chosen.choices(letters, k=chosen.randint(1, 40))) for _ in range(3000)
    ]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == found.ids, text


def _best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        if room is None:
            rooms.append(capacity - length)
        else:
            rooms[rooms.index(room)] -= length
    return len(rooms)


def test_plan_equals_best_fit_over_single_pieces():
    chosen = random.Random(1)
    for _ in range(200):
        capacity = chosen.choice([8, 16, 40])
        lengths = [chosen.randint(1, capacity) for _ in range(chosen.randint(0, 80))]
        counts = {length: lengths.count(length) for length in lengths}
        places = {}
        for length, first, end, sequence, offset in packing.best_fit_plan(counts, capacity):
            for rank in range(first, end):
                places.setdefault(sequence + rank - first, []).append((offset, length))
        for row in places.values():
            row.sort()
            ends = np.cumsum([length for _, length in row])
            assert [offset for offset, _ in row] == [0, *ends[:-1]]
            assert ends[-1] <= capacity
        assert sorted(length for row in places.values() for _, length in row) == sorted(lengths)
        assert len(places) == _best_fit(lengths, capacity)


def test_packed_pieces_hold_all_ids(docs):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    pieces = stored(packing.token_pieces(docs, tokenizer, 64, end_id=0), "pieces")
    rows = packing.assign_slots(pieces, 64).collect()
    encode, end = text_encoder(tokenizer).encode, bytes(4)
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc, text in enumerate(TEXTS):
        found = sorted(by_doc[doc], key=lambda row: row.piece)
        if doc == 3:  # repeated row
            assert [row.piece for row in found] == [0, 0]
            found = found[:1]
        assert b"".join(row.ids for row in found) == encode(text) + end
        assert [row.start for row in found] == [0, *np.cumsum([row.length for row in found])[:-1]]
        assert {row.length for row in found[1:]} <= {64}
    for row in by_sequence.values():
        row.sort()
        assert [offset for offset, _ in row] == [0, *np.cumsum([n for _, n in row])[:-1]]
        assert sum(n for _, n in row) <= 64


def test_ids_held_byte_by_byte_give_the_same_sequences_and_compress_better(docs):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    # A made-up text of random letters, so that no ids repeat in a row.
    text = "".join(random.Random(3).choices("abcdefghij ", k=4000))
    varied = docs.sparkSession.createDataFrame([(0, text)], "doc_id long, text string")
    found, sizes = [], []
    for by_byte in (False, True):
        pieces = stored(packing.token_pieces(docs, tokenizer, 64, end_id=0, by_byte=by_byte), "pieces")
        placed = packing.assign_slots(pieces, 64)
        found.append(sorted(map(str, packing.sequences(placed, by_byte).collect())))
        whole = packing.token_pieces(varied, tokenizer, 2048, end_id=0, by_byte=by_byte)
        sizes.append(sum(len(pa.compress(row.ids, codec="lz4_raw", asbytes=True)) for row in whole.collect()))
    assert found[0] == found[1]
    assert sizes[1] < sizes[0]


def test_empty_table_packs_to_nothing(docs):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    none = stored(packing.token_pieces(docs.limit(0), tokenizer, 64, end_id=0), "pieces")
    assert packing.assign_slots(none, 64).count() == 0


def test_token_files_round_trip(spark, docs):
    path, tokenizer = work_path(spark, "tokens"), tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, path, tokenizer, end_id=2)
    read = token_files.read_token_files(spark, path)
    rows = read.withColumn("crc", token_files.tokens_crc32("tokens")).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, 0, 1, 2, 3, 3, 4, 5, 6]
    assert [row.start for row in rows] == [0, *np.cumsum([row.n_tokens for row in rows])[:-1]]
    for row in rows[1:]:
        ids = text_encoder(tokenizer).encode(TEXTS[row.doc_id]) + b"\2\0\0\0"
        assert np.array(row.tokens, "<u4").tobytes() == ids
        assert row.crc == zlib.crc32(ids)
