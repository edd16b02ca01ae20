"""SimHash groups and connected components, against brute force."""

from __future__ import annotations

import random

import pytest

from countwise.llm import simhash
from countwise.llm.components import connected_components


def _components(nodes, linked):
    found = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_random_links(spark):
    chosen = random.Random(2)
    links = [(chosen.randint(0, 300), chosen.randint(0, 300)) for _ in range(180)]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(5, 5), (7, None)]
    rows = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    whole = [(a, b) for a, b in links if b is not None and a != b]
    expected = _components({x for link in whole for x in link}, whole)
    assert {row.node: row.root for row in rows if row.node in expected} == expected
    assert len(rows) == len({row.node for row in rows})


@pytest.mark.parametrize("part", [2048, 7])
def test_links_connect_what_close_fingerprints_connect(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "GROUP_PART", part)
    chosen = random.Random(3)
    values = [chosen.getrandbits(64) for _ in range(60)]
    for _ in range(240):  # chains of small changes
        value = chosen.choice(values)
        for bit in chosen.sample(range(64), chosen.choice([1, 2, 3, 3, 4])):
            value ^= 1 << bit
        values.append(value)
    values = sorted({value - (1 << 64) if value >> 63 else value for value in values})
    distinct = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    found = [tuple(row) for row in simhash.link_fingerprints(distinct, 3).collect()]
    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    assert _components(values, found) == _components(values, close)


def _fingerprint(text, size=3):
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_documents_group_by_fingerprint(spark):
    chosen = random.Random(4)
    base = [f"w{chosen.randint(0, 999)}" for _ in range(400)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:-1]), "a b", "A  B\n", None, " \t", "other text here"]
    docs = spark.createDataFrame(
        [(i + 10, text, "x") for i, text in enumerate(texts)] + [(12, texts[2], "again")],
        "doc_id long, text string, fingerprint string",
    )
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == 9
    bits = {row.doc_id: row.fingerprint & (2**64 - 1) for row in rows}
    assert bits == {i + 10: _fingerprint(text) for i, text in enumerate(texts)}
    close = [(a, b) for a in bits for b in bits if a < b and (bits[a] ^ bits[b]).bit_count() <= 3]
    expected = _components(bits, close)
    assert {row.doc_id: row.component_id for row in rows} == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(expected.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_documents_that_share_an_id_are_judged_by_their_texts(spark):
    rows = [(1, "one two three"), (1, "four five six"), (1, "one two three"), (None, "seven eight nine")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(row.text for row in kept) == ["four five six", "one two three", "seven eight nine"]
