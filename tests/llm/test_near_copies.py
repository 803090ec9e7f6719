"""Fingerprints follow their definition; groups equal those of comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from changeflow.llm.components import connected_components
from changeflow.llm.near_copies import (
    document_near_copies,
    drop_near_copies,
    fingerprint,
    golay_keys,
    link_fingerprints,
    near_copy_groups,
)

from .rows import docs, prose


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "two Words", "É a\xa0b c D\x1ce f", prose(4, 300), "a a a a a a"])
def test_fingerprint(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_close_fingerprints_share_a_key():
    r = random.Random(5)
    for _ in range(3000):
        a = r.getrandbits(64)
        b = a ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64))
        one, other = golay_keys(np.array([a, b], np.uint64))
        assert set(one[one >= 0]) & set(other[other >= 0])


def groups_of(edges, nodes):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in edges:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {n: find(n) for n in nodes}


def test_linked_groups_equal_all_pairs(spark):
    r = random.Random(6)
    prints = {r.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:20]:  # chains of changed bits
        for _ in range(8):
            p ^= (1 << r.randrange(64)) | (1 << r.randrange(64))
            prints.add(p)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    pairs = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2]
    links = link_fingerprints(spark.createDataFrame([(s,) for s in signed], "fingerprint long"))
    got = {x.node: x.component for x in connected_components(links).collect()}
    want = groups_of(pairs, signed)
    assert {n: got.get(n, n) for n in signed} == want


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 300)] + [(500, 501), (7, 7)], "a long, b long")
    got = {x.node: x.component for x in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(301)}, 500: 500, 501: 500}
    assert connected_components(links.limit(0)).collect() == []


def test_documents(spark):
    base = prose(7, 2000)
    texts = {9: base, 3: base + " end", 5: prose(8, 50), 6: "", 8: None, 2: " \n ", 10: "One two", 11: "ONE\ttwo"}
    rows = {r.doc_id: r.component_id for r in near_copy_groups(docs(spark, texts)).collect()}
    assert rows == {9: 3, 3: 3, 5: 5, 6: 2, 8: 2, 2: 2, 10: 10, 11: 10}
    kept = drop_near_copies(docs(spark, {**texts, None: base}).selectExpr("*", "1 as component_id"))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 10]
    assert near_copy_groups(docs(spark, {})).collect() == []


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    base, other = prose(70, 200), prose(71, 200)
    rows = [(5, base), (5, base), (5, other), (7, base), (None, prose(72, 90)), (None, prose(72, 90)), (None, other)]
    df = docs(spark, rows).selectExpr("*", "1 as row", "2 as doc", "3 as fingerprint")
    kept = drop_near_copies(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(5, base), (5, other), (0, rows[4][1])])
    assert drop_near_copies(df.limit(0)).collect() == []


def test_query_returns_hex_fingerprints(spark, tmp_path):
    docs(spark, {1: "", 2: None, 3: "One two three", 4: "one TWO three"}).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: (r.fingerprint, r.component_id) for r in document_near_copies(spark, str(tmp_path)).collect()}
    print_ = f"{xxhash.xxh64_intdigest(b'one two three', 42):016x}"
    assert rows == {1: ("0" * 16, 1), 2: ("0" * 16, 1), 3: (print_, 3), 4: (print_, 3)}
