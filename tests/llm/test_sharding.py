"""Shards are balanced, their slots gapless, and adding a shard moves few rows."""

from __future__ import annotations

import zlib
from collections import Counter

from changeflow.llm.sharding import plan_ring, shard_rows, sharded_documents

from .rows import docs


def placed(df, shards):
    return {(r.doc_id, r.slot): r.shard for r in shard_rows(df, "doc_id", shards).collect()}


def test_rows_are_balanced_and_slots_gapless(spark):
    df = docs(spark, {i: "x" for i in range(1003)})
    rows = shard_rows(df, "doc_id", 16).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == 1003 and set(counts) == set(range(16))
    assert max(counts.values()) - min(counts.values()) <= 1
    for s, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(n))


def test_odd_keys_and_names(spark):
    df = docs(spark, [(None, "a"), (None, None), (7, "b"), (7, "b"), (7, "b")]).selectExpr(
        "*", "1 as shard", "2 as row", "3 as cell", "4 as n", "map(1, 2) as m")
    rows = shard_rows(df, "doc_id", 4).collect()
    assert {(r.row, r.cell, r.n) for r in rows} == {(2, 3, 4)}
    assert Counter(r.shard for r in rows).most_common(1)[0][1] == 2 and len(rows) == 5
    assert shard_rows(docs(spark, {}), "doc_id", 4).collect() == []


def test_one_more_shard_moves_few_rows():
    counts = {c: 25 for c in range(4096)}
    def where(shards):
        return {(p["cell"], p["first"] + i): p["shard"] for p in plan_ring(counts, shards) for i in range(p["n"])}
    before, after = where(16), where(17)
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert moved < 0.25


def test_one_key_for_most_rows(spark):
    df = docs(spark, [(7 if i % 3 else i, f"text {i}") for i in range(900)])
    rows = shard_rows(df, "doc_id", 8).collect()
    slots = {(r.shard, r.slot) for r in rows}
    assert {r.text for r in rows} == {f"text {i}" for i in range(900)}
    assert slots == {(s, i) for s in range(8) for i in range(112 + (s < 4))}


def test_query_describes_texts(spark, tmp_path):
    docs(spark, {1: "\u00e9a", 2: None}).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in sharded_documents(spark, str(tmp_path)).collect()}
    assert {d: (r.size, r.text_crc32, r.law, r.slot, r.grown_shard) for d, r in rows.items()} == {
        1: (4, zlib.crc32("\u00e9a".encode()), "rows", 0, None), 2: (1, 0, "rows", 0, None)}
