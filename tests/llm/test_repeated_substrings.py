"""What goes equals a byte-by-byte search for strings of earlier documents."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from changeflow.llm.repeated_substrings import BLOCK_ROWS, STRING_BYTES, _repeated_runs, remove_repeated_substrings

from .rows import docs, prose


def brute_force(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    first: dict[bytes, int] = {}
    raws = [(d, (t or "").encode()) for d, t in rows]
    for d, raw in raws:
        for i in range(len(raw) - STRING_BYTES + 1 if d is not None else 0):
            s = raw[i:i + STRING_BYTES]
            first[s] = min(d, first.get(s, d))
    out = []
    for d, raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - STRING_BYTES + 1 if d is not None else 0):
            if first[raw[i:i + STRING_BYTES]] < d:
                gone[i:i + STRING_BYTES] = b"\1" * STRING_BYTES
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        out.append((d, len(raw), spans, bytes(b for b, g in zip(raw, gone, strict=True) if not g)))
    return sorted(out, key=str)


def check(spark, rows, **settings):
    found = remove_repeated_substrings(docs(spark, rows).selectExpr("*", "1 as tag", "2 as runs", "3 as kept"), **settings).collect()
    assert sorted(((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in found), key=str) == brute_force(rows)


def mixed_rows():
    r = random.Random(5)
    passages = [prose(i, 12) for i in range(6)] + ["é" * 40, "ab" * 90, "a" * 200, prose(9, 8)[:STRING_BYTES], prose(10, 8)[:STRING_BYTES - 1]]
    rows = []
    for i in range(60):
        parts = [r.choice([prose(100 + i * 9 + j, r.randint(0, 15)), r.choice(passages), r.choice(passages)[r.randint(0, 9):]]) for j in range(r.randint(1, 6))]
        rows.append((i, "".join(parts)))
    rows += [(70 + i, rows[3][1]) for i in range(40)] + [(0, rows[7][1]), (0, passages[0] * 2), (5, None), (6, ""), (None, passages[0]), (None, None)]
    return rows


def test_equals_brute_force(spark):
    check(spark, mixed_rows())


def test_equals_brute_force_where_blocks_part_equal_strings(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        check(spark, mixed_rows(), block_rows=16)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_a_task_never_holds_all_its_rows():
    read = 0

    def batches():
        nonlocal read
        for i in range(12):
            read += 1
            yield pd.DataFrame({c: np.arange(BLOCK_ROWS // 4) + i * BLOCK_ROWS for c in ("part", "run", "doc_id", "place")})

    next(iter(_repeated_runs(batches())))
    assert read == 4


def test_empty_and_short(spark):
    check(spark, [])
    check(spark, [(2, "short"), (1, "short"), (3, None)])
