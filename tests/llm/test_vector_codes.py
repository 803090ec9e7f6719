"""Codes, codebooks and errors equal those of a plain recount in whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeflow.llm import vector_codes as vc


def _plain(vectors, parts, entries, rounds):
    """Codebooks, codes and errors by comparing everything with everything."""
    width = -(-max(map(len, vectors)) // parts)
    whole = [[math.floor(x * 1024) if abs(x) < 2**53 else int(x) * 1024 for x in v] + [0] * (width * parts - len(v)) for v in vectors]
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        places = [[nearest(p, v[p])[1] for v in cut] for p in range(parts)]
        for p in range(parts):
            for i in range(len(books[p])):
                if mine := [v[p] for v, at in zip(cut, places[p]) if at == i]:
                    books[p][i] = [sum(c) // len(mine) for c in zip(*mine)]
    found = [[nearest(p, v[p]) for p in range(parts)] for v in cut]
    return books, ["".join(f"{i:02x}" for _, i in f) for f in found], [sum(d for d, _ in f) for f in found]


@pytest.mark.parametrize("scale, numbers", [(1, 12), (1, 10), (1e30, 8)])
def test_codes_equal_recount(spark, scale, numbers):
    # Made-up vectors with ties, repeats and one shorter than the others.
    rng = random.Random(numbers)
    vectors = [[rng.choice([0.0, 0.25, rng.uniform(-1, 1)]) * scale for _ in range(numbers)] for _ in range(60)]
    vectors += vectors[:5] + [vectors[0][:3]]
    df = spark.createDataFrame(list(enumerate(vectors)), "id int, vector array<double>").repartition(4)
    books = vc.learn_codebooks(df, parts=4, entries=9, rounds=3)
    expected, codes, errors = _plain(vectors, 4, 9, 3)
    assert books.tolist() == expected
    coded = vc.with_codes(df.withColumn("code", F.lit("old")), "vector", books)
    assert coded.columns == ["id", "vector", "code", "error"]
    assert [(r.code, r.error) for r in coded.orderBy("id").collect()] == [
        (c, e if e < 2**63 else None) for c, e in zip(codes, errors)]


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 9).flatmap(lambda d: st.tuples(*[st.lists(
    st.lists(st.integers(-9, 9), min_size=d, max_size=d), min_size=1, max_size=20) for _ in "ab"])))
def test_nearest_entry_is_exact(rows):
    parts, entries = (np.array(r, np.int64) for r in rows)
    distances = ((parts[:, None] - entries[None]) ** 2).sum(-1)
    for kind in (np.int64, object):
        found, distance = vc.nearest_entries(parts.astype(kind), entries)
        assert found.tolist() == distances.argmin(1).tolist()
        assert distance.tolist() == distances.min(1).tolist()


def test_unusable_vectors_go(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [float("nan")]), (5, [float("-inf")]), (6, []), (None, [0.5])]
    df = spark.createDataFrame(rows, "id int, vector array<float>")
    assert {r.id for r in vc.usable_vectors(df, "vector").collect()} == {1, 6, None}
    assert vc.learn_codebooks(df.where("id = 2").limit(0)) is None


def test_errors_are_summed_by_label(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)], rng.choice([None, 1, 1, 1, 2])) for i in range(400)] + [(999, None, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = vc.coded_embeddings(spark, str(tmp_path)).collect()
    vectors = [[float(np.float32(x)) for x in v] for _, v, _ in rows[:-1]]
    books, codes, errors = _plain(vectors, 4, 256, 4)
    label = {i: l for i, _, l in rows}
    totals = {l: sum(e for i, e in enumerate(errors) if label[i] == l) for l in (None, 1, 2)}
    assert sorted(map(tuple, got)) == [
        (i, c, e, totals[label[i]], vc.codebooks_digest(np.array(books))) for i, (c, e) in enumerate(zip(codes, errors))]
    (tmp_path / "none").mkdir()
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "none/embeddings.parquet"))
    assert vc.coded_embeddings(spark, str(tmp_path / "none")).collect() == []
