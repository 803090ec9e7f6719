"""Repeated passages go with exact offsets; code search equals comparing everything."""

from __future__ import annotations

import random

import pytest

from changeflow.llm.code_search import nearest_codes, nearest_embeddings, sign_code
from changeflow.llm.repeated_passages import remove_repeated_passages

from .rows import docs, prose


def test_later_copies_of_a_passage_go(spark):
    passage = prose(1, 30) + ". " + prose(2, 2) + ". " + prose(3, 25) + "."
    texts = {1: f"{prose(4, 20)}. {passage} {prose(5, 9)}.", 2: f"{prose(6, 20)}.\n{passage.upper()}\n{prose(7, 9)}.",
             3: "Of the. To be.", 4: "Of the. To be.", 5: "", 6: None, 7: passage + "\n" + passage, None: passage}
    rows = {r.doc_id: r for r in remove_repeated_passages(docs(spark, texts).selectExpr("*", "1 as hash", "2 as unit")).collect()}
    assert all(rows[d].text == texts[d] for d in (1, 3, 5, 6, None))
    assert rows[4].text.strip() == rows[7].text.strip() == ""
    (gone,) = rows[2].removed
    assert texts[2][gone.start:gone.end].strip() == passage.upper()
    assert rows[2].text == texts[2][:gone.start] + texts[2][gone.end:]
    assert remove_repeated_passages(docs(spark, {})).collect() == []


def test_a_single_short_line_goes_too(spark):
    line = prose(8, 9)
    texts = {1: f"{prose(9, 20)}\n{line}\n{prose(10, 20)}", 2: f"{prose(11, 20)}\n{line}\n{prose(12, 20)}"}
    rows = {r.doc_id: r.text for r in remove_repeated_passages(docs(spark, texts)).collect()}
    assert rows == {1: texts[1], 2: texts[2].replace(line, "")}


def test_passages_of_short_lines_go(spark):
    listed = "\n".join(prose(n, 1 + n % 3) for n in range(300, 340))
    texts = {1: f"{prose(13, 20)}\n{listed}", 2: f"{listed}\n{prose(14, 20)}", 3: "\u6625\u7720\u4e0d\u89c9\u6653", 4: "\u6625\u7720\u4e0d\u89c9\u6653"}
    rows = {r.doc_id: r.text.strip() for r in remove_repeated_passages(docs(spark, texts)).collect()}
    assert rows == {1: texts[1], 2: prose(14, 20), 3: texts[3], 4: ""}


def test_first_of_each_unit_stays_and_all_later_ones_go(spark):
    # Made-up documents that share one line; ids repeat with other texts, and whole rows repeat.
    rng = random.Random(5)
    lines = [prose(n, 1 + n % 4) for n in range(400, 460)]
    rows = [(rng.randint(0, 150), "\n".join(["in every document", *rng.choices(lines, k=3)])) for _ in range(300)]
    rows += rows[:5] + [(200, "one of a kind\nin every document"), (200, "two of a kind\nin every document")]
    df = docs(spark, rows).selectExpr("*", "1 as units", "'old' as removed", "2 as row", "3 as tag")
    result = remove_repeated_passages(df)
    assert result.columns == [*df.columns[:-3], "row", "tag", "removed"]
    got = [(r.doc_id, tuple(r.text.split("\n"))) for r in result.collect()]
    assert len(got) == len(rows)
    left = {}
    for doc_id, text in set(got):
        for line in filter(None, text):
            left.setdefault(line, []).append(doc_id)
    holders = {line: min(d for d, t in rows if line in t.split("\n")) for _, t in rows for line in t.split("\n")}
    assert left == {line: [doc_id] for line, doc_id in holders.items()}


def check(spark, codes, queries, k):
    rows = [(i, c) for i, c in enumerate(codes)]
    table = spark.createDataFrame([*rows, (None, 1), (999, None)], "id long, code long")
    got = {}
    for r in nearest_codes(table, table.where(table.id.isin(queries)), k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.id))
    for q in queries:
        want = sorted((bin((codes[q] ^ c) & (1 << 64) - 1).count("1"), i) for i, c in rows if i != q)[:k]
        assert got.get(q, []) == want


def test_search_equals_brute_force(spark):
    r = random.Random(2)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    centre = r.getrandbits(64)
    codes = [signed(r.getrandbits(64)) for _ in range(150)] + [signed(centre)] * 40
    codes += [signed(centre ^ 1 << r.randrange(64)) for _ in range(30)]
    check(spark, codes, [0, 5, 77, 160, 210], 5)
    check(spark, codes[:3], [0, 1], 5)
    # Differences that fill one segment and leave the others equal.
    check(spark, [signed(centre ^ (1 << n) - 1 << at) for at in (0, 9, 40) for n in range(1, 20)] + codes[:60], [0, 30, 70], 20)


def test_query_asks_every_twentieth_embedding(spark, tmp_path):
    rows = [(i, [1.0 if i >> b & 1 else -1.0 for b in range(6)]) for i in range(41)] + [(60, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = nearest_embeddings(spark, str(tmp_path)).orderBy("query_id", "rank").collect()
    want = [(q, *x) for q in (0, 20, 40) for x in sorted((bin(q ^ i).count("1"), i) for i in range(41) if i != q)[:10]]
    assert [(r.query_id, r.distance, r.id) for r in found] == want
    assert nearest_codes(spark.createDataFrame([], "id long, code long"), spark.createDataFrame([], "id long, code long")).collect() == []


def test_sign_code(spark):
    rows = spark.createDataFrame([([0.5, -1.0, 2.0] + [0.0] * 60 + [1.0],), (None,)], "v array<float>")
    assert [x[0] for x in rows.select(sign_code(rows.v)).collect()] == [5 - (1 << 63), None]
    longer = spark.createDataFrame([([1.0] * 65,)], "v array<float>")
    with pytest.raises(Exception, match="a vector has 65"):
        longer.select(sign_code(longer.v)).collect()
