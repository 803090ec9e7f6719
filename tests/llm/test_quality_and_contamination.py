"""Held-out accuracy of the quality votes; benchmark items found as by plain edit distance."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from changeflow.llm import contamination, quality

from .rows import docs, prose


def test_votes_on_unseen_texts(spark):
    good = {i: prose(i, 80) for i in range(200)}
    bad = {i: " ".join([prose(i, 1)] * 60) for i in range(200, 260)}
    df = docs(spark, {**good, **bad, 900: "", 901: None, None: "x"})
    labels = spark.createDataFrame([*((i, 1) for i in good), *((i, 0) for i in bad), (5, None), (None, 1)], "doc_id long, quality int")
    model = quality.learn_quality(df, labels)
    rows = quality.with_quality(df, model).withColumn("out", quality.held_out(df.doc_id)).collect()
    unseen = [r for r in rows if r.out and r.doc_id is not None and r.doc_id < 260]
    assert len(unseen) > 30 and all((r.score >= 0.3) == (r.doc_id < 200) for r in unseen)
    assert len(rows) == 263 and all(0 <= r.score <= 1 for r in rows)
    nothing = quality.learn_quality(df, labels.limit(0))
    assert {r.score for r in quality.with_quality(df, nothing).collect()} == {0.5}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@settings(max_examples=150, deadline=None)
@given(st.text("abc", min_size=1, max_size=8), st.text("abc", max_size=12))
def test_nearest_substring(item, text):
    best = min(edits(item, text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1))
    assert contamination.nearest_end(item, text)[0] == best


def test_edited_items_are_found(spark):
    item, other = prose(20, 30), prose(21, 30)
    r = random.Random(1)
    budget = len(item) * contamination.EDITS_PER_HUNDRED // 100
    def edited(n):
        text = list(item)
        for i in r.sample(range(len(text)), n):
            text[i] = "#"
        return "".join(text)
    texts = {1: f"{prose(22, 50)} {item.upper()}\n{prose(23, 9)} {item}", 2: f"x {edited(budget)} y",
             3: f"x {edited(3 * budget)} y", 4: "", 5: None, 6: prose(24, 100), 7: other.replace(" ", "\n")}
    bench = spark.createDataFrame([(1, item), (2, other), (3, None), (4, " "), (5, "")], "item_id long, text string")
    rows = contamination.find_contamination(docs(spark, texts), bench).collect()
    assert sorted((x.doc_id, x.item_id, x.edits) for x in rows) == [(1, 1, 0), (1, 1, 0), (2, 1, budget), (7, 2, 0)]
    exact = next(x for x in rows if x.doc_id == 7)
    assert (exact.start, exact.end) == (0, len(other))
    assert contamination.find_contamination(docs(spark, texts), bench.limit(0)).collect() == []


def test_short_items_are_whole_words():
    finder = contamination.ItemFinder(((1, "yes"), (2, "a"), (3, "\u4f60\u597d")))
    assert finder.find("yesterday eyes; Yes, yes") == [(1, 16, 19, 0), (1, 21, 24, 0)]
    assert finder.find("Banana a \u8bf4\u4f60\u597d\u5417") == [(2, 7, 8, 0), (3, 10, 12, 0)]


def test_repeated_item_is_found_each_time():
    item = prose(40, 12)
    n = len(item) + 1
    found = contamination.ItemFinder(((1, item),)).find(f"{item} " * 20_000)
    assert [(a, b) for _, a, b, _ in found] == [(i * n, i * n + n - 1) for i in range(20_000)]


def test_query_finds_items_in_all_documents(spark, tmp_path):
    item = prose(41, 20)
    docs(spark, {1: f"x {item}", 2: prose(42, 20), 3: None}).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, item), (8, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = contamination.contaminated_documents(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [(1, 7, 2, 2 + len(item), 0)]


def test_contaminated_rows_without_id_go(spark):
    item = prose(30, 30)
    rows = [(None, f"x {item} y"), (None, prose(31, 40)), (None, None), (1, item), (2, prose(32, 40)), (2, f"{item} z")]
    df = docs(spark, rows).selectExpr("*", "7 as _digest", "8 as doc")
    left = contamination.drop_contaminated(df, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r.doc_id, r.text, r._digest, r.doc) for r in left.collect()} == {(*rows[i], 7, 8) for i in (1, 2, 4)} and left.columns == df.columns


def test_pipeline_on_made_up_documents(spark, tmp_path):
    """Junk, a near copy and a leak go; the rest is packed with its secret masked (the secret is made up)."""
    item = prose(999, 30)
    texts = {i: prose(i, 120) for i in range(100)} | {i: " ".join([prose(i % 9, 1)] * (40 + i % 20)) for i in range(100, 160)}
    texts |= {200: texts[3], 201: f"{prose(201, 60)} {item} {prose(202, 60)}", 203: prose(203, 90) + " password=abcdefgh12345678"}
    docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i in range(160)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {*range(100), 203}
    masked = corpus_pipeline.hide_secrets(spark, docs(spark, {203: texts[203]}), str(tmp_path)).first()
    assert masked.text.endswith(" [SECRET]") and masked.n_chars == len(masked.text)
