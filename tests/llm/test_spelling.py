"""Spelling groups equal those found by comparing all words."""

from __future__ import annotations

import random

import pytest

from changeflow.llm.lookup import with_values
from changeflow.llm.spelling import counted_words, group_variants
from tests.llm.rows import docs


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _plain(words: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in words if _one_apart(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if words[b] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("letters, dictionary", [("ab", 5), ("abcdé", 50), ("nation", 1_000_000)])
def test_groups_equal_recount(spark, letters, dictionary):
    # Made-up words of few letters have many near words; repeated letters make many equal grams.
    rng = random.Random(letters)
    words = {"".join(rng.choices(letters, k=rng.randint(5, 9))): rng.choice([3, 3, 6, 7, 12, 24, 50, 101]) for _ in range(250)}
    got = group_variants(spark.createDataFrame(list(words.items()), "word string, n long"), dictionary=dictionary).collect()
    assert len(got) == len(words)
    assert set(map(tuple, got)) == _plain(words)


def test_forms_lead_to_a_root(spark):
    words = {"letters": 100, "lettars": 50, "lettarz": 20, "lettbrz": 3, "apart": 4}
    got = {r.word: r.root for r in group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert got == {**dict.fromkeys(words, "letters"), "apart": "apart"}
    assert group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_counted_over_whole_texts(spark):
    texts = docs(spark, [(1, "Übung ÜBUNG übung, Words words2words"), (1, None), (None, "WORDS four ÷÷÷÷÷"), (2, ""), (3, "x " * 50_000 + "÷÷÷÷÷ ÷÷÷÷÷")])
    assert {tuple(r) for r in counted_words(texts, least_count=1).collect()} == {
        ("Übung", 2), ("übung", 1), ("words", 4), ("÷÷÷÷÷", 3)}


def test_values_are_found_for_frequent_rare_and_missing_keys(spark):
    rows = [(i, None if i % 3 == 0 else "hot" if i % 3 == 1 else f"k{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "id int, k string")
    counts = df.where("k is null or k <> 'k2'").groupBy("k").count().selectExpr("k", "count as n", "coalesce(k, 'none') as v")
    got = {(r.id, r.v) for r in with_values(df, ["k"], counts, "n", "id").collect()}
    assert got == {(i, None if k == "k2" else k or "none") for i, k in rows}
