"""Spelling variants: words one letter apart, found with grams of variable length.

A word is cut into one gram per position.  A gram grows while it is frequent,
so common letter sequences give longer, rarer grams.  One inserted, deleted or
replaced letter can only change the grams that lie across it; a word's bound is
the largest number of its grams across one letter.  Of its rarest grams, one
more than that bound, at least one is therefore untouched in every near word,
and is also among the near word's rarest.  Only the lists of these grams are
merged.  As the text on one side of an untouched gram is untouched too, lists
are kept by gram and that side, and the words that share a list are verified.

The dictionary holds grams that make up at least one in ``DICTIONARY`` of all
grams, so it has a bounded size whatever the number of words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.staging import staged

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A variant's form is at least this many times as frequent.
FORM_FACTOR = 2

SHORTEST_GRAM, LONGEST_GRAM = 2, 5
DICTIONARY = 50_000
# Around each word, so that its first and last letters have grams of their own.
START, END = "^", "$"


def lower_ascii(text: str | Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for the words of all texts with enough letters and occurrences; A-Z count as lower case."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    # Counted as written first, so that few words need their case changed.
    return (found.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(lower_ascii("word").alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def rarest_grams(words: DataFrame, dictionary: int = DICTIONARY) -> DataFrame:
    """(word, marked, at, gram): for each word its rarest grams, one more than one letter can change.

    ``marked`` is the word between its marks, and ``at`` the gram's place in it, from 1.
    """
    marked = F.concat(F.lit(START), "word", F.lit(END))
    longest = (words.select("word", marked.alias("marked"))
               .select("word", "marked", F.explode(F.sequence(F.lit(1), F.length("marked") - SHORTEST_GRAM + 1)).alias("at"))
               .withColumn("_longest", F.substring("marked", F.col("at"), F.lit(LONGEST_GRAM))))
    total = longest.count()
    length = F.lit(SHORTEST_GRAM)
    grams = longest
    for size in range(SHORTEST_GRAM, LONGEST_GRAM):
        # Fewer than ``dictionary`` grams of one size can be this frequent.
        frequent = (longest.where(F.length("_longest") >= size).groupBy(F.substring("_longest", 1, size).alias(f"_gram{size}"))
                    .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") * dictionary > total).drop("_n"))
        grams = grams.join(F.broadcast(frequent), F.substring("_longest", 1, size) == F.col(f"_gram{size}"), "left")
        length = F.when(F.col(f"_gram{size}").isNotNull(), size + 1).otherwise(length)
    grams = staged(grams.select("word", "marked", "at", F.substring("_longest", F.lit(1), length).alias("gram")))
    frequency = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("_n"))
    by_word = grams.join(frequency, "gram").groupBy("word", "marked").agg(
        F.sort_array(F.collect_list(F.struct("_n", "gram", "at"))).alias("_grams"))

    def across(letter: Column) -> Column:
        return F.size(F.filter("_grams", lambda g: (g["at"] <= letter) & (letter < g["at"] + F.length(g["gram"]))))

    changed = F.array_max(F.transform(F.sequence(F.lit(2), F.length("marked") - 1), across))
    return by_word.select("word", "marked", F.explode(F.slice("_grams", F.lit(1), changed + 1)).alias("_g")).select(
        "word", "marked", "_g.at", "_g.gram")


def near_words(words: DataFrame, dictionary: int = DICTIONARY) -> DataFrame:
    """(word, near) for all words of ``words`` that differ in one inserted, deleted or replaced letter, both ways.

    Words need at least four letters; shorter ones may not have an untouched gram.
    """
    head = F.substring("marked", F.lit(1), F.col("at") + F.length("gram") - 1)
    tail = F.substring("marked", F.col("at"), F.length("marked"))
    lists = staged(rarest_grams(words, dictionary).select(
        "word", F.length("word").alias("letters"), F.explode(F.array(
            F.struct(F.lit("head").alias("side"), head.alias("text"), F.col("at")),
            F.struct(F.lit("tail").alias("side"), tail.alias("text"), F.length("gram").alias("at")))).alias("list")).distinct())
    longer = lists.select(F.col("word").alias("near"), F.col("letters").alias("_letters"), F.col("list").alias("_list"))
    looking = lists.withColumn("_more", F.explode(F.array(F.lit(0), F.lit(1))))
    once = (F.col("_more") == 1) | (F.col("word") < F.col("near"))
    pairs = (looking.join(longer, (F.col("list") == F.col("_list")) & (F.col("letters") + F.col("_more") == F.col("_letters")) & once)
             .where(F.levenshtein("word", "near", 1) == 1).select("word", "near").distinct())
    pairs = staged(pairs)
    return pairs.union(pairs.select("near", "word"))


def group_variants(words: DataFrame, factor: int = FORM_FACTOR, dictionary: int = DICTIONARY) -> DataFrame:
    """Each word of (word, n) with its form, the root that forms lead to, and its number of near words.

    A word's form is its most frequent near word, the first by code point of
    several, if that is at least ``factor`` times as frequent; otherwise it has
    none and is its own root.
    """
    words = staged(words)
    near = near_words(words, dictionary).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("_best"))
    formed = staged(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("_best.col1") >= factor * F.col("n"), F.struct(F.col("_best.near").alias("form"), (-F.col("_best.col1")).alias("form_n")))
        .alias("_form")).select("word", "n", "n_near", "_form.form", "_form.form_n"))
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    most = formed.agg(F.max("n")).first()[0] or 1
    # Forms grow by the factor with each step, and each round doubles the steps taken.
    steps = max(1, math.ceil(math.log(most, factor)))
    for _ in range(steps.bit_length()):
        beyond = roots.select(F.col("word").alias("_at"), F.col("root").alias("_beyond"))
        roots = staged(roots.join(beyond, F.col("root") == F.col("_at"), "left").select(
            "word", F.coalesce("_beyond", "root").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
