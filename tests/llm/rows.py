"""Document rows made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple]) -> DataFrame:
    """A documents table of (doc_id, text), with the other columns filled in or missing."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame([(d, t, None, "made-up", None if t is None else len(t)) for d, t in pairs], SCHEMA)


def prose(seed: int, words: int) -> str:
    """Random words, so that texts share no long passage unless a test puts one in."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnoprstuvwy", k=r.randint(2, 9))) for _ in range(words))
