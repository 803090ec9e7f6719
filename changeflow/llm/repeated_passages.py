"""Passages that documents share, removed wherever they aren't the first.

Every text is cut into units: its lines, and the sentences within them.  Units
are normalised and hashed, the hashes are grouped over all documents, and the
first occurrence of each, by doc_id and place, is kept; every later one goes.
Removed stretches are reported by their offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.lookup import with_values
from changeflow.llm.staging import documents, staged

UNIT = re.compile(r"[^\n]+?(?:[.!?](?=\s)|(?=\n)|\Z)|\n", re.DOTALL)


def units(text: str) -> list[tuple[int, int, bytes]]:
    """(start, end, hash) of every unit; the hash is of the lower-case words."""
    found = []
    for m in UNIT.finditer(text):
        words = m[0].lower().split()
        if words:
            found.append((*m.span(), xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace"))))
    return found


def repeated_spans(found: list[tuple[int, int, bytes]], repeated: set[int]) -> list[tuple[int, int]]:
    """(start, end) of the runs to remove, given the numbers of repeated units."""
    spans, last = [], None
    for i in sorted(repeated & set(range(len(found)))):
        start = spans.pop()[0] if spans and last == i - 1 else found[i][0]
        spans.append((start, found[i][1]))
        last = i
    return spans


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, and removed (start, end) in code points of the original text.

    Rows with one doc_id and different texts are documents of their own, in a
    fixed order; rows that repeat both count as one document.  Rows without
    doc_id are neither changed nor taken as a first occurrence.  Missing texts
    stay missing.  An existing column ``removed`` is replaced.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    tag = F.xxhash64("text").alias("tag")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(d, g, i, u[2]) for d, g, t in batch.itertuples(index=False) for i, u in enumerate(units(t))]
            yield pd.DataFrame(rows, columns=["doc_id", "tag", "unit", "hash"])

    found = staged(docs.where("doc_id is not null and text is not null").select("doc_id", tag, "text")
                   .mapInPandas(hashed, f"doc_id {kind}, tag long, unit int, hash binary"))
    place = F.struct("doc_id", "tag", "unit")
    first = staged(found.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
                   .where("first <> last").select("hash", "first", "n"))
    # One line may be in every document, so its many rows must not meet in one task.
    later = (with_values(found, ["hash"], first, "n", "doc_id").where(place != F.col("first"))
             .groupBy("doc_id", "tag").agg(F.collect_set("unit").alias("units")))

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def spans(texts: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b} for a, b in repeated_spans(units(t), set(np.asarray(r).tolist()))]
                          if t and r is not None else [] for t, r in zip(texts, repeated, strict=True)])

    @F.pandas_udf("string")
    def kept(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([_without(t, r) for t, r in zip(texts, removed, strict=True)], dtype=object)

    # Rows travel whole, so that no column of theirs clashes with those added here.
    rows = docs.select("doc_id", tag, F.struct(*docs.columns).alias("row"))
    cut = (rows.join(later, ["doc_id", "tag"], "left").withColumn("removed", spans("row.text", "units"))
           .withColumn("text", kept("row.text", "removed")))
    others = [c for c in docs.columns if c != "removed"]
    return cut.select(*[F.col("text" if c == "text" else f"row.`{c}`").alias(c) for c in others], "removed")


def _without(text: str | None, removed: list) -> str | None:
    if text is None or not len(removed):
        return text
    ends = [0, *(r["end"] for r in removed)]
    starts = [*(r["start"] for r in removed), len(text)]
    return "".join(text[a:b] for a, b in zip(ends, starts, strict=True))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with passages that an earlier document holds removed."""
    return remove_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))
