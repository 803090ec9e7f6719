"""Text quality by the votes of labelled neighbours in a latent-semantic space.

A text's terms are hashed byte trigrams and a few style terms: how often words
repeat, how much is upper case or symbols, how long it is.  Weighted by rarity
and projected on the main directions of a labelled sample, they give a short
vector.  Every document is compared with every labelled vector of the sample
in blocked matrix products, and the most similar ones vote with their labels.

The sample is at most ``SAMPLE_DOCUMENTS`` labelled documents, so the model is
a few megabytes whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.staging import documents

SAMPLE_DOCUMENTS = 4096
TRIGRAM_TERMS = 2048
STYLE_STEPS = 8
STYLE_WEIGHT = 0.2
DIRECTIONS = 48
NEIGHBOURS = 15
# Similarities count by this power, so that close neighbours decide.
SHARPNESS = 4
BLOCK = 256
ACCEPTED_SCORE = 0.3
# One labelled document in so many is held out from learning.
HELD_OUT_SHARE = 5


def trigram_counts(raw: np.ndarray) -> np.ndarray:
    """Log counts of hashed byte trigrams."""
    if len(raw) < 3:
        return np.zeros(TRIGRAM_TERMS, np.float32)
    b = raw.astype(np.uint32)
    h = b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return np.log1p(np.bincount(h >> np.uint32(21), minlength=TRIGRAM_TERMS)).astype(np.float32)


def _step(share: float) -> int:
    """0 to STYLE_STEPS - 1 by the order of magnitude of a share."""
    return int(np.clip(STYLE_STEPS + np.floor(np.log2(max(share, 1e-9))), 0, STYLE_STEPS - 1))


def style_terms(text: str, raw: np.ndarray) -> list[int]:
    """The numbers of the style terms that hold for a text."""
    words = text.split()
    n = max(1, len(words))
    letters = np.count_nonzero((raw | 32) - 97 < 26) + np.count_nonzero(raw >= 128)
    spaces = np.count_nonzero(raw <= 32)
    shares = [sum(map(str.__eq__, words, words[1:])) / n, 1 - len(set(words)) / n, sum(map(str.isupper, words)) / n,
              1 - (letters + spaces) / max(1, len(raw))]
    steps = [*map(_step, shares), min(STYLE_STEPS - 1, len(words).bit_length() // 2)]
    return [TRIGRAM_TERMS + STYLE_STEPS * i + s for i, s in enumerate(steps)]


TERMS = TRIGRAM_TERMS + 5 * STYLE_STEPS


def term_counts(texts: Iterable[str | None]) -> np.ndarray:
    """One row of trigram counts and style marks per text; a missing text is empty."""
    rows = []
    for text in texts:
        raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        row = np.zeros(TERMS, np.float32)
        row[:TRIGRAM_TERMS] = trigram_counts(raw)
        row[style_terms(text or "", raw)] = 1
        rows.append(row)
    return np.stack(rows) if rows else np.zeros((0, TERMS), np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourVotes:
    """Labelled vectors and what it takes to put a text among them."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        return np.hstack([_unit(counts[:, :TRIGRAM_TERMS] * rarity), STYLE_WEIGHT * counts[:, TRIGRAM_TERMS:]])

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> NeighbourVotes:
        seen = (counts[:, :TRIGRAM_TERMS] > 0).mean(axis=0) if len(counts) else np.ones(TRIGRAM_TERMS)
        rarity = (0.1 - np.log(np.maximum(seen, 1 / max(1, len(counts))))).astype(np.float32)
        terms = cls._weighted(counts, rarity)
        _, directions = np.linalg.eigh(terms.T @ terms)
        directions = np.ascontiguousarray(directions[:, -DIRECTIONS:], dtype=np.float32)
        return cls(rarity, directions, _unit(terms @ directions), labels.astype(np.float32))

    def score(self, texts: pd.Series) -> np.ndarray:
        """Share of the neighbours' votes for label 1; one half without labelled documents."""
        scores = np.full(len(texts), 0.5)
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts) if k else 0, BLOCK):
            part = _unit(self._weighted(term_counts(texts.iloc[at:at + BLOCK]), self.rarity) @ self.directions)
            similar = part @ self.vectors.T
            near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(similar, near, axis=1), 1e-6) ** SHARPNESS
            scores[at:at + BLOCK] = np.clip((votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1), 0, 1)
        return scores


def held_out(doc_id: Column) -> Column:
    """True for documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_SHARE == 0


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> NeighbourVotes:
    """Fit on at most ``sample`` labelled documents that aren't held out, chosen by a hash of doc_id."""
    known = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([term_counts([t])[0].tobytes() for t in texts], dtype=object)

    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").limit(sample)
            .select(terms("text").alias("terms"), "quality").toPandas())
    counts = np.frombuffer(b"".join(rows["terms"]), np.float32).reshape(-1, TERMS)
    return NeighbourVotes.fit(counts, rows["quality"].to_numpy(dtype=np.float32))


def with_quality(docs: DataFrame, model: NeighbourVotes, column: str = "score") -> DataFrame:
    """``docs`` with the quality score of every whole text, 0 to 1, higher for better."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return docs.withColumn(column, score("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
