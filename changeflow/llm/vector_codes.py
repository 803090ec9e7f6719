"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Vectors are scaled to integers and cut into equal parts, and each part position
has a codebook that a few rounds of averaging fit to the data.  All sums are
exact integers, so the same vectors give the same codes on any cluster.

The nearest entry is found on Walsh-Hadamard transforms.  The transform of a
zero-padded part keeps squared distances up to a constant factor and moves most
of a smooth part's weight into the coefficients of low sequency (few sign
changes).  Squared differences are added up in that order, and an entry goes as
soon as its sum exceeds the full distance of a better one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.lookup import with_values
from changeflow.llm.staging import staged

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Vectors compared at a time, so that a block of sums stays in the processor's cache.
BLOCK = 256
# Integers up to this size can't overflow 64 bits in a squared distance of parts of up to 2^12 numbers.
SAFE = 1 << 18


def to_integers(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """floor(1024 x) of each number, exactly, as rows of ``width``; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    if np.abs(out).max(initial=0) * SCALE < SAFE:
        return np.floor(out * SCALE).astype(np.int64)
    # From 2^53 on every floating-point number is whole, so nothing is lost by scaling afterwards.
    return np.array([[int(x) * SCALE if abs(x) >= 2**53 else int(np.floor(x * SCALE)) for x in row] for row in out], dtype=object)


@lru_cache(maxsize=8)
def walsh(size: int) -> np.ndarray:
    """The Hadamard matrix of a power of two, rows ordered by their number of sign changes."""
    h = np.ones((1, 1), np.int64)
    while len(h) < size:
        h = np.block([[h, h], [h, -h]])
    return h[np.argsort((h[:, 1:] != h[:, :-1]).sum(axis=1))]


def transformed(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of the rows, padded with zeros, lowest sequency first."""
    size = 1 << max(0, parts.shape[1] - 1).bit_length()
    return parts @ walsh(size)[:, :parts.shape[1]].T.astype(parts.dtype)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (the lowest of equals) and the squared distance."""
    if object in (parts.dtype, entries.dtype):
        parts, entries = parts.astype(object), entries.astype(object)
    a, b = transformed(parts), transformed(entries)
    size = a.shape[1]
    few = max(1, size // 4)
    found, distance = np.empty(len(a), np.int64), np.empty(len(a), a.dtype)
    for at in range(0, len(a), BLOCK):
        x = a[at:at + BLOCK]
        sums = np.zeros((len(x), len(b)), a.dtype)
        for c in range(few):
            difference = x[:, c, None] - b[None, :, c]
            sums += difference * difference
        best = sums.argmin(axis=1)
        bound = ((x - b[best]) ** 2).sum(axis=1)
        row, entry = np.nonzero(sums <= bound[:, None])
        left = sums[row, entry]
        for c in range(few, size, few):
            left = left + ((x[row, c:c + few] - b[entry, c:c + few]) ** 2).sum(axis=1)
            keep = (left <= bound[row]).astype(bool)
            row, entry, left = row[keep], entry[keep], left[keep]
        # Rows stay in order and each keeps its best entry, so the first of its smallest sums is the answer.
        order = np.lexsort((entry, left, row)) if a.dtype != object else np.array(
            sorted(range(len(row)), key=lambda i: (row[i], left[i], entry[i])), np.int64)
        first = order[np.unique(row[order], return_index=True)[1]]
        found[at:at + BLOCK], distance[at:at + BLOCK] = entry[first], left[first] // size
    return found, distance


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and holds only finite numbers."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return df.where(F.col(vector).isNotNull() & F.forall(vector, finite))


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks (part, entry, number) fitted to ``vectors`` (id, vector); None if there are none.

    They start as the vectors with the smallest ids, fewer if there are fewer.
    In each round every entry becomes the floor of the mean of the parts nearest
    to it.  Vectors of other lengths count as if they ended in zeros.  Only the
    codebooks and one sum per entry reach the driver.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first:
        return None
    longest = vectors.agg(F.max(F.size("vector"))).first()[0]
    width = max(1, -(-longest // parts)) * parts
    codebooks = to_integers([np.asarray(r.vector) for r in first], width).reshape(len(first), parts, -1).swapaxes(0, 1)

    for _ in range(rounds):
        def sums(batches: Iterator[pd.DataFrame], codebooks=codebooks) -> Iterator[pd.DataFrame]:
            total, count = np.zeros(codebooks.shape, object), np.zeros(codebooks.shape[:2], np.int64)
            for batch in batches:
                numbers = to_integers(list(batch["vector"]), width).reshape(len(batch), parts, -1)
                for p in range(parts):
                    found, _ = nearest_entries(numbers[:, p], codebooks[p])
                    of_batch = np.zeros(codebooks.shape[1:], numbers.dtype)
                    np.add.at(of_batch, found, numbers[:, p])
                    total[p] += of_batch
                    count[p] += np.bincount(found, minlength=len(codebooks[p]))
            used = np.argwhere(count)
            yield pd.DataFrame({"part": used[:, 0], "entry": used[:, 1], "n": count[count > 0],
                                "sums": [[str(x) for x in total[p, e]] for p, e in used]})

        def added(group: pd.DataFrame) -> pd.DataFrame:
            n = int(group["n"].sum())
            mean = [str(sum(map(int, numbers)) // n) for numbers in zip(*group["sums"], strict=True)]
            return pd.DataFrame([[group["part"][0], group["entry"][0], mean]], columns=["part", "entry", "mean"])

        # A group has one row per task.
        means = (vectors.select("vector").mapInPandas(sums, "part int, entry int, n long, sums array<string>")
                 .groupBy("part", "entry").applyInPandas(added, "part int, entry int, mean array<string>").collect())
        codebooks = codebooks.astype(object)
        for r in means:
            codebooks[r.part, r.entry] = [int(x) for x in r.mean]
        if max(abs(codebooks.min()), codebooks.max()) < SAFE:
            codebooks = codebooks.astype(np.int64)
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for x in codebooks.ravel()).encode()).hexdigest()


def with_codes(df: DataFrame, vector: str, codebooks: np.ndarray) -> DataFrame:
    """``df`` with code (two hex digits per part) and error (squared distance to the coded vector).

    Existing columns of these names are replaced.  An error beyond 64 bits is NULL.
    """
    parts, _, length = codebooks.shape

    @F.pandas_udf("code string, error long")
    def coded(vectors: pd.Series) -> pd.DataFrame:
        numbers = to_integers(list(vectors), parts * length).reshape(len(vectors), parts, length)
        found, distance = zip(*(nearest_entries(numbers[:, p], codebooks[p]) for p in range(parts)), strict=True)
        errors = sum(d.astype(object) for d in distance)
        return pd.DataFrame({"code": [bytes(row.tolist()).hex() for row in np.stack(found, axis=1).astype(np.uint8)],
                             "error": pd.array([e if e < 2**63 else None for e in errors], dtype="Int64")})

    kept = [c for c in df.columns if c not in ("code", "error")]
    return df.select(*kept, coded(vector).alias("_coded")).select(*kept, "_coded.code", "_coded.error")


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with each one's error and that of all embeddings of its label."""
    vectors = staged(usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "embedding").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label"))
    codebooks = learn_codebooks(vectors)
    if codebooks is None:
        return vectors.select(F.col("id").alias("vec_id"), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                              F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    coded = staged(with_codes(vectors, "vector", codebooks).select("id", "label", "code", "error"))
    by_label = coded.groupBy("label").agg(F.try_sum("error").alias("label_error"), F.count(F.lit(1)).alias("n"))
    return with_values(coded, ["label"], by_label, "n", "id").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
