"""Near copies by SimHash fingerprints, found with keys of the binary Golay code.

A fingerprint is split into three segments of up to 23 bits.  When two
fingerprints differ in at most two bits, then for one of three ordered pairs of
segments the first is equal and the second differs in one bit at most.  The
Golay code of length 23 puts every word within three bits of exactly one
codeword, so two words one bit apart share a codeword within four bits of both.
A fingerprint's keys are therefore an exact segment and each codeword near the
other segment: five or six keys for each pair of segments.

Fingerprints that share a key with another are verified without comparing them
in pairs, which keeps large groups of near copies cheap: two fingerprints
differ in at most two bits exactly if both are within one bit of a common
word.  Each such word has at most 65 fingerprints around it.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.components import connected_components
from changeflow.llm.staging import documents, staged

SHINGLE_WORDS = 3
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 15

# Segments of a fingerprint: first bit and width.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GOLAY_BITS, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011  # of the Golay code, as a polynomial


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; zero for a text without words."""
    split = (text or "").encode("utf-8", "replace").lower().split()  # both know ASCII only
    if not split:
        return 0
    shingles = [b" ".join(s) for s in zip(*(split[i:] for i in range(words)), strict=False)] or [b" ".join(split)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles[at:at + SHINGLES_AT_ONCE]], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """Of division by the generator: zero for codewords, different for all words of up to three bits."""
    words = words.copy()
    for bit in range(GOLAY_BITS - 1, CHECK_BITS - 1, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return words


@lru_cache(maxsize=1)
def _differences() -> np.ndarray:
    """By remainder, the up to six differences of at most four bits to codewords nearby; -1 fills up."""
    words = np.array([sum(1 << b for b in bits) for n in range(5) for bits in itertools.combinations(range(GOLAY_BITS), n)])
    by_remainder = defaultdict(list)
    for word, remainder in zip(words.tolist(), _remainder(words).tolist(), strict=True):
        by_remainder[remainder].append(word)
    table = np.full((1 << CHECK_BITS, max(map(len, by_remainder.values()))), -1)
    for remainder, found in by_remainder.items():
        table[remainder, :len(found)] = found
    return table


def near_codewords(words: np.ndarray) -> np.ndarray:
    """The numbers of all codewords within four bits of each 23-bit word; -1 fills up."""
    near = _differences()[_remainder(words)]
    return np.where(near < 0, -1, (words[:, None] ^ near) >> CHECK_BITS)


def golay_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint; those that differ in at most two bits share one.  -1 fills up."""
    parts = [(fingerprints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    keys = []
    for i, (exact, _) in enumerate(SEGMENTS):
        near = near_codewords(parts[(i + 1) % 3])
        keys.append(np.where(near < 0, -1, (i << 40) | (parts[i][:, None] << 12) | near))
    return np.hstack(keys)


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every whole text."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints differing in at most two bits.

    ``distinct`` holds each fingerprint once.  Every group around a common word
    is linked to its smallest member, which connects the same fingerprints as
    all pairs would.
    """
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy()
            found = golay_keys(prints.view(np.uint64))
            row, column = np.nonzero(found >= 0)
            yield pd.DataFrame({"key": found[row, column], "fingerprint": prints[row]})

    keyed = staged(distinct.select("fingerprint").mapInPandas(keys, "key long, fingerprint long"))
    shared = (keyed.groupBy("key").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
              .where("a <> b").select("key"))
    candidates = keyed.join(shared, "key", "left_semi").select("fingerprint").distinct()
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("fingerprint").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    around = candidates.select("fingerprint", F.explode(F.concat(F.array("fingerprint"), flips)).alias("word"))
    groups = around.groupBy("word").agg(F.sort_array(F.collect_list("fingerprint")).alias("g")).where(F.size("g") > 1)
    return groups.select(F.explode(F.slice("g", 2, 64)).alias("a"), F.col("g")[0].alias("b"))


def near_copy_groups(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    component_id is the smallest doc_id that can be reached over links between
    fingerprints that differ in at most two bits; equal texts always link, and
    so do texts without words.  Rows without doc_id take part in links but
    never name a group unless it has no other rows.
    """
    prints = staged(with_fingerprints(docs, words))
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    parts = connected_components(link_fingerprints(distinct))
    linked = parts.join(distinct, parts["node"] == distinct["fingerprint"])
    least = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    found = distinct.join(linked.join(least, "component").select("fingerprint", "component_id"), "fingerprint", "left")
    # Stored, so that Spark can split the join where a third of all documents have one fingerprint.
    found = staged(found.select("fingerprint", F.coalesce("component_id", "first").alias("component_id")))
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one of the smallest doc_id.

    Rows are told apart by a tag stored with them, so one of several rows that
    share a doc_id, or are equal altogether, stays like any other.  A row
    without doc_id stays only if no row of its group has one.
    """
    tagged = staged(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")))
    doc_id = F.col("doc.doc_id")
    rank = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row")
    groups = near_copy_groups(tagged.select(rank.alias("doc_id"), F.col("doc.text").alias("text")))
    copies = groups.where("doc_id <> component_id").select("doc_id.row")
    return tagged.join(copies, "row", "left_anti").select("doc.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose fingerprints differ in at most two bits."""
    return near_copy_groups(documents(spark, data_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
