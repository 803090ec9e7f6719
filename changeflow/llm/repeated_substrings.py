"""Strings of 50 bytes that an earlier document holds, removed wherever they recur.

Suffixes are ranked by prefix doubling.  The rank of a position's first 2n
bytes comes from the pair of ranks of n bytes at the position and n bytes on;
ranks are 64-bit hashes, as only their equality matters.  Positions leave once
their prefix is unique, and the rest are ranked until the prefixes have the 50
bytes that count:

1. Strings are first told apart by 16 of their bytes: those with the least
   rank within the string.  Neighbouring strings mostly share them, so a run of
   about 18 strings is one row.  Spark sorts the rows by this rank and by the
   rank of the whole run.  Rows whose 16 bytes occur in one document only are
   unique and leave.  Rows whose whole run an earlier document holds are done.
2. The few rows that are left, where documents begin to differ, fetch their
   bytes and are sorted by their 16 bytes again.  Each task ranks the single
   strings in them by the pair of ranks of their first and last 32 bytes.
3. Where the sort had to part equal 16 bytes, the first of each string in every
   part is compared over all parts.

So a string may occur in every document and still be shared out evenly.  Tasks
take their sorted rows in blocks of a fixed size, and equal 16 bytes on both
sides of an edge between blocks count as parted.  What a task holds in memory
so depends neither on the size of the data nor on the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.staging import documents, partitions, staged

STRING_BYTES = 50
FIRST_BYTES, LAST_RANKED = 16, 32
# Texts are ranked together up to so many bytes, which keeps the work in the processor's cache.
CHUNK_BYTES = 1 << 18
TAG_BITS = 26
# Sorted rows that a task works on at a time.  Rows with bytes hold about 18 strings each, so fewer of them.
BLOCK_ROWS, ROWS_PER_BYTES_ROW = 1 << 19, 8

_ODD = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F], np.uint64)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks of joined strings from the ranks of their two parts."""
    rank = first * _ODD[0]
    rank += second
    rank ^= rank >> np.uint64(31)
    rank *= _ODD[1]
    rank ^= rank >> np.uint64(29)
    return rank


def prefix_ranks(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the first 16 and the first 32 bytes at every position that has as many."""
    rank, size, found = (raw.astype(np.uint64) + np.uint64(1)) * _ODD[2], 1, {}
    while size < LAST_RANKED:
        rank = _pair(rank[:-size], rank[size:])
        size *= 2
        found[size] = rank
    return found[FIRST_BYTES], found[LAST_RANKED]


def _least(ranks: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring ranks."""
    size = 1
    while 2 * size <= width:
        ranks, size = np.minimum(ranks[:-size], ranks[size:]), 2 * size
    rest = width - size
    return np.minimum(ranks[:-rest], ranks[rest:]) if rest else ranks


def string_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text, start, strings, part rank, run rank) of the runs of strings that share their least 16 bytes.

    Every text has at least ``STRING_BYTES`` bytes.
    """
    raw = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    short, long = prefix_ranks(raw)
    least = _least(short, STRING_BYTES - FIRST_BYTES + 1)
    at = np.flatnonzero(np.arange(len(least)) + STRING_BYTES <= np.repeat(ends, sizes)[:len(least)])
    opens = np.r_[True, (least[at[1:]] != least[at[:-1]]) | (at[1:] != at[:-1] + 1)]
    # The first and the last string of a run must cover it, also where a text repeats one letter.
    since = np.arange(len(at)) - np.flatnonzero(opens)[np.cumsum(opens) - 1]
    first = np.flatnonzero(since % STRING_BYTES == 0)
    count = np.diff(np.r_[first, len(at)])
    start, last = at[first], at[first + count - 1]
    whole = lambda p: _pair(long[p], long[p + STRING_BYTES - LAST_RANKED])
    text = np.searchsorted(ends, start, side="right")
    return text, start - (ends - sizes)[text], count, least[start], _pair(whole(start), whole(last))


def _chunks(sizes: list[int]) -> Iterator[slice]:
    begin, held = 0, 0
    for i, n in enumerate(sizes):
        held += n
        if held >= CHUNK_BYTES or i == len(sizes) - 1:
            yield slice(begin, i + 1)
            begin, held = i + 1, 0


def _all_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, docs, tags = batch["text"].tolist(), batch["doc_id"].to_numpy(), batch["tag"].to_numpy()
        for part in _chunks([len(t) for t in texts]):
            text, start, count, short, run = string_runs(texts[part])
            yield pd.DataFrame({"part": short.view(np.int64), "run": run.view(np.int64), "doc_id": docs[part][text],
                                "place": (start << 32) | (count << TAG_BITS) | tags[part][text]})


def _blocks(batches: Iterator[pd.DataFrame], least_rows: int) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in order, in frames of ``least_rows`` and less than a batch more."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= least_rows:
            yield pd.concat(held)
            held, count = [], 0
    if count:
        yield pd.concat(held)


def _repeated_runs(batches: Iterator[pd.DataFrame], block_rows: int = BLOCK_ROWS) -> Iterator[pd.DataFrame]:
    """Of sorted rows, those whose run an earlier document holds (done) or may hold in part (not done)."""
    return map(_repeated_runs_of_block, _blocks(batches, block_rows))


def _repeated_runs_of_block(rows: pd.DataFrame) -> pd.DataFrame:
    part, run, doc, place = (rows[c].to_numpy() for c in ("part", "run", "doc_id", "place"))
    new_part = np.r_[True, part[1:] != part[:-1]]
    new_run = new_part | np.r_[True, run[1:] != run[:-1]]
    done = doc > doc[np.flatnonzero(new_run)[np.cumsum(new_run) - 1]]
    begins, group = np.flatnonzero(new_part), np.cumsum(new_part) - 1
    differ = np.minimum.reduceat(doc, begins) < np.maximum.reduceat(doc, begins)
    differ &= np.add.reduceat(new_run, begins) > 1
    differ[[0, -1]] = True  # may go on in the neighbouring block or task
    keep = done | differ[group]
    return pd.DataFrame({"part": part[keep], "doc_id": doc[keep], "tag": place[keep] & ((1 << TAG_BITS) - 1), "start": place[keep] >> 32,
                         "strings": (place[keep] >> TAG_BITS) & 63, "done": done[keep]})


def _with_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in _chunks([len(t) for t in batch["text"]]):
            rows = [(r["part"], doc, tag, r["start"], text[r["start"]:r["start"] + r["strings"] + STRING_BYTES - 1])
                    for doc, tag, text, runs in batch[part].itertuples(index=False) for r in runs]
            yield pd.DataFrame(rows, columns=["part", "doc_id", "tag", "start", "bytes"])


def _repeated_strings(batches: Iterator[pd.DataFrame], block_rows: int = BLOCK_ROWS) -> Iterator[pd.DataFrame]:
    """Of sorted rows, the strings that an earlier document holds, and with their ranks those left to step 3."""
    for block in _blocks(batches, block_rows // ROWS_PER_BYTES_ROW):
        yield from _repeated_strings_of_block(block)


def _repeated_strings_of_block(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    part, texts = rows["part"].to_numpy(), rows["bytes"].tolist()
    sizes = np.array([len(t) for t in texts])
    firsts, lasts = [], []
    for chunk in _chunks(sizes.tolist()):
        _, long = prefix_ranks(np.frombuffer(b"".join(texts[chunk]), np.uint8))
        ends = np.cumsum(sizes[chunk])
        at = np.flatnonzero(np.arange(ends[-1]) + STRING_BYTES <= np.repeat(ends, sizes[chunk]))
        firsts.append(long[at])
        lasts.append(long[at + STRING_BYTES - LAST_RANKED])
    first, last, count = np.concatenate(firsts), np.concatenate(lasts), sizes - STRING_BYTES + 1
    row = np.repeat(np.arange(len(rows)), count)
    start = rows["start"].to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    doc, tag = rows["doc_id"].to_numpy()[row], rows["tag"].to_numpy()[row]
    parted = ((part == part[0]) | (part == part[-1]))[row]
    rank = _pair(first, last)
    order = np.argsort(rank, kind="stable")  # equal strings stay in the order of their documents
    rank = rank[order]
    opens = np.r_[True, rank[1:] != rank[:-1]]
    later = np.zeros(len(row), bool)
    later[order] = doc[order] > doc[order][np.flatnonzero(opens)[np.cumsum(opens) - 1]]
    found, parted = np.flatnonzero(later), parted & ~later
    begins = np.flatnonzero(np.r_[True, (np.diff(found) != 1) | (np.diff(row[found]) != 0)][:len(found)])
    run = found[begins]
    yield pd.DataFrame({"doc_id": doc[run], "tag": tag[run], "start": start[run], "strings": np.diff(np.r_[begins, len(found)]),
                        "first": pd.array([None] * len(run), "Int64"), "last": pd.array([None] * len(run), "Int64")})
    yield pd.DataFrame({"doc_id": doc[parted], "tag": tag[parted], "start": start[parted], "strings": 1,
                        "first": first[parted].view(np.int64), "last": last[parted].view(np.int64)})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        removed, kept = [], []
        for text, runs in zip(batch.pop("_raw"), batch.pop("_runs"), strict=True):
            spans: list[list[int]] = []
            for start, end in sorted((r["start"], r["start"] + r["strings"] + STRING_BYTES - 1) for r in (() if runs is None else runs)):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
            removed.append([{"start": a, "end": b} for a, b in spans])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(text)], strict=True)))
        yield batch.assign(removed=removed, kept=kept)


def _in_order(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.repartitionByRange(partitions(rows.sparkSession), *columns).sortWithinPartitions(*columns)


def remove_repeated_substrings(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """doc_id, n_bytes, removed (start, end) and the kept bytes of every row of ``docs``.

    A byte goes if it lies in a string of ``STRING_BYTES`` bytes that also
    starts in a document with a smaller doc_id.  Texts are UTF-8 and a missing
    text is empty.  Rows that share a doc_id don't count as earlier than each
    other; rows without doc_id stay whole and count for no other.  Tasks hold
    about ``block_rows`` sorted rows at a time.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    tag = F.xxhash64("text").bitwiseAND(F.lit((1 << TAG_BITS) - 1))  # tells rows with one doc_id apart
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tag.alias("tag"), raw.alias("text"))
    long_enough = keyed.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= STRING_BYTES))
    runs = long_enough.mapInPandas(_all_runs, "part long, run long, doc_id long, place long")
    span = "doc_id long, tag long, start long"
    found = staged(_in_order(runs, "part", "run", "doc_id", "place")
                   .mapInPandas(partial(_repeated_runs, block_rows=block_rows), f"part long, {span}, strings long, done boolean"))
    open_runs = found.where("not done").groupBy("doc_id", "tag").agg(F.collect_list(F.struct("part", "start", "strings")).alias("runs"))
    pieces = staged(long_enough.join(open_runs, ["doc_id", "tag"]).select("doc_id", "tag", "text", "runs")
                    .mapInPandas(_with_bytes, f"part long, {span}, bytes binary"))
    strings = staged(_in_order(pieces, "part", "doc_id", "tag", "start")
                     .mapInPandas(partial(_repeated_strings, block_rows=block_rows), f"{span}, strings long, first long, last long"))
    pair = ["first", "last"]
    parted = strings.where("first is not null")
    earliest = parted.groupBy(*pair).agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    place = ["doc_id", "tag", "start", "strings"]
    removed = (found.where("done").select(*place).unionByName(strings.where("first is null").select(*place))
               .unionByName(parted.join(earliest, pair).where("doc_id > least").select(*place))
               .groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "strings")).alias("_runs")))
    return (keyed.join(removed, ["doc_id", "tag"], "left")
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.col("text").alias("_raw"), "_runs")
            .mapInPandas(_cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"))


def documents_without_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every string of 50 bytes that an earlier document holds from all documents."""
    removed = F.col("removed")
    return remove_repeated_substrings(documents(spark, data_dir)).select(
        "doc_id", "n_bytes",
        F.aggregate(removed, F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size(removed).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
