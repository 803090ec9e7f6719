"""Best-fit packing of token pieces into training sequences of fixed length.

The number of sequences is kept low in three steps over the histogram of piece
lengths, which has at most ``capacity`` entries whatever the corpus:

1. Patterns of a few documents that fill a sequence are enumerated over length
   classes, and non-negative least squares fits how often each pattern should
   be used to match the histogram.
2. The counts are rounded down and laid out with real lengths, all but each
   pattern's smallest member.
3. What is left, longest first, goes to the sequences where it fits best, which
   closes the patterns with the best-fitting lengths; new sequences are opened
   only when nothing fits.

The layout is a short list of runs: the pieces of one length ranked from ``a``
to ``b`` go to consecutive sequences at one offset.  Each piece finds its place
from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import itertools
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.staging import documents, partitions, staged
from changeflow.llm.tokens import encoder

SEQUENCE_TOKENS = 4096
END_ID = 1
# Length classes and pattern sizes that least squares works on.
LENGTH_CLASSES = 48
PATTERN_MEMBERS = 3


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |ax - b|, by the active-set method."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = -np.inf
        best = int(np.argmax(gradient))
        if gradient[best] <= 1e-7 * max(1.0, float(np.abs(b).max())):
            break
        active[best] = True
        while True:
            fitted = np.zeros_like(x)
            fitted[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            falling = active & (fitted <= 1e-12)
            if not falling.any():
                break
            step = np.min(x[falling] / np.maximum(x[falling] - fitted[falling], 1e-300))
            x += step * (fitted - x)
            active &= x > 1e-12
            x[~active] = 0
            if not active.any():
                fitted = x
                break
        x = fitted
    return x


def full_patterns(classes: int, members: int) -> list[tuple[int, ...]]:
    """Multisets of 2 to ``members`` length classes, largest first, that sum to ``classes``."""
    def parts(total: int, most: int, left: int) -> Iterator[tuple[int, ...]]:
        if total == 0:
            yield ()
        elif left:
            for p in range(min(total, most), 0, -1):
                for rest in parts(total - p, p, left - 1):
                    yield (p, *rest)
    return [p for p in parts(classes, classes - 1, members)]


class _Layout:
    """Runs of sequences by free space, and where each length's ranks went."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.left = dict(histogram)
        self.taken: dict[int, int] = defaultdict(int)
        self.capacity = capacity
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.roomy = np.zeros(capacity + 1, dtype=bool)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []

    def put(self, length: int, count: int, first: int, free: int) -> None:
        """The next ``count`` pieces of ``length`` go to sequences ``first``, ``first`` + 1, ..."""
        self.runs.append((length, self.taken[length], count, first, self.capacity - free))
        self.taken[length] += count
        self.left[length] -= count

    def offer(self, first: int, count: int, free: int) -> None:
        if free > 0 and count > 0:
            self.open[free].append((first, count))
            self.roomy[free] = True

    def fit(self, length: int) -> bool:
        """Place pieces of ``length`` in the open run with the least room that holds them."""
        free = length + int(np.argmax(self.roomy[length:]))
        if not self.roomy[free]:
            return False
        first, count = self.open[free].pop()
        self.roomy[free] = bool(self.open[free])
        n = min(count, self.left[length])
        self.put(length, n, first, free)
        self.offer(first, n, free - length)
        self.offer(first + n, count - n, free)
        return True

    def start(self, length: int) -> None:
        """Open new sequences for the pieces of ``length`` that are left."""
        each = self.capacity // length
        full, rest = divmod(self.left[length], each)
        for n, sequences in ((each, full), (rest, 1 if rest else 0)):
            if sequences:
                first, self.sequences = self.sequences, self.sequences + sequences
                for i in range(n):
                    self.put(length, sequences, first, self.capacity - i * length)
                self.offer(first, sequences, self.capacity - n * length)


def plan_layout(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS,
                classes: int = LENGTH_CLASSES, members: int = PATTERN_MEMBERS) -> np.ndarray:
    """Rows (length, first rank, count, first sequence, offset) that place every piece.

    ``histogram`` maps piece lengths (1 to ``capacity``) to their counts.
    """
    layout = _Layout({n: c for n, c in histogram.items() if c > 0}, capacity)
    classes = min(classes, capacity)
    width = capacity / classes
    by_class: dict[int, list[int]] = defaultdict(list)
    for length in sorted(layout.left, reverse=True):
        by_class[int(np.ceil(length / width))].append(length)
    if layout.left:
        patterns = full_patterns(classes, members)
        matrix = np.zeros((classes, len(patterns)))
        for j, pattern in enumerate(patterns):
            for p in pattern:
                matrix[p - 1, j] += 1
        wanted = np.array([sum(layout.left[n] for n in by_class[k + 1]) for k in range(classes)], dtype=float)
        repeats = np.floor(non_negative_least_squares(matrix, wanted)).astype(int) if patterns else []
        for j in np.argsort(-np.asarray(repeats), kind="stable"):
            if repeats[j] > 0:
                _lay_pattern(layout, patterns[j][:-1], int(repeats[j]), by_class)
    for length in sorted(layout.left, reverse=True):
        while layout.left[length] and layout.fit(length):
            pass
        if layout.left[length]:
            layout.start(length)
    return np.array(layout.runs, dtype=np.int64).reshape(-1, 5)


def _lay_pattern(layout: _Layout, members: tuple[int, ...], repeats: int, by_class: dict[int, list[int]]) -> None:
    """Lay out up to ``repeats`` sequences whose pieces come from the given length classes."""
    while repeats > 0:
        chosen: list[int] = []
        for k in members:
            used = defaultdict(int)
            for c in chosen:
                used[c] += 1
            length = next((n for n in by_class[k] if layout.left[n] > used[n]), None)
            if length is None:
                return
            chosen.append(length)
        n = min([repeats, *(layout.left[c] // chosen.count(c) for c in set(chosen))])
        first, layout.sequences, free = layout.sequences, layout.sequences + n, layout.capacity
        for c in chosen:
            layout.put(c, n, first, free)
            free -= c
        layout.offer(first, n, free)
        repeats -= n


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Each document's token ids and an end id, cut into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length and ids (little-endian unsigned
    32-bit).  A missing or empty text gives one piece with the end id alone.
    Columns other than doc_id and text are not read.
    """
    size = 4 * capacity
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer, False).encode
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                rows = [(doc, i // size, i // 4, len(ids[i:i + size]) // 4, ids[i:i + size])
                        for doc, ids in zip(part["doc_id"], (x + end for x in encode(part["text"])), strict=True)
                        for i in range(0, len(ids), size)]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces with the columns doc_id, piece and length.

    ``pieces`` is read twice, so pass a stored table.  Pieces are ranked within
    their length in many hashed groups at once, so a length that holds a large
    share of all pieces is spread over the cluster.  Repeated rows are separate
    pieces; an empty table stays empty.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(partitions(spark))))
    counts = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "_group", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = plan_layout(histogram, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    # One number orders runs by length, then rank.
    span = 1 << 48
    keys = runs[:, 0] * span + runs[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch.pop("_rank").to_numpy()
            run = np.searchsorted(keys, batch["length"].to_numpy() * span + rank, side="right") - 1
            yield batch.assign(sequence_id=runs[run, 3] + rank - runs[run, 1], offset=runs[run, 4])

    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (grouped.withColumn("_row", F.row_number().over(within))
              .join(counts.select("length", "_group", "_before"), ["length", "_group"])
              .select(*columns, (F.col("_before") + F.col("_row") - 1).alias("_rank")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def packed_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per training sequence: its doc_ids, piece lengths and token ids in order.

    ``pieces`` are those of :func:`token_pieces`, stored.  A sequence holds at
    most ``capacity`` tokens, so its group is bounded.
    """
    keys = ["doc_id", "piece"]
    placed = pack(pieces.select(*keys, "length"), capacity)
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (placed.join(pieces.select(*keys, "ids"), keys).groupBy("sequence_id").agg(members.alias("m"))
            .select("sequence_id", F.col("m.doc_id").alias("doc_ids"), F.col("m.length").alias("lengths"),
                    F.expr("aggregate(m.ids, X'', (a, b) -> concat(a, b))").alias("ids")))


def pack_layout(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(staged(pieces))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_layout(documents(spark, data_dir))
