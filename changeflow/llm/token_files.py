"""Token ids in files of compressed byte planes, with an index of chunks.

The ids of all documents form one stream in ascending document order.  The
stream of each range of documents is cut into blocks of a fixed number of ids.
A block is transposed into byte planes - all lowest bytes, then all second
bytes, and so on - because bytes of equal rank resemble each other, and each
plane is compressed with zstandard.

A token table is a folder with two Parquet tables, so it can lie in any store
that Spark writes to and a lost executor's files are written again:

``blocks``  part, block, n_ids, planes (one compressed binary per byte plane)
            and, for the documents in the block, doc_ids, their first id's
            place within the document, and how many of their ids are here
``index``   part, block and the number of ids before the block in the stream
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.staging import documents, partitions
from changeflow.llm.tokens import encoder
from changeflow.sources.tables import work_root

BLOCK_IDS = 1 << 16
ID_BYTES = 4
END_ID = 0

BLOCK_SCHEMA = ("part int, block int, n_ids long, planes array<binary>, "
                "doc_ids array<long>, doc_starts array<long>, doc_counts array<long>")


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of unsigned 32-bit ids, lowest bytes first."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, ID_BYTES).T)
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that :func:`to_planes` stored."""
    decompress = zstandard.ZstdDecompressor().decompress
    rows = [np.frombuffer(decompress(p, max_output_size=max(1, n_ids)), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel()


def _blocks(encoded: Iterator[tuple[int | None, bytes]], part: int, block_ids: int) -> Iterator[tuple]:
    """Rows of the ``blocks`` table for one part's documents in order."""
    block, room, held, docs = 0, block_ids, [], []

    def row() -> tuple:
        ids = np.frombuffer(b"".join(held), "<u4")
        return (part, block, len(ids), to_planes(ids), *map(list, zip(*docs, strict=True)))

    for doc_id, ids in encoded:
        at, total = 0, len(ids) // ID_BYTES
        while at < total:
            n = min(room, total - at)
            held.append(ids[at * ID_BYTES:(at + n) * ID_BYTES])
            docs.append((doc_id, at, n))
            at, room = at + n, room - n
            if not room:
                yield row()
                block, room, held, docs = block + 1, block_ids, [], []
    if held:
        yield row()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                 block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text and write a token table to the new folder ``path``.

    Documents are dealt to parts by ranges of doc_id and sorted within them; a
    missing doc_id comes first, and a missing text is empty.  Each document
    ends with ``end_id``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        texts = encoder(tokenizer, True)
        ids = ((None if pd.isna(d) else int(d), next(iter(texts.encode([t]))) + end)
               for batch in batches for d, t in zip(batch["doc_id"], batch["text"], strict=True))
        for row in _blocks(ids, TaskContext.get().partitionId(), block_ids):
            yield pd.DataFrame([row], columns=["part", "block", "n_ids", "planes", "doc_ids", "doc_starts", "doc_counts"])

    spark = docs.sparkSession
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(partitions(spark), "doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(encode, BLOCK_SCHEMA).write.parquet(f"{path}/blocks"))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").select("part", "block", "n_ids")
    # One row per part meets in one task; the blocks of a part are numbered within it.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    (blocks.join(parts, "part")
     .select("part", "block", (F.col("base") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("start"))
     .write.parquet(f"{path}/index"))


def read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """The documents' ids from a token table, one row for each document and block.

    Returns doc_id, at (ids of the document before the fragment), start (ids of
    the stream before the fragment), n_ids and ids (little-endian unsigned
    32-bit).
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                data = from_planes(list(r.planes), r.n_ids).tobytes()
                counts = np.asarray(r.doc_counts, dtype=np.int64)
                ends = np.cumsum(counts)
                yield pd.DataFrame({
                    "doc_id": pd.array(list(r.doc_ids), dtype="Int64"), "at": r.doc_starts,
                    "start": r.start + ends - counts, "n_ids": counts,
                    "ids": [data[ID_BYTES * (e - n):ID_BYTES * e] for e, n in zip(ends, counts, strict=True)]})

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    index = spark.read.schema("part int, block int, start long").parquet(f"{path}/index")
    return blocks.join(index, ["part", "block"]).mapInPandas(
        decode, "doc_id long, at long, start long, n_ids long, ids binary")


def joined_crc32(crcs: list[int], n_bytes: list[int]) -> int:
    """The checksum of joined byte strings from their own checksums and lengths."""
    total = 0
    for crc, n in zip(crcs, n_bytes, strict=True):
        zeros = bytes(n)
        total = zlib.crc32(zeros, total) ^ zlib.crc32(zeros) ^ crc
    return total


def document_checksums(fragments: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of each document from its fragments.

    A document lies in one block or in consecutive ones, so what is gathered
    for it is a few numbers per block.  Documents that repeat a doc_id stay
    apart because each has its own start.
    """
    @F.pandas_udf("long")
    def joined(crcs: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([joined_crc32([int(x) for x in c], [ID_BYTES * int(x) for x in n])
                          for c, n in zip(crcs, counts, strict=True)], dtype="int64")

    first = F.col("start") - F.col("at")
    gathered = (fragments.select("doc_id", first.alias("start"), "at", "n_ids", F.crc32("ids").alias("crc"))
                .groupBy("doc_id", "start")
                .agg(F.sum("n_ids").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("at", "n_ids", "crc"))).alias("f")))
    return gathered.select("doc_id", "start", "n_tokens", F.when(F.size("f") == 1, F.col("f")[0]["crc"])
                           .otherwise(joined(F.col("f.crc"), F.col("f.n_ids"))).alias("ids_crc32"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a token table and describe each document as read back."""
    path = f"{work_root(spark)}/tokens"
    write_tokens(documents(spark, data_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return document_checksums(read_fragments(spark, path))
