"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring of cells, and a row's key hashes to a
cell.  A row goes to the shard whose point comes next clockwise.  Each shard
takes as many rows as its equal share; rows that find it full continue
clockwise to the next shard with room.  So shard sizes differ by one row at
most, and when a shard is added most rows stay where they were.

Only the number of rows per cell, a few thousand numbers whatever the table's
size, goes to the driver, where the walk around the ring is planned.  A cell's
rows are numbered in groups by a hash of the whole row, so that rows with one
key are spread over tasks.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.staging import documents, staged

SHARDS = 16
POINTS_PER_SHARD = 64
CELL_BITS = 12
GROUPS_PER_CELL = 64

PLAN_SCHEMA = "array<struct<cell:int,first:bigint,n:bigint,shard:int,slot:bigint>>"


def ring_points(shards: int, points: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise; a shard's own points never depend on the others."""
    return sorted((zlib.crc32(f"shard {s} point {p}".encode()) >> (32 - CELL_BITS), s)
                  for s in range(shards) for p in range(points))


def plan_ring(counts: dict[int, int], shards: int, points: int = POINTS_PER_SHARD) -> list[dict]:
    """Where each cell's rows go: rows ``first`` to ``first + n`` of ``cell`` take ``shard``'s slots from ``slot`` on."""
    ring = ring_points(shards, points)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    plan = []
    waiting = []

    def take(cell: int, first: int, n: int, shard: int) -> int:
        n = min(n, room[shard] - used[shard])
        if n:
            plan.append({"cell": cell, "first": first, "n": n, "shard": shard, "slot": used[shard]})
            used[shard] += n
        return n

    for cell in sorted(counts):
        at = bisect_left(ring, (cell, -1)) % len(ring)
        if (taken := take(cell, 0, counts[cell], ring[at][1])) < counts[cell]:
            waiting.append((cell, taken, at))
    for cell, taken, at in waiting:
        while taken < counts[cell]:
            at = (at + 1) % len(ring)
            taken += take(cell, taken, counts[cell] - taken, ring[at][1])
    return plan


def shard_rows(df: DataFrame, key: str, shards: int = SHARDS, points: int = POINTS_PER_SHARD) -> DataFrame:
    """Add shard and slot (gapless from 0 within a shard) to every row of ``df``.

    ``df`` is read twice: for the counts and for the result.  ``key`` is any column but shard and slot.  A missing key
    hashes like any other value; rows with equal keys share a cell and may be
    split over neighbouring shards when one is full.  An empty table stays
    empty.  Existing columns named shard or slot are replaced.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    whole = F.xxhash64(*[c for c in kept if "map<" not in df.schema[c].dataType.simpleString()])
    rows = df.select(F.struct(*kept).alias("row"), F.shiftrightunsigned(F.xxhash64(key), 64 - CELL_BITS).cast("int").alias("cell"),
                     F.pmod(whole, F.lit(GROUPS_PER_CELL)).alias("group"))
    groups = staged(rows.groupBy("cell", "group").agg(F.count(F.lit(1)).alias("n")))
    counts = {r["cell"]: r["n"] for r in groups.groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("cell").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("cell", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    # The plan has a few rows per cell at most, and there are 64 starts a cell, so both sizes are bounded.
    plan = (df.sparkSession.range(1)
            .select(F.explode(F.from_json(F.lit(json.dumps(plan_ring(counts, shards, points))), PLAN_SCHEMA)).alias("p"))
            .select("p.*"))
    within = Window.partitionBy("cell", "group").orderBy(F.col("row")[key])
    numbered = (rows.withColumn("n_in_group", F.row_number().over(within) - 1).join(F.broadcast(starts), ["cell", "group"])
                .select("row", F.col("cell").alias("at"), (F.col("start") + F.col("n_in_group")).alias("number")))
    here = (F.col("at") == F.col("cell")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("first") + F.col("n"))
    return numbered.join(F.broadcast(plan), here).select("row.*", "shard", (F.col("slot") + F.col("number") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(docs, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
