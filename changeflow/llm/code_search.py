"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into segments, and each segment has an index from its
value to codes.  Two codes that differ in at most ``s * (r + 1) - 1`` bits have
one of ``s`` segments that differs in at most ``r``.  So when every segment
value within radius ``r`` has been looked up, all codes up to that distance
have been found.  The radius grows by one bit a round, and a query leaves once
its k-th neighbour lies within the covered distance.

Each round keeps a query's k + 1 nearest codes and no more, so what is stored
doesn't grow with the number of similar codes.

Equal codes are searched for as one, and only the k smallest ids of each can be
among the nearest, so many copies of one vector cost no more than one.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.staging import staged

CODE_BITS = 64
NEIGHBOURS = 10
QUERY_STEP = 20


def sign_code(vector: Column) -> Column:
    """A long whose bits say which of a vector's numbers are positive; NULL without a vector.

    A vector of more than 64 numbers doesn't fit and is an error.
    """
    too_long = F.raise_error(F.concat(F.lit(f"a code holds {CODE_BITS} numbers, but a vector has "), F.size(vector)))
    bits = F.transform(F.when(F.size(vector) > CODE_BITS, too_long).otherwise(vector),
                       lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def segments_for(codes: int) -> int:
    """So many segments that a segment value has a few codes on average."""
    return math.ceil(CODE_BITS / max(4, math.floor(math.log2(max(2, codes))) - 2))


def _segment_values(code: Column, count: int) -> Column:
    width = math.ceil(CODE_BITS / count)
    return F.array(*[F.struct(F.lit(i).alias("segment"),
                              F.shiftrightunsigned(code, i * width).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
                     for i in range(count)])


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, id and distance of each query's ``k`` nearest rows, itself left out.

    Both tables have the columns id and code.  Neighbours are ordered by
    Hamming distance, then id.  Rows without id or code are ignored; a query
    has fewer than ``k`` neighbours only if there are fewer rows.
    """
    by_id = Window.partitionBy("code").orderBy("id")
    codes = staged(rows.dropna(subset=["id", "code"]).select("id", "code").withColumn("n", F.row_number().over(by_id))
                   .where(F.col("n") <= k + 1).groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    total = codes.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()
    count = segments_for(total[0])
    width = math.ceil(CODE_BITS / count)
    index = staged(codes.select("code", F.col("ids")[0].alias("least"), F.explode(_segment_values(F.col("code"), count)).alias("s"))
                   .select("code", "least", "s.*"))
    asked = staged(queries.dropna(subset=["id", "code"]).select(F.col("id").alias("query_id"), F.col("code").alias("query")))
    # Codes, not queries, are searched for, so equal queries share the work.
    open_codes = asked.select("query").distinct()
    pairs = None
    for radius in range(width + 1):
        # All radii so far: a code in this round's ring may differ less in one segment and more in others.
        flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in itertools.combinations(range(width), r)]
        flip = rows.sparkSession.range(1).select(F.explode(F.from_json(F.lit(str(flips)), "array<bigint>")).alias("flip"))
        probes = (open_codes.select("query", F.explode(_segment_values(F.col("query"), count)).alias("s"))
                  .join(F.broadcast(flip)).select("query", "s.segment", F.col("s.value").bitwiseXOR(F.col("flip")).alias("value")))
        differing = F.col("query").bitwiseXOR(F.col("code"))
        distance = F.bit_count(differing)
        covered = count * (radius + 1) - 1
        # Closer codes were found in earlier rounds; farther ones will be, if they are needed.
        ring = (distance <= covered) & (distance > covered - count)
        # A pair that several segments lead to counts where the first of them does.
        first = F.coalesce(*[F.when(F.bit_count(s["value"]) <= radius, s["segment"])
                             for s in (_segment_values(differing, count)[i] for i in range(count))])
        here = (probes["segment"] == index["segment"]) & (probes["value"] == index["value"]) & ring & (first == index["segment"])
        # With one id each, k + 1 codes are enough whatever lies behind them, and the query itself may be one.
        best = Window.partitionBy("query").orderBy("distance", "least")
        # The probes are many times the rows they are made from, which misleads Spark's guess of their size.
        found = (probes.hint("merge").join(index, here).select("query", "code", "least", distance.alias("distance"))
                 .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).select("query", "code", "distance"))
        pairs = staged(found if pairs is None else pairs.unionByName(found))
        reached = pairs.join(codes, "code").groupBy("query").agg(F.sum(F.size("ids")).alias("n"))
        open_codes = staged(open_codes.join(reached.where(F.col("n") >= min(k + 1, total[1])), "query", "left_anti"))
        if open_codes.isEmpty():
            break
    nearest = Window.partitionBy("query_id").orderBy("distance", "id")
    return (asked.join(pairs, "query").join(codes, "code").select("query_id", "distance", F.explode("ids").alias("id"))
            .where("id <> query_id").withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "distance"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings by sign code of every twentieth embedding."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(rows, rows.where(F.col("id") % QUERY_STEP == 0))
