"""Looking up one value per key when one key may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.staging import partitions


def with_values(rows: DataFrame, keys: Sequence[str], values: DataFrame, rows_per_key: str, spread_by: str) -> DataFrame:
    """``rows`` with the other columns of ``values`` (one row per key), NULL where the key is not in it.

    ``rows_per_key`` names the column of ``values`` that counts the rows of a
    key.  The most frequent keys, one for each shuffle partition, are
    broadcast; no other key can fill more than its share of a partition.  Rows
    that are served so are spread by ``spread_by`` in the join of the rest.
    NULL keys are looked up like any other.
    """
    found = [c for c in values.columns if c not in (*keys, rows_per_key)]
    key = F.struct(*keys)
    frequent = values.orderBy(F.col(rows_per_key).desc()).limit(partitions(rows.sparkSession)).select(
        key.alias("_frequent"), F.struct(*found).alias("_known"))
    salt = F.when(F.col("_known").isNotNull(), F.xxhash64(spread_by)).alias("salt")
    rest = values.select(F.struct(key.alias("key"), F.lit(None).cast("long").alias("salt")).alias("_at"),
                         F.struct(*found).alias("_looked_up"))
    served = rows.join(F.broadcast(frequent), key == F.col("_frequent"), "left").withColumn(
        "_key", F.struct(key.alias("key"), salt))
    value = F.coalesce("_known", "_looked_up")
    return served.join(rest, F.col("_key") == F.col("_at"), "left").select(
        *rows.columns, *[value[c].alias(c) for c in found])
