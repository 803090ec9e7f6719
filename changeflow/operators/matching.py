"""The nearest row in time per key, whatever the size of a key.

Matching an event to the last one before it (or the first one after it) is a
join on a range of times.  Joining on the key and filtering on time would
produce every pair of a busy key.  Here both kinds of row are put in one
order, cut into parts of about equal size, and the nearest row found so far is
carried along each part.  One row per part then carries it on into the parts
beyond, so each row is read once and a key with most of the rows is spread.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators.sequence import in_parts


def nearest_in_time(df: DataFrame, keys: Sequence[str], at: str, value: Column, name: str,
                    later: bool = False) -> DataFrame:
    """Add ``name``: struct (at, value) of the latest row with a ``value`` at or before each row without one.

    Rows match within equal ``keys``.  ``value`` is a struct, NULL on the rows
    that look for others; ``name`` is NULL on the rest.  Of several rows at the
    latest time the greatest value counts, fields compared in order and NULL
    lowest.  With ``later`` it is the earliest row at or after, and the least
    value.  Rows without a key or a time find nothing and are never found.
    """
    usable = reduce(and_, [F.col(c).isNotNull() for c in (*keys, at)])
    looking = usable & F.col("_found").isNull()
    found = F.when(usable & value.isNotNull(), F.struct(F.col(at).alias("at"), value.alias("value")))
    # At one time the rows to be found come before those that look back, and after those that look ahead.
    tagged = df.withColumn("_found", found).withColumn(
        "_turn", F.col("_found").isNotNull() if later else F.col("_found").isNull())
    # The hash spreads rows that tie on key and time.
    rows = in_parts(tagged.withColumn("_spread", F.xxhash64(*df.columns)), *keys, at, "_turn", "_spread")

    best = F.min if later else F.max
    key = F.struct(*keys)
    ends = rows.groupBy("_part").agg(best(F.when(F.col("_found").isNotNull(), F.struct(
        key.alias("key"), F.col("_found").alias("found")))).alias("_end"))
    # Rows ahead are taken in backward order, as Spark computes a frame up to the last row anew for each row.
    if later:
        parts, times = [F.col("_part").desc()], [F.col(at).desc_nulls_last(), F.col("_turn").desc()]
    else:
        parts, times = [F.col("_part")], [F.col(at).asc_nulls_first(), F.col("_turn")]
    across = Window.orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_part", *keys).orderBy(*times).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beyond = ends.select(F.col("_part").alias("_at_part"), best("_end").over(across).alias("_beyond"))
    # One row per part, so these are few whatever the data.
    near = rows.withColumn("_near", best("_found").over(within)).join(
        F.broadcast(beyond), F.col("_part") == F.col("_at_part"))
    # Nothing crosses over from another key.  Rows of one time may lie on both sides of a cut.
    carried = F.when(F.col("_beyond.key") == key, F.col("_beyond.found"))
    nearest = (F.least if later else F.greatest)(F.col("_near"), carried)
    return near.select(*df.columns, F.when(looking, nearest).alias(name))


def lower_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median) of the non-NULL values per key: the middle one, or the lower of two.

    Equal values are counted first, and the counts are added up in equal
    parts, so no task holds all values of a key.
    """
    counts = in_parts(df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")), key, value)
    by_part = Window.partitionBy(key).orderBy("_part")
    totals = counts.groupBy(key, "_part").agg(F.sum("_n").alias("_in_part")).select(
        F.col(key).alias("_key"), F.col("_part").alias("_at_part"),
        (F.sum("_in_part").over(by_part) - F.col("_in_part")).alias("_before"),
        F.sum("_in_part").over(Window.partitionBy(key)).alias("_all"))
    running = F.sum("_n").over(Window.partitionBy("_part", key).orderBy(value))
    placed = counts.withColumn("_upto", running).join(
        totals, (F.col("_part") == F.col("_at_part")) & F.col(key).eqNullSafe(F.col("_key")))
    return placed.where((F.col("_before") + F.col("_upto")) * 2 >= F.col("_all")).groupBy(key).agg(
        F.min(value).alias("median"))
