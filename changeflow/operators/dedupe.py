"""Keep one deterministic row per key.

Implemented as a grouped ``max`` over a struct whose leading fields are the
preference order.  Spark orders struct fields with NULL lowest, so the largest
struct is the row with the highest values and NULLs losing, field by field.
Grouping keeps a partial aggregate on the map side, so many copies of a key
collapse before the shuffle and a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, keys: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``prefer`` values are greatest, in order.

    Each field of ``prefer`` is compared descending with NULL last; the rest of
    the row's columns break any remaining tie, so exact repeats collapse to one
    row and the result does not depend on partitioning.  Keys are compared
    exactly, and a NULL key value forms its own group.  Column order is kept.
    """
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    best = F.max(F.struct(*[F.col(c) for c in list(prefer) + rest])).alias("_best")
    out = df.groupBy(*[F.col(k) for k in keys]).agg(best)
    return out.select(*[F.col(k) if k in keys else F.col("_best." + k).alias(k) for k in df.columns])
