"""Joins on equally named keys that keep the left table's columns in place."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
               null_safe: bool = False) -> DataFrame:
    """Join on ``on``; the output has ``left``'s columns, then ``right``'s others (none for semi and anti).

    With ``null_safe`` a NULL key matches a NULL key.  The tables may share a
    plan.  How rows move is left to Spark, which broadcasts a small side and
    splits hot keys by the sizes it measures while the query runs.
    """
    other = right.select(*[F.col(c).alias("_r_" + c) for c in right.columns])
    match = reduce(and_, [left[k].eqNullSafe(other["_r_" + k]) if null_safe else left[k] == other["_r_" + k]
                          for k in on])
    joined = left.join(other, match, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.select(*[left[c] for c in left.columns],
                         *[other["_r_" + c].alias(c) for c in right.columns if c not in on])
