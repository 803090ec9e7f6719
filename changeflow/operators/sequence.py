"""Previous and next row within a key, in a total order, whatever the size of a key.

Histories, SLA gaps and transition counts all need each row's neighbours in
event order within a lead.  A window partitioned by the lead alone sorts all
of a lead's rows in one task, which fails when one lead holds a large share of
the data.  Here all rows are cut into parts of about equal size along (key,
order), so a large key spans several parts.  A window finds the neighbours
within each part, and the first and last row of every part, two rows each,
link it to the parts beside it.  The result equals ``lead`` and ``lag`` over
the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.sources.tables import checkpoint_root


def in_parts(df: DataFrame, *order: str | Column) -> DataFrame:
    """``df`` stored in parts of about equal size along ``order``, numbered by the column ``_part``.

    There are as many parts as shuffle partitions.  They are stored because
    Spark samples the rows to place the cuts, and a second sample could place
    them elsewhere.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialized(df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))


def ordered_neighbours(df: DataFrame, key: str, order: Sequence[str],
                       next_cols: Sequence[str] = (), prev_cols: Sequence[str] = ()) -> DataFrame:
    """Add neighbour columns along ``order`` (each ascending, NULL first) within ``key``.

    Adds ``_next_<c>`` for each of ``next_cols`` (the next row's value, NULL on
    the key's last row), ``_prev_<c>`` for each of ``prev_cols``, and booleans
    ``_is_first`` and ``_is_last``.  Rows that tie on every ``order`` column
    are ordered by the columns looked up.
    """
    rows = in_parts(df, key, *order)
    by = list(dict.fromkeys([*order, *next_cols, *prev_cols]))
    row = F.struct(key, *by)
    ends = rows.groupBy("_part").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    across = Window.orderBy("_part")
    links = ends.select(F.col("_part").alias("_at"), F.lead("first").over(across).alias("_after"),
                        F.lag("last").over(across).alias("_before"))

    within = Window.partitionBy("_part", key).orderBy(*[F.col(c).asc_nulls_first() for c in by])
    near = rows.select("*", F.lead(row).over(within).alias("_n"), F.lag(row).over(within).alias("_p"))

    def or_beyond(here: str, beyond: str) -> Column:
        return F.coalesce(here, F.when(F.col(f"{beyond}.{key}").eqNullSafe(F.col(key)), F.col(beyond)))

    # One row per part, so the links are small whatever the data.
    linked = near.join(F.broadcast(links), F.col("_part") == F.col("_at")).select(
        *df.columns, or_beyond("_n", "_after").alias("_n"), or_beyond("_p", "_before").alias("_p"))
    return linked.select(
        *df.columns,
        *[F.col(f"_n.{c}").alias("_next_" + c) for c in next_cols],
        *[F.col(f"_p.{c}").alias("_prev_" + c) for c in prev_cols],
        F.col("_p").isNull().alias("_is_first"), F.col("_n").isNull().alias("_is_last"))


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read back.

    For tables that are read more than once: later reads neither recompute
    ``df`` nor depend on executors that may be lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
