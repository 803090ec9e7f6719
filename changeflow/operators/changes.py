"""Change feeds and keyed upserts as DataFrame operators.

A change feed is a table's rows plus ``_change_type`` (insert, delete,
update_preimage, update_postimage), ``_commit_version`` and
``_commit_timestamp``.  These operators produce feeds from table versions,
read them back into table state, and apply them to keyed tables.  Deletes are
reported by the producers, but the state-building operators ignore them, so a
line removed upstream stays in the derived table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.operators.dedupe import keep_greatest
from changeflow.operators.joins import keyed_join
from changeflow.schemas import CHANGE_COLUMNS

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
UPSERT_TYPES = (INSERT, POSTIMAGE)


def _meta(version: int, at: dt.datetime | str) -> list[Column]:
    text = at.isoformat(sep=" ") if isinstance(at, dt.datetime) else str(at)
    ts = F.lit(text).cast("timestamp_ntz")
    return [F.lit(version).cast("long").alias("_commit_version"), ts.alias("_commit_timestamp")]


def overwrite_changes(old: DataFrame | None, new: DataFrame, version: int,
                      at: dt.datetime | str) -> DataFrame:
    """The feed of replacing ``old`` by ``new``: each old row deleted, each new row inserted.

    No pairing is attempted, so a row present in both versions appears twice.
    ``old`` may be None for the first write of a table.
    """
    cols = new.columns
    out = new.select(*cols, F.lit(INSERT).alias("_change_type"), *_meta(version, at))
    if old is not None:
        gone = old.select(*cols, F.lit(DELETE).alias("_change_type"), *_meta(version, at))
        out = gone.unionByName(out)
    return out


def diff_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], version: int,
                 at: dt.datetime | str) -> DataFrame:
    """The keyed feed that turns table ``old`` into table ``new``.

    A key only in ``new`` is an insert, only in ``old`` a delete; a key in both
    whose row differs (NULL equal to NULL) gives a pre-image and a post-image;
    equal rows give nothing.  Keys compare exactly, NULL matching NULL.  Both
    versions are unioned and grouped once by key, so the plan is one shuffle.
    """
    cols = old.columns
    payload = F.struct(*[F.col(c) for c in cols])
    both = (old.select(*cols, F.lit(0).alias("_side"))
            .unionByName(new.select(*cols, F.lit(1).alias("_side"))))
    per_key = both.groupBy(*keys).agg(
        F.max(F.when(F.col("_side") == 0, payload)).alias("_o"),
        F.max(F.when(F.col("_side") == 1, payload)).alias("_n"),
    )
    o, n = F.col("_o"), F.col("_n")

    def tagged(side: Column, change: str) -> Column:
        return F.struct(side.alias("_row"), F.lit(change).alias("_type"))

    images = (F.when(o.isNull(), F.array(tagged(n, INSERT)))
              .when(n.isNull(), F.array(tagged(o, DELETE)))
              .when(~o.eqNullSafe(n), F.array(tagged(o, PREIMAGE), tagged(n, POSTIMAGE)))
              .otherwise(F.array()))
    out = per_key.select(F.explode(images).alias("_c"))
    return out.select(*[F.col("_c._row." + c).alias(c) for c in cols],
                      F.col("_c._type").alias("_change_type"), *_meta(version, at))


def keep_upserts(changes: DataFrame) -> DataFrame:
    """Only inserts and update post-images; deletes and pre-images are dropped."""
    return changes.where(F.col("_change_type").isin(*UPSERT_TYPES))


def drop_change_metadata(changes: DataFrame) -> DataFrame:
    """The table columns of a feed, without the three feed columns."""
    return changes.drop(*CHANGE_COLUMNS)


def changes_from(changes: DataFrame, starting_version: int,
                 until_version: int | None = None) -> DataFrame:
    """Feed rows from ``starting_version`` on, inclusive (and up to ``until_version``)."""
    cond = F.col("_commit_version") >= F.lit(starting_version)
    if until_version is not None:
        cond = cond & (F.col("_commit_version") <= F.lit(until_version))
    return changes.where(cond)


def read_changes(spark, path: str, starting_version: int, schema) -> DataFrame:
    """All changes stored under ``path`` from ``starting_version`` on, inclusive.

    The version filter is pushed to the Parquet scan, and prunes whole
    folders when the feed is partitioned by ``_commit_version``.
    """
    return changes_from(spark.read.schema(schema).parquet(path), starting_version)


def next_cursor(changes: DataFrame, cursor: int) -> DataFrame:
    """One row: the highest version read plus one (``cursor`` if none), and rows read.

    Every change type counts, so a version holding only deletes still moves
    the cursor past it.
    """
    read = changes_from(changes, cursor)
    return read.agg(
        F.coalesce(F.max("_commit_version") + 1, F.lit(cursor).cast("long")).alias("next_version"),
        F.count(F.lit(1)).alias("rows_read"),
    )


def latest_per_key(changes: DataFrame, keys: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """Table state from a feed: upsert rows only, newest version per key, ties by ``prefer``."""
    ups = keep_upserts(changes).drop("_change_type", "_commit_timestamp")
    best = keep_greatest(ups, keys, ["_commit_version", *prefer])
    return best.drop("_commit_version")


def reject_repeated_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise ValueError when a key occurs more than once in ``source``."""
    repeated = (source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).limit(1).collect())
    if repeated:
        shown = {k: repeated[0][k] for k in keys}
        raise ValueError(f"upsert source repeats key {shown}")


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
           null_safe: bool = False, check_keys: bool = True) -> DataFrame:
    """SCD1 merge: matched target rows are replaced whole, new keys inserted, the rest kept.

    With ``null_safe`` False a NULL key never matches, so such target rows stay
    and such source rows are added.  A missing target (None) yields the source.
    """
    if check_keys:
        reject_repeated_keys(source, keys)
    src = source.select(*(target.columns if target is not None else source.columns))
    if target is None:
        return src
    kept = keyed_join(target, src.select(*keys), keys, "left_anti", null_safe=null_safe)
    return kept.unionByName(src)


def merge_changes(target: DataFrame | None, changes: DataFrame, keys: Sequence[str],
                  prefer: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Apply a change feed to a keyed table.

    The feed is reduced to its newest upsert row per key (version first, then
    ``prefer``), then upserted.  Deletes and pre-images are ignored.
    """
    batch = latest_per_key(changes, keys, prefer)
    return upsert(target, batch, keys, null_safe=null_safe, check_keys=False)
