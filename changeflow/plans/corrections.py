"""Corrections of whole loads: undo one commit, or replace a table by a fresh export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.operators.changes import DELETE, INSERT, diff_changes, keep_upserts
from changeflow.operators.joins import keyed_join
from changeflow.operators.sequence import materialized
from changeflow.plans.gold import refresh_gold
from changeflow.plans.silver import KEY, SILVER_STATE_SQL_CTE, read, silver_state
from changeflow.sources.tables import Warehouse, work_root


def undo_commit(spark: SparkSession, feed: DataFrame, silver: Warehouse, gold: Warehouse, version: int,
                at: dt.datetime | str) -> DataFrame:
    """Take one version of the silver feed out of silver and gold, keeping what later versions loaded.

    ``silver`` and ``gold`` hold the tables of the whole ``feed``.  Only lines
    that the version delivered are looked at.  They get the values that the
    other versions gave them, or go if no other did.  The corrected table and
    its changes, one new version after the feed's last, are published together;
    then gold recomputes the leads with changes, and leads without lines go.
    Returns the changes, none if the feed lacks the version.
    """
    delivered = materialized(keep_upserts(feed.where(F.col("_commit_version") == version)).select(*KEY).distinct())
    rows = materialized(keyed_join(feed, delivered, KEY, "left_semi", null_safe=True))
    after = silver_state(rows.where(F.col("_commit_version") != version))
    next_version = (feed.agg(F.max("_commit_version")).first()[0] or 0) + 1
    changes = materialized(diff_changes(silver_state(rows), after, KEY, next_version, at))
    if changes.isEmpty():
        return changes
    others = keyed_join(silver.table("silver"), delivered, KEY, "left_anti", null_safe=True)
    path, corrected = silver.write_version("silver", others.unionByName(after))
    silver.publish(tables={"silver": path}, feeds={"silver": (changes, [next_version])})
    refresh_gold(spark, changes, gold, silver_table=corrected)
    return changes


def silver_undo_commit(spark: SparkSession, data_dir: str, version: int = 7, out_root: str | None = None) -> DataFrame:
    """Build silver and gold from the whole silver feed, then undo one commit; returns the changes of silver."""
    root = out_root or work_root(spark)
    feed = read(spark, data_dir, "silver_feed")
    silver, gold = Warehouse(spark, f"{root}/silver"), Warehouse(spark, f"{root}/gold")
    silver.publish(tables={"silver": silver_state(feed)})
    refresh_gold(spark, feed, gold, silver_table=silver.table("silver"))
    return undo_commit(spark, feed, silver, gold, version, "2025-01-02 00:00:00").drop("_commit_timestamp")


def sync_export(bronze: Warehouse, export: DataFrame, version: int, at: dt.datetime | str) -> dict:
    """Replace the bronze table by a fresh export and record only real differences in its feed.

    Rows have no key: each distinct row counts with its copies, NULL equal to
    NULL, and surplus copies are inserted or deleted.  Syncing the same export
    again records nothing.
    """
    stamp = [F.lit(version).cast("long").alias("_commit_version"), F.lit(str(at)).cast("timestamp_ntz").alias("_commit_timestamp")]
    path, new = bronze.write_version("bronze", export.select(*schemas.BRONZE_COLUMNS))
    old = bronze.table("bronze", schemas.BRONZE)
    changes = new.select("*", F.lit(INSERT).alias("_change_type"), *stamp)
    if old is not None:
        changes = new.exceptAll(old).select("*", F.lit(INSERT).alias("_change_type"), *stamp).unionByName(
            old.exceptAll(new).select("*", F.lit(DELETE).alias("_change_type"), *stamp))
    return bronze.publish(tables={"bronze": path}, feeds={"bronze": (changes, [version])})


# -- expected-result SQL (DuckDB, tables as views under their names) -------------------

SILVER_UNDO_COMMIT_SQL = "WITH " + SILVER_STATE_SQL_CTE + """,
without AS (WITH """ + SILVER_STATE_SQL_CTE.replace("FROM silver_feed WHERE", "FROM silver_feed WHERE _commit_version <> 7 AND") + """
            SELECT * FROM silver_state),
pairs AS (SELECT o, n FROM silver_state o LEFT JOIN without n
            ON o.InvoiceNo = n.InvoiceNo AND o.StockCode IS NOT DISTINCT FROM n.StockCode),
changes AS (
  SELECT o AS row, 'delete' AS change FROM pairs WHERE n.InvoiceNo IS NULL
  UNION ALL SELECT o, 'update_preimage' FROM pairs WHERE n.InvoiceNo IS NOT NULL AND o IS DISTINCT FROM n
  UNION ALL SELECT n, 'update_postimage' FROM pairs WHERE n.InvoiceNo IS NOT NULL AND o IS DISTINCT FROM n)
SELECT UNNEST(row), change AS _change_type, (SELECT max(_commit_version) + 1 FROM silver_feed) AS _commit_version FROM changes
"""
