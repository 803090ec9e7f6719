"""The change feed of the lead snapshot, one commit per version of the silver feed.

A corrected line replaces its former self, so a lead's last event after some
version is the greatest of the lines valid at that version, not a running
maximum.  A line is valid from its version until the next one that delivers it
again.  Each such span is cut into aligned blocks of 1, 2, 4, ... versions, at
most two of each size.  The greatest line per lead and block is one
aggregation, and a version looks up the one block of each size that holds it.
So all versions come out of one pass, and neither the number of jobs nor the
work per line grows with the number of versions (but for its logarithm).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.functions.leads import assigned_agent, lead_status
from changeflow.operators.changes import INSERT, POSTIMAGE, PREIMAGE, changes_from, keep_upserts
from changeflow.operators.dedupe import keep_greatest
from changeflow.operators.joins import keyed_join
from changeflow.operators.sequence import materialized
from changeflow.plans.gold import replace_leads
from changeflow.plans.silver import KEY, PREFER, read
from changeflow.sources.tables import Warehouse, work_root

CURRENT_FEED = schemas.with_change_meta(schemas.CURRENT)


def aligned_blocks(start: str, end: str, sizes: int) -> Column:
    """Array of (size, block) that together cover the versions from ``start`` up to, not including, ``end``.

    Block ``b`` of size ``s`` holds the versions from b * 2^s up to (b + 1) * 2^s.
    ``end`` is at most 2^(sizes - 1).
    """
    def of_size(s: int) -> list[Column]:
        width = F.lit(1 << s)
        first, last = F.ceil(F.col(start) / width), F.floor(F.col(end) / width) - 1
        # A block is only used if the larger one around it reaches out of the span.
        return [F.when((first <= last) & (edge % 2 == odd), F.struct(F.lit(s).alias("size"), edge.cast("long").alias("block")))
                for edge, odd in ((first, 1), (last, 0))]

    blocks = F.array(*[block for s in range(sizes) for block in of_size(s)])
    return F.filter(blocks, lambda b: b.isNotNull())


def snapshots_by_version(feed: DataFrame, last_version: int) -> DataFrame:
    """The snapshot row of each lead after each version that delivered lines of it, plus ``_commit_version``.

    Lines are those of the silver state after that version: upserts only, the
    newest version of each line.
    """
    delivered = keep_greatest(keep_upserts(feed).select(*KEY, *PREFER, "_commit_version"), [*KEY, "_commit_version"], PREFER)
    # A line has one row per version here, so these windows stay small.
    line = Window.partitionBy(*KEY).orderBy("_commit_version")
    sizes = last_version.bit_length() + 1
    lines = delivered.select(
        F.col("InvoiceNo").alias("LeadID"), "_commit_version",
        F.coalesce(F.lead("_commit_version").over(line), F.lit(1 << (sizes - 1))).alias("_until"),
        F.row_number().over(line).alias("_delivery"),
        F.struct("InvoiceDate", "StockCode", lead_status("Quantity").alias("Status"),
                 assigned_agent("CustomerID").alias("Agent")).alias("_event"))
    lines = materialized(lines)
    greatest = (lines.select("LeadID", "_event", F.explode(aligned_blocks("_commit_version", "_until", sizes)).alias("_b"))
                .groupBy("LeadID", F.col("_b.size").alias("_size"), F.col("_b.block").alias("_block"))
                .agg(F.max("_event").alias("_event")))
    touched = lines.groupBy("LeadID", "_commit_version").agg(F.count(F.when(F.col("_delivery") == 1, 1)).alias("_new"))
    looked_up = touched.withColumn("_size", F.explode(F.sequence(F.lit(0), F.lit(sizes - 1)))).withColumn(
        "_block", F.expr("shiftright(_commit_version, _size)"))
    last = (keyed_join(looked_up, greatest, ["LeadID", "_size", "_block"])
            .groupBy("LeadID", "_commit_version").agg(F.max("_event").alias("_event"), F.first("_new").alias("_new")))
    lines_so_far = F.sum("_new").over(Window.partitionBy("LeadID").orderBy("_commit_version"))
    return last.select(
        "LeadID", F.col("_event.Status").alias("CurrentStatus"), F.col("_event.Agent").alias("CurrentAgent"),
        lines_so_far.alias("TotalCalls"), lines_so_far.alias("TotalChats"),
        F.col("_event.InvoiceDate").alias("LastUpdatedAt"), "_commit_version")


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Insert rows for new leads, pre- and post-images for changed ones, from :func:`snapshots_by_version`."""
    row = F.struct(*schemas.CURRENT_COLUMNS)
    before = F.lag(row).over(Window.partitionBy("LeadID").orderBy("_commit_version"))

    def image(of: str, change: str) -> Column:
        return F.struct(F.col(of).alias("row"), F.lit(change).alias("type"))

    images = (F.when(F.col("_old").isNull(), F.array(image("_new", INSERT)))
              .when(F.col("_old") != F.col("_new"), F.array(image("_old", PREIMAGE), image("_new", POSTIMAGE))))
    return (snapshots.select("_commit_version", row.alias("_new"), before.alias("_old"))
            .select("_commit_version", F.explode(images).alias("_c"))
            .select("_c.row.*", F.col("_c.type").alias("_change_type"), "_commit_version"))


def publish_snapshot_changes(feed: DataFrame, gold: Warehouse) -> dict | None:
    """Bring the snapshot up to the feed's last version and append each new version's changes to its feed.

    Only leads with changes since the published cursor are computed again.
    Returns the commit, or None if there is nothing new.
    """
    cursor = gold.cursor(0)
    new = changes_from(feed, cursor)
    commits = materialized(new.groupBy("_commit_version").agg(F.max("_commit_timestamp").alias("_commit_timestamp")))
    versions = [r["_commit_version"] for r in commits.select("_commit_version").collect()]
    if not versions:
        return None
    touched = keep_upserts(new).select("InvoiceNo").distinct()
    if gold.has_table("current"):
        touched = materialized(touched)
        feed = keyed_join(feed, touched, ["InvoiceNo"], "left_semi")
    snapshots = materialized(snapshots_by_version(feed, max(versions)))
    newest = keep_greatest(snapshots, ["LeadID"], ["_commit_version"]).select(*schemas.CURRENT_COLUMNS)
    changes = keyed_join(snapshot_changes(snapshots), commits, ["_commit_version"]).select(*CURRENT_FEED.fieldNames())
    current = replace_leads(gold.table("current"), touched.withColumnRenamed("InvoiceNo", "LeadID"), newest)
    return gold.publish(tables={"current": current}, feeds={"current": (changes, versions)}, cursor=max(versions) + 1)


def gold_change_feed(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """All changes of the lead snapshot, one commit per version of the silver feed."""
    gold = Warehouse(spark, out_root or work_root(spark))
    publish_snapshot_changes(read(spark, data_dir, "silver_feed"), gold)
    return gold.feed("current", CURRENT_FEED)


# -- expected-result SQL (DuckDB, tables as views under their names) -------------------

# The snapshot of every version, computed from scratch each time.
GOLD_CHANGE_FEED_SQL = """
WITH commits AS (SELECT v, committed, lag(v) OVER (ORDER BY v) AS before
                 FROM (SELECT _commit_version AS v, max(_commit_timestamp) AS committed FROM silver_feed GROUP BY v)),
lines AS (
  SELECT *, count(*) OVER (PARTITION BY v, InvoiceNo) AS n,
         row_number() OVER (PARTITION BY v, InvoiceNo ORDER BY InvoiceDate DESC NULLS LAST, StockCode DESC NULLS LAST) AS _place
  FROM (SELECT c.v, f.*, row_number() OVER (
          PARTITION BY c.v, InvoiceNo, StockCode
          ORDER BY _commit_version DESC, InvoiceDate DESC NULLS LAST, Description DESC NULLS LAST,
                   Quantity DESC NULLS LAST, UnitPrice DESC NULLS LAST, CustomerID DESC NULLS LAST,
                   Country DESC NULLS LAST) AS _rn
        FROM silver_feed f JOIN commits c ON f._commit_version <= c.v
        WHERE _change_type IN ('insert', 'update_postimage'))
  WHERE _rn = 1),
snapshots AS (
  SELECT v, InvoiceNo AS lead,
         struct_pack(LeadID := InvoiceNo, CurrentStatus := CASE WHEN Quantity > 5 THEN 'QUALIFIED' ELSE 'NEW' END,
                     CurrentAgent := 'Agent-' || CAST(CustomerID % 3 AS VARCHAR), TotalCalls := n, TotalChats := n,
                     LastUpdatedAt := InvoiceDate) AS row
  FROM lines WHERE _place = 1),
pairs AS (
  SELECT c.v, c.committed, n.row AS new, o.row AS old
  FROM snapshots n JOIN commits c USING (v) LEFT JOIN snapshots o ON o.v = c.before AND o.lead = n.lead),
changes AS (
  SELECT new AS row, 'insert' AS change, v, committed FROM pairs WHERE old IS NULL
  UNION ALL SELECT old, 'update_preimage', v, committed FROM pairs WHERE old IS NOT NULL AND old IS DISTINCT FROM new
  UNION ALL SELECT new, 'update_postimage', v, committed FROM pairs WHERE old IS NOT NULL AND old IS DISTINCT FROM new)
SELECT UNNEST(row), change AS _change_type, v AS _commit_version, committed AS _commit_timestamp FROM changes
"""
