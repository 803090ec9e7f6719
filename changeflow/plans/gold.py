"""Gold jobs: lead snapshot, interval histories, leaderboard and SLA report.

The incremental refresh reads the silver change feed from the published
cursor, finds the leads its upserts touch, and recomputes those leads from
all of their events, old ones as the published histories hold them.
Untouched leads keep their stored rows, so any split of versions, a replay or
a late event gives the same tables as one full run.  Outputs and the new
cursor are published in one commit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.operators.changes import diff_changes, keep_upserts, overwrite_changes, upsert
from changeflow.operators.history import (
    AGENT_REPAIR_ORDER, STATUS_REPAIR_ORDER, agent_history, current_snapshot, event_neighbours, histories_from_neighbours, lead_events,
    reflag_late_agent, reflag_late_status, repair_agent_flags, repair_status_flags, sla_report,
    status_history,
)
from changeflow.operators.joins import keyed_join
from changeflow.operators.ranking import rank_by_score
from changeflow.operators.sequence import materialized, ordered_neighbours
from changeflow.plans.incremental import create_or_upsert, incremental_run
from changeflow.plans.silver import LEAD_EVENTS_SQL_CTE, read, silver_state
from changeflow.sources.tables import RunStopped, Warehouse, work_root

def derive_lead_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead events of the silver state folded from the whole silver feed."""
    return lead_events(silver_state(read(spark, data_dir, "silver_feed")))


def lead_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status intervals between consecutive lead events, the newest row flagged."""
    return status_history(derive_lead_events(spark, data_dir))


def lead_agent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent-assignment intervals between consecutive lead events, the newest row flagged."""
    return agent_history(derive_lead_events(spark, data_dir))


# -- incremental refresh ---------------------------------------------------------

# What the gold tables need of an event.
EVENT_COLUMNS = ["LeadID", "StockCode", "Status", "InvoiceDate", "AssignedAgent", "Calls", "Chats"]


def replace_leads(stored: DataFrame | None, touched: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows of untouched leads plus the fresh rows of touched leads."""
    if stored is None:
        return fresh
    kept = keyed_join(stored, touched, ["LeadID"], "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


def stored_events(gold: Warehouse, leads: DataFrame) -> DataFrame:
    """The events of ``leads`` as the published histories hold them: each event has one row in either."""
    status, agents = (keyed_join(gold.table(name), leads, ["LeadID"], "left_semi") for name in ("status_history", "agent_history"))
    return keyed_join(status.select("LeadID", "StockCode", "Status", F.col("StatusStartDate").alias("InvoiceDate")),
                      agents.select("LeadID", "StockCode", "AssignedAgent"), ["LeadID", "StockCode"], null_safe=True).select(
        *EVENT_COLUMNS[:-2], F.lit(1).alias("Calls"), F.lit(1).alias("Chats"))


def refresh_gold(spark: SparkSession, silver_feed: DataFrame, gold: Warehouse,
                 until_version: int | None = None, with_sla: bool = False,
                 before_commit=None, silver_table: DataFrame | None = None) -> dict | None:
    """One incremental gold run from the published cursor (0 if none).

    Reads feed versions from the cursor up to ``until_version`` (all if None),
    recomputes every lead with upserts among them, replaces those leads in the
    snapshot and histories (and the SLA report with ``with_sla``), and publishes
    the outputs with the cursor, the highest version read plus one.  Returns the
    commit, or None when there are no new changes (nothing is written).

    The new lines replace or join the events that the histories already hold,
    so the feed below the cursor is not read again.  ``silver_table``, when
    given, takes the place of both: it is the published silver table matching
    the feed's newest version.  Lines deleted from that table count as changes
    of their lead, and a lead without lines goes.
    """
    cached: list[DataFrame] = []

    def step(batch: DataFrame, new_cursor: int) -> dict[str, DataFrame]:
        changed = keep_upserts(batch) if silver_table is None else batch
        touched = changed.select(F.col("InvoiceNo").alias("LeadID")).distinct()
        touched = touched.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(touched)
        known = gold.has_table("current")  # the first run touches every lead
        if silver_table is None:
            events = lead_events(silver_state(batch)).select(*EVENT_COLUMNS)
            if known:
                events = upsert(stored_events(gold, touched), events, ["LeadID", "StockCode"], null_safe=True, check_keys=False)
        else:
            leads = touched.withColumnRenamed("LeadID", "InvoiceNo")
            rows = keyed_join(silver_table, leads, ["InvoiceNo"], "left_semi") if known else silver_table
            events = lead_events(rows).select(*EVENT_COLUMNS)
        events = materialized(events)
        fresh = histories_from_neighbours(materialized(event_neighbours(events)))
        names = ["status_history", "agent_history"] + (["sla_report"] if with_sla else [])
        tables = {"current": replace_leads(gold.table("current"), touched, current_snapshot(events))}
        for name in names:
            tables[name] = replace_leads(gold.table(name), touched, fresh[name])
        return tables

    try:
        return incremental_run(gold, silver_feed, step, until_version, before_commit)
    finally:
        for df in cached:
            df.unpersist()


def gold_refresh_from_silver_feed(spark: SparkSession, data_dir: str,
                                  out_root: str | None = None) -> DataFrame:
    """Build gold from the whole silver feed in one run; returns the published snapshot."""
    gold = Warehouse(spark, out_root or work_root(spark))
    refresh_gold(spark, read(spark, data_dir, "silver_feed"), gold)
    return gold.table("current")


def stored_by_version(feed: DataFrame) -> DataFrame:
    """``feed`` stored in a folder per commit version, so that a run reads the files of its own versions only."""
    path = f"{work_root(feed.sparkSession)}/feed"
    feed.write.partitionBy("_commit_version").parquet(path)
    return feed.sparkSession.read.schema(feed.schema).parquet(path).select(*feed.columns)


def gold_replay_each_version(spark: SparkSession, data_dir: str,
                             out_root: str | None = None) -> DataFrame:
    """Catch gold up one commit version per run, from no tables and no cursor.

    A run whose version holds no rows only advances the cursor.  Returns one
    row per run with the version read, rows read, leads touched and the
    snapshot size after the run.
    """
    feed = read(spark, data_dir, "silver_feed")
    gold = Warehouse(spark, out_root or work_root(spark))
    last = feed.agg(F.max("_commit_version")).first()[0]
    per_version = {r["_commit_version"]: (r["rows"], r["leads"]) for r in feed.groupBy("_commit_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.when(F.col("_change_type").isin("insert", "update_postimage"),
                               F.col("InvoiceNo"))).alias("leads"),
    ).collect()}
    feed = stored_by_version(feed)
    runs = []
    run = 0
    while last is not None and gold.cursor(0) <= last:
        version = gold.cursor(0)
        run += 1
        rows, leads = per_version.get(version, (0, 0))
        if rows == 0:
            gold.publish(cursor=version + 1)
        else:
            refresh_gold(spark, feed, gold, until_version=version)
        current = gold.table("current")
        runs.append((run, version, rows, leads, current.count() if current is not None else 0))
    return spark.createDataFrame(
        runs, "run int, version_read bigint, rows_read bigint, leads_touched bigint, snapshot_rows bigint")


def gold_resume_after_stop(spark: SparkSession, data_dir: str, split_version: int = 6,
                           out_root: str | None = None) -> DataFrame:
    """Stop a gold run after its writes and before publication, then restart it.

    Run one covers versions below ``split_version`` and is published; run two
    covers the rest and is abandoned just before its commit; run three
    restarts from the published cursor.  Returns the cursor readers see and
    the published snapshot size.
    """
    feed = read(spark, data_dir, "silver_feed")
    gold = Warehouse(spark, out_root or work_root(spark))
    refresh_gold(spark, feed, gold, until_version=split_version - 1)

    def stop() -> None:
        raise RunStopped("stopped before publication")

    try:
        refresh_gold(spark, feed, gold, before_commit=stop)
    except RunStopped:
        pass
    refresh_gold(spark, feed, gold)
    snapshot_rows = gold.table("current").count()
    return spark.createDataFrame([(gold.cursor(0), snapshot_rows)], "next_version bigint, snapshot_rows bigint")


def splice_late_events(spark: SparkSession, data_dir: str, late_version: int = 11,
                       out_root: str | None = None) -> DataFrame:
    """Splice a late version into histories built from the earlier versions.

    Only leads touched by ``late_version`` are recomputed (status, agent and
    SLA rows); other leads' rows stay as stored.  Delivering the version
    again changes nothing.  Returns the corrected status history.
    """
    feed = read(spark, data_dir, "silver_feed")
    gold = Warehouse(spark, out_root or work_root(spark))
    refresh_gold(spark, feed, gold, until_version=late_version - 1, with_sla=True)
    refresh_gold(spark, feed, gold, until_version=late_version, with_sla=True)
    return gold.table("status_history")


# -- stored gold tables ----------------------------------------------------------


def import_tables(spark: SparkSession, data_dir: str, names: tuple[str, ...],
                  out_root: str | None = None) -> Warehouse:
    """A warehouse whose first commit registers the named stored tables (no copy)."""
    wh = Warehouse(spark, out_root or work_root(spark))
    wh.register({n: f"{data_dir.rstrip('/')}/{n}.parquet" for n in names})
    return wh


def leaderboard(current: DataFrame) -> DataFrame:
    """Snapshot rows with EngagementScore and global rank and dense rank by it."""
    scored = current.withColumn("EngagementScore", F.col("TotalCalls") + F.col("TotalChats"))
    return rank_by_score(scored, "EngagementScore")


def refine_and_rank(gold: Warehouse) -> dict:
    """Repair both stored histories in place and publish the leaderboard.

    The cursor is created at 0 when missing.
    """
    tables = {
        "status_history": repair_status_flags(gold.table("status_history")),
        "agent_history": repair_agent_flags(gold.table("agent_history")),
        "leaderboard": leaderboard(gold.table("current")),
    }
    return gold.publish(tables=tables, cursor=gold.cursor(0))


def gold_refine_and_rank(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Repair the stored histories' flags and rank the stored snapshot by engagement."""
    gold = import_tables(spark, data_dir, ("status_history", "agent_history"), out_root)
    gold.register({"current": f"{data_dir.rstrip('/')}/lead_current.parquet"})
    refine_and_rank(gold)
    return gold.table("leaderboard")


def _rewrite(spark: SparkSession, data_dir: str, name: str, fix, out_root: str | None) -> DataFrame:
    gold = import_tables(spark, data_dir, (name,), out_root)
    gold.publish(tables={name: fix(gold.table(name))})
    return gold.table(name)


def repair_status_flags_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Replace the stored status history with exactly one last and active row per lead."""
    return _rewrite(spark, data_dir, "status_history", repair_status_flags, out_root)


def repair_agent_flags_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Replace the stored agent history with exactly one last-assigned row per lead."""
    return _rewrite(spark, data_dir, "agent_history", repair_agent_flags, out_root)


def gold_late_arrival_flags(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Re-mark each lead's latest status and agent rows, leaving end dates and IsActive as stored."""
    gold = import_tables(spark, data_dir, ("status_history", "agent_history"), out_root)
    gold.publish(tables={
        "status_history": reflag_late_status(gold.table("status_history")),
        "agent_history": reflag_late_agent(gold.table("agent_history")),
    })
    return gold.table("status_history")


def lead_sla_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stored agent history with previous assignment, day gap and SLA breach; written as a table."""
    gold = import_tables(spark, data_dir, ("agent_history",), out_root)
    gold.publish(tables={"sla_report": sla_report(gold.table("agent_history"))})
    return gold.table("sla_report")


def upsert_lead_current(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Create or upsert the snapshot by LeadID with a batch of new snapshot rows."""
    gold = import_tables(spark, data_dir, (), out_root)
    gold.register({"current": f"{data_dir.rstrip('/')}/lead_current.parquet"})
    create_or_upsert(gold, "current", read(spark, data_dir, "lead_updates"), ["LeadID"])
    return gold.table("current")


COMMIT_AT = "2025-01-02 00:00:00"


def overwrite_change_feed(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Feed of replacing the snapshot by the update batch, appended under version 1."""
    gold = Warehouse(spark, out_root or work_root(spark))
    old = read(spark, data_dir, "lead_current")
    gold.publish(tables={"current": old},
                 feeds={"current": (overwrite_changes(None, old, 0, COMMIT_AT), [0])})
    new = read(spark, data_dir, "lead_updates")
    change = overwrite_changes(gold.table("current"), new, 1, COMMIT_AT)
    gold.publish(tables={"current": new}, feeds={"current": (change, [1])})
    feed_schema = schemas.with_change_meta(schemas.CURRENT)
    return gold.feed("current", feed_schema).where(F.col("_commit_version") == 1)


def keyed_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed feed between the snapshot and the update batch taken as the whole new table."""
    return diff_changes(read(spark, data_dir, "lead_current"), read(spark, data_dir, "lead_updates"),
                        ["LeadID"], 1, COMMIT_AT)


def leaderboard_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Leads ranked in the top ``k`` by engagement score, ties at the edge included."""
    ranked = leaderboard(read(spark, data_dir, "lead_current"))
    return ranked.where(F.col("EngagementScore").isNotNull() & (F.col("rank") <= k)).select(
        "LeadID", "CurrentStatus", "CurrentAgent", "EngagementScore", "rank")


def status_as_of(spark: SparkSession, data_dir: str, at: str = "2024-06-30 23:59:59") -> DataFrame:
    """Each lead's status and agent as of instant ``at``, from its last event at or before it."""
    ev = derive_lead_events(spark, data_dir)
    ev = ev.where(F.col("InvoiceDate").isNotNull()
                  & (F.col("InvoiceDate") <= F.lit(at).cast("timestamp_ntz")))
    order = F.struct("InvoiceDate", "StockCode")
    return ev.groupBy("LeadID").agg(
        F.max_by("Status", order).alias("Status"),
        F.max_by("AssignedAgent", order).alias("AssignedAgent"),
        F.max("InvoiceDate").alias("since"),
    )


def history_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads whose stored status history has wrong flag counts or ends that miss the next start."""
    hist = read(spark, data_dir, "status_history")
    nb = ordered_neighbours(hist, "LeadID", STATUS_REPAIR_ORDER, next_cols=["StatusStartDate"])
    broken = (~F.col("_is_last")
              & ~F.col("StatusEndDate").eqNullSafe(F.col("_next_StatusStartDate")))
    per_lead = nb.groupBy("LeadID").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("IsLastStatus"), 1)).alias("last_flags"),
        F.count(F.when(F.col("IsActive"), 1)).alias("active_flags"),
        F.count(F.when(F.col("StatusEndDate").isNull(), 1)).alias("open_rows"),
        F.count(F.when(broken, 1)).alias("broken_ends"),
        F.max(F.when(F.col("_is_last"), F.col("StatusEndDate").isNotNull())).alias("last_closed"),
    )
    return per_lead.where((F.col("last_flags") != 1) | (F.col("active_flags") != 1)
                          | (F.col("broken_ends") > 0) | F.col("last_closed"))


def snapshot_history_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows whose status or agent disagrees with the newest stored history row."""
    def newest(hist: DataFrame, order, value: str, name: str) -> DataFrame:
        rank = F.struct(*[F.col(c) for c in order], F.col(value))
        return hist.groupBy("LeadID").agg(F.max_by(F.col(value), rank).alias(name))

    status = newest(read(spark, data_dir, "status_history"), STATUS_REPAIR_ORDER, "Status", "history_status")
    agent = newest(read(spark, data_dir, "agent_history"), AGENT_REPAIR_ORDER, "AssignedAgent",
                   "history_agent")
    current = read(spark, data_dir, "lead_current")
    joined = current.join(status, "LeadID", "left").join(agent, "LeadID", "left")
    differs = (~F.col("CurrentStatus").eqNullSafe(F.col("history_status"))
               | ~F.col("CurrentAgent").eqNullSafe(F.col("history_agent")))
    return joined.where(differs).select("LeadID", "CurrentStatus", "history_status",
                                        "CurrentAgent", "history_agent")


# -- expected-result SQL (DuckDB, tables as views under their names) -------------------



_EVENT_ASC = "InvoiceDate ASC NULLS FIRST, StockCode ASC NULLS FIRST"
_EVENT_DESC = "InvoiceDate DESC NULLS LAST, StockCode DESC NULLS LAST"

LEAD_EVENTS_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + " SELECT * FROM lead_events"

LEAD_STATUS_HISTORY_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + f"""
SELECT LeadID, StockCode, Status, InvoiceDate AS StatusStartDate,
       lead(InvoiceDate) OVER (PARTITION BY LeadID ORDER BY {_EVENT_ASC}) AS StatusEndDate,
       row_number() OVER (PARTITION BY LeadID ORDER BY {_EVENT_DESC}) = 1 AS IsActive,
       row_number() OVER (PARTITION BY LeadID ORDER BY {_EVENT_DESC}) = 1 AS IsLastStatus
FROM lead_events
"""

LEAD_AGENT_HISTORY_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + f"""
SELECT LeadID, StockCode, AssignedAgent, InvoiceDate AS AssignmentStartDate,
       lead(InvoiceDate) OVER (PARTITION BY LeadID ORDER BY {_EVENT_ASC}) AS AssignmentEndDate,
       row_number() OVER (PARTITION BY LeadID ORDER BY {_EVENT_DESC}) = 1 AS IsLastAssignedAgent
FROM lead_events
"""

CURRENT_SNAPSHOT_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + f""",
last_event AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY LeadID ORDER BY {_EVENT_DESC}) AS _rn
                 FROM lead_events) WHERE _rn = 1),
totals AS (SELECT LeadID, count(*) AS n, max(InvoiceDate) AS LastUpdatedAt FROM lead_events GROUP BY LeadID)
SELECT t.LeadID, l.Status AS CurrentStatus, l.AssignedAgent AS CurrentAgent,
       t.n AS TotalCalls, t.n AS TotalChats, t.LastUpdatedAt
FROM totals t JOIN last_event l USING (LeadID)
"""

_STATUS_REPAIR_DESC = ("StatusStartDate DESC NULLS LAST, StockCode DESC NULLS LAST, "
                       "Status DESC NULLS LAST, StatusEndDate DESC NULLS LAST")
_AGENT_REPAIR_DESC = ("AssignmentStartDate DESC NULLS LAST, StockCode DESC NULLS LAST, "
                      "AssignedAgent DESC NULLS LAST, AssignmentEndDate DESC NULLS LAST")

REPAIRED_STATUS_FLAGS_SQL = f"""
SELECT LeadID, StockCode, Status, StatusStartDate, StatusEndDate,
       row_number() OVER (PARTITION BY LeadID ORDER BY {_STATUS_REPAIR_DESC}) = 1 AS IsActive,
       row_number() OVER (PARTITION BY LeadID ORDER BY {_STATUS_REPAIR_DESC}) = 1 AS IsLastStatus
FROM status_history
"""

REPAIRED_AGENT_FLAGS_SQL = f"""
SELECT LeadID, StockCode, AssignedAgent, AssignmentStartDate, AssignmentEndDate,
       row_number() OVER (PARTITION BY LeadID ORDER BY {_AGENT_REPAIR_DESC}) = 1 AS IsLastAssignedAgent
FROM agent_history
"""

LATE_ARRIVAL_STATUS_FLAGS_SQL = f"""
SELECT LeadID, StockCode, Status, StatusStartDate, StatusEndDate, IsActive,
       row_number() OVER (PARTITION BY LeadID
                          ORDER BY {_STATUS_REPAIR_DESC}, IsActive DESC NULLS LAST) = 1 AS IsLastStatus
FROM status_history
"""

SLA_REPORT_SQL = """
SELECT *, CAST(date_diff('day', CAST(prev_assign_date AS DATE), CAST(AssignmentStartDate AS DATE)) AS INTEGER)
            AS days_since_last_assign,
       date_diff('day', CAST(prev_assign_date AS DATE), CAST(AssignmentStartDate AS DATE)) > 2 AS SLA_breach
FROM (SELECT *, lag(AssignmentStartDate) OVER (
        PARTITION BY LeadID
        ORDER BY AssignmentStartDate ASC NULLS FIRST, StockCode ASC NULLS FIRST, AssignedAgent ASC NULLS FIRST,
                 AssignmentEndDate ASC NULLS FIRST, IsLastAssignedAgent ASC NULLS FIRST) AS prev_assign_date
      FROM agent_history)
"""

LEADERBOARD_SQL = """
SELECT *, CAST(rank() OVER (ORDER BY EngagementScore DESC NULLS LAST) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (ORDER BY EngagementScore DESC NULLS LAST) AS INTEGER) AS dense_rank
FROM (SELECT *, TotalCalls + TotalChats AS EngagementScore FROM lead_current)
"""

LEADERBOARD_TOP_100_SQL = """
SELECT LeadID, CurrentStatus, CurrentAgent, EngagementScore, rank FROM (""" + LEADERBOARD_SQL + """)
WHERE EngagementScore IS NOT NULL AND rank <= 100
"""

UPSERTED_LEAD_CURRENT_SQL = """
SELECT * FROM lead_updates
UNION ALL
SELECT * FROM lead_current c WHERE NOT EXISTS (SELECT 1 FROM lead_updates u WHERE u.LeadID = c.LeadID)
"""

OVERWRITE_FEED_SQL = """
SELECT *, 'delete' AS _change_type, CAST(1 AS BIGINT) AS _commit_version,
       TIMESTAMP '2025-01-02 00:00:00' AS _commit_timestamp FROM lead_current
UNION ALL
SELECT *, 'insert', CAST(1 AS BIGINT), TIMESTAMP '2025-01-02 00:00:00' FROM lead_updates
"""

_CURRENT_COLS = ["LeadID", "CurrentStatus", "CurrentAgent", "TotalCalls", "TotalChats", "LastUpdatedAt"]

KEYED_SNAPSHOT_DIFF_SQL = """
WITH j AS (SELECT o.LeadID AS o_key, n.LeadID AS n_key,
             struct_pack(""" + ", ".join(f"{c} := o.{c}" for c in _CURRENT_COLS) + """) AS o,
             struct_pack(""" + ", ".join(f"{c} := n.{c}" for c in _CURRENT_COLS) + """) AS n
           FROM lead_current o FULL OUTER JOIN lead_updates n ON o.LeadID = n.LeadID),
d AS (SELECT n AS r, 'insert' AS t FROM j WHERE o_key IS NULL
      UNION ALL SELECT o, 'delete' FROM j WHERE n_key IS NULL
      UNION ALL SELECT o, 'update_preimage' FROM j WHERE o_key IS NOT NULL AND n_key IS NOT NULL AND o IS DISTINCT FROM n
      UNION ALL SELECT n, 'update_postimage' FROM j WHERE o_key IS NOT NULL AND n_key IS NOT NULL AND o IS DISTINCT FROM n)
SELECT UNNEST(r), t AS _change_type, CAST(1 AS BIGINT) AS _commit_version,
       TIMESTAMP '2025-01-02 00:00:00' AS _commit_timestamp FROM d
"""

STATUS_AS_OF_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + f"""
SELECT LeadID, Status, AssignedAgent, InvoiceDate AS since
FROM (SELECT *, row_number() OVER (PARTITION BY LeadID ORDER BY {_EVENT_DESC}) AS _rn
      FROM lead_events WHERE InvoiceDate IS NOT NULL AND InvoiceDate <= TIMESTAMP '2024-06-30 23:59:59')
WHERE _rn = 1
"""

HISTORY_CONSISTENCY_SQL = """
WITH o AS (
  SELECT *, lead(StatusStartDate) OVER w AS next_start, lead(1) OVER w IS NULL AS is_last
  FROM status_history
  WINDOW w AS (PARTITION BY LeadID ORDER BY StatusStartDate ASC NULLS FIRST, StockCode ASC NULLS FIRST,
                                            Status ASC NULLS FIRST, StatusEndDate ASC NULLS FIRST)),
g AS (
  SELECT LeadID, count(*) AS row_count,
         count(*) FILTER (WHERE IsLastStatus) AS last_flags,
         count(*) FILTER (WHERE IsActive) AS active_flags,
         count(*) FILTER (WHERE StatusEndDate IS NULL) AS open_rows,
         count(*) FILTER (WHERE NOT is_last AND StatusEndDate IS DISTINCT FROM next_start) AS broken_ends,
         bool_or(is_last AND StatusEndDate IS NOT NULL) AS last_closed
  FROM o GROUP BY LeadID)
SELECT * FROM g WHERE last_flags <> 1 OR active_flags <> 1 OR broken_ends > 0 OR last_closed
"""

SNAPSHOT_HISTORY_DISAGREEMENT_SQL = """
WITH s AS (SELECT LeadID, Status AS history_status FROM (
             SELECT *, row_number() OVER (PARTITION BY LeadID ORDER BY """ + _STATUS_REPAIR_DESC + """) AS _rn
             FROM status_history) WHERE _rn = 1),
a AS (SELECT LeadID, AssignedAgent AS history_agent FROM (
             SELECT *, row_number() OVER (PARTITION BY LeadID ORDER BY """ + _AGENT_REPAIR_DESC + """) AS _rn
             FROM agent_history) WHERE _rn = 1)
SELECT c.LeadID, c.CurrentStatus, s.history_status, c.CurrentAgent, a.history_agent
FROM lead_current c LEFT JOIN s USING (LeadID) LEFT JOIN a USING (LeadID)
WHERE c.CurrentStatus IS DISTINCT FROM s.history_status OR c.CurrentAgent IS DISTINCT FROM a.history_agent
"""

GOLD_CURSOR_AFTER_RESUME_SQL = """
SELECT max(_commit_version) + 1 AS next_version,
       count(DISTINCT InvoiceNo) FILTER (WHERE _change_type IN ('insert', 'update_postimage')) AS snapshot_rows
FROM silver_feed
"""

GOLD_REPLAY_RUNS_SQL = """
WITH v AS (SELECT range AS version_read FROM range(0, (SELECT max(_commit_version) + 1 FROM silver_feed))),
r AS (SELECT _commit_version AS version_read, count(*) AS rows_read,
             count(DISTINCT InvoiceNo) FILTER (WHERE _change_type IN ('insert', 'update_postimage')) AS leads_touched
      FROM silver_feed GROUP BY _commit_version),
firsts AS (SELECT InvoiceNo, min(_commit_version) AS first_version FROM silver_feed
           WHERE _change_type IN ('insert', 'update_postimage') GROUP BY InvoiceNo)
SELECT CAST(v.version_read + 1 AS INTEGER) AS run, v.version_read,
       COALESCE(r.rows_read, 0) AS rows_read, COALESCE(r.leads_touched, 0) AS leads_touched,
       (SELECT count(*) FROM firsts f WHERE f.first_version <= v.version_read) AS snapshot_rows
FROM v LEFT JOIN r USING (version_read)
"""
