"""What agents really did on their leads: calls and chats joined into the lead tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.history import EVENT_ORDER, current_snapshot
from changeflow.operators.joins import keyed_join
from changeflow.operators.matching import lower_median, nearest_in_time
from changeflow.operators.sequence import materialized, ordered_neighbours
from changeflow.plans.gold import CURRENT_SNAPSHOT_SQL, derive_lead_events, leaderboard
from changeflow.plans.reports import time_to_qualified
from changeflow.plans.silver import LEAD_EVENTS_SQL_CTE, read
from changeflow.sources.tables import Warehouse, work_root

# -- handovers ---------------------------------------------------------------------


def agent_handover_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent: leads taken over, those the agent called or chatted with, and how long they waited."""
    return handover_latency(handovers(derive_lead_events(spark, data_dir)), read(spark, data_dir, "lead_actions"))


def handovers(events: DataFrame) -> DataFrame:
    """(LeadID, AssignedAgent, start, end) for each time a lead got another agent.

    A handover ends when the lead's agent changes again, also to none; the last
    one has no end.  A lead's first agent took over from nobody.
    """
    rows = ordered_neighbours(events.select("LeadID", *EVENT_ORDER, "AssignedAgent"), "LeadID", EVENT_ORDER,
                              prev_cols=["AssignedAgent"])
    changes = rows.where(~F.col("_is_first") & ~F.col("AssignedAgent").eqNullSafe(F.col("_prev_AssignedAgent")))
    ended = ordered_neighbours(changes.select("LeadID", *EVENT_ORDER, "AssignedAgent"), "LeadID", EVENT_ORDER,
                               next_cols=["InvoiceDate"])
    return ended.where(F.col("AssignedAgent").isNotNull()).select(
        "LeadID", "AssignedAgent", F.col("InvoiceDate").alias("start"), F.col("_next_InvoiceDate").alias("end"))


def handover_latency(taken: DataFrame, actions: DataFrame) -> DataFrame:
    """Per agent: handovers, those answered before their end, and the seconds until the first answer.

    An answer is an action of any kind by the new agent on the lead.  Agents
    without an answered handover have NULL latencies.
    """
    taken = taken.select("LeadID", F.col("AssignedAgent").alias("Agent"), F.col("start").alias("at"), "end",
                         F.lit(True).alias("_handover"))
    done = actions.select("LeadID", "Agent", F.col("ActionAt").alias("at")).distinct()
    both = taken.unionByName(done, allowMissingColumns=True)
    action = F.when(F.col("_handover").isNull(), F.struct(F.lit(1).alias("action")))
    answers = nearest_in_time(both, ["LeadID", "Agent"], "at", action, "_answer", later=True).where("_handover")
    in_time = F.col("end").isNull() | (F.col("_answer.at") < F.col("end"))
    waits = materialized(answers.select(F.col("Agent").alias("AssignedAgent"), F.when(
        in_time, F.expr("timestampdiff(SECOND, at, _answer.at)")).alias("_seconds")))
    counts = waits.groupBy("AssignedAgent").agg(
        F.count(F.lit(1)).alias("handovers"), F.count("_seconds").alias("answered"),
        F.avg("_seconds").alias("avg_seconds"), F.max("_seconds").alias("max_seconds"))
    medians = lower_median(waits, "AssignedAgent", "_seconds")
    return keyed_join(counts, medians, ["AssignedAgent"], "left").select(
        "AssignedAgent", "handovers", "answered", "avg_seconds", F.col("median").alias("median_seconds"), "max_seconds")


# -- attribution -------------------------------------------------------------------


def qualification_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each qualified lead with the last call or chat made before it first qualified."""
    return last_touches(time_to_qualified(spark, data_dir), read(spark, data_dir, "lead_actions"))


def last_touches(leads: DataFrame, actions: DataFrame) -> DataFrame:
    """Leads with a ``first_qualified_at``, the last action at or before it, and the number of such actions.

    Of several actions at the last time the greatest ActionID, Agent and
    ActionType counts.  Actions logged twice count once.  Leads without an
    action stay, with 0 touches.
    """
    qualified = materialized(leads.where(F.col("first_qualified_at").isNotNull()).select("LeadID", "first_qualified_at"))
    before = keyed_join(actions, qualified, ["LeadID"]).where(F.col("ActionAt") <= F.col("first_qualified_at"))
    # Repeats of an action go first, so that counting never holds all of a lead's actions.
    last = F.max(F.struct("ActionAt", "ActionID", "Agent", "ActionType"))
    touches = (before.groupBy("LeadID", "ActionID").agg(last.alias("_last"))
               .groupBy("LeadID").agg(F.max("_last").alias("_last"), F.count("ActionID").alias("touches")))
    return keyed_join(qualified, touches, ["LeadID"], "left").select(
        "LeadID", "first_qualified_at", *[f"_last.{c}" for c in ("ActionID", "Agent", "ActionType", "ActionAt")],
        F.coalesce("touches", F.lit(0)).alias("touches"))


# -- gold with actions -------------------------------------------------------------


def count_actions(current: DataFrame, actions: DataFrame) -> DataFrame:
    """The snapshot with TotalCalls and TotalChats counted from logged actions, each ActionID once."""
    counted = actions.where(F.col("ActionType").isin("call", "chat")).select("LeadID", "ActionType", "ActionID").distinct()
    totals = counted.groupBy("LeadID").agg(*[F.count(F.when(F.col("ActionType") == kind, F.col("ActionID"))).alias(name)
                                             for kind, name in (("call", "_calls"), ("chat", "_chats"))])
    real = {"TotalCalls": "_calls", "TotalChats": "_chats"}
    return keyed_join(current, totals, ["LeadID"], "left").select(
        *[F.coalesce(real[c], F.lit(0)).alias(c) if c in real else F.col(c) for c in current.columns])


def publish_with_actions(events: DataFrame, actions: DataFrame, gold: Warehouse) -> dict:
    """Publish snapshot, leaderboard and the actions on unknown leads in one commit."""
    path, current = gold.write_version("current", count_actions(current_snapshot(events), actions))
    return gold.publish(tables={
        "current": path, "leaderboard": leaderboard(current),
        "unknown_lead_actions": keyed_join(actions, current, ["LeadID"], "left_anti")})


def gold_refresh_with_actions(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Snapshot and leaderboard by the calls and chats that were really made; returns the leaderboard."""
    gold = Warehouse(spark, out_root or work_root(spark))
    publish_with_actions(derive_lead_events(spark, data_dir), read(spark, data_dir, "lead_actions"), gold)
    return gold.table("leaderboard")


# -- expected-result SQL (DuckDB, tables as views under their names) -------------------

_EVENT_ASC = "InvoiceDate ASC NULLS FIRST, StockCode ASC NULLS FIRST"

AGENT_HANDOVER_LATENCY_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + f""",
numbered AS (SELECT *, row_number() OVER w AS place, lag(AssignedAgent) OVER w AS before
             FROM lead_events WINDOW w AS (PARTITION BY LeadID ORDER BY {_EVENT_ASC})),
taken AS (SELECT h.LeadID, h.place, h.AssignedAgent, h.InvoiceDate AS started,
                 (SELECT min(n.place) FROM numbered n WHERE n.LeadID = h.LeadID AND n.place > h.place
                    AND n.AssignedAgent IS DISTINCT FROM h.AssignedAgent) AS end_place
          FROM numbered h
          WHERE place > 1 AND AssignedAgent IS NOT NULL AND AssignedAgent IS DISTINCT FROM before),
waits AS (SELECT t.AssignedAgent,
                 (SELECT min(a.ActionAt) FROM lead_actions a
                  WHERE a.LeadID = t.LeadID AND a.Agent = t.AssignedAgent AND a.ActionAt >= t.started
                    AND (t.end_place IS NULL OR a.ActionAt < e.InvoiceDate)) AS answered_at, t.started
          FROM taken t LEFT JOIN numbered e ON e.LeadID = t.LeadID AND e.place = t.end_place),
seconds AS (SELECT AssignedAgent, CAST(floor(date_diff('microsecond', started, answered_at) / 1000000) AS BIGINT) AS s
            FROM waits)
SELECT AssignedAgent, count(*) AS handovers, count(s) AS answered, avg(s) AS avg_seconds,
       quantile_disc(s, 0.5) AS median_seconds, max(s) AS max_seconds
FROM seconds GROUP BY AssignedAgent
"""

QUALIFICATION_ATTRIBUTION_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + """,
qualified AS (SELECT LeadID, min(InvoiceDate) AS first_qualified_at FROM lead_events
              WHERE Status = 'QUALIFIED' AND InvoiceDate IS NOT NULL GROUP BY LeadID),
touches AS (SELECT q.LeadID AS lead, q.first_qualified_at, a.*,
                   row_number() OVER (PARTITION BY q.LeadID ORDER BY ActionAt DESC NULLS LAST, ActionID DESC NULLS LAST,
                                      Agent DESC NULLS LAST, ActionType DESC NULLS LAST) AS _rn
            FROM qualified q LEFT JOIN lead_actions a ON a.LeadID = q.LeadID AND a.ActionAt <= q.first_qualified_at),
counts AS (SELECT lead, count(DISTINCT ActionID) AS touches FROM touches GROUP BY lead)
SELECT lead AS LeadID, first_qualified_at, ActionID, Agent, ActionType, ActionAt, touches
FROM touches JOIN counts USING (lead) WHERE _rn = 1
"""

GOLD_WITH_ACTIONS_SQL = "WITH snapshot AS (" + CURRENT_SNAPSHOT_SQL + """),
counted AS (SELECT s.LeadID, s.CurrentStatus, s.CurrentAgent,
                   (SELECT count(DISTINCT ActionID) FROM lead_actions a WHERE a.LeadID = s.LeadID AND ActionType = 'call') AS TotalCalls,
                   (SELECT count(DISTINCT ActionID) FROM lead_actions a WHERE a.LeadID = s.LeadID AND ActionType = 'chat') AS TotalChats,
                   s.LastUpdatedAt
            FROM snapshot s),
scored AS (SELECT *, TotalCalls + TotalChats AS EngagementScore FROM counted)
SELECT *, CAST(rank() OVER (ORDER BY EngagementScore DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (ORDER BY EngagementScore DESC) AS INTEGER) AS dense_rank
FROM scored
"""
