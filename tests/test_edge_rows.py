"""The edge-case lines through typing, deduplication, histories, snapshot, ranks and SLA."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from changeflow.operators.history import (
    agent_history, current_snapshot, lead_events, repair_status_flags, sla_report, status_history,
)
from changeflow.plans.gold import leaderboard
from changeflow.plans.silver import dedupe_lines, type_lines
from tests.conftest import normalized
from tests.fixtures import LATE_LINE, EDGE_LINES, bronze_frame, jan


def _silver(spark, rows=EDGE_LINES):
    return dedupe_lines(type_lines(bronze_frame(spark, rows)))


def test_silver_has_eight_rows_and_keeps_keys(spark):
    silver = _silver(spark)
    rows = {(r.InvoiceNo, r.StockCode): r for r in silver.collect()}
    assert len(rows) == 8
    assert rows[("100", "C")].CustomerID == 32
    assert rows[("300", "B")].Quantity == 6 and rows[("300", "B")].UnitPrice is None
    assert rows[("300", "A")].Quantity is None and rows[("300", "A")].InvoiceDate is None
    assert rows[("C400", "A")].Quantity == -2 and rows[("C400", "A")].CustomerID is None


def test_histories_flags_and_sla(spark):
    events = lead_events(_silver(spark))
    status = {(r.LeadID, r.StockCode): r for r in status_history(events).collect()}
    assert status[("100", "A")].StatusEndDate == jan(3, 23, 59)
    assert status[("100", "B")].Status == "QUALIFIED" and status[("100", "B")].StatusEndDate == jan(6, 0, 1)
    assert status[("100", "C")].IsLastStatus and status[("100", "C")].IsActive
    assert status[("200", "A")].StatusEndDate == jan(2, 10) and not status[("200", "A")].IsLastStatus
    assert status[("200", "B")].IsLastStatus
    assert not status[("300", "A")].IsLastStatus and status[("300", "B")].IsLastStatus
    assert status[("300", "A")].StatusEndDate is None
    assert status[("C400", "A")].IsLastStatus
    agents = agent_history(events)
    by = {(r.LeadID, r.StockCode): r.AssignedAgent for r in agents.collect()}
    assert by[("100", "A")] == "Agent-0" and by[("100", "B")] == "Agent-1" and by[("100", "C")] == "Agent-2"
    assert by[("C400", "A")] is None
    sla = {(r.LeadID, r.StockCode): (r.days_since_last_assign, r.SLA_breach) for r in sla_report(agents).collect()}
    assert sla[("100", "A")] == (None, None)
    assert sla[("100", "B")] == (2, False)
    assert sla[("100", "C")] == (3, True)
    assert sla[("200", "B")] == (0, False)
    assert sla[("300", "B")] == (None, None)


def test_snapshot_leaderboard_and_revenue(spark):
    silver = _silver(spark)
    snap = current_snapshot(lead_events(silver))
    board = {r.LeadID: r for r in leaderboard(snap).collect()}
    assert (board["100"].CurrentStatus, board["100"].CurrentAgent, board["100"].TotalCalls) == ("NEW", "Agent-2", 3)
    assert board["100"].LastUpdatedAt == jan(6, 0, 1)
    assert (board["200"].CurrentStatus, board["200"].CurrentAgent) == ("NEW", "Agent-1")
    assert (board["300"].CurrentStatus, board["300"].LastUpdatedAt) == ("QUALIFIED", None)
    assert board["C400"].CurrentAgent is None
    assert [(board[k].EngagementScore, board[k].rank, board[k].dense_rank) for k in ("100", "200", "300", "C400")] == [
        (6, 1, 1), (4, 2, 2), (4, 2, 2), (2, 4, 3)]
    revenue = {r.InvoiceNo: r.rev for r in silver.groupBy("InvoiceNo").agg(
        F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("rev")).collect()}
    assert revenue == {"100": 46.5, "200": 30.5, "300": None, "C400": -5.0}


def test_late_line_moves_end_dates_flags_and_gaps(spark):
    silver = _silver(spark, EDGE_LINES + [LATE_LINE])
    events = lead_events(silver).where(F.col("LeadID") == "100")
    hist = {r.StockCode: r for r in status_history(events).collect()}
    assert hist["B"].StatusEndDate == jan(4, 12) and hist["D"].StatusEndDate == jan(6, 0, 1)
    assert [hist[k].IsLastStatus for k in "ABDC"] == [False, False, False, True]
    sla = {r.StockCode: (r.days_since_last_assign, r.SLA_breach) for r in sla_report(agent_history(events)).collect()}
    assert sla["D"] == (1, False) and sla["C"] == (2, False)
    snap = current_snapshot(events).first()
    assert (snap.CurrentStatus, snap.CurrentAgent, snap.TotalCalls) == ("NEW", "Agent-2", 4)
    again = _silver(spark, EDGE_LINES + [LATE_LINE, LATE_LINE])
    assert normalized(again.collect()) == normalized(silver.collect())


def test_repair_sets_exactly_one_flag_and_is_idempotent(spark):
    hist = status_history(lead_events(_silver(spark)))
    broken = hist.withColumn("IsLastStatus", F.lit(True)).withColumn("IsActive", F.lit(False))
    broken = broken.unionByName(broken.where(F.col("LeadID") == "100"))
    once = repair_status_flags(broken)
    twice = repair_status_flags(once)
    assert normalized(once.collect()) == normalized(twice.collect())
    counts = {r.LeadID: r.n for r in once.groupBy("LeadID").agg(
        F.count(F.when(F.col("IsLastStatus") & F.col("IsActive"), 1)).alias("n")).collect()}
    assert set(counts.values()) == {1}
    assert once.count() == broken.count()
