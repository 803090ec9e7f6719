"""Lead events, the current snapshot (SCD1) and interval histories (SCD2).

Event order within a lead is event time ascending with NULL first, then
StockCode ascending with NULL first; it is total because silver holds one row
per (InvoiceNo, StockCode).  Histories keep one row per event, zero-length
intervals and repeated values included, and read intervals as [start, end).
All neighbour lookups go through :func:`ordered_neighbours`, which spreads
large leads, so one very active lead never sorts in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.leads import assigned_agent, lead_status
from changeflow.operators.sequence import ordered_neighbours

EVENT_ORDER = ("InvoiceDate", "StockCode")

STATUS_REPAIR_ORDER = ("StatusStartDate", "StockCode", "Status", "StatusEndDate")
AGENT_REPAIR_ORDER = ("AssignmentStartDate", "StockCode", "AssignedAgent", "AssignmentEndDate")


def lead_events(silver: DataFrame) -> DataFrame:
    """One lead event per silver line: InvoiceNo becomes LeadID, plus status, agent and counters."""
    return silver.select(
        F.col("InvoiceNo").alias("LeadID"),
        "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
        lead_status("Quantity").alias("Status"),
        F.col("InvoiceDate").alias("StatusChangeDate"),
        assigned_agent("CustomerID").alias("AssignedAgent"),
        F.col("InvoiceDate").alias("AssignmentDate"),
        F.lit(1).alias("Calls"),
        F.lit(1).alias("Chats"),
    )


def current_snapshot(events: DataFrame) -> DataFrame:
    """SCD1 snapshot per lead: last event's status and agent, counter sums, latest time.

    One grouped aggregate with map-side partial aggregation; the last event is
    the greatest (time, StockCode) struct, NULL times counting as earliest.
    """
    order = F.struct(F.col("InvoiceDate"), F.col("StockCode"))
    return events.groupBy("LeadID").agg(
        F.max_by(F.col("Status"), order).alias("CurrentStatus"),
        F.max_by(F.col("AssignedAgent"), order).alias("CurrentAgent"),
        F.sum("Calls").cast("long").alias("TotalCalls"),
        F.sum("Chats").cast("long").alias("TotalChats"),
        F.max("InvoiceDate").alias("LastUpdatedAt"),
    )


def status_history(events: DataFrame) -> DataFrame:
    """One status interval per event, ending at the next event; only the newest row flagged."""
    ev = events.select("LeadID", "StockCode", "Status", F.col("StatusChangeDate").alias("InvoiceDate"))
    nb = ordered_neighbours(ev, "LeadID", EVENT_ORDER, next_cols=["InvoiceDate"])
    return nb.select(
        "LeadID", "StockCode", "Status",
        F.col("InvoiceDate").alias("StatusStartDate"),
        F.col("_next_InvoiceDate").alias("StatusEndDate"),
        F.col("_is_last").alias("IsActive"),
        F.col("_is_last").alias("IsLastStatus"),
    )


def agent_history(events: DataFrame) -> DataFrame:
    """One assignment interval per event, agent changed or not; only the newest row flagged."""
    ev = events.select("LeadID", "StockCode", "AssignedAgent",
                       F.col("AssignmentDate").alias("InvoiceDate"))
    nb = ordered_neighbours(ev, "LeadID", EVENT_ORDER, next_cols=["InvoiceDate"])
    return nb.select(
        "LeadID", "StockCode", "AssignedAgent",
        F.col("InvoiceDate").alias("AssignmentStartDate"),
        F.col("_next_InvoiceDate").alias("AssignmentEndDate"),
        F.col("_is_last").alias("IsLastAssignedAgent"),
    )


def event_neighbours(events: DataFrame) -> DataFrame:
    """Each lead event with the previous and next event times and a last-event flag.

    One neighbour pass serves the status history, the agent history and the
    SLA rows built from the same events (see :func:`histories_from_neighbours`).
    """
    ev = events.select("LeadID", "StockCode", "Status", "AssignedAgent", "InvoiceDate")
    return ordered_neighbours(ev, "LeadID", EVENT_ORDER, next_cols=["InvoiceDate"],
                              prev_cols=["InvoiceDate"])


def histories_from_neighbours(nb: DataFrame, max_days: int = 2) -> dict[str, DataFrame]:
    """Status history, agent history and SLA rows projected from :func:`event_neighbours`.

    Event order is total within a lead, so the SLA order (start, StockCode,
    ...) agrees with it and the previous event is the previous assignment.
    """
    end = F.col("_next_InvoiceDate")
    status = nb.select(
        "LeadID", "StockCode", "Status", F.col("InvoiceDate").alias("StatusStartDate"),
        end.alias("StatusEndDate"), F.col("_is_last").alias("IsActive"), F.col("_is_last").alias("IsLastStatus"))
    agent_cols = [
        "LeadID", "StockCode", "AssignedAgent", F.col("InvoiceDate").alias("AssignmentStartDate"),
        end.alias("AssignmentEndDate"), F.col("_is_last").alias("IsLastAssignedAgent")]
    agents = nb.select(*agent_cols)
    prev = F.col("_prev_InvoiceDate")
    gap = F.datediff(F.to_date("InvoiceDate"), F.to_date(prev)).cast("int")
    sla = nb.select(*agent_cols, prev.alias("prev_assign_date"), gap.alias("days_since_last_assign"),
                    (gap > F.lit(max_days)).alias("SLA_breach"))
    return {"status_history": status, "agent_history": agents, "sla_report": sla}


def reflag_last(history: DataFrame, order: Sequence[str], flags: Sequence[str],
                key: str = "LeadID") -> DataFrame:
    """Set each of ``flags`` true on exactly the last row of each key in ``order``, false elsewhere.

    Every row is kept, repeats included, and no other column changes; when
    identical rows share the last place one of them is flagged.  Running it
    twice gives the same table.
    """
    nb = ordered_neighbours(history, key, order)
    return nb.select(*[F.col("_is_last").alias(c) if c in flags else F.col(c) for c in history.columns])


def repair_status_flags(history: DataFrame) -> DataFrame:
    """Exactly the newest row of each lead is marked IsLastStatus and IsActive."""
    return reflag_last(history, STATUS_REPAIR_ORDER, ["IsLastStatus", "IsActive"])


def repair_agent_flags(history: DataFrame) -> DataFrame:
    """Exactly the newest row of each lead is marked IsLastAssignedAgent."""
    return reflag_last(history, AGENT_REPAIR_ORDER, ["IsLastAssignedAgent"])


def reflag_late_status(history: DataFrame) -> DataFrame:
    """Recompute IsLastStatus only; IsActive and end dates stay as stored."""
    order = (*STATUS_REPAIR_ORDER, "IsActive")
    return reflag_last(history, order, ["IsLastStatus"])


def reflag_late_agent(history: DataFrame) -> DataFrame:
    """Recompute IsLastAssignedAgent; end dates stay as stored."""
    return reflag_last(history, AGENT_REPAIR_ORDER, ["IsLastAssignedAgent"])


def sla_report(history: DataFrame, max_days: int = 2) -> DataFrame:
    """Agent history plus the gap to the previous assignment in calendar days and the breach flag.

    The gap counts date boundaries between the two wall-clock times (48h 2m
    can be 3 days, 71h 59m can be 2); a lead's first row has no gap, and a
    NULL gap gives a NULL breach.  Every row is kept.
    """
    order = (*AGENT_REPAIR_ORDER, "IsLastAssignedAgent")
    nb = ordered_neighbours(history, "LeadID", order, prev_cols=["AssignmentStartDate"])
    prev = F.col("_prev_AssignmentStartDate")
    gap = F.datediff(F.to_date("AssignmentStartDate"), F.to_date(prev)).cast("int")
    return nb.select(
        *history.columns,
        prev.alias("prev_assign_date"),
        gap.alias("days_since_last_assign"),
        (gap > F.lit(max_days)).alias("SLA_breach"),
    )
