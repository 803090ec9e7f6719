"""Nearest rows in time and medians, found in parts, equal a plain recount; and what is built on them."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.operators.matching import lower_median, nearest_in_time
from changeflow.plans.actions import handover_latency, handovers, last_touches, publish_with_actions
from changeflow.plans.sales import frequent_pairs, match_returns
from changeflow.sources.tables import Warehouse
from tests.conftest import normalized
from tests.fixtures import jan


@pytest.mark.parametrize("later", [False, True])
def test_nearest_in_time_equals_recount(spark, later):
    # Made-up rows: one key has most of them, times tie, and keys and times are missing.
    rng = random.Random(7)
    rows = [(i, rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice([None, *range(40)]), rng.choice([None, None, *range(9)]))
            for i in range(1500)]
    df = spark.createDataFrame(rows, "id int, k string, t int, v int").repartition(5)
    value = F.when(F.col("v").isNotNull(), F.struct("v"))
    got = nearest_in_time(df, ["k"], "t", value, "near", later).select("id", "near.at", "near.value.v")

    def nearest(k, t, v):
        if v is not None:
            return None, None
        seen = [(t2, v2) for _, k2, t2, v2 in rows if None not in (k, t, t2, v2) and k2 == k and (t2 >= t if later else t2 <= t)]
        return (min if later else max)(seen, default=(None, None))

    assert normalized(got.collect()) == normalized([(i, *nearest(*row)) for i, *row in rows])


@pytest.mark.parametrize("later", [False, True])
def test_nearest_in_time_reads_each_row_of_a_busy_key_once(spark, later):
    # A frame that runs to the last row is computed anew for every row.
    df = spark.createDataFrame([("hot", 1, 1)], "k string, t int, v int")
    near = nearest_in_time(df, ["k"], "t", F.when(F.col("v").isNotNull(), F.struct("v")), "near", later)
    plan = near._jdf.queryExecution().analyzed().toString().lower()
    assert "specifiedwindowframe(rowframe, unboundedpreceding$()" in plan
    assert "unboundedfollowing" not in plan


def test_nearest_in_time_of_no_rows(spark):
    df = spark.createDataFrame([], "k int, t int")
    assert nearest_in_time(df, ["k"], "t", F.struct("t"), "near").collect() == []


def test_lower_median_equals_recount(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 9 + ["a", None]), rng.choice([None, *range(50)])) for _ in range(2000)] + [("one", 4), ("none", None)]
    expected = [(k, statistics.median_low([v for k2, v in rows if k2 == k and v is not None]))
                for k in {k for k, v in rows if v is not None}]
    got = lower_median(spark.createDataFrame(rows, "k string, v int"), "k", "v")
    assert normalized(got.collect()) == normalized(expected)


def _silver(spark, rows):
    """Made-up silver lines from (invoice, code, quantity, time, customer)."""
    return spark.createDataFrame([(i, s, "ITEM", q, t, 1.0, c, "Testland") for i, s, q, t, c in rows], schemas.SILVER)


def test_returns_find_the_last_sale(spark):
    silver = _silver(spark, [
        ("1", "A", 3, jan(1), 7), ("2", "A", 4, jan(2), 7), ("3", "A", 5, jan(2), 7), ("4", "A", 9, jan(5), 7), ("5", "a", 9, jan(2), 7),
        ("C6", "A", -2, jan(2), 7), ("C7", "A", -2, jan(4, 1), 7), ("C8", "A", -2, jan(4), 8), ("C9", "A", -2, None, 7),
        ("C10", "A", -2, jan(4), None), ("C11", None, -2, jan(4), 7), ("C12", "A", -2**31, dt.datetime(2023, 12, 31, 23), 7),
        ("13", "A", 0, jan(3), 7)])
    got = {r.InvoiceNo: (r.returned_qty, r.sale_invoice, r.sold_at, r.sold_qty, r.days_kept) for r in match_returns(silver).collect()}
    none = (None,) * 4
    assert got == {"C6": (2, "3", jan(2), 5, 0), "C7": (2, "3", jan(2), 5, 2), "C8": (2, *none), "C9": (2, *none),
                   "C10": (2, *none), "C11": (2, *none), "C12": (2**31, *none)}


def test_large_basket_counts_in_full_and_limit_is_inclusive(spark):
    # 2000 made-up baskets: a pair needs two.  One basket has 60 products, in blocks of 7.
    large = [("big", f"P{i:02d}", 1, None, None) for i in range(60)]
    again = [("two", f"P{i:02d}", 1, None, None) for i in range(0, 60, 3)]
    others = [(f"i{i}", "X", 1, None, None) for i in range(1998)]
    odd = [("i1", "P01", -1, None, None), ("i1", None, 1, None, None), ("i2", "P01", 0, None, None)]
    pairs = frequent_pairs(_silver(spark, large + again + others + odd), block=7).collect()
    codes = [f"P{i:02d}" for i in range(0, 60, 3)]
    assert {(r.product_a, r.product_b) for r in pairs} == {(a, b) for a in codes for b in codes if a < b}
    assert {(r.baskets, r.support, r.confidence_ab, r.confidence_ba, r.lift) for r in pairs} == {(2, 0.001, 1.0, 1.0, 1000.0)}
    assert len(pairs) == len(codes) * (len(codes) - 1) // 2
    assert frequent_pairs(_silver(spark, [])).collect() == []


def test_handovers_and_their_answers(spark):
    # Made-up agents and calls.  L1 goes from a to b to nobody to b; L2 never changes.
    events = spark.createDataFrame(
        [("L1", "A", jan(1), "a"), ("L1", "B", jan(2), "b"), ("L1", "C", jan(3), "b"), ("L1", "D", jan(5), None),
         ("L1", "E", jan(6), "b"), ("L2", "A", jan(1), "a"), ("L2", "B", jan(3), "a"), ("L3", "A", None, "b"), ("L3", "B", None, "a"),
         ("L4", "A", jan(1), None), ("L4", "B", jan(2), "a")],
        "LeadID string, StockCode string, InvoiceDate timestamp_ntz, AssignedAgent string")
    taken = handovers(events)
    assert normalized(taken.collect()) == normalized([
        ("L1", "b", jan(2), jan(5)), ("L1", "b", jan(6), None), ("L3", "a", None, None), ("L4", "a", jan(2), None)])
    actions = spark.createDataFrame(
        [(1, "L1", "b", "call", jan(1)), (2, "L1", "a", "call", jan(2)), (3, "L1", "b", "chat", jan(2, 0, 1)),
         (3, "L1", "b", "chat", jan(2, 0, 1)), (4, "L1", "b", "call", jan(7)), (5, "L4", "a", None, None), (6, None, "a", "call", jan(9)),
         (7, "L3", "a", "call", jan(9))],
        "ActionID long, LeadID string, Agent string, ActionType string, ActionAt timestamp_ntz")
    assert normalized(handover_latency(taken, actions).collect()) == normalized([
        ("b", 2, 2, (60 + 86400) / 2, 60, 86400), ("a", 2, 0, None, None, None)])
    # An answer at the very end comes too late.
    late = actions.where("ActionID = 4").withColumn("ActionAt", F.lit(jan(5)).cast("timestamp_ntz"))
    assert handover_latency(taken.where("end is not null"), late).first().answered == 0


def test_last_touch_before_qualification(spark):
    leads = spark.createDataFrame([("L1", jan(3)), ("L2", jan(3)), ("L3", None)], "LeadID string, first_qualified_at timestamp_ntz")
    actions = spark.createDataFrame(
        [(1, "L1", "a", "call", jan(1)), (2, "L1", None, "chat", jan(3)), (2, "L1", None, "chat", jan(3)), (3, "L1", "b", "call", jan(3, 1)),
         (4, "L1", "b", "call", None), (5, "L3", "b", "call", jan(1)), (6, None, "b", "call", jan(1))],
        "ActionID long, LeadID string, Agent string, ActionType string, ActionAt timestamp_ntz")
    assert normalized(last_touches(leads, actions).collect()) == normalized([
        ("L1", jan(3), 2, None, "chat", jan(3), 2), ("L2", jan(3), None, None, None, None, 0)])


def test_actions_on_unknown_leads_are_set_aside(spark, tmp_path):
    events = spark.createDataFrame(
        [("L1", "A", jan(1), "NEW", "a", 1, 1), ("L2", "A", jan(2), "NEW", None, 1, 1)],
        "LeadID string, StockCode string, InvoiceDate timestamp_ntz, Status string, AssignedAgent string, Calls int, Chats int")
    actions = spark.createDataFrame(
        [(1, "L1", "a", "call", None), (1, "L1", "a", "call", None), (2, "L1", None, "chat", jan(1)), (3, "L1", "a", "Call", jan(1)),
         (4, None, "a", "call", jan(1)), (5, "l1", "a", "call", jan(1))],
        "ActionID long, LeadID string, Agent string, ActionType string, ActionAt timestamp_ntz")
    gold = Warehouse(spark, str(tmp_path / "gold"))
    publish_with_actions(events, actions, gold)
    board = {r.LeadID: (r.TotalCalls, r.TotalChats, r.EngagementScore, r.rank) for r in gold.table("leaderboard").collect()}
    assert board == {"L1": (1, 1, 2, 1), "L2": (0, 0, 0, 2)}
    assert {r.ActionID for r in gold.table("unknown_lead_actions").collect()} == {4, 5}
    assert len(gold.runs()) == 1
