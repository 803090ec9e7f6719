"""Physical plans stay on the JVM and never move lead- or line-level rows into one task."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.plans import gold, reports, silver

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

QUERIES = [
    silver.type_bronze_lines, silver.dedupe_invoice_lines, silver.merge_feed_into_table,
    silver.silver_version_diff, silver.late_line_report, gold.lead_status_history,
    gold.history_consistency_check, gold.snapshot_history_agreement, gold.status_as_of,
    reports.status_transitions, reports.reassignment_counts, reports.customer_revenue,
    reports.lead_engagement_leaderboard, reports.customer_performance, reports.daily_lead_activity,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_task_exchanges(plan: str) -> list[str]:
    """Exchanges into one task, but for those of an aggregate with one row per task or numbered part."""
    lines = plan.split("\n")
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            source = next((x for x in lines[i + 1:] if "Aggregate(" in x or "Scan" in x or "Exchange" in x), "")
            if not re.search(r"Aggregate\(keys?=\[(_part#\d+)?\]", source):
                found.append(line)
    return found


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_single_task_rows(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not single_task_exchanges(plan)


def test_a_global_window_over_all_leads_is_noticed(spark, sf0001):
    leads = silver.read(spark, sf0001, "lead_current")
    ranked = leads.withColumn("rank", F.rank().over(Window.orderBy(F.desc("TotalCalls"))))
    assert single_task_exchanges(_plan(ranked))
    per_lead = leads.groupBy("LeadID").count().withColumn("rank", F.rank().over(Window.orderBy("count")))
    assert single_task_exchanges(_plan(per_lead))


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(silver.read_feed_from_version(spark, sf0001))
    assert "GreaterThanOrEqual(_commit_version,9)" in plan
    plan = _plan(reports.stale_open_leads(spark, sf0001))
    assert "ReadSchema: struct<LeadID:string,CurrentStatus:string,CurrentAgent:string,LastUpdatedAt:timestamp_ntz>" in plan
