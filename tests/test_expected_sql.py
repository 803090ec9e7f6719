"""Every query with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from changeflow.plans import actions, corrections, gold, gold_feed, reports, sales, silver
from tests.conftest import assert_same_rows, duck

CASES = {
    "status_transitions": (reports.status_transitions, reports.STATUS_TRANSITIONS_SQL),
    "status_dwell_times": (reports.status_dwell_times, reports.STATUS_DWELL_TIMES_SQL),
    "reassignment_counts": (reports.reassignment_counts, reports.REASSIGNMENT_COUNTS_SQL),
    "time_to_qualified": (reports.time_to_qualified, reports.TIME_TO_QUALIFIED_SQL),
    "lead_funnel_by_month": (reports.lead_funnel_by_month, reports.LEAD_FUNNEL_BY_MONTH_SQL),
    "daily_lead_activity": (reports.daily_lead_activity, reports.DAILY_LEAD_ACTIVITY_SQL),
    "agent_backlog_by_day": (reports.agent_backlog_by_day, reports.AGENT_BACKLOG_SQL),
    "stale_open_leads": (reports.stale_open_leads, reports.STALE_OPEN_LEADS_SQL),
    "merge_feed_into_table": (silver.merge_feed_into_table, silver.SILVER_STATE_SQL),
    "upsert_lead_current": (gold.upsert_lead_current, gold.UPSERTED_LEAD_CURRENT_SQL),
    "overwrite_change_feed": (gold.overwrite_change_feed, gold.OVERWRITE_FEED_SQL),
    "keyed_change_diff": (gold.keyed_change_diff, gold.KEYED_SNAPSHOT_DIFF_SQL),
    "read_feed_from_version": (silver.read_feed_from_version, silver.FEED_FROM_VERSION_SQL),
    "feed_upsert_rows": (silver.feed_upsert_rows, silver.FEED_UPSERT_ROWS_SQL),
    "feed_next_cursor": (silver.feed_next_cursor, silver.NEXT_CURSOR_SQL),
    "silver_as_of_version": (silver.silver_as_of_version, silver.SILVER_AS_OF_VERSION_SQL),
    "silver_version_diff": (silver.silver_version_diff, silver.SILVER_VERSION_DIFF_SQL),
    "feed_change_summary": (silver.feed_change_summary, silver.FEED_CHANGE_SUMMARY_SQL),
    "derive_lead_events": (gold.derive_lead_events, gold.LEAD_EVENTS_SQL),
    "type_bronze_lines": (silver.type_bronze_lines, silver.TYPED_BRONZE_LINES_SQL),
    "parse_invoice_dates": (silver.parse_invoice_dates, silver.PARSED_INVOICE_DATES_SQL),
    "dedupe_invoice_lines": (silver.dedupe_invoice_lines, silver.DEDUPED_INVOICE_LINES_SQL),
    "quarantine_bad_lines": (silver.quarantine_bad_lines, silver.QUARANTINED_LINES_SQL),
    "raw_line_quality_report": (silver.raw_line_quality_report, silver.RAW_LINE_QUALITY_SQL),
    "duplicate_line_report": (silver.duplicate_line_report, silver.DUPLICATE_LINES_SQL),
    "late_line_report": (silver.late_line_report, silver.LATE_LINES_SQL),
    "lead_status_history": (gold.lead_status_history, gold.LEAD_STATUS_HISTORY_SQL),
    "lead_agent_history": (gold.lead_agent_history, gold.LEAD_AGENT_HISTORY_SQL),
    "repair_status_flags": (gold.repair_status_flags_job, gold.REPAIRED_STATUS_FLAGS_SQL),
    "repair_agent_flags": (gold.repair_agent_flags_job, gold.REPAIRED_AGENT_FLAGS_SQL),
    "splice_late_events": (gold.splice_late_events, gold.LEAD_STATUS_HISTORY_SQL),
    "status_as_of": (gold.status_as_of, gold.STATUS_AS_OF_SQL),
    "history_consistency_check": (gold.history_consistency_check, gold.HISTORY_CONSISTENCY_SQL),
    "snapshot_history_agreement": (gold.snapshot_history_agreement, gold.SNAPSHOT_HISTORY_DISAGREEMENT_SQL),
    "silver_from_bronze_feed": (silver.silver_from_bronze_feed, silver.SILVER_FROM_BRONZE_FEED_SQL),
    "silver_conformed_lines": (silver.silver_conformed_lines, silver.SILVER_CONFORMED_LINES_SQL),
    "silver_incremental_upsert": (silver.silver_incremental_upsert, silver.SILVER_FROM_BRONZE_FEED_SQL),
    "gold_refresh_from_silver_feed": (gold.gold_refresh_from_silver_feed, gold.CURRENT_SNAPSHOT_SQL),
    "gold_resume_after_stop": (gold.gold_resume_after_stop, gold.GOLD_CURSOR_AFTER_RESUME_SQL),
    "gold_refine_and_rank": (gold.gold_refine_and_rank, gold.LEADERBOARD_SQL),
    "gold_late_arrival_flags": (gold.gold_late_arrival_flags, gold.LATE_ARRIVAL_STATUS_FLAGS_SQL),
    "lead_sla_report": (gold.lead_sla_report, gold.SLA_REPORT_SQL),
    "leaderboard_top_k": (gold.leaderboard_top_k, gold.LEADERBOARD_TOP_100_SQL),
    "invoice_revenue": (reports.invoice_revenue, reports.INVOICE_REVENUE_SQL),
    "customer_revenue": (reports.customer_revenue, reports.CUSTOMER_REVENUE_SQL),
    "customer_rfm_scores": (reports.customer_rfm_scores, reports.CUSTOMER_RFM_SCORES_SQL),
    "customer_retention_by_cohort": (reports.customer_retention_by_cohort, reports.CUSTOMER_RETENTION_SQL),
    "silver_live_lines": (silver.silver_live_lines, silver.SILVER_LIVE_LINES_SQL),
    "country_monthly_revenue": (reports.country_monthly_revenue, reports.COUNTRY_MONTHLY_REVENUE_SQL),
    "product_returns": (reports.product_returns, reports.PRODUCT_RETURNS_SQL),
    "status_summary": (reports.status_summary, reports.STATUS_SUMMARY_SQL),
    "agent_workload": (reports.agent_workload, reports.AGENT_WORKLOAD_SQL),
    "agent_sla_summary": (reports.agent_sla_summary, reports.AGENT_SLA_SUMMARY_SQL),
    "monthly_breach_rate": (reports.monthly_breach_rate, reports.MONTHLY_BREACH_RATE_SQL),
    "customer_performance": (reports.customer_performance, reports.CUSTOMER_PERFORMANCE_SQL),
    "lead_engagement_leaderboard": (reports.lead_engagement_leaderboard,
                                    reports.LEAD_ENGAGEMENT_LEADERBOARD_SQL),
    "silver_delete_audit": (reports.silver_delete_audit, reports.SILVER_DELETE_AUDIT_SQL),
    "lead_reactivations": (reports.lead_reactivations, reports.LEAD_REACTIVATIONS_SQL),
    "return_sale_matches": (sales.return_sale_matches, sales.RETURN_SALE_MATCHES_SQL),
    "products_bought_together": (sales.products_bought_together, sales.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "agent_handover_latency": (actions.agent_handover_latency, actions.AGENT_HANDOVER_LATENCY_SQL),
    "qualification_attribution": (actions.qualification_attribution, actions.QUALIFICATION_ATTRIBUTION_SQL),
    "gold_refresh_with_actions": (actions.gold_refresh_with_actions, actions.GOLD_WITH_ACTIONS_SQL),
    "gold_change_feed": (gold_feed.gold_change_feed, gold_feed.GOLD_CHANGE_FEED_SQL),
    "next_product_offers": (sales.next_product_offers, sales.NEXT_PRODUCT_OFFERS_SQL),
    "silver_undo_commit": (corrections.silver_undo_commit, corrections.SILVER_UNDO_COMMIT_SQL),
    "bronze_to_silver_reconciliation": (silver.bronze_to_silver_reconciliation, silver.BRONZE_TO_SILVER_SQL),
}

SLOW = {"gold_replay_each_version": (gold.gold_replay_each_version, gold.GOLD_REPLAY_RUNS_SQL)}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, sf001, name):
    query, sql = CASES[name]
    df = query(spark, sf001)
    assert_same_rows(df, duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd_dir), duck(odd_dir).execute(sql).fetchall())


def test_replay_each_version_matches_expected_sql(spark, sf0001):
    query, sql = SLOW["gold_replay_each_version"]
    assert_same_rows(query(spark, sf0001), duck(sf0001).execute(sql).fetchall())
