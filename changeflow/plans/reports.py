"""Reports over the silver state, lead events, the snapshot and the SLA rows.

Every report is a grouped aggregation with map-side partial aggregation, so
a hot lead, customer or country is reduced before any shuffle.  Revenue sums
Quantity x UnitPrice over rows where both are known, so returns (negative
quantities) reduce it and a group without priced rows has NULL revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.money import LINE_VALUE_SQL, line_value
from changeflow.operators.history import EVENT_ORDER, sla_report, status_history
from changeflow.operators.ranking import rank_by_score
from changeflow.operators.sequence import materialized, ordered_neighbours
from changeflow.plans.gold import (
    CURRENT_SNAPSHOT_SQL, LEADERBOARD_SQL, SLA_REPORT_SQL, current_snapshot, derive_lead_events, leaderboard,
)
from changeflow.plans.silver import LEAD_EVENTS_SQL_CTE, SILVER_STATE_SQL_CTE, read, silver_state

AS_OF_TIME = "2025-01-01 00:00:00"


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_state(read(spark, data_dir, "silver_feed"))


def _seconds_between(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(SECOND, `{start}`, `{end}`)")


# -- revenue --------------------------------------------------------------------


def revenue_kpis(silver: DataFrame, by: list[str] | tuple[str, ...] = ("InvoiceNo",)) -> DataFrame:
    """Per group of silver rows: line count, total quantity and revenue net of returns."""
    return silver.groupBy(*by).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("Quantity").cast("long").alias("total_quantity"),
        F.sum(line_value()).alias("revenue"),
    )


def invoice_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice: silver line count, total quantity and revenue net of returns."""
    return revenue_kpis(_silver(spark, data_dir), ["InvoiceNo"])


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer (unknown customers as one group): invoices, lines, revenue, returns, dates.

    Distinct invoices are counted after a (customer, invoice) pre-aggregation,
    so no aggregation buffer holds a customer's whole invoice set.
    """
    silver = _silver(spark, data_dir)
    per_invoice = silver.groupBy("CustomerID", "InvoiceNo").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(line_value()).alias("_revenue"),
        F.sum(F.when((F.col("Quantity") < 0) & F.col("UnitPrice").isNotNull(),
                     F.abs(line_value()))).alias("_returned"),
        F.min("InvoiceDate").alias("_first"),
        F.max("InvoiceDate").alias("_last"),
    )
    return per_invoice.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("_lines").cast("long").alias("lines"),
        F.sum("_revenue").alias("revenue"),
        F.coalesce(F.sum("_returned"), F.lit(0.0)).alias("returned_value"),
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
    )


SCORE_STEPS = 5


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known customers scored 1 (lowest fifth) to 5 by how recently, how often and for how much they bought.

    Equal values share a score, and an unknown value is the lowest.
    """
    customers = materialized(customer_revenue(spark, data_dir).where(F.col("CustomerID").isNotNull()).select(
        "CustomerID", "last_purchase", "invoices", F.round("revenue", 6).alias("revenue")))
    total = customers.count()
    # Ranks run downwards, so the negative value ranks each customer by the number below.
    since = F.expr("timestampdiff(MICROSECOND, last_purchase, timestamp_ntz'1970-01-01')")
    below = {"recency_score": F.coalesce(since.cast("double"), F.lit(float("inf"))),
             "frequency_score": -F.col("invoices"),
             "monetary_score": F.coalesce(-F.col("revenue"), F.lit(float("inf")))}
    scored = customers
    for name, value in below.items():
        scored = rank_by_score(scored, value, rank_col=name, dense_col="_dense").drop("_dense").withColumn(
            name, (1 + F.floor((F.col(name).cast("long") - 1) * SCORE_STEPS / total)).cast("int"))
    return scored


def customer_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers who buy again, by month of the first purchase and months since then."""
    return retention_by_cohort(_silver(spark, data_dir))


def retention_by_cohort(silver: DataFrame) -> DataFrame:
    """Per cohort month and months since: customers of the cohort, those who bought, and their share.

    Returns and lines without customer or date are no purchases.
    """
    month = F.trunc(F.to_date("InvoiceDate"), "month")
    bought = (silver.where("Quantity > 0 and CustomerID is not null and InvoiceDate is not null")
              .select("CustomerID", month.alias("month")).distinct())
    cohort = bought.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    buyers = materialized(bought.join(cohort, "CustomerID").groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("buyers")))
    # Every customer of a cohort bought in its first month.
    sizes = buyers.where("months_since = 0").select("cohort_month", F.col("buyers").alias("cohort_customers"))
    return buyers.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_customers", "buyers", (F.col("buyers") / F.col("cohort_customers")).alias("retention"))


def country_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (country, month of InvoiceDate): lines, distinct customers and revenue."""
    silver = _silver(spark, data_dir).where(F.col("InvoiceDate").isNotNull())
    silver = silver.withColumn("month", F.trunc(F.to_date("InvoiceDate"), "month"))
    per_customer = silver.groupBy("Country", "month", "CustomerID").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(line_value()).alias("_revenue"))
    return per_customer.groupBy("Country", "month").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.count("CustomerID").alias("customers"),
        F.sum("_revenue").alias("revenue"),
    )


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock code: sold and returned quantities, return lines and the share returned."""
    q = F.col("Quantity")
    out = _silver(spark, data_dir).groupBy("StockCode").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("sold_qty"),
        F.coalesce(F.sum(F.when(q < 0, -q.cast("long"))), F.lit(0)).cast("long").alias("returned_qty"),
        F.count(F.when(q < 0, 1)).alias("return_lines"),
    )
    return out.withColumn(
        "return_ratio",
        F.when(F.col("sold_qty") != 0, F.col("returned_qty") / F.col("sold_qty")))


def customer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known customers with lead, event and qualification counts, ranked by revenue.

    The rank compares revenue rounded half-up to cents, and to six places
    before, so that the order of addition can't tell equal customers apart;
    customers without revenue share the last rank.
    """
    ev = derive_lead_events(spark, data_dir).where(F.col("CustomerID").isNotNull())
    per_lead = ev.groupBy("CustomerID", "LeadID").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count(F.when(F.col("Status") == "QUALIFIED", 1)).alias("_qualified"),
        F.sum(F.col("Calls") + F.col("Chats")).alias("_engagement"),
        F.sum(line_value()).alias("_revenue"),
    )
    per_customer = per_lead.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("leads"),
        F.sum("_events").cast("long").alias("events"),
        F.sum("_qualified").cast("long").alias("qualified_events"),
        F.sum("_engagement").cast("long").alias("engagement"),
        F.sum("_revenue").alias("_exact"),
    )
    ranked = rank_by_score(materialized(per_customer), F.round(F.round("_exact", 6), 2), rank_col="revenue_rank",
                           dense_col="_dense")
    return ranked.select("CustomerID", "leads", "events", "qualified_events", "engagement",
                         F.col("_exact").alias("revenue"), "revenue_rank")


# -- lead activity --------------------------------------------------------------


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive (from, to) status pairs across all leads, with distinct leads."""
    ev = derive_lead_events(spark, data_dir).select("LeadID", "StockCode", "InvoiceDate", "Status")
    nb = ordered_neighbours(ev, "LeadID", EVENT_ORDER, next_cols=["Status"])
    pairs = nb.where(~F.col("_is_last")).select(
        "LeadID", F.col("Status").alias("from_status"), F.col("_next_Status").alias("to_status"))
    per_lead = pairs.groupBy("from_status", "to_status", "LeadID").agg(F.count(F.lit(1)).alias("_n"))
    return per_lead.groupBy("from_status", "to_status").agg(
        F.sum("_n").cast("long").alias("pairs"), F.count(F.lit(1)).alias("leads"))


def status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (lead, status): intervals, closed intervals and whole seconds spent in closed ones."""
    hist = status_history(derive_lead_events(spark, data_dir))
    closed = F.col("StatusStartDate").isNotNull() & F.col("StatusEndDate").isNotNull()
    return hist.groupBy("LeadID", "Status").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count(F.when(closed, 1)).alias("closed_intervals"),
        F.coalesce(F.sum(F.when(closed, _seconds_between("StatusStartDate", "StatusEndDate"))),
                   F.lit(0)).cast("long").alias("dwell_seconds"),
    )


def reassignment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lead: events, distinct agents, agent changes between events, first and last agent."""
    ev = derive_lead_events(spark, data_dir).select("LeadID", "StockCode", "InvoiceDate", "AssignedAgent")
    nb = ordered_neighbours(ev, "LeadID", EVENT_ORDER, next_cols=["AssignedAgent"])
    changed = ~F.col("_is_last") & ~F.col("AssignedAgent").eqNullSafe(F.col("_next_AssignedAgent"))
    order = F.struct("InvoiceDate", "StockCode")
    per_agent = nb.groupBy("LeadID", "AssignedAgent").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count(F.when(changed, 1)).alias("_changes"),
        F.min(order).alias("_first"), F.max(order).alias("_last"),
    )
    first = F.struct(F.col("_first"), F.col("AssignedAgent"))
    last = F.struct(F.col("_last"), F.col("AssignedAgent"))
    return per_agent.groupBy("LeadID").agg(
        F.sum("_events").cast("long").alias("events"),
        F.count("AssignedAgent").alias("agents"),
        F.sum("_changes").cast("long").alias("reassignments"),
        F.min(first)["AssignedAgent"].alias("first_agent"),
        F.max(last)["AssignedAgent"].alias("last_agent"),
    )


def _lead_firsts(ev: DataFrame) -> DataFrame:
    return ev.groupBy("LeadID").agg(
        F.min("InvoiceDate").alias("first_event_at"),
        F.min(F.when(F.col("Status") == "QUALIFIED", F.col("InvoiceDate"))).alias("first_qualified_at"),
    )


def time_to_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lead: first event time, first qualified event time and whole seconds between."""
    firsts = _lead_firsts(derive_lead_events(spark, data_dir))
    return firsts.withColumn("seconds_to_qualify",
                             _seconds_between("first_event_at", "first_qualified_at"))


def lead_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first contact: leads, leads ever qualified and leads qualified now."""
    ev = derive_lead_events(spark, data_dir)
    per_lead = ev.groupBy("LeadID").agg(
        F.min("InvoiceDate").alias("_first"),
        F.max(F.when(F.col("Status") == "QUALIFIED", 1).otherwise(0)).alias("_ever"),
        F.max_by(F.col("Status"), F.struct("InvoiceDate", "StockCode")).alias("_now"),
    )
    per_lead = per_lead.where(F.col("_first").isNotNull())
    return per_lead.groupBy(F.trunc(F.to_date("_first"), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.sum("_ever").cast("long").alias("ever_qualified"),
        F.count(F.when(F.col("_now") == "QUALIFIED", 1)).alias("qualified_now"),
    )


def daily_lead_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day: events, distinct leads, qualified events and leads first seen that day."""
    ev = derive_lead_events(spark, data_dir).where(F.col("InvoiceDate").isNotNull())
    ev = ev.withColumn("day", F.to_date("InvoiceDate"))
    per_lead_day = ev.groupBy("day", "LeadID").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count(F.when(F.col("Status") == "QUALIFIED", 1)).alias("_qualified"))
    first_day = ev.groupBy("LeadID").agg(F.min("day").alias("day"))
    new_leads = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("new_leads"))
    days = per_lead_day.groupBy("day").agg(
        F.sum("_events").cast("long").alias("events"),
        F.count(F.lit(1)).alias("leads"),
        F.sum("_qualified").cast("long").alias("qualified_events"))
    return days.join(new_leads, "day", "left").select(
        "day", "events", "leads", "qualified_events",
        F.coalesce("new_leads", F.lit(0)).cast("long").alias("new_leads"))


def agent_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and qualified leads that each agent holds at the end of every day with events, to plan staffing."""
    return backlog_by_day(derive_lead_events(spark, data_dir))


def backlog_by_day(events: DataFrame) -> DataFrame:
    """Per day and agent (NULL: unassigned), the leads held by status after the day's last event.

    A lead adds one where its day's last event puts it and takes one from where
    it stood before, so running sums over agents and days give the standing
    leads without repeating every lead on every day.  Undated events don't count.
    """
    ends = (events.where(F.col("InvoiceDate").isNotNull()).groupBy("LeadID", F.to_date("InvoiceDate").alias("day"))
            .agg(F.max_by(F.struct("Status", "AssignedAgent"), F.struct(*EVENT_ORDER)).alias("held")).select("LeadID", "day", "held.*"))
    moves = ordered_neighbours(ends, "LeadID", ["day"], prev_cols=["Status", "AssignedAgent"]).select("day", F.inline(F.array(
        F.struct("AssignedAgent", "Status", F.lit(1).alias("n")),
        F.struct(F.col("_prev_AssignedAgent").alias("AssignedAgent"), F.col("_prev_Status").alias("Status"),
                 F.when(F.col("_is_first"), 0).otherwise(-1).alias("n")))))
    changes = materialized(moves.groupBy("day", "AssignedAgent").agg(*[
        F.coalesce(F.sum(F.when(F.col("Status") == status, F.col("n"))), F.lit(0)).alias(name)
        for status, name in (("NEW", "new_leads"), ("QUALIFIED", "qualified_leads"))]))
    last_day = changes.agg(F.max("day")).first()[0]
    so_far = Window.partitionBy("AssignedAgent").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), F.lit(last_day).cast("date"))
    standing = changes.select("day", until.alias("until"), "AssignedAgent",
                              *[F.sum(c).over(so_far).alias(c) for c in ("new_leads", "qualified_leads")])
    return (standing.where("new_leads + qualified_leads > 0")
            .withColumn("day", F.explode(F.sequence("day", "until"))).join(changes.select("day").distinct(), "day", "left_semi")
            .select("day", "AssignedAgent", "new_leads", "qualified_leads"))


def stale_open_leads(spark: SparkSession, data_dir: str, at: str = AS_OF_TIME,
                     idle_days: int = 30) -> DataFrame:
    """Leads still NEW whose last activity is more than ``idle_days`` before ``at``."""
    t = F.lit(at).cast("timestamp_ntz")
    current = read(spark, data_dir, "lead_current")
    stale = current.where((F.col("CurrentStatus") == "NEW") & F.col("LastUpdatedAt").isNotNull()
                          & (F.col("LastUpdatedAt") < t - F.expr(f"INTERVAL {idle_days} DAYS")))
    return stale.select(
        "LeadID", "CurrentAgent", "LastUpdatedAt",
        F.floor(F.expr("timestampdiff(SECOND, LastUpdatedAt, TIMESTAMP_NTZ'" + at + "')") / 86400)
        .cast("int").alias("idle_days"))


# -- snapshot and SLA summaries ---------------------------------------------------


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current status: lead count and call and chat totals."""
    return read(spark, data_dir, "lead_current").groupBy("CurrentStatus").agg(
        F.count(F.lit(1)).alias("leads"),
        F.sum("TotalCalls").cast("long").alias("total_calls"),
        F.sum("TotalChats").cast("long").alias("total_chats"))


def agent_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current agent (unassigned as one group): leads, qualified leads, engagement, last activity."""
    return read(spark, data_dir, "lead_current").groupBy("CurrentAgent").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(F.col("CurrentStatus") == "QUALIFIED", 1)).alias("qualified_leads"),
        F.sum(F.col("TotalCalls") + F.col("TotalChats")).cast("long").alias("engagement"),
        F.max("LastUpdatedAt").alias("last_activity"))


def _sla_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla_report(read(spark, data_dir, "agent_history"))


def agent_sla_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assigned agent: SLA breaches, passes, unmeasured rows and the longest gap."""
    return _sla_rows(spark, data_dir).groupBy("AssignedAgent").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("SLA_breach"), 1)).alias("breaches"),
        F.count(F.when(~F.col("SLA_breach"), 1)).alias("passes"),
        F.count(F.when(F.col("SLA_breach").isNull(), 1)).alias("unmeasured"),
        F.max("days_since_last_assign").alias("max_gap_days"))


def monthly_breach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of assignment: measured gaps, breaches and the breach share."""
    rows = _sla_rows(spark, data_dir).where(F.col("SLA_breach").isNotNull())
    out = rows.groupBy(F.trunc(F.to_date("AssignmentStartDate"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("measured"),
        F.count(F.when(F.col("SLA_breach"), 1)).alias("breaches"))
    return out.withColumn("breach_rate", F.col("breaches") / F.col("measured"))


# -- estimates ----------------------------------------------------------------------

# Customers kept per country sketch, as a power of two; up to so many are counted exactly.
SKETCH_SIZE_LOG2 = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct known customers per country from a theta sketch, with exact line counts."""
    return distinct_customers(_silver(spark, data_dir))


def distinct_customers(silver: DataFrame) -> DataFrame:
    """Per country of silver rows: estimated distinct known customers and the number of lines."""
    sketch = F.theta_sketch_agg("CustomerID", SKETCH_SIZE_LOG2)
    return silver.groupBy("Country").agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("approx_customers"), F.count(F.lit(1)).alias("lines"))


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """p50, p90 and p99 of the snapshot's engagement score from a quantile sketch."""
    score = F.col("TotalCalls") + F.col("TotalChats")
    current = read(spark, data_dir, "lead_current").select(score.alias("s")).where(F.col("s").isNotNull())
    q = F.percentile_approx("s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return current.agg(q.alias("q"), F.max("s").alias("max_score"), F.count(F.lit(1)).alias("rows")).select(
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"), F.col("max_score").cast("long").alias("max_score"),
        "rows")


def approx_gap_quantiles_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th-percentile reassignment gap in days per agent, from a quantile sketch."""
    rows = _sla_rows(spark, data_dir).where(F.col("days_since_last_assign").isNotNull())
    q = F.percentile_approx("days_since_last_assign", [0.5, 0.95], QUANTILE_ACCURACY)
    return rows.groupBy("AssignedAgent").agg(F.count(F.lit(1)).alias("measured"), q.alias("q")).select(
        "AssignedAgent", "measured",
        F.col("q")[0].cast("int").alias("median_gap"), F.col("q")[1].cast("int").alias("p95_gap"))


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` stock codes with the most inserted bronze feed lines.

    Counts are reduced map-side per code and the top ``k`` is taken per
    partition before a final merge, so only ``k`` rows per partition move.
    """
    feed = read(spark, data_dir, "bronze_feed")
    counts = (feed.where((F.col("_change_type") == "insert") & F.col("StockCode").isNotNull())
              .groupBy("StockCode").agg(F.count(F.lit(1)).alias("_n")))
    top = counts.orderBy(F.col("_n").desc(), F.col("StockCode")).limit(k)
    return top.select("StockCode", F.col("_n").cast("double").alias("approx_lines"))


def current_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lead snapshot computed straight from the silver feed (no stored state)."""
    return current_snapshot(derive_lead_events(spark, data_dir))


def lead_engagement_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which leads are most engaged, with their current status and agent.

    The snapshot is derived from the whole silver feed and ranked globally by
    EngagementScore (calls plus chats).
    """
    return leaderboard(materialized(current_from_feed(spark, data_dir)))


def silver_delete_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines deleted upstream after their last upsert, which silver still keeps.

    Silver ignores deletes, so a line removed from bronze stays; this lists
    each such (InvoiceNo, StockCode) with its last upsert and last delete
    version, from one grouped pass over the bronze feed.
    """
    feed = read(spark, data_dir, "bronze_feed").where(F.col("InvoiceNo").isNotNull())
    v = F.col("_commit_version")
    per_key = feed.groupBy("InvoiceNo", "StockCode").agg(
        F.max(F.when(F.col("_change_type").isin("insert", "update_postimage"), v)).alias("last_upsert_version"),
        F.max(F.when(F.col("_change_type") == "delete", v)).alias("last_delete_version"),
    )
    return per_key.where(F.col("last_upsert_version").isNotNull()
                         & (F.col("last_delete_version") > F.col("last_upsert_version")))


REACTIVATION_DAYS = 3


def lead_reactivations(spark: SparkSession, data_dir: str, idle_days: int = REACTIVATION_DAYS) -> DataFrame:
    """Per month: lead events that came more than ``idle_days`` after the lead's previous dated event.

    Counts such reactivations, the distinct leads reactivated and how many of
    the returning events were qualified.
    """
    ev = derive_lead_events(spark, data_dir).where(F.col("InvoiceDate").isNotNull()).select(
        "LeadID", "StockCode", "InvoiceDate", "Status")
    nb = ordered_neighbours(ev, "LeadID", EVENT_ORDER, prev_cols=["InvoiceDate"])
    back = nb.where(F.col("_prev_InvoiceDate").isNotNull()
                    & (F.col("InvoiceDate") > F.col("_prev_InvoiceDate") + F.expr(f"INTERVAL {idle_days} DAYS")))
    per_lead = back.groupBy(F.trunc(F.to_date("InvoiceDate"), "month").alias("month"), "LeadID").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("Status") == "QUALIFIED", 1)).alias("_q"))
    return per_lead.groupBy("month").agg(
        F.sum("_n").cast("long").alias("reactivations"), F.count(F.lit(1)).alias("leads"),
        F.sum("_q").cast("long").alias("qualified"))


# -- expected-result SQL (DuckDB, tables as views under their names) -------------------


_EVENT_ASC = "InvoiceDate ASC NULLS FIRST, StockCode ASC NULLS FIRST"
_EVENT_DESC = "InvoiceDate DESC NULLS LAST, StockCode DESC NULLS LAST"


def _whole_seconds(start: str, end: str) -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 1000000.0) AS BIGINT)"


INVOICE_REVENUE_SQL = "WITH " + SILVER_STATE_SQL_CTE + """
SELECT InvoiceNo, count(*) AS line_count, CAST(sum(Quantity) AS BIGINT) AS total_quantity,
       CAST(sum(LINE_VALUE) AS DOUBLE) AS revenue
FROM silver_state GROUP BY InvoiceNo
"""
INVOICE_REVENUE_SQL = INVOICE_REVENUE_SQL.replace("LINE_VALUE", LINE_VALUE_SQL)

CUSTOMER_REVENUE_SQL = "WITH " + SILVER_STATE_SQL_CTE + """
SELECT CustomerID, count(DISTINCT InvoiceNo) AS invoices, count(*) AS lines,
       CAST(sum(LINE_VALUE) AS DOUBLE) AS revenue,
       COALESCE(CAST(sum(abs(LINE_VALUE)) FILTER (WHERE Quantity < 0 AND UnitPrice IS NOT NULL) AS DOUBLE), 0.0)
         AS returned_value,
       min(InvoiceDate) AS first_purchase, max(InvoiceDate) AS last_purchase
FROM silver_state GROUP BY CustomerID
"""
CUSTOMER_REVENUE_SQL = CUSTOMER_REVENUE_SQL.replace("LINE_VALUE", LINE_VALUE_SQL)

CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (SELECT CustomerID, last_purchase, invoices, round(revenue, 6) AS revenue FROM ({CUSTOMER_REVENUE_SQL})
           WHERE CustomerID IS NOT NULL)
SELECT CustomerID, last_purchase, invoices, revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""

CUSTOMER_RETENTION_SQL = "WITH " + SILVER_STATE_SQL_CTE + """,
p AS (SELECT CustomerID, date_trunc('month', InvoiceDate) AS m, min(date_trunc('month', InvoiceDate)) OVER (PARTITION BY CustomerID) AS c
      FROM silver_state WHERE Quantity > 0 AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL),
sizes AS (SELECT c, count(DISTINCT CustomerID) AS n FROM p GROUP BY c)
SELECT CAST(c AS DATE) AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since,
       any_value(n) AS cohort_customers, count(DISTINCT CustomerID) AS buyers, count(DISTINCT CustomerID) / any_value(n) AS retention
FROM p JOIN sizes USING (c) GROUP BY c, m
"""

COUNTRY_MONTHLY_REVENUE_SQL = "WITH " + SILVER_STATE_SQL_CTE + """
SELECT Country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, count(*) AS lines,
       count(DISTINCT CustomerID) AS customers, CAST(sum(LINE_VALUE) AS DOUBLE) AS revenue
FROM silver_state WHERE InvoiceDate IS NOT NULL GROUP BY ALL
"""
COUNTRY_MONTHLY_REVENUE_SQL = COUNTRY_MONTHLY_REVENUE_SQL.replace("LINE_VALUE", LINE_VALUE_SQL)

PRODUCT_RETURNS_SQL = "WITH " + SILVER_STATE_SQL_CTE + """
SELECT StockCode, sold_qty, returned_qty, return_lines,
       CASE WHEN sold_qty <> 0 THEN returned_qty / sold_qty END AS return_ratio
FROM (SELECT StockCode,
             CAST(COALESCE(sum(Quantity) FILTER (WHERE Quantity > 0), 0) AS BIGINT) AS sold_qty,
             CAST(COALESCE(sum(-CAST(Quantity AS BIGINT)) FILTER (WHERE Quantity < 0), 0) AS BIGINT) AS returned_qty,
             count(*) FILTER (WHERE Quantity < 0) AS return_lines
      FROM silver_state GROUP BY StockCode)
"""

CUSTOMER_PERFORMANCE_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + """,
c AS (SELECT CustomerID, count(DISTINCT LeadID) AS leads, count(*) AS events,
             count(*) FILTER (WHERE Status = 'QUALIFIED') AS qualified_events,
             CAST(sum(Calls + Chats) AS BIGINT) AS engagement, sum(LINE_VALUE) AS exact
      FROM lead_events WHERE CustomerID IS NOT NULL GROUP BY CustomerID)
SELECT CustomerID, leads, events, qualified_events, engagement, CAST(exact AS DOUBLE) AS revenue,
       CAST(rank() OVER (ORDER BY round(round(exact, 6), 2) DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM c
"""
CUSTOMER_PERFORMANCE_SQL = CUSTOMER_PERFORMANCE_SQL.replace("LINE_VALUE", LINE_VALUE_SQL)

STATUS_TRANSITIONS_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + f""",
p AS (SELECT LeadID, Status AS from_status,
             lead(Status) OVER (PARTITION BY LeadID ORDER BY {_EVENT_ASC}) AS to_status,
             row_number() OVER (PARTITION BY LeadID ORDER BY {_EVENT_DESC}) = 1 AS is_last
      FROM lead_events)
SELECT from_status, to_status, count(*) AS pairs, count(DISTINCT LeadID) AS leads
FROM p WHERE NOT is_last GROUP BY from_status, to_status
"""

STATUS_DWELL_TIMES_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + f""",
h AS (SELECT LeadID, Status, InvoiceDate AS s,
             lead(InvoiceDate) OVER (PARTITION BY LeadID ORDER BY {_EVENT_ASC}) AS e
      FROM lead_events)
SELECT LeadID, Status, count(*) AS intervals,
       count(*) FILTER (WHERE s IS NOT NULL AND e IS NOT NULL) AS closed_intervals,
       CAST(COALESCE(sum({_whole_seconds("s", "e")}) FILTER (WHERE s IS NOT NULL AND e IS NOT NULL), 0) AS BIGINT)
         AS dwell_seconds
FROM h GROUP BY LeadID, Status
"""

REASSIGNMENT_COUNTS_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + f""",
h AS (SELECT LeadID, AssignedAgent,
             lead(AssignedAgent) OVER (PARTITION BY LeadID ORDER BY {_EVENT_ASC}) AS next_agent,
             row_number() OVER (PARTITION BY LeadID ORDER BY {_EVENT_DESC}) AS rn_desc,
             row_number() OVER (PARTITION BY LeadID ORDER BY {_EVENT_ASC}) AS rn_asc
      FROM lead_events)
SELECT LeadID, count(*) AS events, count(DISTINCT AssignedAgent) AS agents,
       count(*) FILTER (WHERE rn_desc > 1 AND AssignedAgent IS DISTINCT FROM next_agent) AS reassignments,
       max(AssignedAgent) FILTER (WHERE rn_asc = 1) AS first_agent,
       max(AssignedAgent) FILTER (WHERE rn_desc = 1) AS last_agent
FROM h GROUP BY LeadID
"""

TIME_TO_QUALIFIED_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + f""",
f AS (SELECT LeadID, min(InvoiceDate) AS first_event_at,
             min(InvoiceDate) FILTER (WHERE Status = 'QUALIFIED') AS first_qualified_at
      FROM lead_events GROUP BY LeadID)
SELECT *, {_whole_seconds("first_event_at", "first_qualified_at")} AS seconds_to_qualify FROM f
"""

LEAD_FUNNEL_BY_MONTH_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + f""",
l AS (SELECT LeadID, min(InvoiceDate) AS first_at, bool_or(Status = 'QUALIFIED') AS ever FROM lead_events
      GROUP BY LeadID),
n AS (SELECT LeadID, Status AS now FROM (
        SELECT *, row_number() OVER (PARTITION BY LeadID ORDER BY {_EVENT_DESC}) AS _rn FROM lead_events)
      WHERE _rn = 1)
SELECT CAST(date_trunc('month', first_at) AS DATE) AS cohort_month, count(*) AS leads,
       count(*) FILTER (WHERE ever) AS ever_qualified, count(*) FILTER (WHERE now = 'QUALIFIED') AS qualified_now
FROM l JOIN n USING (LeadID) WHERE first_at IS NOT NULL GROUP BY cohort_month
"""

DAILY_LEAD_ACTIVITY_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + """,
e AS (SELECT *, CAST(InvoiceDate AS DATE) AS day FROM lead_events WHERE InvoiceDate IS NOT NULL),
f AS (SELECT LeadID, min(day) AS day FROM e GROUP BY LeadID),
nl AS (SELECT day, count(*) AS new_leads FROM f GROUP BY day)
SELECT day, count(*) AS events, count(DISTINCT LeadID) AS leads,
       count(*) FILTER (WHERE Status = 'QUALIFIED') AS qualified_events,
       CAST(COALESCE(max(nl.new_leads), 0) AS BIGINT) AS new_leads
FROM e LEFT JOIN nl USING (day) GROUP BY day
"""

AGENT_BACKLOG_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + f""",
ends AS (
  SELECT LeadID, Status, AssignedAgent, CAST(InvoiceDate AS DATE) AS since,
         lead(CAST(InvoiceDate AS DATE)) OVER (PARTITION BY LeadID ORDER BY {_EVENT_ASC}) AS until
  FROM lead_events WHERE InvoiceDate IS NOT NULL),
days AS (SELECT DISTINCT since AS day FROM ends)
SELECT day, AssignedAgent, count(*) FILTER (WHERE Status = 'NEW') AS new_leads,
       count(*) FILTER (WHERE Status = 'QUALIFIED') AS qualified_leads
FROM days JOIN ends ON day >= since AND (until IS NULL OR day < until) GROUP BY day, AssignedAgent
"""

STALE_OPEN_LEADS_SQL = """
SELECT LeadID, CurrentAgent, LastUpdatedAt,
       CAST(trunc((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(LastUpdatedAt)) / 86400000000.0) AS INTEGER)
         AS idle_days
FROM lead_current
WHERE CurrentStatus = 'NEW' AND LastUpdatedAt IS NOT NULL
  AND LastUpdatedAt < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY
"""

STATUS_SUMMARY_SQL = """
SELECT CurrentStatus, count(*) AS leads, CAST(sum(TotalCalls) AS BIGINT) AS total_calls,
       CAST(sum(TotalChats) AS BIGINT) AS total_chats
FROM lead_current GROUP BY CurrentStatus
"""

AGENT_WORKLOAD_SQL = """
SELECT CurrentAgent, count(*) AS leads, count(*) FILTER (WHERE CurrentStatus = 'QUALIFIED') AS qualified_leads,
       CAST(sum(TotalCalls + TotalChats) AS BIGINT) AS engagement, max(LastUpdatedAt) AS last_activity
FROM lead_current GROUP BY CurrentAgent
"""

AGENT_SLA_SUMMARY_SQL = "WITH s AS (" + SLA_REPORT_SQL + """)
SELECT AssignedAgent, count(*) AS rows, count(*) FILTER (WHERE SLA_breach) AS breaches,
       count(*) FILTER (WHERE NOT SLA_breach) AS passes, count(*) FILTER (WHERE SLA_breach IS NULL) AS unmeasured,
       max(days_since_last_assign) AS max_gap_days
FROM s GROUP BY AssignedAgent
"""

MONTHLY_BREACH_RATE_SQL = "WITH s AS (" + SLA_REPORT_SQL + """)
SELECT CAST(date_trunc('month', AssignmentStartDate) AS DATE) AS month, count(*) AS measured,
       count(*) FILTER (WHERE SLA_breach) AS breaches,
       count(*) FILTER (WHERE SLA_breach) / count(*) AS breach_rate
FROM s WHERE SLA_breach IS NOT NULL GROUP BY month
"""

LEAD_ENGAGEMENT_LEADERBOARD_SQL = "WITH lead_current AS (" + CURRENT_SNAPSHOT_SQL + ") " + LEADERBOARD_SQL

SILVER_DELETE_AUDIT_SQL = """
SELECT InvoiceNo, StockCode,
       max(_commit_version) FILTER (WHERE _change_type IN ('insert', 'update_postimage')) AS last_upsert_version,
       max(_commit_version) FILTER (WHERE _change_type = 'delete') AS last_delete_version
FROM bronze_feed WHERE InvoiceNo IS NOT NULL
GROUP BY InvoiceNo, StockCode
HAVING last_upsert_version IS NOT NULL AND last_delete_version > last_upsert_version
"""

LEAD_REACTIVATIONS_SQL = "WITH " + LEAD_EVENTS_SQL_CTE + f""",
d AS (SELECT LeadID, InvoiceDate, Status,
             lag(InvoiceDate) OVER (PARTITION BY LeadID ORDER BY {_EVENT_ASC}) AS prev
      FROM lead_events WHERE InvoiceDate IS NOT NULL)
SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, count(*) AS reactivations,
       count(DISTINCT LeadID) AS leads, count(*) FILTER (WHERE Status = 'QUALIFIED') AS qualified
FROM d WHERE prev IS NOT NULL AND InvoiceDate > prev + INTERVAL 3 DAY
GROUP BY month
"""
