"""Estimates stay within their stated bounds of brute-force exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from changeflow.plans import model, reports
from changeflow.plans.gold import derive_lead_events
from changeflow.plans.silver import read, silver_state


def _within_rank(values: list, v, p: float) -> bool:
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return v in values and at_most >= (p - 0.01) * n and below <= (p + 0.01) * n


def test_distinct_customers_by_country(spark, sf001):
    got = {r.Country: r for r in reports.approx_distinct_customers_by_country(spark, sf001).collect()}
    silver = silver_state(read(spark, sf001, "silver_feed"))
    exact = {r.Country: (r.c, r.n) for r in silver.groupBy("Country").agg(
        F.countDistinct("CustomerID").alias("c"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for country, (c, n) in exact.items():
        assert got[country].lines == n
        if c < 100:
            assert got[country].approx_customers == c
        else:
            assert abs(got[country].approx_customers - c) <= 0.05 * c


def test_score_percentiles(spark, sf001):
    row = reports.approx_score_percentiles(spark, sf001).first()
    scores = [r[0] for r in read(spark, sf001, "lead_current").select(
        (F.col("TotalCalls") + F.col("TotalChats")).alias("s")).where("s IS NOT NULL").collect()]
    assert row.rows == len(scores) and row.max_score == max(scores)
    for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert _within_rank(scores, v, p)


def test_gap_quantiles_by_agent(spark, sf001):
    rows = reports._sla_rows(spark, sf001).where(F.col("days_since_last_assign").isNotNull())
    groups: dict = {}
    for r in rows.select("AssignedAgent", "days_since_last_assign").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in reports.approx_gap_quantiles_by_agent(spark, sf001).collect():
        values = groups[r.AssignedAgent]
        assert r.measured == len(values)
        assert _within_rank(values, r.median_gap, 0.5) and _within_rank(values, r.p95_gap, 0.95)


def test_top_products(spark, sf001):
    got = {r.StockCode: r.approx_lines for r in reports.approx_top_products(spark, sf001).collect()}
    feed = read(spark, sf001, "bronze_feed").where("_change_type = 'insert' AND StockCode IS NOT NULL")
    counts = sorted((r[1] for r in feed.groupBy("StockCode").count().collect()), reverse=True)
    exact = {r[0]: r[1] for r in feed.groupBy("StockCode").count().collect()}
    c20 = counts[19]
    assert len(got) == 20
    assert all(code in got for code, n in exact.items() if n > 1.01 * c20)
    assert all(exact[code] >= 0.99 * c20 and abs(v - exact[code]) <= 0.01 * exact[code] for code, v in got.items())


def test_conversion_model_beats_chance_on_held_out_leads(spark, sf001):
    feats = model.lead_features(derive_lead_events(spark, sf001)).cache()
    fitted = model.train(feats)
    assert model.held_out_auc(fitted, feats) > 0.5
    scored = model.score(fitted, feats)
    open_leads = feats.where("is_open").count()
    assert scored.count() == open_leads
    assert scored.where((F.col("qualify_probability") < 0) | (F.col("qualify_probability") > 1)).count() == 0


def test_saved_model_scores_like_the_fitted_one(spark, sf0001, tmp_path):
    from pyspark.ml import PipelineModel
    path = str(tmp_path / "model")
    scored = model.lead_conversion_model(spark, sf0001, model_path=path)
    feats = model.lead_features(derive_lead_events(spark, sf0001))
    again = model.score(PipelineModel.load(path), feats)
    a = {r.LeadID: round(r.qualify_probability, 9) for r in scored.collect()}
    b = {r.LeadID: round(r.qualify_probability, 9) for r in again.collect()}
    assert a == b and len(a) > 0
