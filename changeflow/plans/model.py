"""Predict from a lead's early events whether it ends QUALIFIED, and score open leads.

Features come from each lead's events in its first ``early_days`` days after
its first dated event: event count, qualified share, quantities, prices,
line value, distinct products, whether the customer is known and how many
agents were involved.  The label is the status of the lead's last event.
Only leads whose history runs past the early window are used for training,
so the label is never part of the features.  Leads are split into training
and held-out sets by a hash of LeadID, so the split is stable across runs.

Everything is grouped aggregation and one join, and the model is Spark ML's logistic regression, trained across the
cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.joins import keyed_join
from changeflow.operators.sequence import materialized
from changeflow.plans.gold import derive_lead_events
from changeflow.sources.tables import work_root

FEATURES = ["early_events", "early_qualified_share", "early_quantity", "early_mean_price",
            "early_value", "early_products", "known_customer", "early_agents", "early_returns"]
EARLY_DAYS = 7
HELD_OUT_PERCENT = 20


def lead_features(events: DataFrame, early_days: int = EARLY_DAYS) -> DataFrame:
    """One row per lead with a dated event: early-window features, label and openness."""
    dated = events.where(F.col("InvoiceDate").isNotNull())
    last = F.struct("InvoiceDate", "StockCode")
    per_lead = events.groupBy("LeadID").agg(
        F.min("InvoiceDate").alias("_first"),
        F.max("InvoiceDate").alias("_last"),
        F.max_by("Status", last).alias("final_status"),
    ).where(F.col("_first").isNotNull())
    early = keyed_join(dated, per_lead.select("LeadID", "_first"), ["LeadID"], "inner").where(
        F.col("InvoiceDate") <= F.col("_first") + F.expr(f"INTERVAL {early_days} DAYS"))
    q = F.col("Quantity")
    feats = early.groupBy("LeadID").agg(
        F.count(F.lit(1)).cast("double").alias("early_events"),
        F.avg(F.when(F.col("Status") == "QUALIFIED", 1.0).otherwise(0.0)).alias("early_qualified_share"),
        F.coalesce(F.sum(q), F.lit(0)).cast("double").alias("early_quantity"),
        F.coalesce(F.avg("UnitPrice"), F.lit(0.0)).alias("early_mean_price"),
        F.coalesce(F.sum(q * F.col("UnitPrice")), F.lit(0.0)).alias("early_value"),
        F.approx_count_distinct("StockCode").cast("double").alias("early_products"),
        F.max(F.when(F.col("CustomerID").isNotNull(), 1.0).otherwise(0.0)).alias("known_customer"),
        F.approx_count_distinct("AssignedAgent").cast("double").alias("early_agents"),
        F.count(F.when(q < 0, 1)).cast("double").alias("early_returns"),
    )
    out = feats.join(per_lead, "LeadID")
    return out.select(
        "LeadID", *FEATURES,
        (F.col("final_status") == "QUALIFIED").cast("double").alias("label"),
        (F.col("_last") > F.col("_first") + F.expr(f"INTERVAL {early_days} DAYS")).alias("beyond_early"),
        (F.col("final_status") == "NEW").alias("is_open"),
        (F.pmod(F.xxhash64("LeadID"), F.lit(100)) < HELD_OUT_PERCENT).alias("held_out"),
    )


def train(features: DataFrame) -> PipelineModel:
    """Fit scaler and logistic regression on training leads whose history passes the early window."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(features.where(F.col("beyond_early") & ~F.col("held_out")))


def held_out_auc(model: PipelineModel, features: DataFrame) -> float:
    """Area under the ROC curve on held-out leads whose history passes the early window."""
    test = model.transform(features.where(F.col("beyond_early") & F.col("held_out")))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of ending QUALIFIED for every lead still open (final status NEW)."""
    scored = model.transform(features.where(F.col("is_open")))
    p = vector_to_array("probability")[1]
    return scored.select("LeadID", *FEATURES, p.alias("qualify_probability"),
                         (p >= 0.5).alias("predicted_qualified"))


def lead_conversion_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on the silver feed's leads and return scored open leads.

    The fitted pipeline is saved to ``model_path`` (a fresh folder under the
    session's checkpoint folder by default) so it can be loaded with
    ``PipelineModel.load`` to score later leads without refitting.
    """
    feats = materialized(lead_features(derive_lead_events(spark, data_dir)))
    model = train(feats)
    model.write().save(model_path or f"{work_root(spark)}/conversion_model")
    return score(model, feats)
