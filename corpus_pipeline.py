"""From raw documents to packed training sequences, one stored table per stage.

Documents of poor quality go first, so that later stages have less to do.  Of
near copies one stays, documents that hold benchmark items go, secrets are
masked in place, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import contamination, near_copies, packing, quality, secrets
from changeflow.llm.staging import documents, staged


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose labelled neighbours speak for them."""
    model = quality.learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return (quality.with_quality(docs, model, "_score").where(F.col("_score") >= quality.ACCEPTED_SCORE)
            .select(*docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and n_chars brought up to date."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_layout(docs)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("contamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
