"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.sources.tables import work_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Later reads neither recompute ``df`` nor depend on executors that may be
    lost.  What was shuffled to make ``df`` leaves the executors' disks as soon
    as the table is written.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/stage"
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which the operator of a cluster scales with the data."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
