"""Neighbours and ranks that are found in parts equal those of plain windows, and large keys are spread."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.operators.history import EVENT_ORDER
from changeflow.operators.joins import keyed_join
from changeflow.operators.sequence import in_parts, ordered_neighbours
from changeflow.plans.gold import derive_lead_events
from changeflow.plans.silver import read
from tests.conftest import normalized


def _assert_neighbours_match(events):
    in_order = Window.partitionBy("LeadID").orderBy(F.col("InvoiceDate").asc_nulls_first(), F.col("StockCode").asc_nulls_first())
    plain = events.select("LeadID", "StockCode", F.lead("InvoiceDate").over(in_order), F.lag("StockCode").over(in_order),
                          F.lag(F.lit(1)).over(in_order).isNull(), F.lead(F.lit(1)).over(in_order).isNull())
    found = ordered_neighbours(events, "LeadID", EVENT_ORDER, next_cols=["InvoiceDate"], prev_cols=["StockCode"])
    found = found.select("LeadID", "StockCode", "_next_InvoiceDate", "_prev_StockCode", "_is_first", "_is_last")
    assert normalized(found.collect()) == normalized(plain.collect())


def _largest_share(events) -> float:
    """Of all rows, those in the largest part."""
    sizes = [r["count"] for r in in_parts(events, "LeadID", *EVENT_ORDER).groupBy("_part").count().collect()]
    return max(sizes) / sum(sizes)


def test_neighbours_equal_plain_window(spark, sf001):
    _assert_neighbours_match(derive_lead_events(spark, sf001).select("LeadID", "StockCode", "InvoiceDate"))


def _one_lead(spark, time: str):
    """Made-up events of one lead, 4000 rows of which one is very old."""
    return spark.range(4000).select(
        F.lit("L1").alias("LeadID"), F.format_string("P%05d", "id").alias("StockCode"),
        F.when(F.col("id") == 0, F.lit("0001-01-01 00:00:00")).otherwise(F.expr(time)).cast("timestamp_ntz").alias("InvoiceDate"))


def test_large_lead_with_one_very_old_row_is_spread(spark):
    events = _one_lead(spark, "cast(timestamp_seconds(1700000000 + id * 60) as string)")
    assert _largest_share(events) < 0.3  # of 8 parts
    _assert_neighbours_match(events)


def test_large_lead_without_times_is_spread(spark):
    events = _one_lead(spark, "cast(null as string)")
    assert _largest_share(events) < 0.3
    _assert_neighbours_match(events)


def test_missing_keys_are_one_key(spark):
    # Made-up events without a lead.
    _assert_neighbours_match(_one_lead(spark, "cast(null as string)").withColumn("LeadID", F.lit(None).cast("string")))


def test_keyed_join_matches_missing_keys_only_if_asked(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (None, "y")], "k int, w string")
    assert normalized(keyed_join(left, right, ["k"]).collect()) == normalized([(1, "a", "x")])
    assert keyed_join(left, right, ["k"], "left_anti").collect() == [(None, "b")]
    assert keyed_join(left, right, ["k"], null_safe=True).count() == 2
    assert keyed_join(left, left, ["k"], "left_semi", null_safe=True).columns == ["k", "v"]
