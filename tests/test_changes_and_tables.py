"""Change feeds, upserts and published tables on a two-version keyed table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changeflow.operators.changes import (
    diff_changes, keep_upserts, merge_changes, next_cursor, overwrite_changes, upsert,
)
from changeflow.sources.tables import RunStopped, Warehouse
from tests.conftest import normalized

AT = "2024-03-01 00:00:00"


@pytest.fixture
def versions(spark):
    v0 = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    v1 = spark.createDataFrame([("a", 1), ("b", 20), ("d", 4)], "k string, v int")
    return v0, v1


def _rows(df, cols=("k", "v", "_change_type")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_overwrite_feed(versions):
    v0, v1 = versions
    assert _rows(overwrite_changes(None, v0, 0, AT)) == [("a", 1, "insert"), ("b", 2, "insert"), ("c", 3, "insert")]
    feed = overwrite_changes(v0, v1, 1, AT)
    assert _rows(feed) == sorted([("a", 1, "delete"), ("b", 2, "delete"), ("c", 3, "delete"),
                                  ("a", 1, "insert"), ("b", 20, "insert"), ("d", 4, "insert")])
    assert {r._commit_version for r in feed.collect()} == {1}


def test_keyed_diff_and_its_law(versions):
    v0, v1 = versions
    diff = diff_changes(v0, v1, ["k"], 1, AT)
    assert _rows(diff) == sorted([("b", 2, "update_preimage"), ("b", 20, "update_postimage"),
                                  ("c", 3, "delete"), ("d", 4, "insert")])
    assert _rows(keep_upserts(diff), ("k", "v")) == [("b", 20), ("d", 4)]
    deleted = diff.where(F.col("_change_type") == "delete").select("k")
    applied = upsert(v0.join(deleted, "k", "left_anti"), keep_upserts(diff).select("k", "v"), ["k"])
    assert _rows(applied, ("k", "v")) == _rows(v1, ("k", "v"))


def test_cursor(versions):
    v0, v1 = versions
    feed = overwrite_changes(None, v0, 0, AT).unionByName(diff_changes(v0, v1, ["k"], 1, AT))
    assert next_cursor(feed, 0).first().next_version == 2
    assert tuple(next_cursor(feed, 2).first()) == (2, 0)


def test_upsert_and_merge_keep_deleted_rows(versions):
    v0, v1 = versions
    assert _rows(upsert(v0, v1, ["k"]), ("k", "v")) == [("a", 1), ("b", 20), ("c", 3), ("d", 4)]
    feed = overwrite_changes(v0, v1, 1, AT)
    assert _rows(merge_changes(v0, feed, ["k"], ["v"]), ("k", "v")) == [("a", 1), ("b", 20), ("c", 3), ("d", 4)]
    again = upsert(upsert(v0, v1, ["k"]), v1, ["k"])
    assert _rows(again, ("k", "v")) == [("a", 1), ("b", 20), ("c", 3), ("d", 4)]


def test_upsert_rejects_repeated_source_keys_and_null_keys_never_match(spark, versions):
    v0, _ = versions
    dup = spark.createDataFrame([("a", 5), ("a", 6)], "k string, v int")
    with pytest.raises(ValueError):
        upsert(v0, dup, ["k"])
    nulls = spark.createDataFrame([(None, 7)], "k string, v int")
    out = upsert(v0.unionByName(nulls), nulls, ["k"])
    assert out.where(F.col("k").isNull()).count() == 2


def test_warehouse_publishes_together_and_replaces_from_itself(spark, versions, tmp_path):
    v0, v1 = versions
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert wh.table("t") is None and wh.cursor() == 0
    wh.publish(tables={"t": v0}, cursor=3)
    wh.publish(tables={"t": wh.table("t").withColumn("v", F.col("v") * 10)})
    assert _rows(wh.table("t"), ("k", "v")) == [("a", 10), ("b", 20), ("c", 30)]
    assert wh.cursor() == 3

    def stop():
        raise RunStopped("stop")

    with pytest.raises(RunStopped):
        wh.publish(tables={"t": v1}, cursor=9, before_commit=stop)
    assert wh.cursor() == 3 and _rows(wh.table("t"), ("k", "v")) == [("a", 10), ("b", 20), ("c", 30)]
    wh.publish(tables={"t": v1}, cursor=9)
    assert wh.cursor() == 9 and normalized(wh.table("t").collect()) == normalized(v1.collect())


def test_quarantine_passes_only_good_rows_on(spark, tmp_path):
    from changeflow.plans.silver import split_bad_lines, type_lines
    from tests.fixtures import EDGE_LINES, bronze_frame
    bad, good = split_bad_lines(bronze_frame(spark))
    flagged = {(r.InvoiceNo, r.StockCode): r.bad_columns for r in bad.collect()}
    assert flagged == {("300", "A"): ["Quantity", "InvoiceDate"], ("300", "B"): ["UnitPrice"],
                       (None, "A"): ["InvoiceNo"]}
    assert good.count() + bad.count() == len(EDGE_LINES)
    assert type_lines(good).where(F.col("Quantity").isNull()).count() == 0


def test_registered_tables_are_read_in_place_and_never_changed(spark, versions, tmp_path):
    v0, _ = versions
    source = str(tmp_path / "given.parquet")
    v0.write.parquet(source)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.register({"t": source})
    wh.publish(tables={"t": wh.table("t").withColumn("v", F.col("v") + 1)})
    assert _rows(wh.table("t"), ("k", "v")) == [("a", 2), ("b", 3), ("c", 4)]
    assert _rows(spark.read.parquet(source), ("k", "v")) == [("a", 1), ("b", 2), ("c", 3)]


def test_read_changes_from_a_partitioned_feed(spark, versions, tmp_path):
    from changeflow.operators.changes import read_changes
    v0, v1 = versions
    feed = overwrite_changes(None, v0, 0, AT).unionByName(diff_changes(v0, v1, ["k"], 1, AT))
    path = str(tmp_path / "feed")
    feed.write.partitionBy("_commit_version").parquet(path)
    got = read_changes(spark, path, 1, feed.schema)
    assert {r._commit_version for r in got.collect()} == {1} and got.count() == 4
