"""The snapshot's change feed: blocks of versions, its laws, and incremental runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.plans.gold_feed import CURRENT_FEED, aligned_blocks, publish_snapshot_changes
from changeflow.plans.gold import current_snapshot, derive_lead_events
from changeflow.plans.silver import line_fates, read
from changeflow.sources.tables import Warehouse
from tests.conftest import normalized
from tests.fixtures import bronze_feed_frame


def test_blocks_cover_each_span_exactly_once(spark):
    spans = spark.range(17).selectExpr("id as a").crossJoin(spark.range(17).selectExpr("id as b")).where("a < b")
    for r in spans.select("a", "b", aligned_blocks("a", "b", 5).alias("blocks")).collect():
        covered = [v for b in r.blocks for v in range(b.block << b.size, (b.block + 1) << b.size)]
        assert sorted(covered) == list(range(r.a, r.b))
        assert len(r.blocks) <= 8


def test_changes_rebuild_the_snapshot_in_any_number_of_runs(spark, sf0001, tmp_path):
    feed = read(spark, sf0001, "silver_feed")
    whole, stepwise = (Warehouse(spark, str(tmp_path / name)) for name in ("whole", "stepwise"))
    publish_snapshot_changes(feed, whole)
    for until in (0, 4, 11):
        publish_snapshot_changes(feed.where(F.col("_commit_version") <= until), stepwise)
    assert publish_snapshot_changes(feed, stepwise) is None
    changes = whole.feed("current", CURRENT_FEED)
    assert normalized(stepwise.feed("current", CURRENT_FEED).collect()) == normalized(changes.collect())
    snapshot = normalized(current_snapshot(derive_lead_events(spark, sf0001)).collect())
    applied = changes.where("_change_type <> 'update_preimage'").groupBy("LeadID").agg(
        F.max_by(F.struct(*schemas.CURRENT_COLUMNS), "_commit_version").alias("r")).select("r.*")
    for table in (applied, whole.table("current"), stepwise.table("current")):
        assert normalized(table.collect()) == snapshot


def test_one_of_identical_rows_survives(spark):
    # Made-up lines: one repeated, one delivered again, one without an invoice, one deleted.
    line = ("1", "A", None, "2", None, None, None, None)
    first = bronze_feed_frame(spark, [line, line, ("2", None, *line[2:]), (None, "A", *line[2:])])
    feed = first.union(bronze_feed_frame(spark, [("2", None, *line[2:])], version=1)).union(
        bronze_feed_frame(spark, [line], version=2, change="delete"))
    fates = {(r.InvoiceNo, r.StockCode, r._commit_version): tuple(r)[3:] for r in line_fates(feed).collect()}
    # feed, ignored, keyless, superseded, surviving
    assert fates == {("1", "A", 0): (2, 0, 0, 1, 1), ("2", None, 0): (1, 0, 0, 1, 0), ("2", None, 1): (1, 0, 0, 0, 1),
                     (None, "A", 0): (1, 0, 1, 0, 0), ("1", "A", 2): (1, 1, 0, 0, 0)}
