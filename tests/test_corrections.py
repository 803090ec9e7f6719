"""Undoing a commit equals never having loaded it, and a synced export is recorded by its real differences."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.plans.corrections import sync_export, undo_commit
from changeflow.plans.gold import refresh_gold
from changeflow.plans.sales import offers
from changeflow.plans.silver import read, silver_state
from changeflow.sources.tables import Warehouse
from tests.conftest import normalized
from tests.fixtures import bronze_frame, jan

AT = "2025-01-02 00:00:00"
GOLD = ("current", "status_history", "agent_history")


def test_undone_commit_leaves_no_trace(spark, sf0001, tmp_path):
    feed = read(spark, sf0001, "silver_feed")
    silver, gold, clean = (Warehouse(spark, str(tmp_path / name)) for name in ("silver", "gold", "clean"))
    silver.publish(tables={"silver": silver_state(feed)})
    refresh_gold(spark, feed, gold, silver_table=silver.table("silver"))
    assert undo_commit(spark, feed, silver, gold, 99, AT).collect() == []
    assert len(silver.runs()) == 1

    changes = undo_commit(spark, feed, silver, gold, 11, AT)
    assert {r[0] for r in changes.select("_change_type").distinct().collect()} == {"delete", "update_preimage", "update_postimage"}
    without = feed.where("_commit_version <> 11")
    assert normalized(silver.table("silver").collect()) == normalized(silver_state(without).collect())
    assert normalized(silver.feed("silver", schemas.SILVER_FEED).collect()) == normalized(changes.collect())
    refresh_gold(spark, without, clean)
    for name in GOLD:  # leads that only the undone commit had are gone
        assert normalized(gold.table(name).collect()) == normalized(clean.table(name).collect()), name


def test_export_sync_records_real_differences_only(spark, tmp_path):
    a, b, c, blank = (("1", x, None, "1", None, None, None, "Testland") for x in ("A", "B", "a", None))
    wh = Warehouse(spark, str(tmp_path / "bronze"))

    def recorded(version):
        rows = wh.feed("bronze", schemas.BRONZE_FEED).where(F.col("_commit_version") == version)
        return Counter((r.StockCode, r._change_type) for r in rows.collect())

    sync_export(wh, bronze_frame(spark, [a, a, a, b, blank]), 0, AT)
    sync_export(wh, bronze_frame(spark, [a, b, b, c, blank]), 1, AT)
    sync_export(wh, bronze_frame(spark, [blank, c, b, b, a]), 2, AT)
    assert recorded(0) == {("A", "insert"): 3, ("B", "insert"): 1, (None, "insert"): 1}
    assert recorded(1) == {("A", "delete"): 2, ("B", "insert"): 1, ("a", "insert"): 1}
    assert not recorded(2)
    assert normalized(wh.table("bronze").collect()) == normalized([a, b, b, c, blank])


@pytest.mark.parametrize("most, expected", [(5, [(1, 1, "D", "A", 0.9), (1, 2, "C", "A", 0.5), (2, 1, "A", "C", 0.6), (2, 2, "B", "C", 0.2)]),
                                            (1, [(1, 1, "D", "A", 0.9), (2, 1, "A", "C", 0.6)])])
def test_offers_are_the_likeliest_products_not_yet_bought(spark, most, expected):
    # Made-up purchases: a return, an unknown customer and a repeat change nothing.
    bought = [("1", "A", 1, 1), ("2", "A", 3, 1), ("1", "B", 1, 1), ("3", "C", 1, 2), ("4", "D", -1, 1), ("5", "D", 1, None), ("6", "E", 1, 3)]
    silver = spark.createDataFrame([(i, s, "ITEM", q, jan(1), 1.0, c, "Testland") for i, s, q, c in bought], schemas.SILVER)
    pairs = spark.createDataFrame([("A", "B", 1.0, 1.0), ("A", "C", 0.5, 0.6), ("A", "D", 0.9, 0.1), ("B", "C", 0.5, 0.2)],
                                  "product_a string, product_b string, confidence_ab double, confidence_ba double")
    assert sorted(map(tuple, offers(silver, pairs, most).collect())) == expected
