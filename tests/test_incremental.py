"""Any split or replay of feed versions gives the tables of one full run."""

from __future__ import annotations

from changeflow.plans.gold import refresh_gold
from changeflow.plans.silver import read, upsert_silver_batch
from changeflow.sources.tables import Warehouse
from tests.conftest import normalized

GOLD = ("current", "status_history", "agent_history", "sla_report")


def _tables(wh, names):
    return {n: normalized(wh.table(n).collect()) for n in names}


def test_gold_split_and_replay_equal_full_run(spark, sf0001, tmp_path):
    feed = read(spark, sf0001, "silver_feed")
    full = Warehouse(spark, str(tmp_path / "full"))
    refresh_gold(spark, feed, full, with_sla=True)
    parts = Warehouse(spark, str(tmp_path / "parts"))
    for until in (2, 3, 7, None):
        refresh_gold(spark, feed, parts, until_version=until, with_sla=True)
    assert refresh_gold(spark, feed, parts, with_sla=True) is None
    assert _tables(parts, GOLD) == _tables(full, GOLD)
    assert parts.cursor() == full.cursor() == feed.agg({"_commit_version": "max"}).first()[0] + 1
    # A replay of the last versions recomputes the same leads to the same rows.
    replay = Warehouse(spark, str(tmp_path / "parts"))
    replay.publish(cursor=9)
    refresh_gold(spark, feed, replay, with_sla=True)
    assert _tables(replay, GOLD) == _tables(full, GOLD)


def test_silver_split_equals_full_rebuild(spark, sf0001, tmp_path):
    feed = read(spark, sf0001, "bronze_feed")
    one = Warehouse(spark, str(tmp_path / "one"))
    upsert_silver_batch(spark, feed, one)
    split = Warehouse(spark, str(tmp_path / "split"))
    for until in (0, 4, 10, None):
        upsert_silver_batch(spark, feed, split, until_version=until)
    assert upsert_silver_batch(spark, feed, split) is None
    assert _tables(split, ["silver"]) == _tables(one, ["silver"])
    # The silver feed replays to the same table.
    from changeflow import schemas
    from changeflow.plans.silver import silver_state
    folded = silver_state(split.feed("silver", schemas.SILVER_FEED))
    assert normalized(folded.collect()) == normalized(split.table("silver").collect())


def test_gold_from_published_silver_table_equals_folding_the_feed(spark, sf0001, tmp_path):
    from changeflow.plans.silver import silver_state
    feed = read(spark, sf0001, "silver_feed")
    folded = Warehouse(spark, str(tmp_path / "folded"))
    refresh_gold(spark, feed, folded, until_version=6)
    refresh_gold(spark, feed, folded)
    from_table = Warehouse(spark, str(tmp_path / "table"))
    refresh_gold(spark, feed, from_table, until_version=6,
                 silver_table=silver_state(feed.where("_commit_version <= 6")))
    refresh_gold(spark, feed, from_table, silver_table=silver_state(feed))
    assert _tables(from_table, GOLD[:3]) == _tables(folded, GOLD[:3])


def test_one_version_of_a_stored_feed_is_read_alone(spark, sf0001):
    from changeflow.operators.changes import changes_from
    from changeflow.plans.gold import stored_by_version
    from changeflow.plans.silver import read
    from tests.conftest import normalized
    feed = read(spark, sf0001, "silver_feed")
    stored = stored_by_version(feed)
    assert stored.columns == feed.columns
    assert normalized(stored.collect()) == normalized(feed.collect())
    plan = changes_from(stored, 3, 3)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_commit_version" in plan
