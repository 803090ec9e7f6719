"""Properties over random small inputs (all values made up by the generator)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.operators.changes import diff_changes, keep_upserts, upsert
from changeflow.operators.dedupe import keep_greatest
from changeflow.operators.history import EVENT_ORDER
from changeflow.operators.sequence import ordered_neighbours
from tests.conftest import normalized

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

leads = st.sampled_from(["L1", "L2", "L3"])
codes = st.one_of(st.none(), st.sampled_from(["A", "B", "C", "D", "a", "b "]))
times = st.one_of(st.none(), st.integers(0, 6).map(lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(hours=12 * d)))
events = st.lists(st.tuples(leads, codes, times), min_size=1, max_size=40)


@SETTINGS
@given(rows=events)
def test_neighbours_match_plain_window(spark, rows):
    # Keys (lead, code) are unique in events, so keep the first of each.
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            unique.append(r)
    df = spark.createDataFrame(unique, "LeadID string, StockCode string, InvoiceDate timestamp_ntz")
    w = Window.partitionBy("LeadID").orderBy(F.col("InvoiceDate").asc_nulls_first(),
                                             F.col("StockCode").asc_nulls_first())
    plain = df.select("LeadID", "StockCode", F.lead("InvoiceDate").over(w), F.lag("StockCode").over(w),
                      F.lead(F.lit(1)).over(w).isNull())
    got = ordered_neighbours(df, "LeadID", EVENT_ORDER, next_cols=["InvoiceDate"], prev_cols=["StockCode"])
    got = got.select("LeadID", "StockCode", "_next_InvoiceDate", "_prev_StockCode", "_is_last")
    assert normalized(got.collect()) == normalized(plain.collect())


keyed = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", None]), st.one_of(st.none(), st.integers(0, 3)),
                           st.one_of(st.none(), st.sampled_from(["x", "y"]))), max_size=25)


@SETTINGS
@given(rows=keyed, parts=st.integers(1, 5))
def test_keep_greatest_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int, t string")
    one = keep_greatest(df.coalesce(1), ["k"], ["v", "t"])
    many = keep_greatest(df.repartition(parts), ["k"], ["v", "t"])
    assert normalized(one.collect()) == normalized(many.collect())
    expected = {}
    for k, v, t in rows:
        key = ((v is not None, v or 0), (t is not None, t or ""))
        if k not in expected or key > expected[k][0]:
            expected[k] = (key, (k, v, t))
    assert normalized(one.collect()) == normalized([r for _, r in expected.values()])


tables = st.dictionaries(st.sampled_from(["a", "b", "c", "d", "e"]), st.one_of(st.none(), st.integers(0, 2)))


@SETTINGS
@given(old=tables, new=tables)
def test_applying_a_keyed_diff_gives_the_new_table(spark, old, new):
    schema = "k string, v int"
    o = spark.createDataFrame(list(old.items()), schema)
    n = spark.createDataFrame(list(new.items()), schema)
    diff = diff_changes(o, n, ["k"], 1, "2024-01-01 00:00:00")
    gone = diff.where(F.col("_change_type") == "delete").select("k")
    applied = upsert(o.join(gone, "k", "left_anti"), keep_upserts(diff).select("k", "v"), ["k"])
    assert normalized(applied.collect()) == normalized(n.collect())
    assert diff.where(F.col("_change_type").isin("update_preimage", "update_postimage")).count() % 2 == 0
