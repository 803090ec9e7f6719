"""Revenue, returns and customers of hand-made silver rows."""

from __future__ import annotations

import datetime as dt

from changeflow.plans.reports import distinct_customers, product_returns, retention_by_cohort, revenue_kpis
from changeflow.schemas import SILVER


def line(invoice, code, quantity, price, customer=1, day=dt.datetime(2024, 1, 5)):
    return (invoice, code, None, quantity, day, price, customer, "Spain")


def test_any_price_counts(spark):
    rows = [line("1", "A", 2, 1e15), line("2", "A", 1_000_000, 0.0000004), line("3", "A", 5, None), line("2", "B", None, 3.0)]
    got = {r.InvoiceNo: r.revenue for r in revenue_kpis(spark.createDataFrame(rows, SILVER)).collect()}
    assert got["1"] == 2e15 and abs(got["2"] - 0.4) < 1e-12 and got["3"] is None


def test_largest_return_is_counted(spark, tmp_path):
    feed = spark.createDataFrame([line("1", "A", -2147483648, 1.0)], SILVER).selectExpr(
        "*", "'insert' as _change_type", "0L as _commit_version", "timestamp_ntz'2024-01-05' as _commit_timestamp")
    feed.write.parquet(f"{tmp_path}/silver_feed.parquet")
    assert product_returns(spark, str(tmp_path)).first().returned_qty == 2147483648


def test_distinct_customers_are_close(spark):
    sizes = {"A": 50, "B": 5_000, "C": 100_000}
    rows = spark.range(1).selectExpr("null as Country", "cast(null as long) as CustomerID")
    for country, n in sizes.items():
        rows = rows.union(spark.range(2 * n).selectExpr(f"'{country}'", f"id % {n}"))
    got = {r.Country: r for r in distinct_customers(rows).collect()}
    assert got[None].approx_customers == 0
    assert got["A"].approx_customers == 50
    assert all(abs(got[c].approx_customers - n) <= 0.05 * n and got[c].lines == 2 * n for c, n in sizes.items())


def test_retention(spark):
    at = lambda month: dt.datetime(2024, month, 28)
    rows = [line("1", "A", 1, 1.0, 1, at(1)), line("2", "A", 1, 1.0, 1, at(3)), line("3", "A", 1, 1.0, 1, at(3)),
            line("4", "A", 1, 1.0, 2, at(1)), line("5", "A", -1, 1.0, 2, at(2)), line("6", "A", 1, 1.0, None, at(2))]
    got = sorted(tuple(r) for r in retention_by_cohort(spark.createDataFrame(rows, SILVER)).collect())
    january = dt.date(2024, 1, 1)
    assert got == [(january, 0, 2, 2, 1.0), (january, 2, 2, 1, 0.5)]
