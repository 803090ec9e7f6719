"""Uniform silver lines and each agent's leads by day, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from changeflow import schemas
from changeflow.plans.reports import backlog_by_day
from changeflow.plans.silver import conform_lines, type_lines


def test_spellings_dates_and_prices(spark):
    rows = [(" a536 ", "85123a\t", " text ", "6", "1/5/24 9:05", price, "1", "france ") for price in
            ("£1.25", "1,25", "$-3", "1,250", "€ 2", "1.250,25", ",5", None)] + [(" ", None, None, None, "13/45/24 9:05", "x", None, "")]
    uniform = conform_lines(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in schemas.BRONZE_COLUMNS)))
    typed = type_lines(uniform).collect()
    assert {(r.InvoiceNo, r.StockCode, r.Description, r.InvoiceDate, r.Country) for r in typed} == {
        ("A536", "85123A", " text ", dt.datetime(2024, 1, 5, 9, 5), "FRANCE")}
    assert [r.UnitPrice for r in typed] == [1.25, 1.25, -3.0, None, None, None, 0.5, None]
    assert type_lines(conform_lines(uniform)).collect() == typed


def test_backlog_follows_the_last_event_of_each_day(spark):
    day = lambda d, hour=0: dt.datetime(2024, 1, d, hour)
    events = [("a", "1", day(1), "NEW", "x"), ("a", "2", day(1, 5), "QUALIFIED", "x"), ("b", "1", day(1), "NEW", None),
              ("a", "3", day(4), "NEW", "y"), ("c", "1", day(6), "NEW", "y"), ("d", "1", None, "NEW", "x")]
    schema = "LeadID string, StockCode string, InvoiceDate timestamp_ntz, Status string, AssignedAgent string"
    rows = {(r.day.day, r.AssignedAgent): (r.new_leads, r.qualified_leads) for r in backlog_by_day(spark.createDataFrame(events, schema)).collect()}
    assert rows == {(1, "x"): (0, 1), (1, None): (1, 0), (4, None): (1, 0), (4, "y"): (1, 0), (6, None): (1, 0), (6, "y"): (2, 0)}
    assert backlog_by_day(spark.createDataFrame([], schema)).collect() == []
