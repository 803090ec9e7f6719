"""Hand-made rows with the edge cases the pipeline must handle.

All values are invented for the tests.  ``EDGE_LINES`` are landed (string)
lines: a status threshold, a reassignment with a 71h 59m gap, a fractional
customer id with a 48h 2m gap, an exact duplicate, tied times, malformed
values, a truncated quantity with a second NULL time, a return without a
customer, and a line without an invoice number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from changeflow import schemas


def _line(inv, sc, qty, date, price, cust):
    return (inv, sc, "ITEM", qty, date, price, cust, "Testland")


EDGE_LINES = [
    _line("100", "A", "5", "2024-01-01 00:00:00", "2.50", "30"),
    _line("100", "B", "6", "2024-01-03 23:59:00", "4.00", "31"),
    _line("100", "C", "1", "2024-01-06 00:01:00", "10.00", "32.0"),
    _line("100", "C", "1", "2024-01-06 00:01:00", "10.00", "32.0"),
    _line("200", "A", "9", "2024-01-02 10:00:00", "2.50", "40"),
    _line("200", "B", "2", "2024-01-02 10:00:00", "4.00", "40"),
    _line("300", "A", "abc", "not a date", "2.50", "50"),
    _line("300", "B", "6.7", None, "x", "50"),
    _line("C400", "A", "-2", "2024-01-05 12:00:00", "2.50", None),
    _line(None, "A", "3", "2024-01-05 12:00:00", "2.50", "30"),
]

LATE_LINE = _line("100", "D", "8", "2024-01-04 12:00:00", "1.00", "30")


def jan(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def bronze_frame(spark: SparkSession, rows=EDGE_LINES):
    return spark.createDataFrame(rows, schemas.BRONZE)


def bronze_feed_frame(spark: SparkSession, rows=EDGE_LINES, version: int = 0,
                      change: str = "insert", at: str = "2024-02-01 00:00:00"):
    """Landed lines as bronze change-feed rows of one version."""
    stamp = dt.datetime.fromisoformat(at)
    return spark.createDataFrame([(*r, change, version, stamp) for r in rows], schemas.BRONZE_FEED)


def silver_feed_frame(spark: SparkSession, rows, version: int = 0, change: str = "insert"):
    """Typed silver rows as silver change-feed rows of one version."""
    stamp = dt.datetime(2024, 2, 1) + dt.timedelta(days=version)
    return spark.createDataFrame([(*r, change, version, stamp) for r in rows], schemas.SILVER_FEED)
