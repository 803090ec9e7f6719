"""Revenue of invoice lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_value(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Quantity x UnitPrice as a double, whatever the price's size; NULL unless both are known."""
    return F.col(quantity).cast("double") * F.col(price)


# The same line value in SQL, for expected-result queries.
LINE_VALUE_SQL = "Quantity * UnitPrice"
