"""Business rules that turn an invoice line into a lead event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantity strictly above this marks a line's lead as qualified.
QUALIFY_ABOVE = 5
# Number of agents that customers are spread over.
AGENT_COUNT = 3


def lead_status(quantity: str | Column = "Quantity", threshold: int = QUALIFY_ABOVE) -> Column:
    """'QUALIFIED' when the quantity is strictly above the threshold, else 'NEW' (NULL too)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.when(q > F.lit(threshold), F.lit("QUALIFIED")).otherwise(F.lit("NEW"))


def assigned_agent(customer: str | Column = "CustomerID", agents: int = AGENT_COUNT) -> Column:
    """'Agent-' and the remainder of the customer id by the agent count.

    The remainder keeps the sign of the id (-4 gives 'Agent--1'), and a NULL id
    gives a NULL agent, because ``concat`` propagates NULL.
    """
    c = F.col(customer) if isinstance(customer, str) else customer
    return F.concat(F.lit("Agent-"), (c % F.lit(agents)).cast("string"))
