"""Money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: str | Column) -> Column:
    """Round a DOUBLE amount half-up to two decimals (Spark's ``round``: 1.005 -> 1.01)."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.round(c, 2)
