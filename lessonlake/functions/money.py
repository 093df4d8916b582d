"""Column helpers for monetary amounts ingested as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

MONEY_TYPE = "decimal(28,2)"


def is_finite(amount: Column) -> Column:
    """Check that an amount is not null, NaN or infinite."""
    return amount.isNotNull() & (F.abs(amount) < float("inf"))


def to_cents(amount: Column) -> Column:
    """Cast an amount to a two-place decimal, rounding half away from zero. Non-finite amounts become null."""
    return when(is_finite(amount), amount.cast(MONEY_TYPE))
