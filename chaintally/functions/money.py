"""Exact monetary arithmetic. A single output fits in a bigint, but sums can overflow, so they use decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(30,0)"
UNITS_PER_COIN = 10**8


def to_money(amount: str) -> Column:
    """Cast the SQL expression `amount` to `MONEY_TYPE`, preserving nulls."""
    return F.expr(f"CAST({amount} AS {MONEY_TYPE})")


def to_money_or_zero(amount: str) -> Column:
    """Cast the SQL expression `amount` to `MONEY_TYPE`, replacing nulls with 0."""
    return to_money(f"coalesce({amount}, 0)")


def total(amount: str) -> Column:
    """Aggregate the SQL expression `amount` to an exact sum, or 0 if there are no non-null values."""
    return to_money_or_zero(f"sum(CAST({amount} AS {MONEY_TYPE}))")


def paid_out(outputs: str) -> str:
    """Build SQL for the exact sum of `value` over an array of outputs."""
    return f"aggregate({outputs}, CAST(0 AS {MONEY_TYPE}), (sum, output) -> CAST(sum + output.value AS {MONEY_TYPE}))"


def fee_per_byte(fee: str, size: str) -> Column:
    """Return the fee rate, or null if the fee is null or the size is not positive."""
    return F.expr(f"IF({size} > 0, CAST({fee} AS double) / {size}, NULL)")
