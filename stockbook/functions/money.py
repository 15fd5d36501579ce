"""Money arithmetic on exact decimals and its display text.

All amounts stay DECIMAL: a unit price times an integer quantity is
DECIMAL(26,2), a margin of two prices DECIMAL(16,2), and report sums are
widened to DECIMAL(38,2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_MONEY = T.DecimalType(38, 2)


def line_revenue(price: Column, quantity: Column) -> Column:
    """Price times quantity: DECIMAL(15,2) x INT gives DECIMAL(26,2)."""
    return price * quantity


def margin(price: Column, cost: Column) -> Column:
    """Price minus cost: DECIMAL(16,2); NULL when either side is NULL."""
    return price - cost


def contract_value(rate: Column, start: Column, end: Column) -> Column:
    """Daily rate times signed whole days from start to end (DECIMAL(26,2)).

    Same-day contracts are worth 0 and reversed dates give a negative value;
    the return date plays no part.
    """
    return rate * F.datediff(end, start)


def money_sum(c: Column) -> Column:
    """Exact sum widened to DECIMAL(38,2); NULL when there is no term."""
    return F.sum(c).cast(SUM_MONEY)


def money_sum_or_zero(c: Column) -> Column:
    """Exact sum widened to DECIMAL(38,2); 0.00 when there is no term."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY)


def money_text(c: Column) -> Column:
    """Display text in VND: ``1,234,567.50 VND``; a NULL amount shows as 0.00."""
    return F.concat(F.format_number(F.coalesce(c, F.lit(0).cast(SUM_MONEY)), 2), F.lit(" VND"))
