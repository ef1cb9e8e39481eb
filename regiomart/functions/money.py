"""Money and ratio aggregates.

Money is summed as DECIMAL so totals do not depend on partition order;
ratios divide one DOUBLE by another and give null on a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE_TYPE = "decimal(22,2)"


def money_sum(c: Column | str, where: Column | None = None) -> Column:
    """Sum of a money column, nulls skipped, 0 when there is nothing to add."""
    c = F.col(c) if isinstance(c, str) else c
    if where is not None:
        c = F.when(where, c)
    return F.coalesce(F.sum(c), F.lit(0).cast(REVENUE_TYPE)).cast(REVENUE_TYPE)


def revenue(where: Column | None = None) -> Column:
    """Gross revenue: sum of line prices (freight excluded)."""
    return money_sum("price", where)


def ratio(numerator: Column, denominator: Column, scale: float | None = None) -> Column:
    """``numerator [* scale] / denominator`` in DOUBLE; null when the divisor is 0 or null."""
    num = numerator.cast("double")
    if scale is not None:
        num = num * F.lit(float(scale))
    return F.try_divide(num, denominator.cast("double"))


def ticket(revenue_col: Column, orders_col: Column) -> Column:
    """Average ticket: revenue over distinct orders; null when there are no orders."""
    return ratio(revenue_col, orders_col)


def avg_of(c: Column | str) -> Column:
    """Mean of the non-null values as DOUBLE; null when there are none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.avg(c.cast("double"))
