"""Exact decimal money arithmetic.

Money is DECIMAL(18,4) from the refined layer on.  Means are computed as
``sum / count`` with enough scale that a single half-up rounding to four places
gives the exact rounded mean (Spark's ``avg`` rounds to eight places first,
which double-rounds for large groups).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)


def to_money(c: Column) -> Column:
    """Cast to DECIMAL(18,4), half-up; NaN, infinity and overflow give NULL."""
    return c.try_cast(MONEY)


def money_sum(c: Column) -> Column:
    """Sum of non-NULL amounts as DECIMAL(18,4); NULL when there are none."""
    return F.sum(c).cast(MONEY)


def money_mean_from(total: Column, n: Column) -> Column:
    """Mean from a DECIMAL total and a count, rounded half up to four places.

    ``total`` is narrowed to DECIMAL(18,4) first so that the division keeps
    23 fractional digits; the final cast rounds once.  NULL when ``n`` is 0.
    """
    exact = total.cast(MONEY) / n.cast(DecimalType(18, 0))
    return F.when(n > 0, exact.cast(MONEY))


def money_mean(c: Column) -> Column:
    """Aggregate: exact mean of non-NULL amounts rounded half up to four places."""
    return money_mean_from(F.sum(c), F.count(c))
