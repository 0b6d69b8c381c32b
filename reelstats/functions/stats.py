"""Exact means and two-place rounding of one-decimal ratings.

Ratings carry one decimal place, so a rating times ten is an exact integer.
Summing those tenths as BIGINT is exact, cannot overflow below ~10^17
ratings, and stays on Spark's fast long arithmetic, whereas a DECIMAL(2,1)
sum overflows its DECIMAL(12,1) result near 10^11.

Means are then formed once: as a correctly rounded DOUBLE, or as a decimal
rounded a single time to two places, halves away from zero. Rounding once
matters: Spark's decimal ``avg`` keeps only a few places and a second
rounding can turn 3.99498 into 4.00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUND2_TYPE = "decimal(24,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenths(rating: Column | str) -> Column:
    """A one-decimal rating as an exact BIGINT count of tenths (NULL stays NULL)."""
    return (_col(rating) * 10).cast("bigint")


def mean_from_sum(total: Column | str, n: Column | str, scale: int = 10) -> Column:
    """DOUBLE mean of ``total / scale`` over ``n`` values; NULL when ``n`` is 0.

    Both operands are exact integers, so one floating division gives the
    correctly rounded mean.
    """
    total, n = _col(total), _col(n)
    return F.when(n > 0, total.cast("double") / (n.cast("double") * scale))


def round2_from_sum(total: Column | str, n: Column | str, scale: int = 10) -> Column:
    """Exact mean of ``total / scale`` over ``n`` values, rounded once to two places
    (halves away from zero) as DECIMAL(24,2); NULL when ``n`` is 0."""
    total, n = _col(total), _col(n)
    exact = F.try_divide(total.cast("decimal(20,0)"), (n * scale).cast("decimal(20,0)"))
    return F.round(exact, 2).cast(ROUND2_TYPE)
