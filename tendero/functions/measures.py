"""Shared sales measures.

``tickets`` counts distinct non-NULL ticket ids and ``customers`` distinct
non-NULL customer keys; both are exact and must be computed at each report's
own grain, never added up. Ratios are doubles computed from exact decimal
sums and are NULL when the divisor is NULL or zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tickets(c: str | Column = "ticket_id") -> Column:
    return F.count_distinct(col(c)).alias("tickets")


def customers(c: str | Column = "customer_key") -> Column:
    return F.count_distinct(col(c)).alias("customers")


def total(c: str | Column, alias: str) -> Column:
    """Exact sum; NULLs are ignored."""
    return F.sum(col(c)).alias(alias)


def mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as a double, from the exact sum."""
    return F.try_divide(F.sum(col(c)).cast("double"), F.count(col(c)).cast("double"))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when the divisor is NULL or 0."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def percent(part: str | Column, whole: str | Column) -> Column:
    """part / whole x 100."""
    return ratio(part, whole) * F.lit(100.0)


def times_100_over(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator x 100 / denominator, in that order."""
    return F.try_divide(col(numerator).cast("double") * F.lit(100.0),
                        col(denominator).cast("double"))


def half_up(part: str, whole: str, times: int = 1) -> Column:
    """part x times / whole to two decimals, half away from zero, from the exact fraction.

    ``part`` and ``whole`` name exact columns; NULL when the divisor is NULL or 0. A quotient
    rounded to its type's scale first could tip over a half.
    """
    size = f"((abs({part}) * {200 * times} + abs({whole})) div (2 * abs({whole})))"
    return F.expr(f"CASE WHEN {whole} <> 0 THEN CAST(sign({part}) * sign({whole}) AS INT) * "
                  f"CAST({size} AS DECIMAL(24,0)) * 0.01BD END")
