"""Exact display rounding.

Reports round means and percentages to two places with halves away from
zero.  Rounding a floating-point quotient can land on the wrong side of a
half, so these helpers round exact integer ratios instead: amounts are summed
in cents, scores in billionths, and counts as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """A dollar amount as a whole number of cents."""
    return F.round(amount * 100).cast("long")


def billionths(score: Column) -> Column:
    """A score as a whole number of billionths."""
    return F.round(score * 1_000_000_000).cast("long")


def rounded_ratio(num: Column, den: Column, digits: int = 2, unit: int = 1) -> Column:
    """``round(num / (den * unit), digits)`` with halves away from zero.

    ``num`` and ``den`` are exact integers; the result is null when ``den`` is 0
    or null.
    """
    scale = 10 ** digits
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)") * F.lit(unit).cast("decimal(20,0)")
    a = F.abs(n) * F.lit(2 * scale) + d
    b = d * F.lit(2)
    q = ((a - F.pmod(a, b)) / b).cast("long")
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d != 0, signed / F.lit(float(scale))).cast("double")


def rounded_pct(part: Column, total: Column, digits: int = 2) -> Column:
    """``100 * part / total`` rounded with halves away from zero; null when total is 0."""
    return rounded_ratio(part.cast("long") * F.lit(100), total, digits)


def rounded_mean_amount(amount: Column, condition: Column | None = None) -> Column:
    """Aggregate: mean dollar amount rounded to cents, null over no rows."""
    c = cents(amount)
    if condition is not None:
        c = F.when(condition, c)
    return rounded_ratio(F.sum(c), F.count(c), 2, 100)


def rounded_mean_score(score: Column) -> Column:
    """Aggregate: mean of a 0-1 score rounded to two places, null over no rows."""
    b = billionths(score)
    return rounded_ratio(F.sum(b.cast("decimal(20,0)")), F.count(b), 2, 1_000_000_000)
