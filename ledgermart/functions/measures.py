"""Report measures: variance, variance percent, comparison and open status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermart.functions.text import as_column

SUM_MONEY = "decimal(38,2)"

NO_VALUES = "No values"
ACTUAL_WITHOUT_PLAN = "Actual without plan"
PLAN_WITHOUT_ACTUAL = "Plan without actual"
PLAN_AND_ACTUAL = "Plan and actual"


def variance_amount(actual: str | Column, plan: str | Column) -> Column:
    """Actual minus plan, as a two-place decimal."""
    return (as_column(actual) - as_column(plan)).cast(SUM_MONEY)


def ratio_percent(numerator: str | Column, denominator: str | Column, absolute: bool = False) -> Column:
    """``numerator / denominator * 100`` rounded half away from zero to 2 places.

    Computed exactly in integer cents so that no intermediate rounding can
    shift the result: with ``n`` and ``d`` in cents, the result in hundredths
    of a percent is ``sign(n * d) * floor((|n| * 20000 + |d|) / (2 * |d|))``,
    evaluated with an exact remainder. ``absolute=True`` divides by ``|d|``.
    NULL when the denominator is 0 or NULL.
    """
    n = (as_column(numerator) * 100).cast("decimal(38,0)")
    d = (as_column(denominator) * 100).cast("decimal(38,0)")
    num = (F.abs(n) * 20000 + F.abs(d)).cast("decimal(38,0)")
    den = (F.abs(d) * 2).cast("decimal(38,0)")
    rem = F.pmod(num, den)
    quotient = ((num - rem) / den).cast("decimal(38,0)")
    sign = F.signum(n).cast("int") if absolute else (F.signum(n) * F.signum(d)).cast("int")
    hundredths = (quotient * sign).cast("decimal(38,0)")
    value = (hundredths / 100).cast(SUM_MONEY)
    return F.when(d != 0, value)


def variance_percent(actual: str | Column, plan: str | Column) -> Column:
    """``(actual - plan) / |plan| * 100`` exactly rounded to 2 places; NULL when plan is 0."""
    return ratio_percent(as_column(actual) - as_column(plan), plan, absolute=True)


def comparison_status(actual: str | Column, plan: str | Column) -> Column:
    """Status tested on amounts, in this order: both 0, plan 0, actual 0, else both."""
    a, p = as_column(actual), as_column(plan)
    return (
        F.when((a == 0) & (p == 0), F.lit(NO_VALUES))
        .when(p == 0, F.lit(ACTUAL_WITHOUT_PLAN))
        .when(a == 0, F.lit(PLAN_WITHOUT_ACTUAL))
        .otherwise(F.lit(PLAN_AND_ACTUAL))
    )


def open_status(c: str | Column) -> Column:
    """``Open`` for true, ``Closed`` for false, ``Unknown`` for NULL."""
    o = as_column(c)
    return F.when(o, F.lit("Open")).when(~o, F.lit("Closed")).otherwise(F.lit("Unknown"))
