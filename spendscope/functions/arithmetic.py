"""Null-safe arithmetic helpers shared by the features and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """Map a floating-point NaN to NULL so that only NULL means 'missing'."""
    return F.when(~F.isnan(c), c)


def safe_divide(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL and when the result is NaN.

    ANSI mode raises on a zero divisor even for doubles, so the guard is
    explicit; infinities otherwise follow IEEE arithmetic.
    """
    return nan_to_null(F.when(den != 0, num / den))


def pct(c: Column) -> Column:
    """Scale a 0..1 share to percent."""
    return c * F.lit(100.0)


def share_true(flag: Column) -> Column:
    """Aggregate: share of rows where a non-null boolean flag is true."""
    return F.avg(flag.cast("double"))


def percent_true(flag: Column) -> Column:
    """Aggregate: percentage of rows where a non-null boolean flag is true, exact for counts as the scaling comes first."""
    return safe_divide(F.count_if(flag) * 100.0, F.count(flag).cast("double"))


def sum_or_zero(c: Column) -> Column:
    """Aggregate: sum skipping nulls, 0.0 when there is nothing to add."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def distinct_with_null(c: Column) -> Column:
    """Aggregate: number of distinct values, a NULL counting as one more value."""
    return F.count_distinct(c) + F.max(c.isNull().cast("long"))
