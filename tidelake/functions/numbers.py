"""Exact integer arithmetic. Spark's `/` casts to double, which loses precision above 2**53."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LONG = 2**63 - 1


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down. The divisor must be positive."""
    return trunc_div(dividend, divisor) - (dividend % divisor < 0).cast("long")


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding up. The divisor must be positive."""
    return trunc_div(dividend, divisor) + (dividend % divisor > 0).cast("long")


def saturating_add(left: Column, right: Column) -> Column:
    """Add two non-negative longs, clamping to `MAX_LONG` on overflow."""
    return F.coalesce(F.try_add(left, right), F.lit(MAX_LONG))


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over rows matching `condition`, returning 0 instead of null if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )
