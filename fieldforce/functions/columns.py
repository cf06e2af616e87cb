"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_or_lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def pct_half_up(numerator, denominator, digits: int = 2) -> Column:
    """``numerator * 100 / denominator`` rounded to ``digits`` places, halves away from zero.

    The rounding is done in exact integer arithmetic on 38-digit decimals, so a share
    that sits exactly on a half always rounds the same way; the result is the double
    nearest to the rounded decimal. NULL when the denominator is 0 or either side is NULL.
    """
    num = col_or_lit(numerator).cast(T.DecimalType(38, 0))
    den = col_or_lit(denominator).cast(T.DecimalType(38, 0))
    scale = 100 * 10**digits
    # |num| * 100 * 10^digits / |den| + 1/2, floored, is the rounded magnitude.
    top = F.abs(num) * F.lit(2 * scale) + F.abs(den)
    bottom = F.abs(den) * F.lit(2)
    magnitude = exact_floor_div(top, bottom)
    signed = F.when((num < 0) != (den < 0), -magnitude).otherwise(magnitude)
    return F.when(den == 0, F.lit(None).cast(T.DoubleType())).otherwise(
        signed.cast(T.DoubleType()) / F.lit(float(10**digits))
    )


def exact_floor_div(top: Column, bottom: Column) -> Column:
    """Floor of ``top / bottom`` for non-negative integral decimals, without rounding error.

    ``top - top mod bottom`` is an exact multiple of ``bottom``, so the division that
    follows has no remainder to round.
    """
    return ((top - F.pmod(top, bottom)) / bottom).cast(T.LongType())


def round_half_even_1dp(value: Column) -> Column:
    """Round a double to one decimal, halves to even, as ``rint(value * 10) / 10``."""
    return F.rint(value * F.lit(10.0)) / F.lit(10.0)


def month_of(date_col: Column) -> Column:
    """The ``YYYY-MM`` text key of a date."""
    return F.date_format(date_col, "yyyy-MM")


def dollar_text(amount: Column) -> Column:
    """``$`` and the amount rounded to whole dollars (halves to even), with thousands commas."""
    whole = F.bround(amount.cast(T.DecimalType(38, 2)), 0)
    return F.concat(F.lit("$"), F.format_number(whole, 0))


def label_for_tile(tile: Column, labels: Sequence[str]) -> Column:
    """Label of a 1-based tile; tiles past the last label take the last one."""
    expr = None
    for index, label in enumerate(labels[:-1], start=1):
        expr = F.when(tile == index, label) if expr is None else expr.when(tile == index, label)
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)


def value_for_tile(tile: Column, values: Sequence) -> Column:
    """Pick ``values[tile - 1]``; tiles past the end take the last value."""
    expr = None
    for index, value in enumerate(values[:-1], start=1):
        expr = F.when(tile == index, F.lit(value)) if expr is None else expr.when(tile == index, F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (timestamps without time zone)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast(T.LongType())
