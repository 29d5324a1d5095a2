"""Report arithmetic that stays exact for totals beyond double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def whole_minutes(milliseconds: Column) -> Column:
    """Convert milliseconds to minutes, rounding half to even: 2.5 becomes 2 and 3.5 becomes 4."""
    return F.bround(milliseconds.cast("decimal(20,0)") / MS_PER_MINUTE).cast("long")


def relative_change(current: Column, previous: Column) -> Column:
    """Return ``(current - previous) / previous``, or 0 if ``previous`` is 0 or either value is null."""
    return F.coalesce(F.try_divide(current - previous, previous), F.lit(0.0))


def format_percent_change(current: Column, previous: Column) -> Column:
    """Format the relative change between two integers as a percentage such as ``-12.5%``.

    Rounds half to even on the exact fraction, because floating-point error can push a tie either way.
    """
    numerator = F.abs(current - previous) * 1000
    denominator = F.nullif(F.abs(previous), F.lit(0))
    quotient = F.call_function("div", numerator, denominator)
    should_round_up = (numerator % denominator) * 2 + quotient % 2 > denominator
    tenths = F.coalesce(quotient + should_round_up.cast("long"), F.lit(0))
    signed_tenths = F.when(relative_change(current, previous) < 0, -tenths).otherwise(
        tenths
    )
    return F.concat(
        (signed_tenths.cast("decimal(20,0)") / 10).cast("decimal(21,1)").cast("string"),
        F.lit("%"),
    )
