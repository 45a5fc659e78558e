"""Exact rounding rules and small numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int) -> Column:
    """Scale, round half to even, unscale: the rule of binary floating point
    ``round(x, digits)`` in array libraries."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def half_up_percent(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """100 * numerator / denominator rounded to ``digits`` decimals, halves away
    from zero, computed in exact integer arithmetic for non-negative inputs."""
    scale = 10**digits
    num = numerator.cast("long") * F.lit(200 * scale) + denominator.cast("long")
    den = denominator.cast("long") * F.lit(2)
    return F.when(
        denominator != 0, F.floor(num / den).cast("long").cast("double") / F.lit(float(scale))
    ).otherwise(F.lit(None).cast("double"))


def half_up_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """numerator / denominator rounded to ``digits`` decimals, halves away from
    zero, exact for non-negative integer inputs."""
    scale = 10**digits
    num = numerator.cast("long") * F.lit(2 * scale) + denominator.cast("long")
    den = denominator.cast("long") * F.lit(2)
    return F.when(
        denominator != 0, F.floor(num / den).cast("long").cast("double") / F.lit(float(scale))
    ).otherwise(F.lit(None).cast("double"))


def decade(year: Column) -> Column:
    """First year of the decade: 1993 -> 1990."""
    return (year - F.pmod(year, F.lit(10))).cast("int")


def decade_label(year: Column) -> Column:
    """Decade as text: 1993 -> '1990s'."""
    return F.concat(decade(year).cast("string"), F.lit("s"))


def signed_percent_label(x: Column) -> Column:
    """Explicit sign, one decimal and a percent sign: '+12.5%', '-3.0%'. Zero is
    '+0.0%'; a decline that rounds to zero keeps its sign, '-0.0%'."""
    return F.format_string("%+.1f%%", x)


def count_label(x: Column) -> Column:
    """A count with thousands separators: 1234567 -> '1,234,567'."""
    return F.format_number(x.cast("long"), 0)
