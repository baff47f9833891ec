"""Numeric column helpers: NaN handling, finite checks and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; every other value, null included, is unchanged.

    Spark orders NaN above every number, so a NaN limit or reading would
    compare as an outlier. Converting it to null keeps it out of every test.
    """
    return F.when(~F.isnan(col), col)


def finite_or_null(col: Column) -> Column:
    """Null for NaN and for positive or negative infinity."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def number_text(col: Column) -> Column:
    """Text as a double if it is written as a plain decimal number, else null.

    A cast alone would also take '51.2d' and '0x1p3'.
    """
    return F.when(col.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), col.try_cast("double"))


def round_half_up(col: Column, decimals: int) -> Column:
    """Round a double to ``decimals`` places, halves away from zero.

    Computed as sign(x) * floor(|x| * 10^d + 0.5) / 10^d in doubles, the same
    arithmetic a SQL engine's round() uses, so results agree across engines.
    The floor is taken as y - (y mod 1), which is exact in doubles and, unlike
    Spark's integer-valued floor, cannot overflow. Null stays null; remove NaN
    first.
    """
    scale = float(10**decimals)
    y = F.abs(col) * F.lit(scale) + F.lit(0.5)
    return F.signum(col) * (y - y % F.lit(1.0)) / F.lit(scale)


def two_decimals(col: Column) -> Column:
    """Text with exactly two decimals, the written number rounded half up: 78.975 gives '78.98'."""
    return F.format_string("%.2f", F.round(col, 2))


def exact_sum(col: Column, scale: int) -> Column:
    """Sum of the non-null values as an exact decimal: 0 without any, null
    when a value or the sum is too large for one."""
    dec = f"decimal(38,{scale})"
    as_dec = col.try_cast(dec)
    return F.when(F.count(col) == 0, F.lit(0).cast(dec)).when(F.count(as_dec) == F.count(col), F.try_sum(as_dec))


def exact_mean(col: Column, scale: int) -> Column:
    """Average of the non-null values, summed exactly as a decimal.

    The sum is order independent, so the mean is the same however the rows
    are split into partitions; only the final division is in doubles. Values
    or sums too large for the decimal fall back to the double average rather
    than failing the job.
    """
    dec = f"decimal(38,{scale})"
    as_dec = col.try_cast(dec)
    exact = F.try_sum(as_dec).cast("double") / F.count(col)
    fits = (F.count(as_dec) == F.count(col)) & exact.isNotNull()
    return F.when(fits, exact).otherwise(F.avg(col))
