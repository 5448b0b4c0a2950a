"""Numeric expressions that never raise on dirty input, with or without ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Relative error tolerance for a sum of doubles, and the cap on the resulting adjustment (a hundredth of a cent).
_SUMMATION_NOISE, _LARGEST_NUDGE = 1e-14, 1e-4

# Sign, digits with an optional decimal point, exponent and surrounding spaces. A plain cast also accepts "1d" or "NaN".
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def parse_decimal(text: Column) -> Column:
    """Parse a string as a double, returning null unless it is a finite decimal number."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Preserves null and NaN, which ``least`` and ``greatest`` would mask."""
    return (
        F.when(value < low, low)
        .when((value > high) & ~F.isnan(value), high)
        .otherwise(value)
    )


def saturating_int(value: Column) -> Column:
    """Truncate a double toward zero and clamp it to the 32-bit integer range. NaN becomes 0."""
    return clamp(F.nanvl(value, F.lit(0.0)), INT_MIN, INT_MAX).cast("int")


def round_to_cents(amount: Column) -> Column:
    """Round half up to two decimal places, even if floating-point summation error left a value just short of a tie."""
    return F.round(
        amount + clamp(amount * _SUMMATION_NOISE, -_LARGEST_NUDGE, _LARGEST_NUDGE), 2
    )


def ceil_div(numerator: Column, denominator: Column | int) -> Column:
    """Compute the ceiling division of non-negative integers without converting to floating point."""
    return F.call_function("div", numerator + denominator - 1, F.lit(denominator))


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash columns to a bucket from 0 to ``n_buckets - 1``. Deterministic, so it is stable across task retries."""
    return F.pmod(F.xxhash64(*cols), F.lit(n_buckets))
