"""Floating-point arithmetic that handles nulls, NaN and infinity and is independent of row order."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_SCALE = float(2**26)
# Relative error accumulated over a few double-precision operations.
_EPSILON = 2.0**-50


def is_finite(value: Column) -> Column:
    """Return false for +/-infinity and NaN (which Spark orders above infinity); null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def fill_missing(value: Column, default: float = 0.0) -> Column:
    """Replace null, NaN and infinity with a default."""
    return F.when(is_finite(value), value).otherwise(default)


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null on division by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning 0 if the result is undefined or infinite."""
    return fill_missing(ratio_or_null(numerator, denominator))


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return F.call_function("div", numerator, F.lit(denominator))


def log_scale(value: Column) -> Column:
    """Return ``log10(value + 1)``, which compresses the high-roller long tail and maps 0 to 0."""
    return F.log10(value + 1)


def round_metric(
    value: Column, places: int = 0, subtracted: Column | float = 0.0
) -> Column:
    """Round a reported metric once, half away from zero; cast to ``bigint`` if ``places`` is 0.

    A value within floating-point error of a half, like 16.499999999999996, is treated as that half.
    A difference inherits the error of its operands, so pass the subtrahend as ``subtracted``.
    """
    tolerance = (F.abs(value) + F.abs(F.lit(subtracted))) * _EPSILON
    rounded = F.round(value + F.signum(value) * tolerance, places)
    return rounded if places else rounded.try_cast("bigint")


def deterministic_sum(value: Column) -> Column:
    """Sum finite doubles so that the result is independent of partitioning and row order.

    A plain sum rounds at every step, and that error can push a user across a threshold or
    break a tie differently on a rerun. Here each value is split into an integer part and a 26-bit
    fraction, both of which sum exactly, and a remainder whose rounding errors are far below the
    least significant bit of the total.
    """
    integer_part = F.rint(value)
    fraction = F.rint((value - integer_part) * _FRACTION_SCALE) / _FRACTION_SCALE
    return F.sum(integer_part) + (
        F.sum(fraction) + F.sum(value - integer_part - fraction)
    )


def stable_mean(value: Column) -> Column:
    """Average the non-null values using :func:`deterministic_sum`; null if there are none."""
    return F.try_divide(deterministic_sum(value), F.count(value))
