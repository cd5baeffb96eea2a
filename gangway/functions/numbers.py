"""Numeric helpers with well-defined handling of NaN, infinity, division by zero and rounding ties."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, rint, try_divide, when

# Enough precision for the product of two row counts, with headroom to scale it by a power of ten.
EXACT_INTEGER = "decimal(32,0)"


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite, using a range predicate that can be pushed down to Parquet."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def is_binary(value: Column) -> Column:
    """Check whether a label or prediction is 0 or 1. Return null for null input."""
    return value.isin(0, 1)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_double(value: Column, decimals: int) -> Column:
    """Round half to even in double arithmetic, matching NumPy. ``bround`` uses the decimal representation instead."""
    scale = float(10**decimals)
    return rint(value * scale) / scale


def round_fraction(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Round the ratio of two non-negative integers half to even. Return null if the denominator is 0.

    Uses integer division because floating-point division cannot reliably detect exact ties.
    """
    scale = 10**decimals
    dividend = numerator.cast(EXACT_INTEGER) * scale
    divisor = when(denominator != 0, denominator.cast(EXACT_INTEGER))
    quotient = call_function("div", dividend, divisor)
    # Adding the parity rounds a tie up only when the quotient is odd.
    should_round_up = (dividend % divisor) * 2 + quotient % 2 > divisor
    return (quotient + should_round_up.cast("bigint")) / scale
