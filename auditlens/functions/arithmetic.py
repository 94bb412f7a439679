"""Exact arithmetic on counts and sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single size can use all 64 bits, so sums need a wider type to avoid overflow.
WIDE_INTEGER_TYPE = "decimal(28,0)"


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor and round down, without converting to floating point."""
    quotient = F.call_function("div", dividend, F.lit(divisor))
    return quotient - (dividend % divisor < 0).cast("long")


def ceil_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor and round up, without converting to floating point."""
    quotient = F.call_function("div", dividend, F.lit(divisor))
    return quotient + (dividend % divisor > 0).cast("long")


def power_of_two(exponent: Column) -> Column:
    """Return `1 << exponent` as a 64-bit integer."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the exact ratio of two counts rounded half up to two decimals, or null on division by zero."""
    hundredths = F.call_function(
        "div", 200 * numerator + denominator, F.nullifzero(2 * denominator)
    )
    return hundredths / 100


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return F.try_divide(100 * part, total)


def overflow_safe_sum(size: Column) -> Column:
    """Sum 64-bit sizes as a decimal to avoid overflow. Downcast the result with `try_cast("long")`."""
    return F.sum(size.cast(WIDE_INTEGER_TYPE))
