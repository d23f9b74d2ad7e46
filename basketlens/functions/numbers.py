"""Column expressions for shares, checksums, exact ratios and deterministic noise."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

_DIGITS_PER_STEP = 15
_DIVISION_STEPS = 3


def share_of_group(amount_col: str, *keys: str) -> Column:
    """Return each row's share of its group total. Intended for small, pre-aggregated groups."""
    return F.col(amount_col) / F.sum(amount_col).over(Window.partitionBy(*keys))


def checksum(*columns: str) -> Column:
    """Compute an order-independent checksum that detects inserted, deleted or updated rows."""
    return F.sum(F.xxhash64(*columns).cast("decimal(28,0)"))


def count_below(numbers: Column | str, threshold: Column) -> Column:
    """Count the array elements strictly below the threshold; return 0 if the threshold is null."""
    return F.size(F.filter(numbers, lambda x: x < threshold))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the precision loss of doubles."""
    return F.call_function("div", dividend, F.lit(divisor))


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact array sort key for a fraction of two integers of up to 22 digits.

    The key holds the quotient and 45 fractional digits from long division, enough to distinguish
    any two such fractions even if they are equal as doubles. The denominator must be positive.
    """
    divisor = denominator.cast("decimal(22,0)")
    scale_factor = F.lit(10**_DIGITS_PER_STEP).cast("decimal(16,0)")
    dividend = numerator.cast("decimal(22,0)")
    digits = []
    for _ in range(1 + _DIVISION_STEPS):
        digits.append(integer_divide(dividend, divisor))
        dividend = dividend % divisor * scale_factor
    return F.array(*digits)


def uniform_noise(half_width: float, *keys: Column | str) -> Column:
    """Hash the keys into uniform noise within +/- ``half_width``, independent of row order."""
    uniform = F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)
    return (2 * uniform - 1) * half_width
