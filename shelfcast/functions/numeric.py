"""Rounding, clipping and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits more than six places beyond the requested precision are treated as floating-point noise.
_NOISE_SCALE = 1e6


def round_half_even(value: Column, decimals: int) -> Column:
    """Round ties to the nearest even digit, so 5.25 becomes 5.2.

    Means of integer units often produce ties. Floating-point noise is removed first, so that summation
    order cannot affect the result. Adding zero normalizes -0.0 to 0.0.
    """
    scale = 10.0**decimals
    return F.rint(F.rint(value * (scale * _NOISE_SCALE)) / _NOISE_SCALE) / scale + 0.0


def floor_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def zero_if_null(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))


def safe_divide(numerator: Column, denominator: Column, above: float = 0.0) -> Column:
    """Return the quotient if the denominator exceeds ``above``, otherwise null."""
    return F.when(denominator > above, numerator / denominator)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` if ``total`` is positive, otherwise null."""
    return safe_divide(100.0 * part, total)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def count_where(condition: Column) -> Column:
    """Count matching rows. Use in ``observe``, where ``count_if`` makes Spark copy every column of every row twice."""
    return F.count(F.when(condition, 1))


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
