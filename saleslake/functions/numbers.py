"""Sum, rounding and ratio helpers that keep numeric conventions consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, try_divide, when

# Digits beyond this precision are floating-point noise that depends on task completion order.
NOISE_DIGITS = 9


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places."""
    return F.round(amount, 2)


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(number, lit(0))


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(number))


def money_total(amount: Column | str) -> Column:
    """Sum amounts with ``total`` and round the result to cents."""
    return round_to_cents(total(amount))


def round_float_noise(number: Column | str) -> Column:
    """Round off floating-point summation error so that ties and exact halves are deterministic."""
    return F.round(number, NOISE_DIGITS)


def tenths(number: Column | str) -> Column:
    """Round to one decimal place using half-even (banker's) rounding."""
    return bround(round_float_noise(number), 1)


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``: 0 if only ``whole`` is 0, null if both are."""
    return when((whole == 0) & (part != 0), 0.0).otherwise(
        try_divide(100 * part, whole)
    )
