"""Shared aggregate expressions. All support map-side aggregation and use fixed-size state."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Manually entered values have at most six decimal places.
_MILLION = 1e6


def exact_sum(measure: str) -> Column:
    """Return the double nearest to the exact decimal sum, regardless of row order.

    A plain sum of doubles accumulates partition-dependent floating-point error, which changes
    how ties are rounded. This sums whole units and millionths separately. Both are integers,
    which doubles add exactly and much faster than decimals. Values with more decimal places, or
    of any magnitude, are still included without truncation.
    """
    return _exact_quotient(measure, F.lit(1))


def exact_mean(measure: str) -> Column:
    """Return the mean of the non-null values, based on their :func:`exact_sum`."""
    return _exact_quotient(measure, F.count(measure))


def sum_or_zero(measure: str, condition: Column | None = None) -> Column:
    """Sum the rows matching ``condition``, returning 0 if there are no non-null values."""
    value = F.col(measure) if condition is None else F.when(condition, F.col(measure))
    return F.coalesce(F.sum(value), F.lit(0))


def weighted_mode(value_col: str, weight_col: str) -> Column:
    """Return the non-null value with the highest weight, given one row per value.

    Ties are broken by the lowest value in code point order.
    """
    candidate = F.struct(
        (-F.col(weight_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), candidate))["value"]


def _exact_quotient(measure: str, divisor: Column) -> Column:
    value, rounded = F.col(measure), F.rint(measure)
    scaled_fraction = (value - rounded) * _MILLION
    fits_scale = (rounded * _MILLION + F.rint(scaled_fraction)) / _MILLION == value
    units = F.sum(rounded)
    millionths = F.sum(
        F.when(fits_scale, F.rint(scaled_fraction)).otherwise(scaled_fraction)
    )
    # Below one billion, the combined total in millionths is also exact, so only the division rounds.
    return F.when(
        F.abs(units) < 1e9,
        F.try_divide(units * _MILLION + millionths, divisor * _MILLION),
    ).otherwise(F.try_divide(units + millionths / _MILLION, divisor))
