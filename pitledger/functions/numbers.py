"""Numeric parsing, rounding and comparison helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,3})?\s*$"

# Casting a double uses its shortest decimal representation, so 2.675 rounds as a tie even though
# the nearest double is slightly smaller. This type is wide enough for any value a table can store.
_DECIMAL_TYPE = "decimal(38,9)"


def parse_number(text: Column) -> Column:
    """Parse a string as a finite double. Return null for inputs like '12,5', 'inf' or '3d'."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_whole_number(text: Column) -> Column:
    """Parse a string as a bigint, accepting spreadsheet formats such as '12.0' or '4.1E11'."""
    decimal_value = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(_DECIMAL_TYPE))
    return F.coalesce(
        text.try_cast("bigint"),
        F.when(decimal_value % 1 == 0, decimal_value.try_cast("bigint")),
    )


def round_half_away(value: Column, scale: int) -> Column:
    """Cast to decimal and round half away from zero. Return null on overflow."""
    return F.round(value.try_cast(_DECIMAL_TYPE), scale)


def stable_sort_key(total: Column) -> Column:
    """Return a sort key for a sum, rounded so that floating-point error does not break ties."""
    return F.rint(total * 1e6)
