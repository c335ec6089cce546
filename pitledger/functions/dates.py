"""Parse dates and timestamps from sheet values, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, TimestampType

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Spark's casts alone are too lenient for manually entered text: they parse the serial date
# '46174' as a year, and the time-only string '12:30' as a timestamp on the current date.
_YEAR = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"^\s*{_YEAR}(?:-\d\d?(?:-\d\d?(?:[ T]\d.*)?)?)?\s*$"
_PLAIN_TIMESTAMP_PATTERN = rf"^{_YEAR}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?\z"
_TIME = r"(\d\d?)(?::(\d\d?)(?::(\d\d?(?:\.\d*)?))?)?"
_OFFSET = r"(Z|UTC|[+-]\d\d?(?::?\d\d)?)"
_TIMESTAMP_PATTERN = (
    rf"^\s*{_YEAR}(?:-\d\d?(?:-\d\d?(?:[ T]{_TIME} ?{_OFFSET}?)?)?)?\s*$"
)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("int")


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string as a date, ignoring any time part. Return null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a year-month-day string as a timestamp. Time defaults to midnight and offset to UTC."""

    def extract_group(group: int, default: str) -> Column:
        extracted = F.regexp_extract(text, _TIMESTAMP_PATTERN, group)
        return F.when(extracted == "", default).otherwise(extracted)

    date_str = text.try_cast("date").cast("string")
    time_str = F.concat_ws(
        ":", extract_group(1, "0"), extract_group(2, "0"), extract_group(3, "0")
    )
    return (
        F.when(text.rlike(_PLAIN_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(_TIMESTAMP_PATTERN),
            F.concat(date_str, F.lit(" "), time_str, extract_group(4, "Z")),
        )
        .try_cast("timestamp")
    )


def as_instant(value: Column, stored_as: DataType) -> Column:
    """Convert a string, epoch nanoseconds, or any date or timestamp type to a timestamp."""
    if isinstance(stored_as, TimestampType):
        return value
    if isinstance(stored_as, LongType):
        return F.timestamp_micros(floor_div(value, 1000))
    return parse_instant(value.cast("string"))


def as_date(value: Column, stored_as: DataType) -> Column:
    """Convert any :func:`as_instant` input to a date, using the UTC date for timestamps."""
    if isinstance(stored_as, DateType):
        return value
    if isinstance(stored_as, (LongType, TimestampType)):
        micros = F.unix_micros(as_instant(value, stored_as))
        return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))
    return parse_date(value.cast("string"))


def to_timestamp_string(value: Column, stored_as: DataType) -> Column:
    """Format any :func:`as_instant` input as a UTC timestamp with up to nanosecond precision."""
    micros = F.pmod(F.unix_micros(as_instant(value, stored_as)), F.lit(MICROS_PER_DAY))
    nanos = F.pmod(
        value if isinstance(stored_as, LongType) else micros * 1000, F.lit(10**9)
    )
    time_parts = [
        floor_div(micros, unit) % 60
        for unit in (MICROS_PER_HOUR, MICROS_PER_MINUTE, 10**6)
    ]
    time_str = F.regexp_replace(
        F.format_string(" %02d:%02d:%02d.%09d", *time_parts, nanos), r"\.?0+$", ""
    )
    return F.concat(as_date(value, stored_as).cast("string"), time_str)


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp_col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def operation_month() -> Column:
    """Truncate ``operation_date`` to the first day of the month, aliased as ``month``."""
    return F.trunc("operation_date", "month").alias("month")


def day_of_month_bitset(date_col: str) -> Column:
    """Aggregate one month's distinct days into a bitset, much cheaper than a distinct count.

    Merge bitsets with ``bit_or`` and count their days with ``bit_count``.
    """
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth(date_col))
    )
