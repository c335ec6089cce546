"""Shift start and end times. A night shift belongs to the date on which it starts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitledger.functions.dates import MICROS_PER_HOUR

# Hour offsets from midnight UTC on the operation date. Unknown labels span both shifts.
SHIFT_HOURS = {"DAY": (6, 18), "NIGHT": (18, 30)}
PRODUCTION_DAY_HOURS = (6, 30)


def shift_start_micros() -> Column:
    """Return the shift start in epoch microseconds, or null if the operation date is null."""
    return _shift_bound(0)


def shift_end_micros() -> Column:
    """Return the shift end in epoch microseconds, or null if the operation date is null."""
    return _shift_bound(1)


def micros_outside_shift() -> Column:
    """Return how many microseconds ``loaded_at`` is outside its shift: 0 inside, null if unknown."""
    loaded_micros = F.unix_micros("loaded_at")
    gap_micros = F.greatest(
        shift_start_micros() - loaded_micros, loaded_micros - shift_end_micros()
    )
    return F.when(gap_micros < 0, 0).otherwise(gap_micros)


def _shift_bound(index: int) -> Column:
    hour = F.lit(PRODUCTION_DAY_HOURS[index])
    for shift, hours in SHIFT_HOURS.items():
        hour = F.when(F.col("work_shift") == shift, hours[index]).otherwise(hour)
    return (F.unix_date("operation_date") * 24 + hour).cast("bigint") * MICROS_PER_HOUR
