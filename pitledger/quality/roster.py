"""Match trips to rostered shifts by site and loading time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.functions.dates import MICROS_PER_DAY, floor_div
from pitledger.layers import silver
from pitledger.operators.joins import lookup_join
from pitledger.operators.repeats import digest
from pitledger.schema import TRIP_COLUMNS

_BOOKING_COLUMNS = ("loaded_at", "operation_date", "work_shift")


def deduplicate_entries(entries_df: DataFrame) -> DataFrame:
    """Return one row per valid trip, with its lowest ``entry_id`` and cleaned booking columns.

    Entries are duplicates if they match on site and all raw trip columns.
    """
    hash_columns = [name for name in TRIP_COLUMNS if name not in _BOOKING_COLUMNS]
    trips_df = (
        entries_df.where(silver.is_valid())
        .groupBy("site_id", *_BOOKING_COLUMNS, *digest(hash_columns))
        .agg(F.min("entry_id").alias("entry_id"))
    )
    return silver.standardise(trips_df.select("entry_id", "site_id", *_BOOKING_COLUMNS))


def assign_shifts(trips_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Add ``rostered_date``, ``rostered_shift`` and ``status`` based on each trip's loading time.

    If shifts overlap, pick the best match for the trip's booked date and shift, breaking ties by
    latest start, latest date, then shift name ascending. The status is ``unplaced`` if no shift
    covers the loading time, ``differs`` if the trip was booked to another shift, ``recovered`` if
    its date or shift was missing, and ``agrees`` otherwise.
    """
    booked_date = F.col("operation_date")
    booked_shift = F.nullif("work_shift", F.lit(""))

    def covers_loading_time(shift: Column) -> Column:
        return (shift.starts_at <= F.col("loaded_at")) & (
            F.col("loaded_at") < shift.ends_at
        )

    def build_sort_key(shift: Column) -> Column:
        match_score = sum(
            shift[name].eqNullSafe(F.col(name)).cast("int")
            for name in _BOOKING_COLUMNS[1:]
        )
        sort_fields = (
            -match_score,
            -F.unix_micros(shift.starts_at),
            -F.unix_date(shift.operation_date),
        )
        return F.struct(
            *sort_fields,
            shift.work_shift.alias("shift"),
            shift.operation_date.alias("date"),
        )

    best_match = F.col("best")
    status = (
        F.when(best_match.isNull(), "unplaced")
        .when(
            (booked_date != best_match["date"]) | (booked_shift != best_match["shift"]),
            "differs",
        )
        .when(booked_date.isNull() | booked_shift.isNull(), "recovered")
        .otherwise("agrees")
    )
    trips_with_day_df = trips_df.withColumn(
        "day", _to_epoch_day(F.unix_micros("loaded_at"))
    )
    return (
        lookup_join(
            trips_with_day_df,
            _explode_shifts_by_day(roster_df),
            ["site_id", "day"],
            "left",
        )
        .withColumn(
            "best",
            F.array_min(
                F.transform(F.filter("shifts", covers_loading_time), build_sort_key)
            ),
        )
        .select(
            *trips_df.columns,
            best_match["date"].alias("rostered_date"),
            best_match["shift"].alias("rostered_shift"),
            status.alias("status"),
        )
    )


def _explode_shifts_by_day(roster_df: DataFrame) -> DataFrame:
    """Collect each site's few shifts per UTC day they overlap, so the range join is an equi-join."""
    days = F.sequence(
        _to_epoch_day(F.unix_micros("starts_at")),
        _to_epoch_day(F.unix_micros("ends_at") - 1),
    )
    shift = F.struct("starts_at", "ends_at", "operation_date", "work_shift")
    return (
        roster_df.where("starts_at < ends_at")
        .withColumn("day", F.explode(days))
        .groupBy("site_id", "day")
        .agg(F.collect_list(shift).alias("shifts"))
    )


def _to_epoch_day(micros: Column) -> Column:
    return floor_div(micros, MICROS_PER_DAY)
