"""Quality checks for duplicate tickets and physically impossible trips in Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.functions.aggregates import sum_or_zero
from pitledger.functions.dates import MICROS_PER_HOUR, MICROS_PER_MINUTE
from pitledger.operators.columns import filter_not_null
from pitledger.operators.joins import lookup_join
from pitledger.operators.repeats import COPIES, count_duplicates
from pitledger.operators.timeline import with_next_instant
from pitledger.schema import DISTANCE, VOLUME

CYCLE_INPUT_COLUMNS = ("trip_ref", "truck_code", "loaded_at", DISTANCE)


def summarize_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return a daily summary of the trips that the marts double-count.

    ``hidden_repeats`` counts extra rows that became exact duplicates only after cleaning.
    ``repeated_tickets`` counts extra rows sharing a ticket number, whether identical or not.
    """
    duplicate_count = F.col(COPIES) - 1
    per_ticket = (
        count_duplicates(trips, ["operation_date", "trip_ref", VOLUME])
        .groupBy("operation_date", "trip_ref")
        .agg(
            F.sum(COPIES).alias("trips"),
            F.sum(duplicate_count).alias("hidden_repeats"),
            F.sum(duplicate_count * F.col(VOLUME)).alias("hidden_volume_bcm"),
        )
        .withColumn("surplus_entries", F.col("trips") - 1)
    )
    return per_ticket.groupBy("operation_date").agg(
        F.sum("trips").alias("trips"),
        F.sum("hidden_repeats").alias("hidden_repeats"),
        sum_or_zero("hidden_volume_bcm").alias("hidden_volume_bcm"),
        sum_or_zero("surplus_entries", F.col("trip_ref").isNotNull()).alias(
            "repeated_tickets"
        ),
    )


def get_latest_entries(trips: DataFrame) -> DataFrame:
    """Return each ticket's entry count and the sample fields and volume of its latest entry.

    The latest entry is chosen by ``sample_updated_at``. Ties are broken by volume descending, then
    status ascending. Nulls sort last in each comparison.
    """
    updated, status, volume = map(
        F.col, ("sample_updated_at", "sampling_status", VOLUME)
    )
    sort_key = F.struct(
        updated.isNull(),
        -F.unix_micros(updated),
        volume.isNull(),
        -volume,
        status.isNull(),
        status,
    )
    return (
        filter_not_null(trips, "trip_ref")
        .groupBy("trip_ref")
        .agg(
            F.count("*").alias("entries"),
            F.min_by(F.struct(updated, status, volume), sort_key).alias("newest"),
        )
        .select("trip_ref", "entries", "newest.*")
    )


def find_impossible_cycles(trips: DataFrame, max_speed_kmh: float = 60) -> DataFrame:
    """Return trips whose truck was reloaded before it could have completed the round trip.

    These indicate a fabricated ticket or a mistyped truck, time or distance. Different tickets with
    the same truck and timestamp are all reported, with a cycle time of 0 and a null speed.
    ``trips`` is scanned several times and should be a materialised table.
    """
    load_keys = ["truck_code", "at"]
    loads = filter_not_null(
        trips.withColumn("at", F.unix_micros("loaded_at")), *load_keys
    )
    has_multiple_tickets = F.min("trip_ref") < F.max("trip_ref")
    load_times = loads.groupBy(*load_keys).agg(
        has_multiple_tickets.alias("simultaneous")
    )
    gap = F.when(F.col("simultaneous"), 0).otherwise(F.col("next") - F.col("at"))
    gaps = with_next_instant(load_times, *load_keys).select(
        *load_keys, gap.alias("gap")
    )
    minutes = F.col("gap") / MICROS_PER_MINUTE
    speed = F.try_divide(2 * F.col(DISTANCE) * (MICROS_PER_HOUR / 1000), "gap")
    return (
        lookup_join(loads, gaps, load_keys)
        .where((F.col("gap") == 0) | (speed > max_speed_kmh))
        .select(
            *CYCLE_INPUT_COLUMNS,
            minutes.alias("cycle_minutes"),
            speed.alias("speed_kmh")
        )
    )
