"""Excavator performance reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitledger.functions.aggregates import sum_or_zero
from pitledger.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    operation_month,
)
from pitledger.functions.numbers import stable_sort_key
from pitledger.functions.shifts import (
    SHIFT_HOURS,
    micros_outside_shift,
    shift_end_micros,
    shift_start_micros,
)
from pitledger.operators.columns import filter_not_null
from pitledger.operators.joins import lookup_join
from pitledger.operators.timeline import in_time_blocks
from pitledger.schema import VOLUME
from pitledger.storage.scratch import materialise


def top_producers(trips: DataFrame, places: int = 10) -> DataFrame:
    """Return the top excavators by volume per month and material group, with their volume share.

    Spark also applies the row number limit before the shuffle, so each task shuffles only its
    local top N rows per group.
    """
    group_keys = ["month", "material_group"]
    per_excavator = materialise(
        filter_not_null(trips, "operation_date", "material_group", "excavator_code")
        .groupBy(operation_month(), "material_group", "excavator_code")
        .agg(sum_or_zero(VOLUME).alias("volume_bcm"), F.count("*").alias("trips"))
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        stable_sort_key(F.col("volume_bcm")).desc(), "excavator_code"
    )
    ranked = per_excavator.withColumn("place", F.row_number().over(rank_window))
    top_ranked = ranked.where(F.col("place") <= places)
    totals = per_excavator.groupBy(*group_keys).agg(
        F.sum("volume_bcm").alias("all_bcm")
    )
    share = F.try_divide("volume_bcm", "all_bcm").alias("volume_share")
    return top_ranked.join(totals, group_keys).select(
        *group_keys, "place", "excavator_code", "volume_bcm", "trips", share
    )


def peak_hour(trips: DataFrame) -> DataFrame:
    """Return each excavator's highest-volume 60-minute window, starting at any of its load times.

    Each window total is the difference of two running sums. This takes constant work per load,
    whereas a sliding frame would re-aggregate the whole hour for every row.
    """
    loads = (
        filter_not_null(trips, "excavator_code", "loaded_at")
        .groupBy("excavator_code", F.unix_micros("loaded_at").alias("at"))
        .agg(sum_or_zero(VOLUME).alias("volume"), F.count("*").alias("trips"))
    )
    block_window = Window.partitionBy("excavator_code", "block").orderBy("at")

    def sum_next_hour(measure: str) -> Column:
        through_end = block_window.rangeBetween(
            Window.unboundedPreceding, MICROS_PER_HOUR - 1
        )
        before_start = block_window.rowsBetween(Window.unboundedPreceding, -1)
        total = F.sum(measure)
        return total.over(through_end) - F.coalesce(total.over(before_start), F.lit(0))

    periods = (
        in_time_blocks(loads, "at", MICROS_PER_HOUR)
        .withColumns(
            {"peak_bcm": sum_next_hour("volume"), "peak_trips": sum_next_hour("trips")}
        )
        .where(~F.col("borrowed"))
    )
    period = F.struct(
        F.timestamp_micros("at").alias("peak_start"), "peak_bcm", "peak_trips"
    )
    peak = F.min_by(period, F.struct(-stable_sort_key(F.col("peak_bcm")), "at")).alias(
        "best"
    )
    return (
        periods.groupBy("excavator_code").agg(peak).select("excavator_code", "best.*")
    )


def idle_periods(trips: DataFrame, min_days: int = 3) -> DataFrame:
    """Return periods of at least ``min_days`` working days in which an excavator had no loads.

    Days with no active excavator are excluded, so site holidays don't count as downtime. The only
    unpartitioned window numbers the working days, so it processes just one row per day.
    """
    activity_keys = ["excavator_code", "operation_date"]
    active = materialise(
        filter_not_null(trips, *activity_keys).select(*activity_keys).distinct()
    )
    working_days = (
        active.select("operation_date")
        .distinct()
        .withColumn("day_number", F.row_number().over(Window.orderBy("operation_date")))
    )
    date_window = Window.partitionBy("excavator_code").orderBy("operation_date")
    return (
        lookup_join(active, working_days, ["operation_date"])
        .select(
            "excavator_code",
            F.col("operation_date").alias("last_active"),
            F.lead("operation_date").over(date_window).alias("next_active"),
            (F.lead("day_number").over(date_window) - F.col("day_number") - 1).alias(
                "idle_days"
            ),
        )
        .where(F.col("idle_days") >= min_days)
    )


def shift_change_losses(trips: DataFrame) -> DataFrame:
    """Return mean late-start and early-finish minutes per month, excavator and shift.

    ``loading_share`` is the fraction of the shift between the first and last load. Loads outside
    their shift's hours are treated as data entry errors and excluded.
    """
    load_micros = F.unix_micros("loaded_at")
    shifts = (
        filter_not_null(trips, "excavator_code")
        .where(F.col("work_shift").isin(*SHIFT_HOURS) & (micros_outside_shift() == 0))
        .groupBy("operation_date", "excavator_code", "work_shift")
        .agg(F.min(load_micros).alias("first"), F.max(load_micros).alias("last"))
    )
    shift_start = shift_start_micros()
    shift_end = shift_end_micros()
    first_load = F.col("first")
    last_load = F.col("last")
    return shifts.groupBy(operation_month(), "excavator_code", "work_shift").agg(
        F.count("*").alias("shifts"),
        F.avg((first_load - shift_start) / MICROS_PER_MINUTE).alias(
            "late_start_minutes"
        ),
        F.avg((shift_end - last_load) / MICROS_PER_MINUTE).alias(
            "early_finish_minutes"
        ),
        F.avg((last_load - first_load) / (shift_end - shift_start)).alias(
            "loading_share"
        ),
    )
