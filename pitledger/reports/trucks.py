"""Truck utilisation and cycle time reports. The marts only provide truck counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.functions.aggregates import sum_or_zero
from pitledger.functions.dates import (
    MICROS_PER_MINUTE,
    day_of_month_bitset,
    operation_month,
)
from pitledger.operators.columns import filter_not_null
from pitledger.operators.joins import lookup_join
from pitledger.operators.running import cumulative_distribution, quantile
from pitledger.operators.timeline import with_gap_to_next
from pitledger.schema import DISTANCE, ROUTE, VOLUME
from pitledger.storage.scratch import materialise


def utilisation(trips: DataFrame) -> DataFrame:
    """Compute production totals, active days, shifts and utilisation per month and truck.

    ``utilisation`` is the truck's active days divided by the days any truck worked that month.
    """
    monthly_totals = materialise(
        filter_not_null(trips, "operation_date", "truck_code")
        .groupBy(operation_month(), "truck_code", "work_shift")
        .agg(
            F.count("*").alias("trips"),
            F.sum(VOLUME).alias("volume_bcm"),
            F.sum(DISTANCE).alias("distance_m"),
            day_of_month_bitset("operation_date").alias("days"),
        )
        .withColumn("shifts", F.bit_count("days"))
        .groupBy("month", "truck_code")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("trips", "volume_bcm", "distance_m")
            ),
            F.bit_count(F.bit_or("days")).cast("bigint").alias("active_days"),
            sum_or_zero("shifts", F.col("work_shift").isNotNull()).alias(
                "shifts_worked"
            ),
            F.bit_or("days").alias("days"),
        )
    )
    working_days = monthly_totals.groupBy("month").agg(
        F.bit_count(F.bit_or("days")).alias("working_days")
    )
    return (
        lookup_join(monthly_totals, working_days, ["month"])
        .withColumn("utilisation", F.col("active_days") / F.col("working_days"))
        .drop("days", "working_days")
    )


def cycle_times(trips: DataFrame, max_gap_minutes: int = 120) -> DataFrame:
    """Compute the mean and exact median minutes between a truck's loadings, per route.

    Gaps longer than ``max_gap_minutes`` are treated as breaks and excluded. Trips with the same
    truck and timestamp all use the gap to that truck's next distinct loading time.
    """
    max_gap_micros = max_gap_minutes * MICROS_PER_MINUTE
    loadings = (
        filter_not_null(trips, "truck_code", "loaded_at")
        .groupBy("truck_code", F.unix_micros("loaded_at").alias("at"), *ROUTE)
        .agg(F.count("*").alias("trips"))
    )
    cycles = with_gap_to_next(loadings, "truck_code", "at", max_gap_micros).withColumn(
        "minutes", F.col("gap") / MICROS_PER_MINUTE
    )
    cycle_count = F.sum("occurrences")
    return (
        cumulative_distribution(cycles, ROUTE, "minutes", weight="trips")
        .groupBy(*ROUTE)
        .agg(
            cycle_count.alias("cycles"),
            (F.sum(F.col("minutes") * F.col("occurrences")) / cycle_count).alias(
                "mean_minutes"
            ),
            quantile("minutes", 0.5).alias("median_minutes"),
        )
    )
