"""Supervisor and truck driver performance reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.functions.aggregates import sum_or_zero
from pitledger.functions.dates import day_of_month_bitset, operation_month
from pitledger.functions.numbers import stable_sort_key
from pitledger.operators.columns import filter_not_null
from pitledger.operators.joins import lookup_join
from pitledger.operators.running import rank_descending
from pitledger.schema import LOAD_CLASS, VOLUME
from pitledger.storage.scratch import materialise


def supervisor_scorecard(trips: DataFrame) -> DataFrame:
    """Return monthly days worked, volume by shift, equipment counts and volume rank per supervisor.

    Distinct equipment counts are not additive across days, so they can't be derived from the mart.
    """
    shift = F.col("work_shift")
    metrics = (
        filter_not_null(trips, "operation_date", "supervisor_name")
        .groupBy(operation_month(), "supervisor_name")
        .agg(
            F.bit_count(day_of_month_bitset("operation_date"))
            .cast("bigint")
            .alias("days_worked"),
            sum_or_zero(VOLUME).alias("volume_bcm"),
            sum_or_zero(VOLUME, shift == "DAY").alias("day_bcm"),
            sum_or_zero(VOLUME, shift == "NIGHT").alias("night_bcm"),
            F.count_distinct("excavator_code").alias("excavators"),
            F.count_distinct("truck_code").alias("trucks"),
        )
    )
    ranked = rank_descending(
        metrics, ["month"], stable_sort_key(F.col("volume_bcm")), "volume_rank"
    )
    return ranked.withColumn("volume_rank", F.col("volume_rank").cast("int"))


def load_index(trips: DataFrame) -> DataFrame:
    """Return each driver's ratio of actual to expected volume.

    Expected volume uses the mean load for the same truck category and material. An index well
    below 1 suggests underloading; one well above 1 suggests overloading or inflated tickets.
    """
    totals = materialise(
        trips.where(F.col(VOLUME) > 0)
        .groupBy("driver_name", *LOAD_CLASS)
        .agg(F.count("*").alias("trips"), F.sum(VOLUME).alias("volume_bcm"))
    )
    means = totals.groupBy(*LOAD_CLASS).agg(
        (F.sum("volume_bcm") / F.sum("trips")).alias("usual")
    )
    return (
        lookup_join(totals, means, LOAD_CLASS)
        .groupBy("driver_name")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("volume_bcm").alias("volume_bcm"),
            F.sum(F.col("trips") * F.col("usual")).alias("expected_bcm"),
        )
        .withColumn("load_index", F.col("volume_bcm") / F.col("expected_bcm"))
    )
