"""Load size and lab sample turnaround reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitledger.functions.aggregates import sum_or_zero
from pitledger.functions.dates import MICROS_PER_HOUR
from pitledger.operators.joins import lookup_join
from pitledger.operators.running import (
    cumulative_distribution,
    quantile,
    add_running_total,
)
from pitledger.schema import LOAD_CLASS, VOLUME

# Underload and overload thresholds, as ratios of the median load.
UNDERLOAD_RATIO = 0.75
OVERLOAD_RATIO = 1.25


def size_percentiles(trips: DataFrame) -> DataFrame:
    """Return exact load quantiles and underload/overload counts per truck category and material."""
    volume = F.col(VOLUME)
    median = F.col("median_bcm")
    distribution = cumulative_distribution(trips.where(volume > 0), LOAD_CLASS, VOLUME)
    percentiles = distribution.groupBy(*LOAD_CLASS).agg(
        F.sum("occurrences").alias("trips"),
        quantile(VOLUME, 0.1).alias("p10_bcm"),
        quantile(VOLUME, 0.5).alias("median_bcm"),
        quantile(VOLUME, 0.9).alias("p90_bcm"),
    )
    return (
        lookup_join(distribution, percentiles, LOAD_CLASS)
        .groupBy(*percentiles.columns)
        .agg(
            sum_or_zero("occurrences", volume < UNDERLOAD_RATIO * median).alias(
                "underloaded"
            ),
            sum_or_zero("occurrences", volume > OVERLOAD_RATIO * median).alias(
                "overloaded"
            ),
        )
    )


def sampling_turnaround(trips: DataFrame) -> DataFrame:
    """Return volume share and turnaround hours per material and sample status.

    Turnaround is the time from loading to the sample update. Null and negative durations are
    excluded from the turnaround statistics.
    """
    group_keys = ["material_code", "sampling_status"]
    turnaround = F.unix_micros("sample_updated_at") - F.unix_micros("loaded_at")
    turnaround_counts = (
        trips.withColumn("hours", F.when(turnaround >= 0, turnaround / MICROS_PER_HOUR))
        .groupBy(*group_keys, "hours")
        .agg(
            F.count("*").alias("trips"),
            F.count("hours").alias("timed"),
            F.sum(VOLUME).alias("bcm"),
        )
    )
    per_status = (
        add_running_total(turnaround_counts, group_keys, ["hours"], "timed")
        .groupBy(*group_keys)
        .agg(
            F.sum("trips").alias("trips"),
            sum_or_zero("bcm").alias("volume_bcm"),
            F.sum("timed").alias("timed_trips"),
            quantile("hours", 0.5).alias("median_hours"),
            F.max("hours").alias("max_hours"),
        )
    )
    material_bcm = F.sum("volume_bcm").over(Window.partitionBy("material_code"))
    share = F.try_divide("volume_bcm", material_bcm).alias("volume_share")
    return per_status.select(
        *group_keys,
        "trips",
        "volume_bcm",
        share,
        "timed_trips",
        "median_hours",
        "max_hours"
    )
