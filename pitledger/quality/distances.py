"""Checks for missing and outlier haul distances. Cleaning filters neither out of the marts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitledger.operators.columns import filter_not_null
from pitledger.operators.joins import lookup_join
from pitledger.operators.running import cumulative_distribution, quantile
from pitledger.schema import DISTANCE, ROUTE
from pitledger.storage.scratch import materialise

INPUT_COLUMNS = ("trip_ref", "operation_date", *ROUTE, DISTANCE)


def fill_missing(trips_df: DataFrame) -> DataFrame:
    """Return trips with a null distance, imputed from the route's latest available daily mean.

    ``source_date`` is on or before the trip's date. The as-of lookup runs over one row per
    route and day, so each window partition is bounded by the number of days.
    """
    route_day_key = [*ROUTE, "operation_date"]
    distance = F.col(DISTANCE)
    trips_df = materialise(trips_df.select(*INPUT_COLUMNS))
    daily_stats_df = (
        filter_not_null(trips_df, *route_day_key)
        .groupBy(*route_day_key)
        .agg(
            F.avg(F.when(distance > 0, distance)).alias("filled_distance_m"),
            F.bool_or(distance.isNull()).alias("has_gap"),
        )
    )
    fill_value = F.when(
        F.col("filled_distance_m").isNotNull(),
        F.struct(F.col("operation_date").alias("source_date"), "filled_distance_m"),
    )
    route_window = Window.partitionBy(*ROUTE).orderBy("operation_date")
    fill_values_df = (
        daily_stats_df.withColumn(
            "donor", F.last(fill_value, ignorenulls=True).over(route_window)
        )
        .where("has_gap")
        .select(*route_day_key, "donor.*")
    )
    missing_df = trips_df.where(distance.isNull()).select(
        "trip_ref", "operation_date", *ROUTE
    )
    return lookup_join(missing_df, fill_values_df, route_day_key, "left")


def find_outliers(trips_df: DataFrame, threshold: float = 5) -> DataFrame:
    """Return trips more than ``threshold`` median absolute deviations from their route's median.

    Both medians are exact and, unlike a mean, robust to outliers. They are computed over each
    route's distinct distances, so the trips are joined only once.
    """
    measured_df = materialise(
        filter_not_null(trips_df, *ROUTE, DISTANCE).select(*INPUT_COLUMNS)
    )
    deviation = F.abs(F.col(DISTANCE) - F.col("median_m"))
    distribution_df = cumulative_distribution(measured_df, ROUTE, DISTANCE)
    medians_df = distribution_df.groupBy(*ROUTE).agg(
        quantile(DISTANCE, 0.5).alias("median_m")
    )
    deviations_df = lookup_join(distribution_df, medians_df, ROUTE).withColumn(
        "deviation", deviation
    )
    route_stats_df = (
        cumulative_distribution(
            deviations_df, medians_df.columns, "deviation", weight="occurrences"
        )
        .groupBy(*medians_df.columns)
        .agg(quantile("deviation", 0.5).alias("mad_m"))
    )
    return lookup_join(measured_df, route_stats_df, ROUTE).where(
        deviation > threshold * F.col("mad_m")
    )
