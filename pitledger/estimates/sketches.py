"""Bounded-size sketches that can be merged across tasks and days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.functions.dates import operation_month
from pitledger.operators.columns import filter_not_null
from pitledger.schema import DISTANCE, ROUTE

FLEET_COLUMNS = {
    "trucks": "truck_code",
    "excavators": "excavator_code",
    "drivers": "driver_name",
}

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error below 1%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# With this many counters, the frequent-items sketch's error is below 0.03% of all trips.
ROUTE_COUNTERS = 10_000

# Pre-aggregate per-task sketches into this many buckets so no single task has to merge them all.
MERGE_BUCKETS = 256


def build_daily_fleet_sketches(trips: DataFrame) -> DataFrame:
    """Build trip counts and truck, excavator and driver HLL sketches per day and material group.

    Values are hashed first because the sketch ignores empty strings, which count as values here.
    """
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), REGISTER_BITS
        ).alias(name)
        for name, column in FLEET_COLUMNS.items()
    ]
    return (
        filter_not_null(trips, "operation_date")
        .groupBy("operation_date", "material_group")
        .agg(F.count("*").alias("trips"), *sketches)
    )


def estimate_fleet_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct trucks, excavators and drivers per material group, monthly and overall.

    The overall row has a null month. For any other period, filter the sketches by date first.
    """
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in FLEET_COLUMNS
    ]
    return (
        daily_sketches.select("*", operation_month())
        .groupingSets(
            [["material_group", "month"], ["material_group"]], "material_group", "month"
        )
        .agg(F.sum("trips").alias("trips"), *estimates)
    )


def estimate_distance_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive distances per month and material group."""
    probabilities = {"p50_m": 0.5, "p90_m": 0.9, "p99_m": 0.99}
    quantiles = F.percentile_approx(
        DISTANCE, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        filter_not_null(trips, "operation_date")
        .where(F.col(DISTANCE) > 0)
        .groupBy(operation_month(), "material_group")
        .agg(
            F.count("*").alias("trips"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find every route with at least ``min_share`` of all trips, in one pass and fixed memory.

    The threshold is set 10% below ``min_share`` so sketch error can't cause false negatives.
    """
    threshold = 0.9 * min_share
    route_json = F.to_json(F.struct(*ROUTE))
    num_counters = F.lit(ROUTE_COUNTERS)
    sketch = F.call_function("approx_top_k_accumulate", route_json, num_counters)
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), num_counters)
    most_frequent = F.call_function(
        "approx_top_k_estimate", merged, F.lit(round(2 / threshold))
    )
    route = F.from_json("item", "loading_area string, dumping_area string")
    return (
        filter_not_null(trips, *ROUTE)
        .withColumn("lot", F.spark_partition_id() % MERGE_BUCKETS)
        .groupBy("lot")
        .agg(F.count("*").alias("trips"), sketch.alias("sketch"))
        # Group by a constant: a global aggregate would run the merge on empty input and fail.
        .groupBy(F.lit("all"))
        .agg(F.sum("trips").alias("all_trips"), most_frequent.alias("routes"))
        .select("all_trips", F.inline("routes"))
        .where(F.col("count") >= threshold * F.col("all_trips"))
        .withColumn("route", route)
        .select("route.*", F.col("count").alias("estimated_trips"))
    )
