"""Cluster trucks by usage profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.concurrency import map_concurrently
from pitledger.operators.columns import filter_not_null
from pitledger.operators.running import cumulative_distribution, quantile
from pitledger.schema import DISTANCE, VOLUME
from pitledger.storage.scratch import materialise, materialise_with_metrics

INPUTS = ("truck_code", "operation_date", VOLUME, DISTANCE)
FEATURES = ("trips_per_day", "median_bcm", "median_distance_m")

# k-means can converge to a poor local optimum, so fit with several seeds concurrently.
SEEDS = (1, 2, 3)


def compute_truck_features(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Compute trips per active day and median load and distance for trucks with enough valid trips."""
    valid_trips = materialise(
        filter_not_null(trips, "truck_code", "operation_date")
        .where((F.col(VOLUME) > 0) & (F.col(DISTANCE) > 0))
        .select(*INPUTS)
    )

    def compute_medians(named_measure: tuple[str, str]) -> DataFrame:
        name, measure = named_measure
        distribution = cumulative_distribution(valid_trips, ["truck_code"], measure)
        return distribution.groupBy("truck_code").agg(
            quantile(measure, 0.5).alias(name)
        )

    median_loads, median_distances = map_concurrently(
        trips.sparkSession, compute_medians, zip(FEATURES[1:], (VOLUME, DISTANCE))
    )
    trip_rates = (
        valid_trips.groupBy("truck_code")
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("operation_date").alias("days"),
        )
        .where(F.col("trips") >= min_trips)
        .select("truck_code", (F.col("trips") / F.col("days")).alias("trips_per_day"))
    )
    return trip_rates.join(median_loads, "truck_code").join(
        median_distances, "truck_code"
    )


def segment_trucks(truck_features: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add ``segment`` by running k-means on standardised :func:`compute_truck_features` output."""
    trucks, metrics = materialise_with_metrics(
        truck_features, F.count("*").alias("trucks")
    )
    if metrics["trucks"] < 2:
        return trucks.withColumn("segment", F.lit(0))

    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="figures").transform(
        trucks
    )
    scaler = StandardScaler(inputCol="figures", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    models = map_concurrently(
        trucks.sparkSession,
        lambda seed: KMeans(
            k=num_segments, seed=seed, tol=0.01, predictionCol="segment"
        ).fit(scaled),
        SEEDS,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*trucks.columns, "segment")
