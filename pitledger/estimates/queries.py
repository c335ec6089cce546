"""Estimation queries that run on a directory of tables or on a stored run."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from pitledger.estimates import audit, forecast, materials, segments, sketches, volumes
from pitledger.schema import DISTANCE, ROUTE, VOLUME
from pitledger.storage.lake import Lake
from pitledger.storage.scratch import materialise
from pitledger.tables import (
    Tables,
    read_trips,
    read_trips_with_duplicates,
    get_run_date,
)


def approx_fleet_counts(
    spark: SparkSession, tables: Tables, out: str | None = None
) -> DataFrame:
    """Write daily sketches under ``out`` and estimate distinct machines and drivers from them."""
    trips = read_trips(
        spark,
        tables,
        "operation_date",
        "material_group",
        *sketches.FLEET_COLUMNS.values()
    )
    sketch_table = Lake(spark, out).gold("fleet_sketches")
    sketch_table.replace(
        sketches.build_daily_fleet_sketches(trips), get_run_date(tables)
    )
    return sketches.estimate_fleet_counts(sketch_table.read(get_run_date(tables)))


def approx_distance_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate haul distance quantiles per month and material group."""
    trips = read_trips(spark, tables, "operation_date", "material_group", DISTANCE)
    return sketches.estimate_distance_quantiles(trips)


def approx_busiest_routes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the routes that account for at least 0.5% of all trips."""
    return sketches.find_frequent_routes(read_trips(spark, tables, *ROUTE))


def ticket_audit_sample(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return a deterministic sample of five tickets per supervisor and month."""
    return audit.sample_tickets(read_trips_with_duplicates(spark, tables))


def volume_estimates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Impute missing trip volumes and backtest on the month of the run date."""
    trips = materialise(read_trips(spark, tables, *volumes.INPUTS))
    test_start = get_run_date(tables).replace(day=1)
    return volumes.backtest_and_fill(trips, test_start).drop("truck_code")


def material_group_estimates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Impute missing material groups and backtest on the month of the run date."""
    trips = materialise(read_trips(spark, tables, *materials.INPUT_COLUMNS))
    test_start = get_run_date(tables).replace(day=1)
    return materials.backtest_and_fill(trips, test_start).drop("loading_area")


def production_forecast(
    spark: SparkSession, tables: Tables, start: date | None = None
) -> DataFrame:
    """Return two weeks of forecast and actual daily volumes per loading area.

    If ``start`` is omitted, the forecast covers the two weeks ending on the run date.
    """
    trips = read_trips(spark, tables, "loading_area", "operation_date", VOLUME)
    return forecast.forecast_volumes(
        trips, start or get_run_date(tables) - timedelta(days=13)
    )


def truck_segments(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster trucks into four segments by trip rate, load size and haul distance."""
    truck_features = segments.compute_truck_features(
        read_trips(spark, tables, *segments.INPUTS)
    )
    return segments.segment_trucks(truck_features)
