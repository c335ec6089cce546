"""Entry points for running the production reports on a table directory or a stored run."""

from pyspark.sql import DataFrame, SparkSession

from pitledger.reports import excavators, loads, people, production, trucks
from pitledger.schema import DISTANCE, LOAD_CLASS, ROUTE, VOLUME
from pitledger.tables import Tables, read_trips, read_trips_with_duplicates


def production_rollup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return monthly production with subtotals by material group and shift, and a grand total."""
    columns = ("operation_date", "material_group", "work_shift", "truck_code", VOLUME)
    return production.monthly_rollup(read_trips(spark, tables, *columns))


def production_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return daily volume per loading area with month-to-date total, 7-day mean and 7-day lag."""
    columns = ("loading_area", "operation_date", VOLUME)
    return production.daily_trend(read_trips(spark, tables, *columns))


def stripping_ratio(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the monthly and cumulative waste-to-ore ratio for each loading area."""
    columns = (
        "loading_area",
        "operation_date",
        "material_group",
        "production_activity",
        VOLUME,
    )
    return production.stripping_ratio(read_trips(spark, tables, *columns))


def route_haul_effort(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each route's haul effort (volume times distance) and cumulative share of the total."""
    return production.haul_effort(read_trips(spark, tables, *ROUTE, VOLUME, DISTANCE))


def stockpile_balance(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return daily inflow, outflow and balance for areas with both inbound and outbound trips."""
    columns = (*ROUTE, "material_group", "operation_date", VOLUME)
    return production.stockpile_balance(read_trips(spark, tables, *columns))


def top_excavators(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the top ten excavators by volume per month and material group."""
    columns = ("operation_date", "material_group", "excavator_code", VOLUME)
    return excavators.top_producers(read_trips(spark, tables, *columns))


def excavator_peak_hour(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each excavator's highest-volume 60-minute window."""
    return excavators.peak_hour(
        read_trips(spark, tables, "excavator_code", "loaded_at", VOLUME)
    )


def excavator_idle_spells(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return periods of three or more working days in which an excavator had no loads."""
    return excavators.idle_periods(read_trips_with_duplicates(spark, tables))


def shift_change_losses(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return mean late-start and early-finish minutes per month, excavator and shift."""
    return excavators.shift_change_losses(read_trips_with_duplicates(spark, tables))


def truck_utilisation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return monthly utilisation and production for each truck."""
    columns = ("operation_date", "truck_code", "work_shift", VOLUME, DISTANCE)
    return trucks.utilisation(read_trips(spark, tables, *columns))


def truck_cycle_times(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return cycle times in minutes per route, measured between a truck's consecutive loads."""
    return trucks.cycle_times(
        read_trips(spark, tables, "truck_code", "loaded_at", *ROUTE)
    )


def supervisor_monthly_scorecard(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return monthly metrics per supervisor, with volume split by day and night shift."""
    columns = (
        "operation_date",
        "supervisor_name",
        "work_shift",
        "excavator_code",
        "truck_code",
    )
    return people.supervisor_scorecard(read_trips(spark, tables, *columns, VOLUME))


def driver_load_index(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each driver's load volume relative to the mean for the truck category and material."""
    return people.load_index(
        read_trips(spark, tables, "driver_name", *LOAD_CLASS, VOLUME)
    )


def load_size_percentiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return load size percentiles per truck category and material."""
    return loads.size_percentiles(read_trips(spark, tables, *LOAD_CLASS, VOLUME))


def sampling_turnaround(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return volume share and turnaround hours per material and sample status."""
    columns = (
        "material_code",
        "sampling_status",
        "sample_updated_at",
        "loaded_at",
        VOLUME,
    )
    return loads.sampling_turnaround(read_trips(spark, tables, *columns))
