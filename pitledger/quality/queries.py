"""Entry points for running data quality checks on a folder of tables or a stored run."""

from pyspark.sql import DataFrame, SparkSession

from pitledger.layers import gold
from pitledger.quality import (
    deliveries,
    distances,
    machines,
    names,
    raw,
    reconciliation,
    roster,
    tickets,
)
from pitledger.schema import VOLUME
from pitledger.storage.scratch import materialise
from pitledger.tables import (
    Tables,
    read_deliveries,
    read_table,
    read_target,
    read_trips,
)
from pitledger.warehouse.contracts import ROUTES


def sheet_header_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check exports before ingestion for missing headers, columns or records, and duplicate files."""
    return deliveries.check_headers(*read_deliveries(spark, tables))


def sheet_column_census(spark: SparkSession, tables: Tables) -> DataFrame:
    """Profile the completeness of each export column and flag those dropped during ingestion."""
    return deliveries.profile_export_columns(*read_deliveries(spark, tables))


def bronze_column_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Profile nulls, distinct values, padding, length and skew for each Bronze column."""
    return raw.profile_columns(read_table(spark, tables, "bronze_trips"))


def unreadable_dates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the date patterns that cleaning cannot parse and the volume affected."""
    return raw.find_unparseable_dates(read_table(spark, tables, "bronze_trips"))


def double_counted_trips(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the trips and volume that the marts double-count each day."""
    return tickets.summarize_duplicate_trips(read_trips(spark, tables))


def latest_trip_entries(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the latest entry for each ticket."""
    trips_df = read_trips(
        spark, tables, "trip_ref", "sample_updated_at", "sampling_status", VOLUME
    )
    return tickets.get_latest_entries(trips_df)


def impossible_truck_cycles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find trips after which the truck was reloaded sooner than it could have returned."""
    return tickets.find_impossible_cycles(
        materialise(read_trips(spark, tables, *tickets.CYCLE_INPUT_COLUMNS))
    )


def rostered_trip_shifts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Match each trip in ``trip_entries`` to the ``shift_roster`` shift covering its loading time."""
    trips_df = roster.deduplicate_entries(read_table(spark, tables, "trip_entries"))
    return roster.assign_shifts(trips_df, read_table(spark, tables, "shift_roster"))


def equipment_model_conflicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find excavators with multiple models on the same day and suggest the likely correct one."""
    return machines.find_model_conflicts(
        read_trips(spark, tables, *gold.EQUIPMENT.groups)
    )


def code_spelling_variants(spark: SparkSession, tables: Tables) -> DataFrame:
    """Map equipment code variants to their most frequent spelling."""
    return machines.find_spelling_variants(
        read_trips(spark, tables, "truck_code", "excavator_code")
    )


def repaired_equipment_mart(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the equipment mart with standardized codes and models to avoid duplicate keys."""
    trips_df = materialise(read_trips(spark, tables, *gold.EQUIPMENT.inputs))
    return gold.EQUIPMENT.build(machines.standardize_equipment(trips_df))


def driver_name_clusters(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster driver name variants under their most frequent spelling."""
    return names.cluster_names(read_trips(spark, tables, "driver_name", "truck_code"))


def fill_missing_distance(spark: SparkSession, tables: Tables) -> DataFrame:
    """Impute missing distances by forward-filling each route's daily mean."""
    return distances.fill_missing(read_trips(spark, tables, *distances.INPUT_COLUMNS))


def route_distance_outliers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find trips whose distance is an outlier for their route."""
    return distances.find_outliers(read_trips(spark, tables, *distances.INPUT_COLUMNS))


def layer_reconciliation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile daily Bronze row counts with the trips that reach each warehouse table."""
    return reconciliation.reconcile_layers(read_table(spark, tables, "bronze_trips"))


def warehouse_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report differences between the warehouse route table and the current snapshot."""
    routes_df = gold.ROUTES.build(read_trips(spark, tables, *gold.ROUTES.inputs))
    return reconciliation.detect_warehouse_drift(
        read_target(spark, tables, ROUTES), routes_df, ROUTES
    )
