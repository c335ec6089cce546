"""History queries over ``trip_snapshots``, read from a table directory or up to a stored run."""

from pyspark.sql import DataFrame, SparkSession

from pitledger.history import health, lateness, versions
from pitledger.layers import silver
from pitledger.operators.runs import RunCalendar, collect_run_dates
from pitledger.schema import RUN_DATE, VOLUME
from pitledger.storage.lake import Lake
from pitledger.storage.scratch import materialise
from pitledger.storage.versions import VersionedTable
from pitledger.tables import Tables, read_table


def trip_version_history(
    spark: SparkSession, tables: Tables, out: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history from all snapshots, write it under ``out`` and return it."""
    table = VersionedTable(spark, f"{Lake(spark, out).root}/history/trips")
    table.replace(versions.build_version_history(*_load_snapshots(spark, tables)))
    return table.read()


def snapshot_changes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the change log of tickets added, changed and removed in each run."""
    snapshots, calendar = _load_snapshots(spark, tables)
    return versions.build_change_log(
        materialise(versions.build_version_history(snapshots, calendar)), calendar
    )


def production_restatements(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return previously reported daily totals that late-arriving or corrected trips changed."""
    snapshots, calendar = _load_snapshots(spark, tables)
    trips = silver.clean(
        snapshots, [RUN_DATE, "operation_date", "material_group", VOLUME]
    )
    return lateness.find_restatements(trips, calendar)


def late_entry_lag(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the distribution of ticket arrival lag in days, to show when daily totals stabilise."""
    return lateness.compute_entry_lag(*_load_snapshots(spark, tables))


def snapshot_health(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each run's row count, error rates and alerts relative to the last healthy run."""
    return health.snapshot_health(read_table(spark, tables, "trip_snapshots"))


def _load_snapshots(
    spark: SparkSession, tables: Tables
) -> tuple[DataFrame, RunCalendar]:
    snapshots = read_table(spark, tables, "trip_snapshots")
    return snapshots, RunCalendar(collect_run_dates(snapshots))
