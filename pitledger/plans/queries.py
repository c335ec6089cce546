"""Multi-run jobs that read a table directory and write under ``out`` or a scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.concurrency import map_concurrently
from pitledger.layers import gold, silver
from pitledger.operators.columns import union_tables
from pitledger.operators.runs import collect_run_dates
from pitledger.plans.backfill import rebuild_runs
from pitledger.plans.refresh import PartitionedMart, operation_date_in
from pitledger.plans.retention import RETAINED_RUNS, expire_runs, summarize_retention
from pitledger.schema import RUN_DATE
from pitledger.storage.lake import Lake
from pitledger.tables import NANO_TRIPS_RUN, read_table, get_run_date
from pitledger.warehouse.contracts import EQUIPMENT, TABLES
from pitledger.warehouse.parquet import ParquetWarehouse
from pitledger.warehouse.strict import load_runs_strictly


def warehouse_strict_load(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Load the runs of ``trip_snapshots`` without quarantine and return per-table load results."""
    lake = Lake(spark, out)
    run_dates = _rebuild_snapshots(tables, lake)
    return load_runs_strictly(lake, ParquetWarehouse.within(lake), run_dates)


def mixed_snapshot_backfill(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Rebuild Silver and the daily mart for every run of the three trip tables; return the marts.

    The tables have different column types, and each gets its own lake under the root.
    """
    root = Lake(spark, out).root
    dates_by_source = {
        "nano_trips": [NANO_TRIPS_RUN],
        "trip_snapshots": collect_run_dates(
            read_table(spark, tables, "trip_snapshots")
        ),
        "bronze_trips": [get_run_date(tables)],
    }

    def backfill_source(source: str) -> tuple[str, DataFrame]:
        snapshots = read_table(spark, tables, source)
        if RUN_DATE not in snapshots.columns:
            snapshots = snapshots.withColumn(
                RUN_DATE, F.lit(dates_by_source[source][0])
            )
        lake = Lake(spark, f"{root}/{source}")
        rebuild_runs(snapshots, lake, dates_by_source[source], [gold.DAILY])
        return source, lake.gold(gold.DAILY.table).read_runs(dates_by_source[source])

    marts = dict(
        map_concurrently(
            spark,
            backfill_source,
            [source for source in dates_by_source if dates_by_source[source]],
        )
    )
    return union_tables(marts, "source").select(
        "source",
        F.col(RUN_DATE).alias("run_date"),
        *gold.DAILY.groups,
        *gold.DAILY.measures,
    )


def incremental_route_refresh(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write the previous run's route mart, refresh it to the latest run, and return it.

    ``refreshed`` indicates whether the row's date partition was rewritten.
    """
    snapshots = read_table(spark, tables, "trip_snapshots")
    latest_dates = collect_run_dates(snapshots)[-2:]
    lake = Lake(spark, out)
    rebuild_runs(snapshots, lake, latest_dates, marts=[])
    silver_dfs = [lake.silver.read(run_date) for run_date in latest_dates]
    while len(silver_dfs) < 2:
        silver_dfs.insert(0, silver.clean(snapshots.drop(RUN_DATE).limit(0)))
    previous_df, current_df = silver_dfs
    mart = PartitionedMart(
        spark, f"{lake.root}/current/{gold.ROUTES.table}", gold.ROUTES
    )
    mart.store(previous_df)
    refreshed_dates = mart.refresh(previous_df, current_df)
    return mart.read().withColumn("refreshed", operation_date_in(refreshed_dates))


def snapshot_retention(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    retained_runs: int = RETAINED_RUNS,
) -> DataFrame:
    """Write all layers for each run of ``trip_snapshots``, then expire all but the latest runs.

    Returns a per-run summary of what remains in the lake and its archive.
    """
    lake = Lake(spark, out)
    run_dates = _rebuild_snapshots(tables, lake)
    lake.bronze.write_runs(read_table(spark, tables, "trip_snapshots"), run_dates)
    expire_runs(lake, retained_runs)
    return summarize_retention(lake)


def _rebuild_snapshots(tables: str, lake: Lake) -> list[date]:
    snapshots = read_table(lake.spark, tables, "trip_snapshots")
    run_dates = collect_run_dates(snapshots)
    rebuild_runs(snapshots, lake, run_dates)
    return run_dates
