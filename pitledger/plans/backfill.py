"""Backfill multiple runs in one batch.

``dt`` is added to every grouping key, so each run is still cleaned and aggregated independently,
but the number of Spark jobs doesn't grow with the number of runs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.concurrency import map_concurrently
from pitledger.layers import gold, silver
from pitledger.schema import CLEAN_TRIP_TYPES, RUN_DATE
from pitledger.storage.lake import Lake
from pitledger.warehouse.base import Warehouse
from pitledger.warehouse.contracts import TABLES, TableContract
from pitledger.warehouse.load import load_runs


def rebuild_runs(
    snapshots: DataFrame,
    lake: Lake,
    run_dates: Sequence[date],
    marts: Sequence[gold.Mart] = gold.MARTS,
) -> None:
    """Rebuild Silver and the marts for ``run_dates`` from Bronze rows with a ``dt`` column.

    Silver columns are cast to the standard types, regardless of the snapshots' schema.
    """
    if not run_dates:
        return
    trips = silver.clean(snapshots)
    casts = {
        name: F.col(name).try_cast(CLEAN_TRIP_TYPES[name])
        for name, dtype in trips.dtypes
        if dtype != CLEAN_TRIP_TYPES.get(name, dtype)
    }
    lake.silver.write_runs(trips.withColumns(casts), run_dates)
    silver_df = lake.silver.read_runs(run_dates)

    def write_mart(mart: gold.Mart) -> None:
        lake.gold(mart.table).write_runs(
            mart.build(silver_df, by=[RUN_DATE]), run_dates
        )

    map_concurrently(lake.spark, write_mart, marts)


def rebuild_lake(lake: Lake, marts: Sequence[gold.Mart] = gold.MARTS) -> None:
    """Rebuild every stored run from its Bronze snapshot, even if column types have drifted."""
    for run_dates in lake.bronze.runs_by_schema():
        rebuild_runs(lake.bronze.read_runs(run_dates), lake, run_dates, marts)


def replay(
    lake: Lake, warehouse: Warehouse, contracts: Sequence[TableContract] = TABLES
) -> dict[str, dict[str, int]]:
    """Rebuild the lake and load all runs in date order, e.g. to recover a lost warehouse."""
    rebuild_lake(lake, [contract.mart for contract in contracts])
    return load_runs(lake, warehouse, lake.bronze.finished(), contracts)
