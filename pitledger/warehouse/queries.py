"""Warehouse loads that read a directory of tables and write to ``out`` or a scratch directory.

The input ``wh_*`` tables are never modified: each load starts from a copy.
"""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.concurrency import map_concurrently, run_concurrently
from pitledger.layers import gold
from pitledger.layers.metrics import create_report_df
from pitledger.operators.runs import collect_run_dates
from pitledger.schema import DISTANCE, RUN_DATE, VOLUME
from pitledger.storage.lake import Lake
from pitledger.storage.scratch import materialise
from pitledger.storage.versions import VersionedTable
from pitledger.tables import copy_targets, read_table, read_trips, get_run_date
from pitledger.warehouse import contracts
from pitledger.warehouse.base import Warehouse
from pitledger.warehouse.contracts import TABLES, TableContract
from pitledger.warehouse.corrections import (
    apply_corrections,
    filter_uniquely_keyed_rows,
)
from pitledger.warehouse.parquet import ParquetWarehouse

# Columns that a clerk or the lab may correct after a ticket is first entered.
CORRECTABLE_COLUMNS = (VOLUME, DISTANCE, "sampling_status", "sample_updated_at")


def upsert_trips(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    key: Sequence[str] = ("trip_ref",),
    update_columns: Sequence[str] = CORRECTABLE_COLUMNS,
) -> DataFrame:
    """Load the earliest run of ``trip_snapshots``, keyed by ticket, then upsert the latest run."""
    snapshots_df = read_table(spark, tables_dir, "trip_snapshots")
    run_dates = collect_run_dates(snapshots_df)
    if not run_dates:
        return snapshots_df.drop(RUN_DATE).withColumn("action", F.lit("kept"))

    lake = Lake(spark, out)
    run_dfs = map_concurrently(
        spark,
        lambda run_date: filter_uniquely_keyed_rows(
            snapshots_df.where(F.col(RUN_DATE) == run_date).drop(RUN_DATE),
            key,
            lake.quarantine("tickets"),
            run_date,
        ),
        sorted({run_dates[0], run_dates[-1]}),
    )
    table = VersionedTable(spark, f"{lake.root}/warehouse/tickets")
    table.replace(run_dfs[0])
    apply_corrections(table, run_dfs[-1], key, update_columns)
    return table.read()
