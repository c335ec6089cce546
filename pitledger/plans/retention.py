"""Snapshot retention for a lake that ingests a full copy of the sheet every day."""

import logging
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.concurrency import map_concurrently
from pitledger.layers import bronze, gold
from pitledger.layers.metrics import create_report_df
from pitledger.operators.columns import quoted
from pitledger.operators.repeats import DIGEST, digest
from pitledger.schema import RUN_DATE
from pitledger.storage import files
from pitledger.storage.lake import Lake, Snapshots
from pitledger.warehouse.contracts import TABLES
from pitledger.warehouse.parquet import ParquetWarehouse

log = logging.getLogger(__name__)

RETAINED_RUNS = 3


@dataclass(frozen=True)
class ExpirationResult:
    """The newly ``expired`` run dates, and the folders of expired runs still ``to_delete``."""

    expired: list[date]
    to_delete: list[str]


def expire_runs(lake: Lake, keep: int = RETAINED_RUNS) -> ExpirationResult:
    """Expire all but the latest ``keep`` runs from Bronze, Silver and Gold, archiving raw rows.

    Each distinct row absent from the retained runs is first archived under the last run that
    contained it. The runs are then withdrawn, oldest first and Bronze last. With this ordering, an
    interrupted expiration can be completed by rerunning it and produces the same archive.

    Only folders written by the current application are deleted. Folders written by earlier
    applications are no longer read, and are returned for their owner to delete.
    """
    if keep < 1:
        raise ValueError("at least one run must be kept")
    runs = lake.bronze.finished()
    expiring_runs = runs[:-keep]
    retained_runs = runs[-keep:]
    if expiring_runs:
        lake.archive.write_runs(
            _get_rows_with_last_run(lake, runs, expiring_runs), expiring_runs
        )

    archived_runs = [
        run_date
        for run_date in lake.archive.finished()
        if run_date not in retained_runs
    ]
    to_delete = []
    for layer in _get_layer_snapshots(lake):
        layer.withdraw(expiring_runs)
        unused_folders = (
            folder
            for run_date in archived_runs
            for folder in layer.superseded(run_date)
        )
        to_delete += [
            folder
            for folder in unused_folders
            if not files.remove_if_owned(lake.spark, folder)
        ]
    log.info(
        "Expired %d run(s); %d folder(s) are left to delete",
        len(expiring_runs),
        len(to_delete),
    )
    return ExpirationResult(expiring_runs, to_delete)


def superseded(lake: Lake) -> list[str]:
    """List the superseded revisions of retained runs and the unused warehouse table versions."""
    revisions = (
        layer.superseded(day)
        for layer in _get_layer_snapshots(lake)
        for day in layer.finished()
    )
    versions = (
        ParquetWarehouse.within(lake).table(table).superseded() for table in TABLES
    )
    return list(chain(*revisions, *versions))


def summarize_retention(lake: Lake) -> DataFrame:
    """Report each run as ``kept`` or ``expired``, with Bronze, Silver and archive row counts."""

    def count_rows_per_run(layer: Snapshots) -> dict[date, int]:
        counts = dict.fromkeys(layer.finished(), 0)
        for run_dates in layer.runs_by_schema():
            counts.update(
                layer.read_runs(run_dates).groupBy(RUN_DATE).count().collect()
            )
        return counts

    layer_counts = map_concurrently(
        lake.spark, count_rows_per_run, (lake.bronze, lake.silver, lake.archive)
    )
    bronze_counts, _, archive_counts = layer_counts
    report_rows = [
        (
            day,
            "kept" if day in bronze_counts else "expired",
            *(counts.get(day, 0) for counts in layer_counts),
        )
        for day in sorted(bronze_counts | archive_counts)
    ]
    schema = "dt date, status string, bronze_rows bigint, silver_rows bigint, archived_rows bigint"
    return create_report_df(lake.spark, report_rows, schema)


def _get_rows_with_last_run(
    lake: Lake, runs: list[date], expiring_runs: list[date]
) -> DataFrame:
    """Return the expiring runs' distinct rows, each with its latest ``dt`` across all runs.

    Rows from retained runs are shuffled as hashes only. Previously archived rows are preserved
    if a run is expired again.
    """
    history_df = bronze.read_history(lake, runs)
    if archived_runs := list(lake.archive.current(expiring_runs)):
        history_df = history_df.unionByName(
            lake.archive.read_runs(archived_runs), allowMissingColumns=True
        )
    data_columns = history_df.drop(RUN_DATE).columns
    expiring_row = F.when(
        F.col(RUN_DATE) <= expiring_runs[-1], F.struct(*map(quoted, data_columns))
    )
    return (
        history_df.select(RUN_DATE, expiring_row.alias("row"), *digest(data_columns))
        .groupBy(*DIGEST)
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.max(RUN_DATE).alias(RUN_DATE),
        )
        .where(F.isnotnull("row"))
        .select("row.*", RUN_DATE)
    )


def _get_layer_snapshots(lake: Lake) -> list[Snapshots]:
    return [*(lake.gold(mart.table) for mart in gold.MARTS), lake.silver, lake.bronze]
