"""Bronze layer: a raw snapshot of each run's sheets, with all records and non-empty columns."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pitledger.concurrency import run_concurrently
from pitledger.errors import InvalidInputError
from pitledger.functions.dates import as_instant, to_timestamp_string
from pitledger.schema import FILE_COLUMNS, RAW_TRIP_TYPES, RUN_DATE, TRIP_COLUMNS
from pitledger.sources.exports import read_exports
from pitledger.sources.sheets import (
    EXTRA_CELLS,
    HEADER_ROW,
    list_skipped_files,
    extract_trip_cells,
    cast_cells,
)
from pitledger.sources.workbooks import read_workbooks
from pitledger.storage import files
from pitledger.storage.lake import Lake

log = logging.getLogger(__name__)


def ingest_exports(
    folder: str, lake: Lake, run_date: date, header_row: int = HEADER_ROW
) -> dict[str, int]:
    """Ingest a folder of CSV exports as the run's Bronze snapshot and return its counts.

    Empty and hidden files are listed in the run's ``unreadable_files`` quarantine.
    """
    record_counts, failure_counts = run_concurrently(
        lake.spark,
        lambda: publish(read_exports(lake.spark, folder, header_row), lake, run_date),
        lambda: _report_unreadable(
            list_skipped_files(lake.spark, folder), lake, run_date
        ),
    )
    return record_counts | failure_counts


def ingest_workbooks(
    folder: str, lake: Lake, run_date: date, header_row: int = HEADER_ROW
) -> dict[str, int]:
    """Ingest a folder of workbooks as the run's Bronze snapshot and return its counts.

    Unreadable files do not fail the ingestion. They are listed with their errors in the run's
    ``unreadable_files`` quarantine.
    """
    blocks, unreadable_files = read_workbooks(lake.spark, folder, header_row)
    record_counts, failure_counts = run_concurrently(
        lake.spark,
        lambda: publish(blocks, lake, run_date),
        lambda: _report_unreadable(unreadable_files, lake, run_date),
    )
    return record_counts | failure_counts


def ingest_parquet(path: str, lake: Lake, run_date: date) -> dict[str, int]:
    """Ingest a raw Parquet snapshot written by another tool, preserving its column types.

    If the input has a ``dt`` column, only the rows for ``run_date`` are ingested.
    """
    records = lake.spark.read.parquet(str(path))
    if RUN_DATE in records.columns:
        records = records.where(F.col(RUN_DATE) == run_date).drop(RUN_DATE)
    if records.isEmpty():
        raise InvalidInputError(f"the snapshot for run {run_date} holds no record")
    return store(records, lake, run_date)


def store(records: DataFrame, lake: Lake, run_date: date) -> dict[str, int]:
    """Atomically write the run's raw snapshot. Errors are logged and re-raised with the run date."""
    with _log_write_failure(run_date):
        return {"records_read": lake.bronze.write(records, run_date)}


def publish(blocks: DataFrame, lake: Lake, run_date: date) -> dict[str, int]:
    """Write the records from sheet blocks to Bronze, dropping all-null columns.

    These columns are known only after all files are read, so non-null counts are observed during
    the write and the snapshot is rewritten only if a column is empty. Input with no records
    raises ``InvalidInputError`` and leaves the previous snapshot in place.
    """
    revisions = lake.bronze.revisions(run_date)
    observation = Observation()
    columns = (*TRIP_COLUMNS, EXTRA_CELLS)
    cells = extract_trip_cells(blocks).observe(
        observation,
        F.count("*").alias("records"),
        *(F.count(name).alias(name) for name in columns),
    )
    with _log_write_failure(run_date):
        staged = revisions.stage(cast_cells(cells))
        record_count = observation.get["records"]
        empty_columns = [c for c in columns if not observation.get[c]]
        if empty_columns:
            if record_count:
                revisions.replace(revisions.read_staged(staged).drop(*empty_columns))
            files.remove_if_owned(lake.spark, revisions.path(staged))
        else:
            revisions.finish(staged)
    if not record_count:
        raise InvalidInputError(f"the sheets for run {run_date} hold no record")
    log.info("Bronze %s: %d records read", run_date, record_count)
    return {"records_read": record_count}


def read_history(lake: Lake, run_dates: Sequence[date]) -> DataFrame:
    """Read several runs' raw rows with ``dt``, casting to standard types to handle schema drift."""
    schema_groups = lake.bronze.runs_by_schema(run_dates) or [run_dates]
    snapshots = [
        with_all_trip_columns(_cast_to_raw_types(lake.bronze.read_runs(dates)))
        for dates in schema_groups
    ]
    history = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), snapshots
    )
    return history.drop(*FILE_COLUMNS)


def with_all_trip_columns(
    snapshot: DataFrame, types: Mapping[str, str] = RAW_TRIP_TYPES
) -> DataFrame:
    """Add typed nulls for trip columns that are missing because they were empty at ingestion."""
    missing_columns = {
        name: dtype for name, dtype in types.items() if name not in snapshot.columns
    }
    return snapshot.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing_columns.items()}
    )


def select_trip_columns(snapshot: DataFrame) -> DataFrame:
    """Select ``file_id`` and all trip columns, filling missing trip columns with nulls."""
    return with_all_trip_columns(snapshot).select("file_id", *TRIP_COLUMNS)


def _cast_to_raw_types(snapshot: DataFrame) -> DataFrame:
    casts = {}
    for field in snapshot.schema:
        value = F.col(field.name)
        target_type = RAW_TRIP_TYPES.get(field.name)
        if target_type in (None, field.dataType.simpleString()):
            continue
        if field.name == "operation_date":
            value = F.regexp_replace(
                to_timestamp_string(value, field.dataType), " 00:00:00$", ""
            )
        elif field.name == "sample_updated_at":
            value = to_timestamp_string(value, field.dataType)
        elif field.name == "loaded_at":
            value = as_instant(value, field.dataType)
        casts[field.name] = value.try_cast(target_type)
    return snapshot.withColumns(casts)


def _report_unreadable(
    unreadable_files: DataFrame, lake: Lake, run_date: date
) -> dict[str, int]:
    quarantine = lake.quarantine("unreadable_files")
    failure_count = quarantine.write(unreadable_files, run_date)
    if failure_count:
        log.warning(
            "%d file(s) can't be read, see %s", failure_count, quarantine.path(run_date)
        )
    return {"files_unreadable": failure_count}


@contextmanager
def _log_write_failure(run_date: date) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        message = (
            f"The Bronze write of run {run_date} broke off; any earlier snapshot stays"
        )
        log.error(message)
        error.add_note(message)
        raise
