"""Tests for quality checks and reports on the stored output of a daily run."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pitledger import cli
from pitledger.catalogue import ANALYSES, all_queries
from pitledger.concurrency import map_concurrently
from pitledger.errors import InvalidInputError
from pitledger.plans.daily import DailyRun
from pitledger.quality import queries as quality
from pitledger.reports import queries as reports
from pitledger.schema import DISTANCE, TRIP_COLUMNS
from pitledger.storage.lake import Lake
from pitledger.tables import StoredRun, read_table, read_target, table_path
from pitledger.warehouse.contracts import ROUTES
from pitledger.warehouse.parquet import ParquetWarehouse
from tests.support.compare import assert_same_table, rows, values
from tests.support.odd_tables import generate_dirty_trips
from tests.support.trips import (
    RUN_DATE,
    export,
    write_landing_files,
    make_bronze_trips,
    trip,
)

HISTORY_QUERIES = all_queries(["history"])
PRE_EPOCH_TIMESTAMP = "1969-12-31 23:59:59.99999999"
ROSTER_FILES = {"trip_entries.parquet", "shift_roster.parquet"}


@pytest.fixture(scope="module")
def stored(spark, odd_tables, tmp_path_factory) -> StoredRun:
    """Return the second of three daily runs, whose exports have a weather column but no remarks."""
    base_dir = tmp_path_factory.mktemp("stored")
    trips = generate_dirty_trips(150)
    lake = Lake(spark, base_dir / "lake")
    warehouse = ParquetWarehouse.within(lake)
    for day_offset in (-1, 1, 0):
        records = [trips[0] | {"weather": "rain"}, *trips[1 : 120 + 30 * day_offset]]
        csv_text = export(records, [*TRIP_COLUMNS[:-1], "weather"])
        source = write_landing_files(base_dir / "landing", {"1.csv": csv_text})
        run = DailyRun(
            source, lake, warehouse, RUN_DATE + timedelta(day_offset), retries=0
        )
        run.run_stage("bronze")
    run.run(resume=True)
    write_landing_files(
        base_dir / "lake" / "tables",
        {name: (odd_tables / name).read_bytes() for name in ROSTER_FILES},
    )
    return StoredRun(lake, warehouse, RUN_DATE, source)


def test_analysis_results_match_between_lake_and_parquet_directory(
    spark, stored, tmp_path
):
    for name in (
        "bronze_trips",
        "trip_snapshots",
        "sheet_exports",
        "trip_entries",
        "shift_roster",
    ):
        read_table(spark, stored, name).write.parquet(table_path(tmp_path, name))
    read_target(spark, stored, ROUTES).write.parquet(
        table_path(tmp_path, "wh_route_summary")
    )
    estimates = all_queries(["estimates"])

    def assert_results_match(name: str) -> None:
        query = all_queries()[name]
        lake_result, directory_result = (
            query(spark, tables).toArrow() for tables in (stored, tmp_path)
        )
        assert lake_result.shape == directory_result.shape, name
        if name not in estimates:
            assert_same_table(lake_result, directory_result)

    map_concurrently(spark, assert_results_match, all_queries(ANALYSES))


def test_reports_read_stored_silver_without_recomputing_it(spark, stored):
    files = reports.stripping_ratio(spark, stored).inputFiles()
    assert files and all(stored.lake.silver.path(RUN_DATE) in path for path in files)


def test_history_ends_at_run_date(stored):
    assert set(values(stored.table("trip_snapshots"), "dt")) == {
        RUN_DATE - timedelta(1),
        RUN_DATE,
    }


def test_freshly_loaded_warehouse_has_no_drift(spark, stored):
    assert quality.warehouse_drift(spark, stored).isEmpty()


def test_export_checks_require_source_directory(spark, stored):
    with pytest.raises(InvalidInputError, match="sheet_exports"):
        quality.sheet_header_check(
            spark, StoredRun(stored.lake, stored.warehouse, RUN_DATE)
        )


def test_header_check_returns_one_row_per_landing_file(spark, stored, tmp_path):
    csv_text = export([trip()])
    files = {
        "2026-09-29 north.csv": csv_text,
        "2026-09-30 north.csv": csv_text,
        "a.csv": "",
        "_b": csv_text,
    }
    result_df = quality.sheet_header_check(
        spark, replace(stored, source=write_landing_files(tmp_path, files))
    )
    assert values(result_df, "status") == ["no_header", "ok", "ok", "skipped"]
    assert result_df.where("copy_of IS NOT NULL").count() == 1


def test_export_checks_match_for_split_and_whole_file_reads(
    spark, stored, tmp_path, configure
):
    trips = [trip(trip_ref=trip_ref) for trip_ref in range(100, 200)]
    csv_text = export(trips)
    reordered_csv = export([*trips[:-2], trips[-1], trips[-2]])
    contents = [
        csv_text,
        csv_text,
        reordered_csv,
        csv_text + "\n",
        export([]),
        "no header " * 9,
        "\n\n\na\nNA",
    ]
    source = write_landing_files(
        tmp_path, {f"{file_id}.csv": text for file_id, text in enumerate(contents)}
    )
    whole_file_run, split_run = (
        replace(stored, source=source, whole_file_bytes=size) for size in (10**6, 50)
    )
    configure("spark.sql.files.maxPartitionBytes", 4096)

    assert rows(
        quality.sheet_header_check(spark, split_run), "file_id", "records", "copy_of"
    ) == [
        (0, 100, None),
        (1, 100, 0),
        (2, 100, None),
        (3, 100, None),
        *((file_id, 0, None) for file_id in (4, 5, 6)),
    ]
    for check in quality.sheet_header_check, quality.sheet_column_census:
        assert rows(check(spark, split_run)) == rows(check(spark, whole_file_run))


def test_history_queries_handle_schema_drift_between_runs(spark, lake):
    bronze_df = make_bronze_trips(
        spark,
        [trip(operation_date="1970-01-02", sample_updated_at=PRE_EPOCH_TIMESTAMP)],
    )
    bigint_values = {
        "operation_date": 86_400 * 10**9,
        "sample_updated_at": -10,
        DISTANCE: 1000,
    }
    bigint_df = bronze_df.withColumns(
        {name: F.lit(n).cast("bigint") for name, n in bigint_values.items()}
    )
    lake.bronze.write(bigint_df, RUN_DATE - timedelta(1))
    lake.bronze.write(bronze_df, RUN_DATE)

    run = StoredRun(lake, ParquetWarehouse.within(lake), RUN_DATE)
    row_counts = map_concurrently(
        spark, lambda query: query(spark, run).count(), HISTORY_QUERIES.values()
    )
    assert {
        name: count for name, count in zip(HISTORY_QUERIES, row_counts) if count
    } == {
        "snapshot_health": 2,
        "trip_version_history": 1,
    }


def test_report_command_writes_each_result_under_run_date(stored):
    names = ["layer_reconciliation", "snapshot_health"]
    assert (
        cli.main(
            ["report", *names, "--lake", stored.lake.root, "--date", str(RUN_DATE)]
        )
        == 0
    )
    assert (
        sum(values(stored.lake.report(names[0]).read(RUN_DATE), "bronze_rows")) == 120
    )
    assert values(stored.lake.report(names[1]).read(RUN_DATE), "row_count") == [90, 120]
