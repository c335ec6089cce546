"""Tests for streaming jobs across micro-batches, restarts and duplicate deliveries."""

from dataclasses import replace
from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pitledger.layers import sql as layers_sql
from pitledger.layers.metrics import create_report_df
from pitledger.streaming import layers, marts, snapshots, sql
from pitledger.streaming.job import STREAM_SETTINGS, StreamJob
from pitledger.streaming.shift_close import ShiftLedger
from pitledger.streaming.sources import entry_stream, read_snapshot_stream, trip_stream
from pitledger.streaming.tables import KeyedTable
from tests.support.compare import assert_matches_sql, rows, values
from tests.support.plans import get_physical_plan
from tests.support.trips import (
    RUN_DATE,
    write_trip_batch,
    export,
    write_landing_files,
    trip,
)


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    """Limit shuffle partitions: each opens its own state store, and these tests restart often."""
    configure("spark.sql.shuffle.partitions", 2)


def inject_failure_before_commit(job: StreamJob) -> None:
    """Fail the job after it writes its next batch, so Spark replays that batch on restart."""

    def write_and_fail(batch_df, batch_id):
        job.write_batch(batch_df, batch_id)
        raise OSError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replace(job, write_batch=write_and_fail).catch_up()


@pytest.mark.parametrize(
    ("build", "statement"),
    [
        (layers.clean_trips, layers_sql.SILVER_TRIPS_SQL),
        (marts.shift_production, sql.KEYED_SHIFT_PRODUCTION_SQL),
        (marts.supervisor_performance, layers_sql.MART_SUPERVISOR_SQL),
        (marts.hourly_output, sql.HOURLY_OUTPUT_SQL),
        (marts.open_samples, sql.OPEN_SAMPLES_SQL),
        (marts.truck_sessions, sql.TRUCK_SESSIONS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_stream_matches_sql_with_out_of_order_data_and_restart(
    spark, odd_tables, tmp_path, build, statement
):
    trips = pq.read_table(odd_tables / "bronze_trips.parquet").to_pylist()
    Random(0).shuffle(trips)
    landing = tmp_path / "landing"

    def create_job() -> StreamJob:
        return build(trip_stream(spark, landing, files_per_batch=1), f"{tmp_path}/job")

    write_trip_batch(landing, trips[:400])
    create_job().catch_up()
    write_trip_batch(landing, trips[400:900])
    write_trip_batch(landing, trips[900:])
    inject_failure_before_commit(create_job())
    assert_matches_sql(create_job().catch_up(), statement, odd_tables)


def test_redelivered_invalid_row_is_quarantined_once(spark, tmp_path):
    for _ in range(2):
        write_trip_batch(
            tmp_path / "landing", [trip(1), trip(2, -1.0, work_shift="day")]
        )
    stream = trip_stream(spark, tmp_path / "landing", files_per_batch=1)
    assert values(
        layers.clean_trips(stream, f"{tmp_path}/job").catch_up(), "trip_ref"
    ) == [1]
    quarantine_df = layers.rejected_trips(spark, f"{tmp_path}/job").read()
    assert rows(quarantine_df, "trip_ref", "work_shift") == [(2, "day")]
    assert not any(spark.conf.get(name, None) for name in STREAM_SETTINGS)


def test_each_export_is_ingested_once_even_with_duplicate_content(spark, tmp_path):
    csv_text = export([trip(1), trip(2, "12,5"), trip(3, -4.0)])
    landing = write_landing_files(
        tmp_path / "landing", {"1.csv": csv_text, "2.csv": "cut o"}
    )
    inject_failure_before_commit(
        layers.ingest_exports(spark, landing, f"{tmp_path}/job")
    )
    write_landing_files(tmp_path / "landing", {"3.csv": csv_text})

    bronze_df = layers.ingest_exports(spark, landing, f"{tmp_path}/job").catch_up()
    assert rows(layers.records_per_file(bronze_df)) == [(1, 3, 1, 6.0), (3, 3, 1, 6.0)]


def test_stream_ingests_both_large_and_small_exports(spark, tmp_path):
    files = {
        "log [1] 100%.csv": export([trip()] * 50),
        "log [2] 100%.csv": export([trip()]),
    }
    landing = write_landing_files(tmp_path / "landing", files)
    write_landing_files(tmp_path / "landing" / "uploading", {"3.csv": export([trip()])})
    job = layers.ingest_exports(
        spark, landing, f"{tmp_path}/job", whole_file_bytes=1000
    )
    assert rows(job.catch_up().groupBy("file_name").count()) == list(
        zip(files, [50, 1])
    )


def test_small_exports_are_batched_by_byte_limit_without_shuffle(spark, tmp_path):
    csv_text, plans = export([trip()]), []
    landing = write_landing_files(
        tmp_path / "landing", {f"log [{i}].csv": csv_text for i in range(4)}
    )
    job = layers.ingest_exports(
        spark, landing, f"{tmp_path}/job", bytes_per_batch=2 * len(csv_text)
    )

    def capture_plan_and_write(batch_df, batch_id):
        plans.append(get_physical_plan(layers.blocks_from_batch(batch_df)))
        job.write_batch(batch_df, batch_id)

    assert replace(job, write_batch=capture_plan_and_write).catch_up().count() == 4
    assert len(plans) == 2 and not any(
        "Exchange" in plan or "Sort" in plan for plan in plans
    )


def test_load_routes_handles_out_of_order_and_duplicate_snapshots(
    spark, odd_tables, tmp_path
):
    trips = pq.read_table(odd_tables / "trip_snapshots.parquet").to_pylist()

    def write_snapshots_and_create_job(*days: int) -> StreamJob:
        write_trip_batch(
            tmp_path / "landing", [row for row in trips if row["dt"].day in days]
        )
        stream = read_snapshot_stream(spark, tmp_path / "landing")
        return snapshots.load_routes(stream, f"{tmp_path}/job")

    write_snapshots_and_create_job(6, 2).catch_up()
    inject_failure_before_commit(write_snapshots_and_create_job(5, 3))
    routes_df = write_snapshots_and_create_job(1, 2).catch_up()
    assert_matches_sql(routes_df, sql.NEWEST_ROUTE_FIGURES_SQL, odd_tables)


def test_redelivered_snapshot_leaves_quarantine_and_other_dates_unchanged(
    spark, tmp_path
):
    first = [trip(dt=RUN_DATE), trip(dt=RUN_DATE, loading_area=None)]
    second = [trip(dt=date(2026, 10, 1), operation_date="2026-07-02")]
    for snapshot in (first, first, second):
        write_trip_batch(tmp_path / "landing", snapshot)
        stream = read_snapshot_stream(spark, tmp_path / "landing")
        routes_df = snapshots.load_routes(stream, f"{tmp_path}/job").catch_up()

    assert (
        snapshots.quarantined_routes(spark, f"{tmp_path}/job").read_runs().count() == 1
    )
    assert routes_df.count() == 2
    assert spark.read.parquet(f"{tmp_path}/job/table/version=3").count() == 1


@pytest.mark.parametrize("stream", [entry_stream, trip_stream])
def test_mistyped_year_in_date_and_timestamp_does_not_close_shifts(
    spark, tmp_path, stream
):
    mistyped_trip = trip(
        2, operation_date="2062-07-01", loaded_at=datetime(2062, 7, 1, 9)
    )
    next_week_trip = trip(
        4, operation_date="2026-07-08", loaded_at=datetime(2026, 7, 8, 9)
    )
    for batch in ([trip(1), mistyped_trip], [trip(3), next_week_trip]):
        write_trip_batch(tmp_path / "landing", batch)
        ledger = ShiftLedger(stream(spark, tmp_path / "landing"), f"{tmp_path}/job")
        summary_df = ledger.job.catch_up()

    assert rows(
        summary_df, "operation_date", "published_trips", "open_trips", "late_trips"
    ) == [
        (date(2026, 7, 1), 2, 0, 0),
        (date(2026, 7, 8), 0, 1, 0),
        (date(2062, 7, 1), 0, 1, 0),
    ]


def test_closed_shift_is_published_once_and_late_trips_become_adjustments(
    spark, tmp_path
):
    def make_trip(trip_ref: int, day: int, hour: int, **overrides) -> dict:
        loaded_at = datetime(2026, 7, day, hour)
        return (
            trip(trip_ref, operation_date=str(loaded_at.date()), loaded_at=loaded_at)
            | overrides
        )

    def write_trips_and_create_ledger(*trips: dict) -> ShiftLedger:
        write_trip_batch(tmp_path / "landing", list(trips))
        return ShiftLedger(entry_stream(spark, tmp_path / "landing"), f"{tmp_path}/job")

    ledger = write_trips_and_create_ledger(
        make_trip(1, 1, 8), make_trip(2, 1, 9, loaded_at=datetime(2062, 7, 1, 9))
    )
    ledger.job.catch_up()
    assert ledger.published.read().isEmpty(), "a mistyped year closed the books"

    inject_failure_before_commit(
        write_trips_and_create_ledger(make_trip(3, 1, 17), make_trip(4, 2, 7)).job
    )
    ledger = write_trips_and_create_ledger(
        make_trip(1, 1, 8), make_trip(5, 1, 10), make_trip(6, 2, 8, operation_date=None)
    )
    summary_df = ledger.job.catch_up()

    assert rows(ledger.published.read()) == [(date(2026, 7, 1), "DAY", "ORE", 3, 30.0)]
    assert values(ledger.adjustments.read(), "trip_ref") == [5, 6]
    assert rows(
        summary_df, "operation_date", "published_trips", "open_trips", "late_trips"
    ) == [
        (date(2026, 7, 1), 3, 0, 1),
        (date(2026, 7, 2), 0, 1, 0),
        (None, 0, 0, 1),
    ]


def test_keyed_table_compaction_preserves_latest_rows_and_deletes(spark, tmp_path):
    schema = "k string, n int"
    table = KeyedTable(
        spark, tmp_path, schema, ["k"], keep=F.col("n") > 0, fold_after=2
    )
    batches = [[("a", 1), ("b", 1), (None, 1)], [("a", 2), ("b", 0)], [(None, 3)]]
    for batch_id in (0, 1, 1, 2):
        table.upsert(create_report_df(spark, batches[batch_id], schema), batch_id)

    assert rows(table.read()) == [("a", 2), (None, 3)]
    assert table.superseded() == [table.changes.path(0), table.changes.path(1)]
    table.upsert(create_report_df(spark, [("c", 1)], schema), 3)
    assert table.changes.started() == [2, 3]
    assert rows(table.read()) == [("a", 2), ("c", 1), (None, 3)]
