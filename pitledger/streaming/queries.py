"""Entry points that run each streaming job over all available data in a directory of tables.

Each job stores its checkpoint and output tables in ``out``, or in a scratch directory by default.
Rerunning with the same ``out`` processes only new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitledger.storage.scratch import scratch_path
from pitledger.streaming import layers, marts, snapshots
from pitledger.streaming.job import StreamJob
from pitledger.streaming.sources import read_snapshot_stream, trip_stream
from pitledger.tables import table_path


def stream_silver_trips(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Incrementally clean trips into Silver, deduplicating across batches."""
    return _run_stream_job(layers.clean_trips, spark, tables, out)


def stream_shift_upsert(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Incrementally upsert trip aggregates into the shift production table."""
    return _run_stream_job(marts.shift_production, spark, tables, out)


def stream_supervisor_mart(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the supervisor mart with exact distinct machine counts."""
    return _run_stream_job(marts.supervisor_performance, spark, tables, out)


def stream_hourly_output(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Incrementally aggregate production by loading area and clock hour."""
    return _run_stream_job(marts.hourly_output, spark, tables, out)


def stream_open_samples(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the table of loads whose lab sample is still open."""
    return _run_stream_job(marts.open_samples, spark, tables, out)


def stream_truck_sessions(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Incrementally group each truck's trips into sessions of continuous work."""
    return _run_stream_job(marts.truck_sessions, spark, tables, out)


def stream_snapshot_upsert(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Upsert ``trip_snapshots`` runs into the route table, regardless of arrival order."""
    stream = read_snapshot_stream(spark, table_path(tables, "trip_snapshots"))
    return snapshots.load_routes(
        stream, out or scratch_path(spark, "stream")
    ).catch_up()


def _run_stream_job(
    build_job: Callable[[DataFrame, str], StreamJob],
    spark: SparkSession,
    tables: str,
    out: str | None,
) -> DataFrame:
    stream = trip_stream(spark, table_path(tables, "bronze_trips"))
    return build_job(stream, out or scratch_path(spark, "stream")).catch_up()
