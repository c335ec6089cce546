"""Command-line interface. A scheduler invokes ``run`` daily, as one task or one task per stage."""

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import SparkSession

from pitledger.catalogue import ANALYSES, PACKAGES, all_queries
from pitledger.errors import PitledgerError
from pitledger.plans import backfill, retention
from pitledger.plans.daily import HEALTH_POLICIES, SOURCE_FORMATS, STAGES, DailyRun
from pitledger.session import (
    build_session,
    object_store_settings,
    s3a_connector,
    configure_shuffle_partitions,
)
from pitledger.storage import files
from pitledger.storage.lake import Lake
from pitledger.storage.scratch import temporary_steps
from pitledger.streaming import layers, marts, snapshots
from pitledger.streaming.job import StreamJob
from pitledger.streaming.shift_close import ShiftLedger
from pitledger.streaming.sources import entry_stream, read_snapshot_stream, trip_stream
from pitledger.tables import DatedFolder, StoredRun
from pitledger.warehouse.base import Warehouse
from pitledger.warehouse.database import DatabaseWarehouse
from pitledger.warehouse.parquet import ParquetWarehouse

log = logging.getLogger(__name__)

# Streaming jobs that read raw trips from a landing directory.
STREAM_JOBS = {
    "silver": layers.clean_trips,
    "shifts": marts.shift_production,
    "supervisors": marts.supervisor_performance,
    "hours": marts.hourly_output,
    "open-samples": marts.open_samples,
    "truck-sessions": marts.truck_sessions,
}

# Read database credentials from the environment so they never appear in a process list.
CREDENTIAL_ENV_VARS = {"user": "PGUSER", "password": "PGPASSWORD"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pitledger").setLevel(logging.INFO)
    try:
        args.command(args)
    except PitledgerError as error:
        log.error("Stopped: %s", error)
        return 1
    return 0


def _run(args: Namespace) -> None:
    """Process one run date's sheets through Bronze, Silver and Gold, and load the warehouse."""
    lake = Lake(_create_session(args), args.lake)
    _configure_shuffle_partitions(lake.spark, args.source)
    run = DailyRun(
        args.source,
        lake,
        _create_warehouse(args, lake),
        args.date,
        source_format=args.format,
        header_row=args.header_row,
        strict=args.strict,
        if_unhealthy=args.if_unhealthy,
        retries=args.retries,
        retry_delay=args.retry_delay,
    )
    counts = (
        {args.stage: run.run_stage(args.stage)} if args.stage else run.run(args.resume)
    )
    print(json.dumps(counts))


def _replay(args: Namespace) -> None:
    """Rebuild Silver, Gold and the warehouse from all stored Bronze snapshots."""
    lake = Lake(_create_session(args), args.lake)
    _configure_shuffle_partitions(lake.spark, lake.bronze.folder)
    print(json.dumps(backfill.replay(lake, _create_warehouse(args, lake))))


def _expire(args: Namespace) -> None:
    """Archive and expire all but the latest runs, and list the directories that can be deleted."""
    lake = Lake(_create_session(args), args.lake)
    _configure_shuffle_partitions(lake.spark, lake.bronze.folder)
    expiry = retention.expire_runs(lake, args.keep)
    print(
        json.dumps(
            asdict(expiry) | {"superseded": retention.superseded(lake)}, default=str
        )
    )


def _report(args: Namespace) -> None:
    """Run checks, reports or estimates on a stored run, and write the results to the lake."""
    lake = Lake(_create_session(args), args.lake)
    _configure_shuffle_partitions(lake.spark, lake.bronze.path(args.date))
    run = StoredRun(lake, _create_warehouse(args, lake), args.date, args.source)
    analyses = all_queries(ANALYSES)
    for name in args.names:
        with temporary_steps():
            row_count = lake.report(name).write(
                analyses[name](lake.spark, run), args.date
            )
        print(f"{row_count} rows in {lake.report(name).path(args.date)}")


def _stream(args: Namespace) -> None:
    """Incrementally update a table from the files in a landing directory."""
    job = _create_stream_job(_create_session(args), args.job, args.landing, args.folder)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up().show(truncate=40)


def _query(args: Namespace) -> None:
    """Run one query on a directory of tables."""
    spark = _create_session(args)
    _configure_shuffle_partitions(spark, args.tables)
    query = all_queries()[args.name]
    options = {"out": args.out} if args.out else {}
    if options and "out" not in inspect.signature(query).parameters:
        raise PitledgerError(
            f"{args.name} stores no tables; keep its result with --save"
        )
    tables = DatedFolder(args.tables, args.date) if args.date else args.tables
    result = query(spark, tables, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _list(args: Namespace) -> None:
    """List each query with its package and description."""
    for package in PACKAGES:
        for name, query in all_queries([package]).items():
            print(
                f"{name:30}{package:11}{query.__doc__.splitlines()[0].replace('``', '')}"
            )


def _create_session(args: Namespace) -> SparkSession:
    connector = s3a_connector() if args.s3_connector == "auto" else args.s3_connector
    s3_config = object_store_settings(
        args.s3_endpoint, args.s3_bucket, connector=connector
    )
    return build_session("pitledger", s3_config)


def _configure_shuffle_partitions(spark: SparkSession, input_path: str) -> None:
    configure_shuffle_partitions(spark, files.size(spark, input_path))


def _create_warehouse(args: Namespace, lake: Lake) -> Warehouse:
    if args.warehouse is None:
        return ParquetWarehouse.within(lake)
    if not args.warehouse.startswith("jdbc:"):
        return ParquetWarehouse(lake.spark, args.warehouse)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return DatabaseWarehouse(lake.spark, args.warehouse, credentials)


def _create_stream_job(
    spark: SparkSession, name: str, landing_dir: str, output_dir: str
) -> StreamJob:
    if name == "exports":
        return layers.ingest_exports(spark, landing_dir, output_dir)
    if name == "snapshots":
        return snapshots.load_routes(
            read_snapshot_stream(spark, landing_dir), output_dir
        )
    if name == "shift-close":
        return ShiftLedger(entry_stream(spark, landing_dir), output_dir).job
    return STREAM_JOBS[name](trip_stream(spark, landing_dir), output_dir)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "pitledger", description="From haul-trip sheets to production tables."
    )
    parser.add_argument(
        "--s3-endpoint", help="the self-hosted store that s3a:// paths lie in"
    )
    parser.add_argument(
        "--s3-bucket", help="the one bucket that lies there (default: all)"
    )
    parser.add_argument(
        "--s3-connector", help="its package or jars, or 'auto' to fetch it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    run = add_command("run", _run)
    replay = add_command("replay", _replay)
    report = add_command("report", _report)
    for subparser in (run, replay, report):
        subparser.add_argument(
            "--lake", required=True, help="the root folder of the snapshots"
        )
        subparser.add_argument(
            "--warehouse", help="a folder or a JDBC URL (default: within the lake)"
        )
    for subparser in (run, report):
        subparser.add_argument(
            "--date", required=True, type=date.fromisoformat, help="the run date"
        )

    run.add_argument("--source", required=True, help="the folder of delivered sheets")
    run.add_argument("--format", choices=SOURCE_FORMATS, default=DailyRun.source_format)
    run.add_argument(
        "--header-row", type=int, default=DailyRun.header_row, help="counted from 1"
    )
    run.add_argument(
        "--strict", action="store_true", help="fail on rows that a table can't take"
    )
    run.add_argument(
        "--if-unhealthy", choices=HEALTH_POLICIES, default=DailyRun.if_unhealthy
    )
    run.add_argument(
        "--retries", type=int, default=DailyRun.retries, help="for each stage"
    )
    run.add_argument(
        "--retry-delay",
        type=_parse_seconds,
        default=DailyRun.retry_delay,
        help="seconds",
    )
    stage_options = run.add_mutually_exclusive_group()
    stage_options.add_argument("--stage", choices=STAGES, help="run this stage alone")
    stage_options.add_argument(
        "--resume", action="store_true", help="skip the stages that are finished"
    )

    report.add_argument(
        "names", nargs="+", choices=all_queries(ANALYSES), metavar="name"
    )
    report.add_argument(
        "--source", help="the folder of exports, for the checks that read those"
    )

    expire = add_command("expire", _expire)
    expire.add_argument(
        "--lake", required=True, help="the root folder of the snapshots"
    )
    expire.add_argument(
        "--keep", type=int, default=retention.RETAINED_RUNS, help="how many runs"
    )

    stream = add_command("stream", _stream)
    stream.add_argument(
        "job", choices=["exports", "snapshots", "shift-close", *STREAM_JOBS]
    )
    stream.add_argument("--landing", required=True, help="the watched folder")
    stream.add_argument(
        "--folder", required=True, help="where the checkpoint and tables are kept"
    )
    stream.add_argument("--every", help="as in '1 minute' (default: catch up and stop)")

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--tables", required=True, help="the folder of <table>.parquet inputs"
    )
    query.add_argument(
        "--date", type=date.fromisoformat, help="the run date of the snapshot"
    )
    query.add_argument(
        "--out", help="where the query keeps what it stores (default: nowhere)"
    )
    query.add_argument(
        "--save", help="a new folder for the result (default: show its first rows)"
    )

    add_command("list", _list)
    return parser


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
