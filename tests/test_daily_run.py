import json
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import DEFAULT, Mock, patch

import pytest
from pyspark.errors import PySparkException

from pitledger import cli
from pitledger.catalogue import all_queries
from pitledger.errors import (
    ContractViolationError,
    MissingColumnsError,
    StageFailedError,
    IncompleteDataError,
)
from pitledger.layers import bronze, gold, silver
from pitledger.plans.daily import STAGES, DailyRun
from pitledger.warehouse.contracts import DAILY, TABLES
from pitledger.warehouse.parquet import ParquetWarehouse
from tests.support.compare import rows, values
from tests.support.trips import (
    RUN_DATE,
    write_trip_batch,
    export,
    write_landing_files,
    trip,
)

SAMPLED_FIELDS = {"sample_updated_at": "2026-07-01 12:00:00"}
TRIPS = [
    trip(1, 10.0, **SAMPLED_FIELDS),
    trip(2, 20.0, work_shift=" night"),
    trip(3, -5.0),
    trip(4, 30.0, supervisor_name=None),
]


@pytest.fixture
def source(tmp_path) -> str:
    return write_landing_files(
        tmp_path / "landing", {"1.csv": export(TRIPS), "2 resent.csv": export(TRIPS)}
    )


@pytest.fixture
def run(source, lake) -> DailyRun:
    return DailyRun(
        source, lake, ParquetWarehouse.within(lake), RUN_DATE, retry_delay=timedelta(0)
    )


def collect_stored_rows(run: DailyRun) -> list:
    lake = run.lake
    tables = [mart.table for mart in gold.MARTS]
    datasets = [
        lake.bronze,
        lake.silver,
        *map(lake.gold, tables),
        *map(lake.quarantine, tables),
    ]
    stored_dfs = [dataset.read_runs() for dataset in datasets] + [
        *map(run.warehouse.read, TABLES)
    ]
    return list(map(rows, stored_dfs))


def inject_storage_failure(table: str, storage_class: type, method_name: str):
    """Return a patch that makes a storage method raise ``OSError`` for one table's directories."""
    original_method = getattr(storage_class, method_name)

    def fail_or_call(self, *args, **kwargs):
        if self.folder.endswith(table):
            raise OSError("the connection was lost")
        return original_method(self, *args, **kwargs)

    return patch.object(storage_class, method_name, fail_or_call)


def test_end_to_end_run_loads_warehouse_and_reconciles_row_counts(run):
    counts = run.run()

    assert counts["bronze"] == {"records_read": 8, "files_unreadable": 0}
    assert list(counts["silver"].values()) == [8, 4, 1, 3]
    assert counts["gold"]["rows_read"] == 3
    assert (
        counts["load"]["shift_inserted"],
        counts["load"]["supervisor_quarantined"],
    ) == (2, 1)
    assert rows(run.warehouse.read(DAILY), "total_volume_bcm", "total_trips") == [
        (60, 3)
    ]
    assert rows(
        run.lake.quarantine("rejected_trips").read(RUN_DATE), "trip_ref", "copies"
    ) == [(3, 2)]
    assert run.finished_stages() == counts


def test_stage_retries_three_times_without_rerunning_upstream_stages(run):
    outcomes = [OSError(), OSError(), OSError(), DEFAULT]
    with (
        patch.object(
            gold, "publish", wraps=gold.publish, side_effect=outcomes
        ) as gold_publish,
        patch.object(silver, "publish", wraps=silver.publish) as silver_publish,
    ):
        run.run()
    assert (silver_publish.call_count, gold_publish.call_count) == (1, 4)


def test_persistent_failure_is_reported_once_and_skips_downstream_stages(run):
    run.on_failure = Mock()
    with patch.object(silver, "publish", side_effect=OSError()):
        with pytest.raises(
            StageFailedError, match="stage silver of run 2026-09-30.* 4 "
        ) as exc_info:
            run.run()
    run.on_failure.assert_called_once_with(exc_info.value)
    assert run.lake.gold(gold.SHIFT.table).started() == []


def test_invalid_input_is_not_retried(run, tmp_path):
    run.source = write_landing_files(
        tmp_path / "narrow", {"1.csv": export(TRIPS, ["trip_ref"])}
    )
    with pytest.raises(StageFailedError, match="after 1 attempt") as exc_info:
        run.run()
    assert isinstance(exc_info.value.__cause__, MissingColumnsError)


def test_standalone_stage_requires_upstream_snapshot(run):
    with pytest.raises(StageFailedError) as exc_info:
        run.run_stage("gold")
    assert isinstance(exc_info.value.__cause__, IncompleteDataError)


def test_rerunning_stage_invalidates_downstream_stages(run):
    for stage in ("bronze", "silver", "bronze"):
        run.run_stage(stage)
    assert list(run.finished_stages()) == ["bronze"]


def test_strict_run_fails_on_contract_violation(run):
    with pytest.raises(StageFailedError, match="stage load") as exc_info:
        replace(run, strict=True).run()
    assert isinstance(exc_info.value.__cause__, ContractViolationError)
    assert exc_info.value.__cause__.mart == "supervisor"


def test_truncated_export_is_blocked_or_reported_until_accepted(run, tmp_path):
    run.run()
    truncated_run = replace(
        run,
        source=write_landing_files(tmp_path / "cut", {"1.csv": export(TRIPS[:1])}),
        run_date=RUN_DATE + timedelta(1),
        on_unhealthy=Mock(),
    )
    with pytest.raises(StageFailedError, match="stage load") as exc_info:
        replace(truncated_run, if_unhealthy="stop").run()
    assert exc_info.value.__cause__.alerts == ["row_count"]
    assert values(run.warehouse.read(DAILY), "total_trips") == [3]

    for policy in ("report", "accept", "stop"):
        replace(truncated_run, if_unhealthy=policy).run_stage("load")
    assert truncated_run.on_unhealthy.call_count == 2
    assert values(run.warehouse.read(DAILY), "total_trips") == [1]


@pytest.mark.usefixtures("spark")
class TestCommandLine:

    def test_replay_restores_warehouse_after_failed_bronze_overwrite(self, run, caplog):
        run.run_stage("bronze")
        with pytest.raises(PySparkException):
            failing_df = run.lake.bronze.read(RUN_DATE).where(
                "assert_true(trip_ref < 4) IS NULL"
            )
            bronze.store(failing_df, run.lake, RUN_DATE)
        assert f"run {RUN_DATE} broke off" in caplog.text
        assert cli.main(["replay", "--lake", run.lake.root]) == 0
        assert values(run.warehouse.read(DAILY), "total_volume_bcm") == [60]

    def test_failed_run_returns_nonzero_exit_code(self, lake, tmp_path):
        source = write_landing_files(tmp_path / "empty", {"1.csv": export([])})
        assert (
            cli.main(
                f"run --source {source} --lake {lake.root} --date {RUN_DATE}".split()
            )
            == 1
        )

    def test_query_saves_result(self, spark, tmp_path):
        write_trip_batch(tmp_path / "bronze_trips.parquet", TRIPS)
        assert (
            cli.main(
                f"query mart_daily --tables {tmp_path} --save {tmp_path}/out".split()
            )
            == 0
        )
        assert values(spark.read.parquet(f"{tmp_path}/out"), "total_trips") == [3]

    def test_query_publishes_to_given_directory_and_date(self, lake, tmp_path):
        write_trip_batch(tmp_path / "bronze_trips.parquet", TRIPS)
        options = f"--tables {tmp_path} --out {lake.root} --date 2027-01-02".split()
        assert cli.main(["query", "mart_daily", *options]) == 0
        published_df = lake.gold(gold.DAILY.table).read_runs()
        assert rows(published_df, "dt", "total_trips") == [(date(2027, 1, 2), 3)]
        assert cli.main(["query", "stripping_ratio", *options]) == 1

    def test_stream_processes_backlog_and_prints_table(self, tmp_path, capsys):
        write_trip_batch(tmp_path / "in", TRIPS)
        cli.main(
            f"stream shifts --landing {tmp_path}/in --folder {tmp_path}/job".split()
        )
        assert "NIGHT" in capsys.readouterr().out

    def test_every_query_is_listed_and_documented(self, capsys):
        cli.main(["list"])
        listed_queries = dict(
            line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
        )
        assert listed_queries.keys() == all_queries().keys()
        query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
        assert [name for name in listed_queries if f"`{name}`" not in query_docs] == []
