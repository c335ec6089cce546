"""Tests for run retention and expiration."""

import json
import shutil
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from pitledger import cli
from pitledger.layers import gold
from pitledger.plans.backfill import rebuild_lake
from pitledger.plans.retention import ExpirationResult, expire_runs, summarize_retention
from pitledger.storage.lake import Lake, Snapshots
from tests.support.compare import rows
from tests.support.trips import make_bronze_trips, trip

FIRST = date(2026, 8, 1)
SECOND = date(2026, 8, 2)
LAST = date(2026, 8, 9)
TICKETS_BY_RUN = {FIRST: [1, 1, 2, 3], SECOND: [2, 3, None], LAST: [3, 3]}
EXPECTED_RETENTION_REPORT = [
    (FIRST, "expired", 0, 0, 1),
    (SECOND, "expired", 0, 0, 2),
    (LAST, "kept", 2, 1, 0),
]


@pytest.fixture
def filled(spark, lake) -> Lake:
    trips = [
        trip(ref, dt=run_date)
        for run_date, refs in TICKETS_BY_RUN.items()
        for ref in refs
    ]
    lake.bronze.write_runs(make_bronze_trips(spark, trips), list(TICKETS_BY_RUN))
    rebuild_lake(lake, [gold.DAILY])
    return lake


def list_data_files(lake: Lake, run_date: date) -> set[Path]:
    layers = (Path(lake.root, layer) for layer in ("bronze", "silver", "gold"))
    return {
        path for layer in layers for path in layer.rglob(f"dt={run_date}/*/*.parquet")
    }


def test_interrupted_expiration_resumes_without_data_loss_or_duplicates(filled):
    retained_files = list_data_files(filled, LAST)
    original_withdraw = Snapshots.withdraw

    def withdraw_first_then_fail(run_dates):
        original_withdraw(filled.bronze, run_dates[:1])
        raise OSError("stopped on purpose")

    with patch.object(
        filled.bronze, "withdraw", withdraw_first_then_fail
    ), pytest.raises(OSError):
        expire_runs(filled, keep=1)
    assert expire_runs(filled, keep=1) == ExpirationResult([SECOND], [])
    assert expire_runs(filled, keep=1) == ExpirationResult([], [])

    assert rows(summarize_retention(filled)) == EXPECTED_RETENTION_REPORT
    archived = rows(filled.archive.read_runs(), "dt", "trip_ref")
    assert archived == [(FIRST, 1), (SECOND, 2), (SECOND, None)]
    assert list_data_files(filled, FIRST) == list_data_files(filled, SECOND) == set()
    assert list_data_files(filled, LAST) == retained_files != set()


def test_externally_written_directories_are_reported_but_not_deleted(
    spark, filled, tmp_path, capsys
):
    filled.bronze.replace(filled.bronze.read(LAST), LAST)
    copied_lake = Lake(spark, shutil.copytree(filled.root, tmp_path / "inherited"))
    assert cli.main(["expire", "--lake", copied_lake.root, "--keep", "1"]) == 0

    assert rows(summarize_retention(copied_lake)) == EXPECTED_RETENTION_REPORT
    remaining_dirs = {
        str(path.parent)
        for day in (FIRST, SECOND)
        for path in list_data_files(copied_lake, day)
    }
    cli_output = json.loads(capsys.readouterr().out)
    assert set(cli_output["to_delete"]) == remaining_dirs and len(remaining_dirs) == 6
    assert cli_output["superseded"] == [copied_lake.bronze.revisions(LAST).path(1)]


def test_expiring_reingested_run_appends_to_archive(spark, filled):
    expire_runs(filled, keep=2)
    filled.bronze.write(make_bronze_trips(spark, [trip(9)]), FIRST)
    expire_runs(filled, keep=2)
    assert rows(filled.archive.read_runs(), "dt", "trip_ref") == [
        (FIRST, 1),
        (FIRST, 9),
    ]
