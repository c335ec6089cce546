"""Tests for backfills and incremental refreshes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitledger.layers import gold
from pitledger.plans.backfill import rebuild_lake, replay
from pitledger.plans.refresh import PartitionedMart
from pitledger.schema import CLEAN_TRIP_TYPES, DISTANCE
from pitledger.warehouse.contracts import EQUIPMENT
from tests.support.compare import rows, values
from tests.support.trips import make_silver_trips, make_bronze_trips, trip

RUN_DATES = [date(2026, 8, 1), date(2026, 8, 2), date(2026, 8, 4)]


def test_rebuild_normalizes_schema_drift_in_silver(spark, lake):
    original_df = make_bronze_trips(spark, [trip()])
    drifted_columns = {
        "operation_date": F.lit(86_400 * 10**9),
        DISTANCE: F.lit(7).cast("bigint"),
    }
    for run_date, snapshot_df in zip(
        RUN_DATES, [original_df, original_df.withColumns(drifted_columns), original_df]
    ):
        lake.bronze.write(snapshot_df, run_date)
    rebuild_lake(lake, [gold.DAILY])

    assert all(
        dict(lake.silver.read(run_date).dtypes) == CLEAN_TRIP_TYPES
        for run_date in RUN_DATES
    )
    daily_df = lake.gold(gold.DAILY.table).read_runs()
    assert rows(
        daily_df, "dt", "operation_date", "total_trips", "total_distance_m"
    ) == [
        (RUN_DATES[0], date(2026, 7, 1), 1, 1000.0),
        (RUN_DATES[1], date(1970, 1, 2), 1, 7.0),
        (RUN_DATES[2], date(2026, 7, 1), 1, 1000.0),
    ]


class TestDatedMart:
    @pytest.fixture
    def mart(self, spark, tmp_path) -> PartitionedMart:
        return PartitionedMart(spark, tmp_path / "routes", gold.ROUTES)

    def on(self, day: int | None, **overrides) -> dict:
        return trip(operation_date=day and f"2026-07-{day}", **overrides)

    def test_refresh_rewrites_only_changed_partitions(self, spark, mart):
        before_df = make_silver_trips(
            spark, [self.on(day) for day in (1, 2, 3, 4, None)]
        )
        after_df = make_silver_trips(
            spark,
            [self.on(1), self.on(2), self.on(2), self.on(3, remarks="wet"), self.on(5)],
        )
        mart.store(before_df)
        unchanged_partition = Path(mart.folder, "operation_date=2026-07-01")
        original_files = set(unchanged_partition.iterdir())

        refreshed_dates = mart.refresh(before_df, after_df)
        assert set(refreshed_dates) == {
            None,
            *(date(2026, 7, day) for day in (2, 3, 4, 5)),
        }
        assert rows(mart.read()) == rows(gold.ROUTES.build(after_df))
        assert set(unchanged_partition.iterdir()) == original_files

    def test_full_overwrite_removes_stale_partitions(self, spark, mart):
        mart.store(make_silver_trips(spark, [self.on(1), self.on(None)]))
        mart.store(make_silver_trips(spark, [self.on(2)]))
        assert values(mart.read(), "operation_date") == [date(2026, 7, 2)]
