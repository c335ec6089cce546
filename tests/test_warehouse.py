from dataclasses import replace
from datetime import date
from decimal import Decimal

import duckdb
import pytest
from pitledger.layers import gold
from pitledger.schema import VOLUME
from pitledger.storage.lake import Lake
from pitledger.warehouse import queries
from pitledger.warehouse.contracts import (
    DAILY,
    EQUIPMENT,
    ROUTES,
    SHIFT,
    SUPERVISOR,
    TABLES,
)
from tests.support.compare import rows, values
from tests.support.trips import RUN_DATE, make_silver_trips, write_trip_batch, trip

DAY = date(2026, 7, 1)


def publish(lake, trips, tables=TABLES):
    gold.publish(
        make_silver_trips(lake.spark, trips),
        lake,
        RUN_DATE,
        [table.mart for table in tables],
    )


class TestContracts:
    def screened(self, spark, table, trips):
        return table.screen(table.mart.build(make_silver_trips(spark, trips)))

    def test_decimal_range_is_checked_after_rounding(self, spark):
        volumes = {"A": 99_999_999.994, "B": 99_999_999.995, "C": 1e300, "D": None}
        trips = [
            trip(volume=volume, supervisor_name=name)
            for name, volume in volumes.items()
        ]
        validated_df = self.screened(spark, SUPERVISOR, trips)
        assert rows(
            SUPERVISOR.conform(validated_df), "supervisor_name", "total_volume_bcm"
        ) == [
            ("A", Decimal("99999999.99")),
            ("D", None),
        ]

    def test_counts_must_fit_32_bits(self, spark):
        mart_df = gold.SUPERVISOR.build(make_silver_trips(spark, [trip()]))
        overflow_df = mart_df.withColumn("total_trips", mart_df.total_trips * 2**31)
        assert values(SUPERVISOR.screen(overflow_df), "reasons") == [
            ["out_of_range:total_trips"]
        ]

    def test_distance_is_rounded_not_truncated(self, spark):
        trips = [
            trip(distance=2.5, loading_area="A"),
            trip(distance=-2.5, loading_area="B"),
        ]
        conformed_df = ROUTES.conform(self.screened(spark, ROUTES, trips))
        assert values(conformed_df, "total_distance_m") == [-3, 3]

    @pytest.mark.parametrize("partitions", [1, 2, 4, 16])
    def test_sums_round_half_up_regardless_of_partitioning(self, spark, partitions):
        trips_df = make_silver_trips(
            spark, [trip(volume=3210.301, distance=3210.3)] * 305
        )
        mart_df = gold.ROUTES.build(trips_df.repartition(partitions))
        (row,) = ROUTES.conform(ROUTES.screen(mart_df)).collect()
        assert (row.total_volume_bcm, row.total_distance_m) == (
            Decimal("979141.81"),
            979142,
        )

    def test_reports_all_rule_violations_for_a_row(self, spark):
        invalid_trip = trip(
            operation_date=None,
            work_shift="é" * 51,
            material_group="é" * 100,
            distance=1e8,
        )
        assert values(self.screened(spark, SHIFT, [invalid_trip]), "reasons") == [
            [
                "null_key:operation_date",
                "too_long:work_shift",
                "out_of_range:total_distance_m",
            ]
        ]


def test_upsert_trips_supports_custom_merge_key(spark, tmp_path):
    older = {"dt": date(2026, 6, 1)}
    newer = {"dt": date(2026, 6, 2)}
    snapshots = [
        trip(1, 10.0, truck_code="A", **older),
        trip(2, 20.0, truck_code="A", **newer),
        trip(3, 30.0, truck_code="B", **newer),
        trip(4, 40.0, truck_code="B", **newer),
    ]
    write_trip_batch(tmp_path / "trip_snapshots.parquet", snapshots)
    output_dir = tmp_path / "out"
    merged_df = queries.upsert_trips(
        spark, tmp_path, output_dir, key=["truck_code"], update_columns=[VOLUME]
    )

    assert rows(merged_df, "trip_ref", VOLUME, "action") == [(1, 20.0, "updated")]
    assert values(
        Lake(spark, output_dir).quarantine("tickets").read_runs(), "trip_ref"
    ) == [3, 4]
