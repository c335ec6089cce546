from datetime import date, timedelta

from pyspark.sql import functions as F

from pitledger.history import health, lateness, versions
from pitledger.layers import silver
from pitledger.operators.runs import RunCalendar
from tests.support.compare import rows, values
from tests.support.trips import make_bronze_trips, trip


def day(number: int) -> date:
    return date(2026, 6, 30) + timedelta(number)


def snapshots(spark, runs: dict[int, list[dict]]):
    trips = [
        row | {"dt": day(day_number)} for day_number in runs for row in runs[day_number]
    ]
    return make_bronze_trips(spark, trips), RunCalendar(list(map(day, runs)))


def test_validity_period_splits_on_reappearing_row_but_not_on_skipped_run(spark):
    trip_1, trip_2 = trip(1), trip(2)
    runs = {1: [trip_1, trip_1, trip_2], 2: [trip_2], 5: [trip_1, trip_2], 6: [trip_1]}
    history_df = versions.build_version_history(*snapshots(spark, runs))
    assert rows(history_df, "trip_ref", *versions.VALIDITY_COLUMNS) == [
        (1, day(1), day(2)),
        (1, day(5), None),
        (2, day(1), day(6)),
    ]


def test_as_of_query_reconstructs_any_snapshot_in_long_history(spark):
    runs = {
        run: [trip(ref) for ref in (1, 2, 7, 64) if run % ref == 0]
        for run in range(131)
    }
    history_df = versions.build_version_history(*snapshots(spark, runs))
    for day_number in (0, 62, 63, 64, 128, 130):
        snapshot_df = versions.get_rows_as_of(history_df, F.lit(day(day_number)))
        assert values(snapshot_df, "trip_ref") == [
            row["trip_ref"] for row in runs[day_number]
        ]


def test_change_log_lists_columns_whose_value_sets_differ(spark):
    raw_df, calendar = snapshots(
        spark,
        {
            1: [trip(1), trip(2), trip(3, 1.0, 1.0), trip(3, 2.0, 2.0), trip(5)],
            3: [
                trip(1, None, remarks=""),
                trip(3, 1.0, 2.0),
                trip(3, 2.0, 1.0),
                trip(4),
                trip(5),
            ],
        },
    )
    changes_df = versions.build_change_log(
        versions.build_version_history(raw_df, calendar), calendar
    )
    assert rows(changes_df) == [
        (day(3), 1, "changed", "production_volume_bcm,remarks"),
        (day(3), 2, "removed", None),
        (day(3), 3, "changed", ""),
        (day(3), 4, "added", None),
    ]


def test_restatements_include_only_dates_covered_by_previous_run(spark):
    raw_df, calendar = snapshots(
        spark,
        {
            1: [trip(1)],
            3: [trip(1), trip(2, 5.0), trip(3, operation_date="2026-07-02")],
        },
    )
    assert rows(lateness.find_restatements(silver.clean(raw_df), calendar)) == [
        (day(3), day(1), "ORE", day(1), 1, 2, 10.0, 15.0)
    ]


def test_entry_lag_uses_first_snapshot_containing_ticket(spark):
    undated_trip = trip(4, operation_date="see note")
    runs = {
        1: [trip(1)],
        2: [trip(1), trip(2), undated_trip],
        6: [trip(2), trip(3), trip(4)],
    }
    assert rows(lateness.compute_entry_lag(*snapshots(spark, runs))) == [
        (1, 1, 0.5),
        (5, 1, 1.0),
    ]


def test_health_check_uses_last_healthy_run_as_baseline(spark):
    trips = [trip(ref) for ref in range(10)]
    bad_date_trips = [row | {"operation_date": "01/07/2026"} for row in trips]
    null_model_trips = [row | {"excavator_model": None} for row in trips]
    raw_df, _ = snapshots(
        spark,
        {1: trips, 2: trips[:4], 3: trips[:4], 4: null_model_trips, 5: bad_date_trips},
    )
    assert rows(health.snapshot_health(raw_df), "dt", "alerts") == [
        (day(1), ""),
        (day(2), "row_count"),
        (day(3), "row_count"),
        (day(4), ""),
        (day(5), "unkeyed_share"),
    ]
