from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from pitledger.layers import gold
from pitledger.layers.metrics import create_report_df
from pitledger.quality import (
    deliveries,
    distances,
    machines,
    names,
    raw,
    reconciliation,
    roster,
    tickets,
)
from pitledger.schema import REQUIRED_COLUMNS, TRIP_COLUMNS, VOLUME
from tests.support.compare import rows
from tests.support.trips import make_silver_trips, export, make_bronze_trips, trip

DAY = date(2026, 7, 1)


def exports(spark, *contents):
    files = [
        (file_id, f"{file_id}.csv", content)
        for file_id, content in enumerate(contents, 1)
    ]
    return create_report_df(
        spark, files, "file_id bigint, file_name string, content string"
    )


def test_header_check_assigns_first_matching_status(spark):
    non_truck_columns = [name for name in TRIP_COLUMNS if not name.startswith("truck")]
    valid_csv = export([trip()])
    files = exports(
        spark, valid_csv, "a\nb", export([], non_truck_columns), export([]), valid_csv
    )
    assert rows(deliveries.check_headers(files)) == [
        (1, "ok", 1, "", None),
        (2, "no_header", 0, ",".join(sorted(REQUIRED_COLUMNS)), None),
        (3, "missing_columns", 0, "truck_category,truck_code", None),
        (4, "no_records", 0, "", None),
        (5, "ok", 1, "", 1),
    ]


def test_export_profile_distinguishes_empty_cells_from_null_markers(spark):
    files = exports(spark, "\n\n\na,b,,a\n1,NA,x,\n ,\n2\n,NULL\n", "\n\n\nb,c\n")
    assert rows(deliveries.profile_export_columns(files)) == [
        ("a", 1, 3, 0, 0, False),
        ("b", 2, 0, 2, 1, True),
        ("c", 1, 0, 0, 0, True),
    ]


def test_column_profile_distinguishes_blank_from_padded_strings(spark):
    texts = ("", " ", " 𝒵é", "a", "a", None)
    df = create_report_df(spark, [(text, None) for text in texts], "x string, n int")
    assert rows(raw.profile_columns(df)) == [
        ("n", 6, 0, 0, None, None, None),
        ("x", 1, 4, 2, 2, 1, 3),
    ]


def test_unparseable_dates_are_grouped_by_pattern(spark):
    raw_dates = ["31/07/2026", "01/08/2026", "01/08/2026", "2026-07-01", None]
    unparseable_df = raw.find_unparseable_dates(
        make_bronze_trips(spark, [trip(operation_date=text) for text in raw_dates])
    )
    assert rows(unparseable_df) == [
        ("operation_date", "99/99/9999", 2, 20.0, "01/08/2026")
    ]


def test_distinguishes_post_cleaning_duplicates_from_reentered_tickets(spark):
    trips = [
        trip(1),
        trip(1, work_shift="day"),
        trip(1, 99.0),
        trip(None, 1.0),
        trip(None, 2.0),
    ]
    assert rows(tickets.summarize_duplicate_trips(make_silver_trips(spark, trips))) == [
        (DAY, 5, 1, 10.0, 2)
    ]


def test_latest_entry_is_selected_by_utc_timestamp_then_volume(spark):
    trips = [
        trip(1, 50.0, sample_updated_at="2026-07-01T15:00:00+08:00"),
        trip(1, None, sample_updated_at="2026-07-01 09:00:00"),
        trip(1, 20.0, sample_updated_at="2026-07-01 09:00:00"),
        trip(1, 90.0),
    ]
    latest_df = tickets.get_latest_entries(make_silver_trips(spark, trips))
    assert rows(latest_df, "entries", VOLUME) == [(4, 20.0)]


def test_flags_cycles_exceeding_max_truck_speed(spark):
    minute_by_ref = {1: 0, 2: 5, 3: 15, 4: 16}
    trips = [
        trip(ref, distance=5000.0, loaded_at=datetime(2026, 7, 1, 8, minute))
        for ref, minute in minute_by_ref.items()
    ]
    flagged_df = tickets.find_impossible_cycles(make_silver_trips(spark, trips))
    assert rows(flagged_df, "trip_ref", "cycle_minutes", "speed_kmh") == [
        (1, 5, 120),
        (3, 1, 600),
    ]


def test_flags_impossible_cycles_with_long_or_zero_duration(spark):
    def make_trip(ref: int, truck: str, minutes: int, metres: float) -> dict:
        loaded_at = datetime(2026, 7, 1, 23) + timedelta(minutes=minutes)
        return trip(ref, distance=metres, truck_code=truck, loaded_at=loaded_at)

    trips = [
        *(make_trip(1, "A", 0, 90_750), make_trip(2, "A", 121, 1000)),
        *(make_trip(3, "B", 0, 5e6), make_trip(4, "B", 6000, 1000)),
        *(make_trip(5, "C", 0, 1000), make_trip(6, "C", 0, None)),
        *(make_trip(7, "D", 0, 1000), make_trip(7, "D", 0, 1000)),
    ]
    flagged_df = tickets.find_impossible_cycles(make_silver_trips(spark, trips))
    assert rows(flagged_df, "trip_ref", "cycle_minutes", "speed_kmh") == [
        (1, 121, 90),
        (3, 6000, 100),
        (5, 0, None),
        (6, 0, None),
    ]


def test_assigns_trips_to_best_matching_rostered_shift(spark):
    def at_hour(hour: int) -> datetime:
        return datetime(2026, 7, 1, hour, tzinfo=UTC)

    shifts = [
        (1, DAY, "DAY", at_hour(6), at_hour(19)),
        (1, DAY, "NIGHT", at_hour(18), at_hour(23)),
    ]
    schema = ["site_id", "operation_date", "work_shift", "starts_at", "ends_at"]
    trips = [
        trip(1, loaded_at=at_hour(18)),
        trip(2, loaded_at=at_hour(18), work_shift=" "),
        trip(3, loaded_at=at_hour(19)),
        trip(4, loaded_at=at_hour(6), operation_date="see note"),
        trip(5, loaded_at=at_hour(23)),
        trip(6, loaded_at=None),
    ]
    trips_df = make_silver_trips(spark, trips).withColumn("site_id", F.lit(1))
    assigned_df = roster.assign_shifts(trips_df, spark.createDataFrame(shifts, schema))
    assert rows(assigned_df, "trip_ref", "rostered_shift", "status") == [
        (1, "DAY", "agrees"),
        (2, "NIGHT", "recovered"),
        (3, "NIGHT", "differs"),
        (4, "DAY", "recovered"),
        (5, None, "unplaced"),
        (6, None, "unplaced"),
    ]


def test_standardizes_equipment_codes_and_models(spark):
    trips = [
        *[trip()] * 2,
        trip(excavator_code="ex1", excavator_model=None, truck_code=" DT-1"),
        trip(excavator_model="M2", truck_code="DT-2"),
        trip(excavator_code=None, excavator_model="M9"),
    ]
    mart = gold.EQUIPMENT.build(
        machines.standardize_equipment(make_silver_trips(spark, trips))
    )
    assert rows(
        mart, "excavator_code", "excavator_model", "total_trips", "total_trucks_used"
    ) == [
        ("EX-1", "M1", 4, 2),
        (None, "M9", 1, 1),
    ]


def test_names_within_one_edit_on_same_truck_cluster_transitively(spark):
    # The names and their misspellings are synthetic.
    driver_truck_pairs = [
        *[("Anna", "A"), (" anna", None), ("Ana", "A"), ("Ana", "B"), ("Aña", "B")],
        *[("Anne", "C"), ("Anne", None), ("Nana", "C"), ("unknown", "A"), (" ", "A")],
    ]
    trips = [
        trip(driver_name=name, truck_code=truck) for name, truck in driver_truck_pairs
    ]
    assert rows(names.cluster_names(make_silver_trips(spark, trips))) == [
        ("ANA", 2, "ANA", 3),
        ("ANNA", 2, "ANA", 3),
        ("ANNE", 2, "ANNE", 1),
        ("AÑA", 1, "ANA", 3),
        ("NANA", 1, "NANA", 1),
    ]


def test_missing_distances_are_forward_filled_without_lookahead(spark):
    distances_by_day = {
        1: (None,),
        2: (100.0, 200.0, 0.0),
        3: (-5.0,),
        20: (None,),
        21: (900.0,),
    }
    trips = [
        trip(day, distance=distance, operation_date=f"2026-07-{day}")
        for day in distances_by_day
        for distance in distances_by_day[day]
    ]
    filled_df = distances.fill_missing(make_silver_trips(spark, trips))
    assert rows(filled_df, "trip_ref", "source_date", "filled_distance_m") == [
        (1, None, None),
        (20, date(2026, 7, 2), 150.0),
    ]


def test_outlier_baseline_is_robust_to_extreme_values(spark):
    routes = {"A": (99.0, 100.0, 100.0, 101.0, 105.5, 1e9), "B": (7.0, 7.0, 7.5)}
    trips = [
        trip(distance=metres, loading_area=area)
        for area in routes
        for metres in routes[area]
    ]
    outliers_df = distances.find_outliers(make_silver_trips(spark, trips))
    assert rows(outliers_df, "hauling_distance_m", "median_m", "mad_m") == [
        (7.5, 7, 0),
        (1e9, 100.5, 1),
    ]


def test_reconciliation_accounts_for_all_bronze_rows(spark):
    trips = [
        trip(1),
        trip(1),
        trip(2, -1.0),
        trip(3, work_shift=None, excavator_model="M2"),
    ]
    assert rows(reconciliation.reconcile_layers(make_bronze_trips(spark, trips))) == [
        (DAY, 4, 1, 1, 2, 1, 2, 0, 2, 2)
    ]
