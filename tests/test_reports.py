from datetime import date, datetime, timedelta

from pitledger.reports import excavators, loads, people, production, trucks
from tests.support.compare import rows
from tests.support.trips import make_silver_trips, trip

JUNE, JULY = date(2026, 6, 1), date(2026, 7, 1)


def on(day: int, volume=10.0, **overrides) -> dict:
    """Build a trip on the given day of July. Days of 0 or less fall in June."""
    return trip(
        volume=volume, operation_date=str(JULY + timedelta(day - 1)), **overrides
    )


def at(offset_minutes: int, volume=10.0, **overrides) -> dict:
    """Build a trip loaded ``offset_minutes`` after the start of the day shift."""
    shift_start = datetime(2026, 7, 1, 6)
    return trip(
        volume=volume,
        loaded_at=shift_start + timedelta(minutes=offset_minutes),
        **overrides
    )


def test_rollup_separates_subtotals_from_null_groups_and_counts_distinct_trucks(spark):
    trips = make_silver_trips(
        spark, [on(1, 10.0), on(1, 20.0), on(1, 60.0, work_shift=None)]
    )
    assert rows(production.monthly_rollup(trips)) == [
        ("material", JULY, "ORE", None, 3, 90, 30, 1),
        ("month", JULY, None, None, 3, 90, 30, 1),
        ("shift", JULY, "ORE", "DAY", 2, 30, 15, 1),
        ("shift", JULY, "ORE", None, 1, 60, 60, 1),
        ("total", None, None, None, 3, 90, 30, 1),
    ]


def test_daily_trend_fills_date_gaps_and_resets_monthly(spark):
    trend = rows(
        production.daily_trend(make_silver_trips(spark, [on(0, 14.0), on(7, 7.0)]))
    )
    assert len(trend) == 8
    assert trend[1] == ("PIT", JULY, 0, 0, 7, None)
    assert trend[7] == ("PIT", date(2026, 7, 7), 7, 7, 1, 14)


def test_stripping_ratio_excludes_rehandled_ore(spark):
    trips = [
        on(0, 30.0, material_group="OVERBURDEN"),
        on(1, 10.0, production_activity=None),
        on(1, 99.0, production_activity="REHANDLE"),
    ]
    assert rows(production.stripping_ratio(make_silver_trips(spark, trips))) == [
        ("PIT", JUNE, 30, 0, None, None),
        ("PIT", JULY, 0, 10, 0, 3),
    ]


def test_haul_effort_cumulative_share_breaks_ties_by_route_name(spark):
    volumes = {"C": 2.0, "B": 1.0, "A": 1.0}
    trips = make_silver_trips(
        spark, [on(1, volumes[area], loading_area=area) for area in volumes]
    )
    shares = rows(production.haul_effort(trips), "loading_area", "cumulative_share")
    assert shares == [("A", 0.75), ("B", 1.0), ("C", 0.5)]


def test_stockpile_balance_includes_only_areas_with_inflow_and_outflow(spark):
    trips = [on(1, 4.0, loading_area="PILE"), on(2, 10.0, dumping_area="PILE")]
    assert rows(production.stockpile_balance(make_silver_trips(spark, trips))) == [
        ("PILE", "ORE", JULY, 0, 4, -4),
        ("PILE", "ORE", date(2026, 7, 2), 10, 0, 6),
    ]


def test_top_producer_share_is_relative_to_all_excavators(spark):
    volumes = {"C": 3.0, "B": 3.0, "A": 4.0}
    trips = make_silver_trips(
        spark, [on(1, volumes[code], excavator_code=code) for code in volumes]
    )
    top_df = excavators.top_producers(trips, places=2)
    assert rows(top_df, "place", "excavator_code", "volume_share") == [
        (1, "A", 0.4),
        (2, "B", 0.3),
    ]


def test_peak_hour_is_end_exclusive_and_breaks_ties_by_earliest_start(spark):
    trips = make_silver_trips(
        spark, [at(-30), at(-30), at(29), at(30), at(31), at(200, None)]
    )
    assert rows(excavators.peak_hour(trips)) == [
        ("EX-1", datetime(2026, 7, 1, 5, 30), 30, 3)
    ]


def test_idle_periods_exclude_non_operating_days(spark):
    other_trips = [on(day, excavator_code="EX-2") for day in (2, 3, 11, 12, 13)]
    idle_df = excavators.idle_periods(
        make_silver_trips(spark, [on(1), on(10), on(20), *other_trips])
    )
    assert rows(idle_df) == [("EX-1", date(2026, 7, 10), date(2026, 7, 20), 3)]


def test_shift_change_losses_ignore_loads_outside_shift(spark):
    trips = make_silver_trips(
        spark, [at(-10), at(60), at(300), at(600), at(0, work_shift="LATE")]
    )
    assert rows(excavators.shift_change_losses(trips)) == [
        (JULY, "EX-1", "DAY", 1, 60, 120, 0.75)
    ]


def test_utilisation_is_relative_to_fleet_operating_days(spark):
    trips = [
        on(1),
        on(1, work_shift="NIGHT"),
        on(31, work_shift=None),
        on(2, truck_code="DT-2"),
    ]
    utilisation_df = trucks.utilisation(make_silver_trips(spark, trips))
    assert rows(
        utilisation_df, "truck_code", "active_days", "shifts_worked", "utilisation"
    ) == [
        ("DT-1", 2, 2, 2 / 3),
        ("DT-2", 1, 1, 1 / 3),
    ]


def test_simultaneous_loads_share_cycle_time_and_breaks_are_excluded(spark):
    trips = make_silver_trips(spark, [at(0), at(0), at(30), at(150), at(271)])
    assert rows(trucks.cycle_times(trips)) == [("PIT", "DUMP", 3, 60, 30)]


def test_supervisors_with_equal_volume_share_a_rank(spark):
    supervisor_volumes = [("A", 0.1), ("A", 0.2), ("B", 0.3), ("C", None)]
    trips = make_silver_trips(
        spark,
        [on(1, volume, supervisor_name=name) for name, volume in supervisor_volumes],
    )
    ranks = rows(people.supervisor_scorecard(trips), "supervisor_name", "volume_rank")
    assert ranks == [("A", 1), ("B", 1), ("C", 3)]


def test_load_index_compares_within_truck_category_including_null(spark):
    trips = [
        on(1, 100.0, driver_name="Big"),
        on(1, 5.0, driver_name="Low", truck_category=None),
        on(1, 15.0, driver_name=None, truck_category=None),
    ]
    index = rows(
        people.load_index(make_silver_trips(spark, trips)), "driver_name", "load_index"
    )
    assert index == [("Big", 1.0), ("Low", 0.5), ("UNKNOWN", 1.5)]


def test_loads_at_thresholds_are_not_underloads_or_overloads(spark):
    trips = make_silver_trips(
        spark, [on(1, volume) for volume in (0.0, 10.0, 75.0, 100.0, 125.0, 135.0)]
    )
    assert rows(loads.size_percentiles(trips)) == [
        ("RIGID 100T", "ORE", 5, 36, 100, 131, 1, 1)
    ]


def test_sampling_turnaround_excludes_samples_predating_load(spark):
    sample_times = [
        "2026-07-01 05:00:00",
        "2026-07-01 06:30:00",
        "2026-07-01 09:30:00",
        None,
    ]
    trips = make_silver_trips(
        spark, [at(0, sample_updated_at=time) for time in sample_times]
    )
    turnaround_df = loads.sampling_turnaround(trips)
    assert rows(turnaround_df, "trips", "timed_trips", "median_hours", "max_hours") == [
        (4, 2, 2.0, 3.5)
    ]
