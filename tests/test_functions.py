import csv
from datetime import UTC, date, datetime
from decimal import Decimal
from io import StringIO

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pitledger.functions.dates import as_date, as_instant, parse_date, parse_instant
from pitledger.functions.numbers import (
    parse_number,
    parse_whole_number,
    round_half_away,
)
from pitledger.functions.shifts import micros_outside_shift
from pitledger.functions.text import NULL_MARKERS, csv_cells, label, null_if_missing
from tests.support.compare import rows
from tests.support.trips import make_silver_trips, trip


def apply_column_function(spark, function, inputs, input_type="string") -> dict:
    """Apply a column function to each input and return a mapping of input to output."""
    column = F.explode(F.lit(list(inputs)).cast(f"array<{input_type}>")).alias("input")
    outputs = spark.range(1).select(column).select(function(F.col("input"))).toArrow()
    return dict(zip(inputs, outputs.column(0).to_pylist()))


def utc_datetime(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def test_parse_date_accepts_year_month_day_strings(spark):
    valid_inputs = ["2026-07-01", " 2026-7-1\t", "2026-07", "2026-07-01T23:30:00-08:00"]
    assert set(apply_column_function(spark, parse_date, valid_inputs).values()) == {
        date(2026, 7, 1)
    }


@pytest.mark.parametrize("parse", [parse_date, parse_instant])
def test_unsupported_formats_and_invalid_dates_parse_to_null(spark, parse):
    invalid_inputs = [
        "31/07/2026",
        "2026-06-31",
        "0000-00-00 00:00:00",
        "46174",
        "12:30",
        "now",
        "",
    ]
    assert set(
        apply_column_function(spark, parse, [*invalid_inputs, None]).values()
    ) == {None}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Makassar", "America/Santiago"])
def test_parse_instant_assumes_utc_unless_offset_is_given(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    expected = {
        "2026-08-01 19:22:51": utc_datetime(2026, 8, 1, 19, 22, 51),
        " 2026-8-1 9:05 ": utc_datetime(2026, 8, 1, 9, 5),
        "2026-08-01T19:22:51.1234567": utc_datetime(2026, 8, 1, 19, 22, 51, 123456),
        "2026-08-01T03:00:00+08:00": utc_datetime(2026, 7, 31, 19),
        "2026-08-01T03:00:00Z": utc_datetime(2026, 8, 1, 3),
        "2026-09-06": utc_datetime(2026, 9, 6),
        "2026": utc_datetime(2026, 1, 1),
        "2026-08-01 25:00:00": None,
    }
    assert apply_column_function(spark, parse_instant, expected) == expected


def test_epoch_nanoseconds_are_floored(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Makassar")
    day_ns = 86_400 * 10**9
    dates = {
        day_ns - 1: date(1970, 1, 1),
        day_ns: date(1970, 1, 2),
        -1: date(1969, 12, 31),
        None: None,
    }
    timestamps = {
        1999: utc_datetime(1970, 1, 1, 0, 0, 0, 1),
        -1: utc_datetime(1969, 12, 31, 23, 59, 59, 999999),
    }
    assert (
        apply_column_function(
            spark, lambda nanos: as_date(nanos, LongType()), dates, "long"
        )
        == dates
    )
    assert (
        apply_column_function(
            spark, lambda nanos: as_instant(nanos, LongType()), timestamps, "long"
        )
        == timestamps
    )


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    expected = {" 12.5 ": 12.5, "-.5": -0.5, "1e3": 1000.0}
    expected |= dict.fromkeys(["12,5", "inf", "NAN", "3d", "1e999", "0x10", "", None])
    assert apply_column_function(spark, parse_number, expected) == expected


def test_parse_whole_number_preserves_precision(spark):
    expected = {"9007199254740993": 2**53 + 1, "12.0": 12, "4.1E11": 410_000_000_000}
    expected |= dict.fromkeys(["12.5", "1e30", "Total"])
    assert apply_column_function(spark, parse_whole_number, expected) == expected


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    expected = {
        0.125: "0.13",
        -0.125: "-0.13",
        1.005: "1.01",
        0.7 + 0.1 + 0.005: "0.81",
    }
    actual = apply_column_function(
        spark, lambda column: round_half_away(column, 2), expected, "double"
    )
    assert actual == {value: Decimal(text) for value, text in expected.items()}


def test_label_uppercases_and_trims_only_ascii_spaces(spark):
    expected = {
        "  day ": "DAY",
        "\tday": "\tDAY",
        "day\u00a0": "DAY\u00a0",
        "zoë": "ZOË",
        " ": "",
    }
    assert apply_column_function(spark, label, expected) == expected


def test_null_markers_must_match_exactly(spark):
    expected = dict.fromkeys([*NULL_MARKERS, "", None]) | {"none": "none", " NA": " NA"}
    assert apply_column_function(spark, null_if_missing, expected) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(' ,"\\aé\t', max_size=5), min_size=1, max_size=5), min_size=20
    )
)
def test_csv_cells_round_trips_csv_writer_output(spark, records):
    buffer = StringIO()
    csv.writer(buffer).writerows(records)
    expected = dict(zip(buffer.getvalue().splitlines(), records))
    assert apply_column_function(spark, csv_cells, expected) == expected


def test_long_quoted_cell_is_not_truncated(spark):
    line = '1,"' + 'a,""' * 100_000 + '",2'
    assert apply_column_function(spark, csv_cells, [line]) == {
        line: ["1", 'a,"' * 100_000, "2"]
    }


def test_night_shift_spans_midnight(spark):
    trips = [
        trip(1, work_shift="NIGHT", loaded_at=datetime(2026, 7, 2, 5)),
        trip(2, work_shift="NIGHT", loaded_at=datetime(2026, 7, 1, 5)),
        trip(3, work_shift="DAY", loaded_at=datetime(2026, 7, 1, 20)),
        trip(4, work_shift=None, loaded_at=datetime(2026, 7, 1, 20)),
        trip(5, loaded_at=None),
    ]
    hours_outside_df = make_silver_trips(spark, trips).select(
        "trip_ref", micros_outside_shift() / 3.6e9
    )
    assert rows(hours_outside_df) == [(1, 0), (2, 13), (3, 2), (4, 0), (5, None)]
