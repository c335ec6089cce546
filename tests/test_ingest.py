"""Tests for ingesting sheets into Bronze. All corrupt and malformed files are synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from pitledger.errors import InvalidInputError
from pitledger.layers import bronze, silver
from pitledger.schema import DISTANCE, TRIP_COLUMNS, VOLUME
from pitledger.sources import xlsx
from pitledger.sources.exports import read_exports, read_lines
from pitledger.sources.sheets import (
    EMPTY_FILE,
    EXTRA_CELLS,
    HIDDEN_FILE,
    ROWS_PER_BLOCK,
    get_extra_cell,
    extract_trip_cells,
)
from tests.support.compare import assert_same_rows, rows, values
from tests.support.odd_tables import generate_dirty_trips
from tests.support.trips import (
    RUN_DATE,
    to_arrow_table,
    export,
    write_landing_files,
    trip,
)
from tests.support.workbooks import trip_workbook, workbook

TITLE_LINES = "Haul trip log\nsite 1\n\n"


def ingest_and_read_bronze(lake, tmp_path, files, **options):
    bronze.ingest_exports(
        write_landing_files(tmp_path / "landing", files), lake, RUN_DATE, **options
    )
    return lake.bronze.read(RUN_DATE)


@pytest.mark.parametrize(
    ("write", "ingest"),
    [(export, bronze.ingest_exports), (trip_workbook, bronze.ingest_workbooks)],
)
def test_ingest_preserves_dirty_trip_values(lake, tmp_path, write, ingest):
    trips = generate_dirty_trips(ROWS_PER_BLOCK)
    files = {"log 1": write(trips[:50]), "log 2": write(trips[50:], TRIP_COLUMNS[::-1])}
    counts = ingest(write_landing_files(tmp_path / "landing", files), lake, RUN_DATE)

    expected = [
        tuple(None if cell in ("", "NA") else cell for cell in row.values())
        for row in trips
    ]
    assert counts["records_read"] == len(trips)
    assert_same_rows(rows(lake.bronze.read(RUN_DATE), *TRIP_COLUMNS), expected)


class TestExports:
    def test_skips_lines_without_values(self, lake, tmp_path):
        lines = [
            "trip_ref,remarks",
            "",
            ",",
            'NA,"null"',
            ",,surplus",
            "1",
            " ,",
            "2,a,surplus",
        ]
        snapshot = ingest_and_read_bronze(
            lake, tmp_path, {"1.csv": TITLE_LINES + "\r\n".join(lines) + "\r"}
        )
        assert rows(snapshot, "trip_ref", "remarks") == [
            (1, None),
            (2, "a"),
            (None, None),
        ]

    def test_duplicate_header_uses_first_occurrence(self, lake, tmp_path):
        snapshot = ingest_and_read_bronze(
            lake, tmp_path, {"1.csv": TITLE_LINES + "remarks,x,remarks,x\na,b,c,d"}
        )
        assert rows(snapshot.select("remarks", get_extra_cell("x"))) == [("a", "b")]

    def test_unparseable_number_becomes_null_without_dropping_row_or_column(
        self, lake, tmp_path
    ):
        snapshot = ingest_and_read_bronze(
            lake, tmp_path, {"1.csv": export([trip(volume="12,5")], [VOLUME])}
        )
        assert values(snapshot, VOLUME) == [None]

    def test_writes_only_populated_columns(self, lake, tmp_path):
        files = {
            "1.csv": TITLE_LINES + "trip_ref,remarks,checked_by\n1,NA,\n",
            "2.csv": TITLE_LINES + "weather,trip_ref\nrain,2\n",
        }
        snapshot = ingest_and_read_bronze(lake, tmp_path, files)
        assert snapshot.columns == ["file_id", "file_name", "trip_ref", EXTRA_CELLS]
        weather_df = snapshot.withColumn(EXTRA_CELLS, get_extra_cell("weather"))
        assert rows(weather_df) == [(1, "1.csv", 1, None), (2, "2.csv", 2, "rain")]
        assert bronze.select_trip_columns(snapshot).columns == [
            "file_id",
            *TRIP_COLUMNS,
        ]

    def test_extra_cells_allow_special_characters_and_sort_by_name(
        self, lake, tmp_path
    ):
        content = TITLE_LINES + "remarks,no. (`x`),dt,Remarks\na,b,c,d"
        record = ingest_and_read_bronze(
            lake, tmp_path, {"log 7 + 100%.csv": content}
        ).first()
        assert (record.file_name, record.remarks) == ("log 7 + 100%.csv", "a")
        assert record[EXTRA_CELLS] == [
            ("Remarks", "d"),
            ("dt", "c"),
            ("no. (`x`)", "b"),
        ]

    def test_assigns_unique_id_per_file_name(self, lake, tmp_path):
        names = [
            "2026-09-29 north.csv",
            "2026-09-30 north.csv",
            "south.csv",
            "7.csv",
            "07.csv",
        ]
        ids = values(
            ingest_and_read_bronze(
                lake, tmp_path, dict.fromkeys(names, export([trip()]))
            ),
            "file_id",
        )
        assert len(set(ids) - {None}) == len(names) and 7 in ids

    def test_quarantines_empty_and_hidden_files(self, lake, tmp_path):
        sheet = export([trip()])
        files = {
            "1.csv": sheet,
            "_2.csv": sheet,
            ".3.csv": sheet,
            "4 %.csv": "",
            "_SUCCESS": "",
        }
        assert values(ingest_and_read_bronze(lake, tmp_path, files), "file_id") == [1]
        assert rows(
            lake.quarantine("unreadable_files").read(RUN_DATE), "file_name", "error"
        ) == [
            (".3.csv", HIDDEN_FILE),
            ("4 %.csv", EMPTY_FILE),
            ("_2.csv", HIDDEN_FILE),
        ]

    def test_header_row_is_configurable(self, lake, tmp_path):
        snapshot = ingest_and_read_bronze(
            lake, tmp_path, {"1.csv": "\ufefftrip_ref\n5"}, header_row=1
        )
        assert values(snapshot, "trip_ref") == [5]

    def test_rejects_empty_input_without_overwriting_snapshot(
        self, spark, lake, tmp_path
    ):
        lake.bronze.write(spark.range(1), RUN_DATE)
        with pytest.raises(InvalidInputError):
            ingest_and_read_bronze(
                lake,
                tmp_path,
                {"1.csv": export([]) + ",,\n", "2.csv": "cut o", "3.csv": ""},
            )
        assert rows(lake.bronze.read(RUN_DATE)) == [(0,)]

    def test_ingests_many_distinct_headers_alongside_valid_files(self, lake, tmp_path):
        wide_header = ",".join(f"column {number}" for number in range(2500))
        weather_trips = [trip(weather=weather) for weather in ("rain", "dry", "dry")]
        files = {"0.csv": export(weather_trips, [*TRIP_COLUMNS, "weather"])}
        files["1.csv"] = f"{TITLE_LINES}{wide_header}\n{wide_header}"
        for number in range(2, 502):
            sheet = export([trip(number, truck_code=f"DT-{number}")] * 2)
            files[f"{number}.csv"] = sheet.removeprefix("Haul trip log\n")
        snapshot = ingest_and_read_bronze(lake, tmp_path, files)

        assert snapshot.count() == 3 + 1 + 500
        assert values(
            snapshot.where(get_extra_cell("column 2499").isNotNull()), "file_id"
        ) == [1]
        cleaned_df = silver.clean(
            bronze.with_all_trip_columns(snapshot.where("file_id = 0"))
        )
        assert rows(cleaned_df.select(get_extra_cell("weather"))) == [
            ("dry",),
            ("rain",),
        ]

    def test_partitioned_read_matches_whole_file_read(self, spark, configure, tmp_path):
        files = {
            "1.csv": export(generate_dirty_trips(300), line_end="\r\n"),
            "2.csv": export([trip()]),
        }
        landing_dir = write_landing_files(tmp_path, files)
        whole_file_rows = rows(
            extract_trip_cells(read_exports(spark, landing_dir)).drop(EXTRA_CELLS)
        )

        configure("spark.sql.files.maxPartitionBytes", 8192)
        assert read_lines(spark, landing_dir).rdd.getNumPartitions() > 8
        blocks = read_exports(spark, landing_dir, whole_file_bytes=1000)
        assert rows(extract_trip_cells(blocks).drop(EXTRA_CELLS)) == whole_file_rows


class TestWorkbooks:
    def test_converts_all_cell_types_to_strings(self):
        cells = {
            " a & b ": " a & b ",
            12.5: "12.5",
            datetime(2026, 7, 31, 9, 14, 59, 600_000): "2026-07-31 09:15:00",
            ('s="2"', "<v>46204</v>"): "2026-07-01 00:00:00",
            ('s="3"', "<v>46204</v>"): "46204",
            ('s="1"', "<v>1e12</v>"): "",
            ('t="e"', "<v>#DIV/0!</v>"): "",
            ('t="b"', "<v>1</v>"): "TRUE",
            ('t="str"', "<f>A1</f><v>computed</v>"): "computed",
            (
                't="inlineStr"',
                "<is><r><t>two </t></r><r><t>runs</t></r></is>",
            ): "two runs",
            ('t="d" s="1"', "<v>2026-07-31T09:14:59.6</v>"): "2026-07-31 09:15:00",
            ('t="d"', "<v>2026-07-31T09:15:00+02:00</v>"): "2026-07-31 07:15:00",
            ('t="d"', "<v>2026-07-31</v>"): "2026-07-31 00:00:00",
            ('t="d"', "<v>09:15:00</v>"): "1899-12-30 09:15:00",
            "a_x000D_b _x005F_x000D_ _xD835__xDCB5_": "a\rb _x000D_ 𝒵",
        }
        assert dict(xlsx.read_first_sheet(workbook([list(cells)]))) == {
            1: list(cells.values())
        }

    def test_sparse_sheet_preserves_row_and_column_positions(self):
        sheet = dict(xlsx.read_first_sheet(workbook([[], [], [*[None] * 27, "x"]])))
        assert sheet == {3: [*[""] * 27, "x"]}

    def test_supports_1904_date_system(self):
        content = workbook([[('s="1"', "<v>1.5</v>")]], settings='date1904="1"')
        assert dict(xlsx.read_first_sheet(content)) == {1: ["1904-01-02 12:00:00"]}

    def test_quarantines_corrupt_files_without_failing_ingest(self, lake, tmp_path):
        valid_xlsx = trip_workbook([trip(1)])
        bad_cell_xlsx = trip_workbook(
            [trip(2), trip(3, remarks=('t="s"', "<v>999</v>"))]
        )
        files = {
            "a 1%.xlsx": valid_xlsx,
            "2.xlsx": valid_xlsx[:500],
            "3.xlsx": bad_cell_xlsx,
            "a 4%.xlsx": b"",
        }
        counts = bronze.ingest_workbooks(
            write_landing_files(tmp_path / "landing", files), lake, RUN_DATE
        )

        assert counts == {"records_read": 1, "files_unreadable": 3}
        assert rows(lake.bronze.read(RUN_DATE), "file_name", "trip_ref") == [
            ("a 1%.xlsx", 1)
        ]
        assert (
            values(lake.quarantine("unreadable_files").read(RUN_DATE), "file_name")
            == [*files][1:]
        )

    @pytest.mark.parametrize(
        "files", [{}, {"1.xlsx": b""}, {"1.xlsx": trip_workbook([])}]
    )
    def test_rejects_directory_without_records(self, lake, tmp_path, files):
        with pytest.raises(InvalidInputError):
            bronze.ingest_workbooks(
                write_landing_files(tmp_path / "landing", files), lake, RUN_DATE
            )


def test_ingests_single_run_date_from_parquet(lake, tmp_path):
    source = tmp_path / "snapshots.parquet"
    pq.write_table(
        to_arrow_table([trip(1, dt=RUN_DATE), trip(2, dt=date(2026, 1, 1))]), source
    )
    assert bronze.ingest_parquet(source, lake, RUN_DATE) == {"records_read": 1}
    assert rows(lake.bronze.read(RUN_DATE), "trip_ref", DISTANCE) == [(1, 1000.0)]
    with pytest.raises(InvalidInputError):
        bronze.ingest_parquet(source, lake, date(2026, 2, 2))
