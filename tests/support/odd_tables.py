"""Small edge-case tables in which nearly every row has a data quality issue.

All values are synthetic, and the defects are deliberate.
"""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pitledger.schema import DISTANCE, TRIP_COLUMNS, VOLUME
from pitledger.warehouse.contracts import TABLES, TableContract
from tests.support.trips import to_arrow_table, export, trip

_DAYS = [
    "2026-06-01",
    "2026-06-02",
    "2026-06-04",
    "2026-06-30",
    "2026-07-01",
    "2026-07-09",
]
_ROUTES = [
    ("PIT A", "STOCK 1"),
    ("PIT A", "DUMP"),
    ("PIT B", "STOCK 1"),
    ("STOCK 1", "STOCK 2"),
    ("STOCK 2", "STOCK 1"),
    ("STOCK 2", "JETTY"),
    ("PIT É", "DUMP 𝒵"),
    ("YARD", "YARD"),
]

# Column name -> (typical values, edge-case values).
_COLUMN_VALUE_POOLS = {
    "operation_date": (
        _DAYS,
        [
            " 2026-7-1 ",
            "2026-07-02T06:00:00",
            "2026-08",
            "31/07/2026",
            "2026-06-31",
            "",
            "tba",
        ],
    ),
    "work_shift": (["DAY", "NIGHT"], [" day", "DAY\t", "", "X" * 51]),
    "material_code": (["OB-BLAST", "OR-HIGH"], ["ob-blast ", " "]),
    "material_group": (
        ["ORE", "ORE", "OVERBURDEN", "MUD"],
        ["ore ", "", "É" * 50, "G" * 101],
    ),
    "production_activity": (["STRIPPING", "ORE GETTING"], ["Rehandle", ""]),
    "sampling_status": (
        ["PENDING", "ANALYSED", "RESAMPLE"],
        ["pending\u00a0", "resample ", ""],
    ),
    "truck_category": (["RIGID 100T", "TIPPER 30T"], ["rigid 100t", ""]),
    "supervisor_name": (["Zoë", "Ade", "Kim"], [" zoë", "", "N" * 101]),
    "driver_name": (
        ["Ana Li", "Bo", "Čen"],
        ["Ana Lí", "Ana L", "ana lí ", "Cen", "unknown", " "],
    ),
    "truck_code": (["DT-1", "DT-1", "DT-2", "DT-3"], ["dt-1", "DT1 ", "-", ""]),
    "excavator_code": (
        ["EX-1", "EX-1", "EX-2", "EX-3"],
        ["ex-1", "EX-2 ", "", "E" * 51],
    ),
    "excavator_model": (["M1"], ["m1", "M" * 101]),
    VOLUME: ([10.0, 12.25, 20.5, 33.75], [0.0, -0.0, -1e-9, -5.0, 0.125, 337.5, 2e8]),
    DISTANCE: ([900.0, 1000.5, 1200.0], [0.0, -300.5, 12000.0, 3e8]),
    "sample_updated_at": (
        [None, "2026-07-01 19:22:51", "2026-07-10 03:00:00"],
        [
            "2026-07-10T11:00:00+08:00",
            "2026-07-02",
            "2026-07-01 19:22:51.250",
            "at lab",
            "",
        ],
    ),
    "remarks": ([None], ['said "wet", twice', "NA", "none", "再確認"]),
}


def generate_dirty_trips(
    count: int, seed: int = 0, odd_share: float = 0.08
) -> list[dict]:
    """Generate trips with nulls, duplicate tickets and rows, and dirty values in every column."""
    rng = Random(seed)
    trips = []
    for _ in range(count):
        fields = {
            name: rng.choice(edge_cases if rng.random() < odd_share else typical)
            for name, (typical, edge_cases) in _COLUMN_VALUE_POOLS.items()
        }
        fields["loading_area"], fields["dumping_area"] = rng.choice(_ROUTES)
        if rng.random() < odd_share:
            fields[rng.choice(["loading_area", "dumping_area"])] = rng.choice(
                [" ", "A" * 51]
            )
        day = (
            fields["operation_date"] if fields["operation_date"] in _DAYS else _DAYS[0]
        )
        minutes = rng.randrange(5 * 60, 31 * 60, 10)
        fields["loaded_at"] = datetime.fromisoformat(day) + timedelta(minutes=minutes)
        row = trip(rng.randrange(2 * count), **fields)
        trips.append(
            {name: None if rng.random() < odd_share / 2 else row[name] for name in row}
        )
    return trips + rng.choices(trips, k=count // 5) + trips[:1] * (count // 2)


def write_edge_case_tables(output_dir: Path) -> Path:
    """Write an edge-case version of every query input table to a directory."""
    for name, table in _make_edge_case_tables().items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def write_empty_tables(output_dir: Path) -> Path:
    """Write an empty version of every query input table to a directory."""
    for name, table in _make_edge_case_tables().items():
        pq.write_table(table.slice(0, 0), output_dir / f"{name}.parquet")
    return output_dir


def _make_edge_case_tables() -> dict[str, pa.Table]:
    return {
        "bronze_trips": to_arrow_table(
            [*generate_dirty_trips(600), dict.fromkeys(TRIP_COLUMNS)]
        ),
        "trip_snapshots": _make_trip_snapshots(),
        "nano_trips": _make_nano_trips(),
        "sheet_exports": _make_sheet_exports(),
        "trip_entries": _make_trip_entries(),
        "shift_roster": _make_shift_roster(),
        **{f"wh_{table.mart.table}": _make_existing_rows(table) for table in TABLES},
    }


def _make_trip_snapshots() -> pa.Table:
    """Build snapshots with a skipped day. The first is clean; later ones drop and restore rows."""
    rng = Random(1)
    clean = generate_dirty_trips(40, seed=1, odd_share=0)
    dirty = generate_dirty_trips(60, seed=2)
    runs = {
        1: clean,
        2: [*clean[5:], trip(supervisor_name=None)],
        3: [trip(volume=-1.0)],
    }
    runs |= {day: rng.sample(clean + dirty, 130) for day in (5, 6)}
    rows = [
        {"dt": date(2026, 7, day), **row}
        for day, trips in runs.items()
        for row in trips
    ]
    return to_arrow_table(rows).select(["dt", *TRIP_COLUMNS])


def _make_nano_trips() -> pa.Table:
    rng = Random(3)
    table = to_arrow_table(generate_dirty_trips(60, seed=3))
    may_first_ns = 20574 * 86_400 * 10**9
    epoch_nanos = [
        may_first_ns,
        may_first_ns - 1,
        may_first_ns + 1,
        -1,
        -1001,
        -25569 * 86_400 * 10**9,
        None,
    ]
    columns = dict(zip(table.column_names, table.columns))
    for name in ("operation_date", "sample_updated_at"):
        columns[name] = pa.array(rng.choices(epoch_nanos, k=len(table)))
    return pa.table(columns | {DISTANCE: table[DISTANCE].cast(pa.int64(), safe=False)})


def _make_sheet_exports() -> pa.Table:
    trips = generate_dirty_trips(90, seed=4)
    shuffled_header = Random(4).sample(
        [*TRIP_COLUMNS, "weather", "checked_by"], k=len(TRIP_COLUMNS) + 2
    )
    contents = [
        export(trips[:50]) + "\n,,,\nNA,#N/A,\n7,2026-07-01\nTotal",
        "\ufeff"
        + export(
            [row | {"weather": "rain"} for row in trips[40:]], shuffled_header, "\r\n"
        ),
        export(
            [trip(volume="12,5"), trip(driver_name=" NA")],
            [*TRIP_COLUMNS[:17], "work_shift"],
        ),
        export(trips[:9]),
        export(trips[:9]),
        export([]),
        "Haul trip log\ncut o",
        "",
    ]
    ids = range(1, len(contents) + 1)
    return pa.table(
        {
            "file_id": ids,
            "file_name": [f"log {id_}.csv" for id_ in ids],
            "content": contents,
        }
    )


def _make_trip_entries() -> pa.Table:
    """Build an entry log for three sites, with duplicate rows within and across sites."""
    rng = Random(5)
    table = to_arrow_table(generate_dirty_trips(200, seed=5))
    indices = range(len(table))
    metadata_columns = {
        "entry_id": rng.sample(indices, len(table)),
        "site_id": rng.choices([1, 1, 2, 3], k=len(table)),
        "entered_at": [
            datetime(2026, 7, 10, tzinfo=UTC) + timedelta(hours=n) for n in indices
        ],
    }
    return pa.table(metadata_columns | dict(zip(table.column_names, table.columns)))


def _make_shift_roster() -> pa.Table:
    """Build shifts with gaps, overlaps, equal start times, and multi-day or negative durations."""
    shift_hours = {
        (1, "DAY"): (6, 20),
        (1, "NIGHT"): (18, 29),
        (2, "DAY"): (-2, 10),
        (2, "NIGHT"): (-2, 60),
        (2, ""): (7, 12),
        (2, "LATE"): (12, 9),
    }
    shifts = [
        {
            "site_id": site,
            "operation_date": day.date(),
            "work_shift": shift,
            "starts_at": day + timedelta(hours=start),
            "ends_at": day + timedelta(hours=end),
        }
        for day in (datetime.fromisoformat(f"{day}T00Z") for day in _DAYS[:-1])
        for (site, shift), (start, end) in shift_hours.items()
    ]
    return pa.Table.from_pylist(shifts)


def _make_existing_rows(contract: TableContract) -> pa.Table:
    """Build upsert target rows with matched and unmatched keys, some with null measures."""
    key_values = {
        "operation_date": [date(2026, 5, 1), date(2026, 7, 1)],
        "work_shift": ["DAY", ""],
        "material_group": ["ORE", "ORE "],
        "excavator_code": ["EX-2", "EX-2 ", "EX-3", "ex-1"],
        "loading_area": ["PIT A"],
        "dumping_area": ["DUMP", "GONE"],
        "supervisor_name": ["ZOË", "LEFT"],
    }
    schema = to_arrow_schema(contract.schema)
    measures = {
        name: Decimal("7.25") if pa.types.is_decimal(schema.field(name).type) else 3
        for name in contract.mart.measures
    }
    payloads = [measures | {"excavator_model": "OLD"}, {"total_trips": 1}]
    keys = product(*(key_values[name] for name in contract.key))
    rows = [
        dict(zip(contract.key, key)) | payloads[index % 2]
        for index, key in enumerate(keys)
    ]
    return pa.Table.from_pylist(rows, schema)
