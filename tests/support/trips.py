"""Test data builders for trips, exports and landing files. All names and values are synthetic."""

import csv
from datetime import date, datetime
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pitledger.layers import silver
from pitledger.schema import DISTANCE, RAW_TRIP_TYPES, TRIP_COLUMNS, VOLUME

RUN_DATE = date(2026, 9, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
}

_DEFAULT_TRIP = {
    "trip_ref": 1,
    "operation_date": "2026-07-01",
    "work_shift": "DAY",
    "material_code": "OR-HIGH",
    "material_group": "ORE",
    "loading_area": "PIT",
    "dumping_area": "DUMP",
    "production_activity": "ORE GETTING",
    "sampling_status": "NOT SAMPLED",
    "truck_category": "RIGID 100T",
    "supervisor_name": "SAM",
    "driver_name": "Dana",
    "truck_code": "DT-1",
    "excavator_code": "EX-1",
    "excavator_model": "M1",
    VOLUME: 10.0,
    DISTANCE: 1000.0,
    "sample_updated_at": None,
    "loaded_at": datetime(2026, 7, 1, 8),
    "remarks": None,
}


def trip(ref: int | None = 1, volume=10.0, distance=1000.0, **overrides) -> dict:
    """Build a raw trip from default values and the given overrides. Timestamps are UTC."""
    return (
        _DEFAULT_TRIP
        | {"trip_ref": ref, VOLUME: volume, DISTANCE: distance}
        | overrides
    )


def to_arrow_table(trips: list[dict]) -> pa.Table:
    """Convert raw trips to an Arrow table. ``dt`` is a date; other extra columns are strings."""
    column_names = dict.fromkeys(
        [*TRIP_COLUMNS, *(name for row in trips for name in row)]
    )
    types = RAW_TRIP_TYPES | {"dt": "date"}
    schema = pa.schema(
        {name: _ARROW_TYPES[types.get(name, "string")] for name in column_names}
    )
    return pa.Table.from_pylist(trips, schema)


def make_bronze_trips(spark: SparkSession, trips: list[dict]) -> DataFrame:
    """Create a Bronze snapshot DataFrame from raw trips."""
    return spark.createDataFrame(to_arrow_table(trips)).coalesce(2)


def make_silver_trips(spark: SparkSession, trips: list[dict]) -> DataFrame:
    """Create a cleaned Silver DataFrame from raw trips, without deduplicating."""
    return silver.clean_without_dedup(make_bronze_trips(spark, trips))


def write_trip_batch(output_dir: Path, trips: list[dict]) -> None:
    """Write the trips to the next numbered Parquet file in a directory."""
    output_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(trips), output_dir / f"{len(list(output_dir.iterdir()))}.parquet"
    )


def export(trips: list[dict], header=TRIP_COLUMNS, line_end: str = "\n") -> str:
    """Serialize the trips as a CSV export with three title lines before the header."""
    buffer = StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerows(
        [["Haul trip log"], ["Volumes in bcm, distances in m"], [], header]
    )
    writer.writerows([row.get(name) for name in header] for row in trips)
    return buffer.getvalue()


def write_landing_files(landing_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write files to a landing directory and return its path."""
    landing_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (landing_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(landing_dir)
