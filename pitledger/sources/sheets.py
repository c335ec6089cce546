"""Convert sheet rows to trip records, independent of the source file format.

Readers produce *blocks*: ``file_id``, ``file_name``, the file's ``header`` (an array of column
names) and a chunk of its ``rows`` (arrays of cell strings). Headers vary between files, so
columns are resolved by name once per block.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.functions.dates import parse_instant
from pitledger.functions.numbers import parse_number, parse_whole_number
from pitledger.functions.text import is_filled, null_if_missing
from pitledger.schema import DISTANCE, FILE_COLUMNS, TRIP_COLUMNS, VOLUME
from pitledger.storage import files
from pitledger.storage.parts import SUCCESS_MARKER

# The header follows three title rows. Blank rows count towards the row number.
HEADER_ROW = 4

# Large enough to amortise column resolution, small enough to keep a batch of blocks compact.
ROWS_PER_BLOCK = 200

# Populated cells outside the trip schema, sorted by name; null if a record has none. A single
# column keeps the schema fixed however many extra headers appear, and rows remain comparable.
EXTRA_CELLS = "further_cells"
EXTRA_CELLS_TYPE = "array<struct<name: string, value: string>>"

EMPTY_FILE = "empty file"
HIDDEN_FILE = "skipped because its name begins with _ or ."


def file_columns(url: str) -> list[Column]:
    """Derive the ``file_id`` and ``file_name`` columns from a file URL column."""
    encoded_name = F.replace(F.substring_index(url, "/", -1), F.lit("+"), F.lit("%2B"))
    return _file_identity_columns(F.url_decode(encoded_name))


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the empty and hidden files that Spark silently skips, with the reason in ``error``."""
    files_df = spark.read.load(str(folder), "binaryFile")
    scanned_files = files_df.select(*file_columns("_metadata.file_path"))
    empty_files = (
        files.list_input_files(files_df)
        .select(*file_columns("url"))
        .exceptAll(scanned_files)
    )
    names = (
        path.rpartition("/")[2] for path in files.find(spark, str(folder), "[_.]*")
    )
    hidden_files = pa.table(
        {
            "name": pa.array(
                [name for name in names if name != SUCCESS_MARKER], pa.string()
            )
        }
    )
    return empty_files.withColumn("error", F.lit(EMPTY_FILE)).union(
        spark.createDataFrame(hidden_files).select(
            *_file_identity_columns(F.col("name")), F.lit(HIDDEN_FILE)
        )
    )


def get_extra_cell(name: str) -> Column:
    """Return the value of a column outside the trip schema, such as ``weather``, or null."""
    return F.get(F.filter(EXTRA_CELLS, lambda cell: cell["name"] == name), 0)["value"]


def is_record(cells: Column) -> Column:
    """Check whether a row has any populated cell, ignoring cells beyond the header's width."""
    return F.exists(F.slice(cells, 1, F.size("header")), is_filled)


def records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per non-empty record, replacing ``rows`` with ``cells``."""
    return blocks.withColumn("cells", F.explode(F.filter("rows", is_record))).drop(
        "rows"
    )


def find_header_indices(names: Column) -> Column:
    """Return the zero-based index of each name's first match in the header, or -1 if missing."""
    return F.transform(
        names, lambda name: (F.array_position("header", name) - 1).cast("int")
    )


def extract_trip_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per record: file columns, trip columns as nullable strings, extra cells."""

    def get_values(indices_col: str) -> Column:
        return F.transform(
            indices_col, lambda index: null_if_missing(F.get("cells", index))
        )

    extra_names = F.sort_array(F.array_except("header", F.lit(["", *TRIP_COLUMNS])))
    indexed_blocks = blocks.withColumns(
        {
            "trip_places": find_header_indices(F.lit(list(TRIP_COLUMNS))),
            "further_names": extra_names,
            "further_places": find_header_indices(extra_names),
        }
    )
    extra_cells = F.arrays_zip("further_names", get_values("further_places")).cast(
        EXTRA_CELLS_TYPE
    )
    return (
        records(indexed_blocks)
        .withColumn("trip", get_values("trip_places"))
        .withColumn(
            "further", F.filter(extra_cells, lambda cell: cell["value"].isNotNull())
        )
        .select(
            *FILE_COLUMNS,
            *(
                F.get("trip", index).alias(name)
                for index, name in enumerate(TRIP_COLUMNS)
            ),
            F.when(F.size("further") > 0, F.col("further")).alias(EXTRA_CELLS),
        )
    )


def cast_cells(cells: DataFrame) -> DataFrame:
    """Cast ``trip_ref``, volume, distance and ``loaded_at``. Unparseable values become null."""
    return cells.withColumns(
        {
            "trip_ref": parse_whole_number(F.col("trip_ref")),
            VOLUME: parse_number(F.col(VOLUME)),
            DISTANCE: parse_number(F.col(DISTANCE)),
            "loaded_at": parse_instant(F.col("loaded_at")),
        }
    )


def _file_identity_columns(name: Column) -> list[Column]:
    """Build the ``file_id`` and ``file_name`` columns from a file name.

    A numeric name such as ``17.csv`` uses that number as its ID. Any other name is hashed.
    """
    numeric_id = F.regexp_extract(name, r"^(0|-?[1-9]\d*)\.(?:csv|xlsx)\z", 1).try_cast(
        "bigint"
    )
    return [
        F.coalesce(numeric_id, F.xxhash64(name)).alias("file_id"),
        name.alias("file_name"),
    ]
