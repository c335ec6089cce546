"""Readers for the named input tables used by the ``queries`` modules.

Tables are read from a directory as ``<table>.parquet``, each a single file or a directory of files.
Checks, reports and estimates can also read them from the stored output of a daily run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.errors import InvalidInputError
from pitledger.layers import silver
from pitledger.layers.bronze import read_history, with_all_trip_columns
from pitledger.schema import CLEAN_TRIP_TYPES, FILE_COLUMNS
from pitledger.sources.exports import WHOLE_FILE_BYTES, read_by_size, read_contents
from pitledger.sources.sheets import EMPTY_FILE, list_skipped_files
from pitledger.storage import files
from pitledger.storage.lake import Lake
from pitledger.warehouse.base import Warehouse
from pitledger.warehouse.contracts import TABLES, TableContract

# Single-snapshot tables have no run date column. These defaults apply to plain directory paths.
BRONZE_TRIPS_RUN = date(2026, 9, 30)
NANO_TRIPS_RUN = date(2026, 5, 31)


@dataclass(frozen=True)
class StoredRun:
    """A lake as of one run date, with its warehouse and the run's ``source`` export directory."""

    lake: Lake
    warehouse: Warehouse
    run_date: date
    source: str | None = None
    whole_file_bytes: int = WHOLE_FILE_BYTES

    def table(self, name: str) -> DataFrame:
        """Read the run's Bronze snapshot, the snapshot history up to the run, or its exports.

        Hidden export files have null content. Any other table, such as the shift roster, is read
        from the lake's ``tables`` directory.
        """
        bronze, spark = self.lake.bronze, self.lake.spark
        if name == "bronze_trips":
            return with_all_trip_columns(bronze.read(self.run_date)).drop(*FILE_COLUMNS)
        if name == "trip_snapshots":
            run_dates = [
                run_date for run_date in bronze.finished() if run_date <= self.run_date
            ]
            return read_history(self.lake, run_dates)
        if name == "sheet_exports" and self.source:
            return _union_skipped_files(read_contents(spark, self.source), self.source)
        path = table_path(f"{self.lake.root}/tables", name)
        if not files.exists(spark, path):
            raise InvalidInputError(
                f"the lake doesn't hold the table {name}: {path} is absent"
            )
        return spark.read.parquet(files.escape_glob(path))

    def trips(self) -> DataFrame:
        """Read the run's Silver snapshot."""
        return with_all_trip_columns(
            self.lake.silver.read(self.run_date), CLEAN_TRIP_TYPES
        )


@dataclass(frozen=True)
class DatedFolder:
    """A directory of tables with its snapshot's run date. Usable wherever a path is accepted."""

    path: str
    run_date: date

    def __str__(self) -> str:
        return str(self.path)


Tables = str | DatedFolder | StoredRun


def table_path(tables: str, name: str) -> str:
    """Return the Parquet path of the named table in a directory."""
    return f"{str(tables).rstrip('/')}/{name}.parquet"


def get_run_date(tables: Tables, default: date = BRONZE_TRIPS_RUN) -> date:
    """Return the run date for single-snapshot tables, or ``default`` for a plain path."""
    return tables.run_date if isinstance(tables, (DatedFolder, StoredRun)) else default


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read the named table from a directory or a stored run."""
    if isinstance(tables, StoredRun):
        return tables.table(name)
    return spark.read.parquet(table_path(tables, name))


def read_deliveries(
    spark: SparkSession, tables: Tables
) -> tuple[DataFrame, DataFrame | None]:
    """Return whole-file export contents (null for hidden files) and lines of oversized files."""
    if not (isinstance(tables, StoredRun) and tables.source):
        return read_table(spark, tables, "sheet_exports"), None
    contents, lines = read_by_size(spark, tables.source, tables.whole_file_bytes)
    return _union_skipped_files(contents, tables.source), lines


def read_trips(spark: SparkSession, tables: Tables, *columns: str) -> DataFrame:
    """Read Silver trip ``columns`` (default: all). For a directory, clean raw trips on the fly."""
    if isinstance(tables, StoredRun):
        return tables.trips().select(*columns or ["*"])
    return silver.clean(read_table(spark, tables, "bronze_trips"), columns or None)


def read_trips_with_duplicates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Like :func:`read_trips` without the deduplication shuffle, for duplicate-insensitive jobs."""
    if isinstance(tables, StoredRun):
        return tables.trips()
    return silver.clean_without_dedup(read_table(spark, tables, "bronze_trips"))


def read_target(
    spark: SparkSession, tables: Tables, contract: TableContract
) -> DataFrame:
    """Read a warehouse table. In a directory, ``wh_<mart>`` holds its state before the run."""
    if isinstance(tables, StoredRun):
        return tables.warehouse.read(contract)
    path = table_path(tables, f"wh_{contract.mart.table}")
    return spark.read.schema(contract.schema).parquet(path)


def copy_targets(
    tables: str, warehouse: Warehouse, contracts: Sequence[TableContract] = TABLES
) -> None:
    """Seed a warehouse from a directory's ``wh_*`` tables, leaving the originals unchanged."""
    warehouse.adopt(
        [
            (contract, read_target(warehouse.spark, tables, contract))
            for contract in contracts
        ]
    )


def _union_skipped_files(contents: DataFrame, folder: str) -> DataFrame:
    content = F.when(F.col("error") == EMPTY_FILE, "").alias("content")
    skipped_df = list_skipped_files(contents.sparkSession, folder).select(
        *FILE_COLUMNS, content
    )
    return contents.unionByName(skipped_df)
