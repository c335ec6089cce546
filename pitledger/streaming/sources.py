"""Streaming sources for raw trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.schema import ENTERED_AT, RAW_TRIP_TYPES, RUN_DATE, to_ddl
from pitledger.storage.files import escape_glob

# Maximum number of files per batch when processing a backlog.
FILES_PER_BATCH = 2000


def trip_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw trips from a directory of Parquet files or from a single file."""
    reader = spark.readStream.schema(to_ddl(RAW_TRIP_TYPES))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        _to_glob_pattern(path)
    )


def entry_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Like :func:`trip_stream`, plus ``entered_at``, defaulting to the file modification time."""
    reader = spark.readStream.schema(to_ddl(RAW_TRIP_TYPES | {ENTERED_AT: "timestamp"}))
    trips = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        _to_glob_pattern(path)
    )
    return trips.withColumn(
        ENTERED_AT, F.coalesce(ENTERED_AT, "_metadata.file_modification_time")
    )


def read_snapshot_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw snapshots with ``dt``. Each batch reads all new files, so no snapshot is split."""
    return spark.readStream.schema(to_ddl({RUN_DATE: "date"} | RAW_TRIP_TYPES)).parquet(
        _to_glob_pattern(path)
    )


def _to_glob_pattern(path: str) -> str:
    """Convert a path to a glob, because file streams reject a literal path to a single file."""
    parent, slash, name = escape_glob(str(path).rstrip("/")).rpartition("/")
    return f"{parent}{slash}{{{name}}}"
