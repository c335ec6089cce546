"""Streaming jobs that write the Bronze and Silver layers as append-only tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.layers import silver
from pitledger.operators.columns import filter_not_null
from pitledger.schema import RAW_TRIP_TYPES, VOLUME, to_ddl
from pitledger.sources.exports import (
    WHOLE_FILE_BYTES,
    blocks_from_content,
    blocks_from_lines,
    read_lines,
)
from pitledger.sources.sheets import (
    EXTRA_CELLS,
    EXTRA_CELLS_TYPE,
    file_columns,
    extract_trip_cells,
    cast_cells,
)
from pitledger.storage.files import escape_glob, qualify_path
from pitledger.storage.scratch import temporary_steps
from pitledger.streaming.job import StreamJob, held
from pitledger.streaming.repeats import deduplicate_stream
from pitledger.streaming.tables import BatchLog

# Maximum batch size when processing a backlog. This also bounds how much data a batch caches.
BYTES_PER_BATCH = 4 << 30

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_BRONZE_TYPES = {
    "file_id": "bigint",
    "file_name": "string",
    **RAW_TRIP_TYPES,
    EXTRA_CELLS: EXTRA_CELLS_TYPE,
}


def ingest_exports(
    spark: SparkSession,
    landing: str,
    folder: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> StreamJob:
    """Build a job that appends each export in the landing directory to Bronze exactly once.

    Files must arrive atomically, via a move or an upload. Later files may contain any column, so
    the schema always includes all trip columns and the extra cells column.
    """
    bronze = BatchLog(spark, f"{folder}/bronze", to_ddl(_BRONZE_TYPES))
    # Without recursiveFileLookup, one glob-like file name such as 'log [1].csv' makes Spark read
    # every file in that batch twice. The depth filter then excludes files in subdirectories.
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, recursiveFileLookup=True
    )
    depth = qualify_path(spark, str(landing)).rstrip("/").count("/") + 1
    files = reader.load(str(landing), "binaryFile", _FILE_SCHEMA)
    files = files.where(F.regexp_count("path", F.lit("/")) == depth)
    url = F.col("_metadata.file_path").alias("url")
    is_small = F.col("length") <= whole_file_bytes
    small_files = files.where(is_small).select(url, F.col("content").cast("string"))
    # Stream only the paths of large files, so that each can be read by multiple tasks in parallel.
    large_files = files.where(~is_small).select("path")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df), temporary_steps():
            bronze.append(
                cast_cells(extract_trip_cells(blocks_from_batch(batch_df))), batch_id
            )

    file_stream = small_files.unionByName(large_files, allowMissingColumns=True)
    return StreamJob(file_stream, folder, write_batch, bronze.read)


def blocks_from_batch(batch_df: DataFrame) -> DataFrame:
    """Parse a batch of files into sheet blocks, without shuffling the content of small files."""
    blocks = blocks_from_content(
        filter_not_null(batch_df, "url").select(*file_columns("url"), "content")
    )
    large_files = filter_not_null(batch_df, "path").select("path").collect()
    if not large_files:
        return blocks
    lines = read_lines(
        batch_df.sparkSession, [escape_glob(row.path) for row in large_files]
    )
    return blocks.unionByName(blocks_from_lines(lines))


def records_per_file(bronze_df: DataFrame) -> DataFrame:
    """Return the record count, null volume count and total volume for each ingested file."""
    return bronze_df.groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.count_if(F.isnull(VOLUME)).alias("missing_volumes"),
        F.sum(VOLUME).alias("volume_bcm"),
    )


def rejected_trips(spark: SparkSession, folder: str) -> BatchLog:
    """Return the quarantine table of the :func:`clean_trips` job in ``folder``."""
    return BatchLog(spark, f"{folder}/quarantine")


def clean_trips(raw: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends deduplicated trips to Silver and quarantines negative volumes."""
    silver_table = BatchLog(
        raw.sparkSession, f"{folder}/silver", silver.clean_without_dedup(raw).schema
    )
    quarantine = rejected_trips(raw.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df):
            silver_table.append(silver.clean_without_dedup(batch_df), batch_id)
            quarantine.append(batch_df.where(silver.is_rejected()), batch_id)

    return StreamJob(deduplicate_stream(raw), folder, write_batch, silver_table.read)
