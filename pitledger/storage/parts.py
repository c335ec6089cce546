"""Parquet partitions that become visible to readers only once committed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitledger.errors import IncompleteDataError
from pitledger.storage import files

SUCCESS_MARKER = "_SUCCESS"
_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Disable calendar rebasing so that ancient dates from mistyped cells are read back unchanged.
_CALENDAR_OPTIONS = {"datetimeRebaseMode": "CORRECTED", "int96RebaseMode": "CORRECTED"}


def parquet_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader configured for Parquet files written by this library."""
    return spark.read.options(**_CALENDAR_OPTIONS)


class NumberedPartitions:
    """A folder of ``<column>=<number>`` partitions, used for table versions or streaming batches.

    A partition is committed once it contains Spark's ``_SUCCESS`` marker. Partial output from an
    interrupted job has no marker, so it is never read. Subclasses set the partition column.
    """

    column: str

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.schema = schema

    def path(self, partition_id) -> str:
        """Return the path of a partition."""
        return f"{self.folder}/{self.column}={int(partition_id)}"

    def finished(self) -> list:
        """Return the sorted IDs of the committed partitions."""
        markers = files.find(
            self.spark, self.folder, f"{self.column}=*/{SUCCESS_MARKER}"
        )
        return self._ids(
            [marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers]
        )

    def started(self) -> list:
        """Return the sorted IDs of all partitions, including uncommitted ones."""
        return self._ids(files.find(self.spark, self.folder, f"{self.column}=*"))

    def is_finished(self, partition_id) -> bool:
        """Check whether a partition is committed."""
        return files.exists(self.spark, f"{self.path(partition_id)}/{SUCCESS_MARKER}")

    def write_part(self, df: DataFrame, partition_id, *, finish: bool = True) -> None:
        """Write or overwrite one partition, leaving the others unchanged."""
        files.register_owned_path(self.spark, self.path(partition_id))
        df.write.mode("overwrite").option(_MARKER_OPTION, finish).parquet(
            self.path(partition_id)
        )

    def finish(self, partition_id) -> None:
        """Atomically commit a staged partition by creating its marker file."""
        files.write_text(self.spark, f"{self.path(partition_id)}/{SUCCESS_MARKER}")

    def read_part(self, partition_id) -> DataFrame:
        """Read one committed partition, without the partition column."""
        return self._reader().parquet(*self._finished_paths([partition_id]))

    def read_staged(self, partition_id) -> DataFrame:
        """Read a partition that the caller has written but not yet committed."""
        return self._reader().parquet(files.escape_glob(self.path(partition_id)))

    def read_parts(self, partition_ids: Sequence) -> DataFrame:
        """Read several committed partitions, with the partition ID as the last column."""
        if not partition_ids:
            return self._no_rows().withColumn(self.column, F.lit(None).cast("bigint"))
        reader = self._reader().options(
            basePath=self.folder, mergeSchema=len(partition_ids) > 1
        )
        df = reader.parquet(*self._finished_paths(partition_ids))
        return df.withColumn(self.column, F.col(self.column).cast("bigint"))

    def _reader(self) -> DataFrameReader:
        reader = parquet_reader(self.spark)
        return reader.schema(self.schema) if self.schema else reader

    def _no_rows(self) -> DataFrame:
        if not self.schema:
            raise IncompleteDataError(f"nothing has been written to {self.folder}")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _finished_paths(self, partition_ids: Sequence) -> list[str]:
        for partition_id in partition_ids:
            if not self.is_finished(partition_id):
                raise IncompleteDataError(
                    f"{self.path(partition_id)} is absent or only half written"
                )
        return [
            files.escape_glob(self.path(partition_id)) for partition_id in partition_ids
        ]

    def _ids(self, paths: list[str]) -> list:
        return sorted(int(path.rpartition("=")[2]) for path in paths)
