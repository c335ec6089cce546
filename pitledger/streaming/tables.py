"""Streaming sink tables. The cost of writing a batch scales with batch size, not table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitledger.storage import files
from pitledger.storage.parts import NumberedPartitions


class BatchLog(NumberedPartitions):
    """An append-only table with one partition directory per batch."""

    column = "batch"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping the write if it is already committed.

        A replayed batch must still be evaluated, because that is when the stream commits its state.
        """
        if self.is_finished(batch_id):
            df.write.format("noop").mode("append").save()
        else:
            self.write_part(df, batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_parts(self.finished()).drop(self.column)


class KeyedTable:
    """A merge-on-read table that upserts each batch by key.

    Batches are appended to a change log, and reads select the latest row per key. Every
    ``fold_after`` batches, the log is compacted into a new base, which bounds the rows to merge per
    key. A row that fails the ``keep`` predicate deletes its key. Superseded files remain available
    to readers until the next compaction, which deletes them if this application wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        keep: Column | None = None,
        fold_after: int = 32,
    ):
        self.changes = BatchLog(spark, f"{folder}/changes", schema)
        self.bases = BatchLog(spark, f"{folder}/bases", schema)
        self.key = key
        self.keep = F.lit(True) if keep is None else keep
        self.fold_after = fold_after

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per changed key, and compact the change log if due."""
        self.changes.append(df, batch_id)
        _, pending_ids = self._current_parts()
        if len(pending_ids) >= self.fold_after:
            for expired_path in self.superseded():
                files.remove_if_owned(self.changes.spark, expired_path)
            self.bases.write_part(self.read(), pending_ids[-1])

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        base_ids, pending_ids = self._current_parts()
        df = self.bases.read_parts(base_ids).unionByName(
            self.changes.read_parts(pending_ids)
        )
        if len(base_ids) + len(pending_ids) > 1:
            key_window = Window.partitionBy(*self.key).orderBy(F.desc(BatchLog.column))
            df = df.withColumn("_age", F.row_number().over(key_window)).where(
                "_age = 1"
            )
        return df.where(self.keep).drop("_age", BatchLog.column)

    def superseded(self) -> list[str]:
        """Return the paths superseded by the latest base, for a retention job to expire."""
        last_compacted = max(self.bases.finished(), default=-1)
        old_base_paths = [
            self.bases.path(batch)
            for batch in self.bases.started()
            if batch < last_compacted
        ]
        compacted_ids = [
            batch for batch in self.changes.started() if batch <= last_compacted
        ]
        return old_base_paths + [self.changes.path(batch) for batch in compacted_ids]

    def _current_parts(self) -> tuple[list[int], list[int]]:
        base_ids = self.bases.finished()[-1:]
        return base_ids, [
            batch
            for batch in self.changes.finished()
            if batch > max(base_ids, default=-1)
        ]
