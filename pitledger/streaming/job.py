"""Common structure of a streaming job: an input stream, a micro-batch sink and an output table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

STREAM_SETTINGS = {
    # State grows with the number of trips, so store it on executor disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A cached batch is read only a few times, so compression isn't worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Number of batches to retain a superseded version for, so that in-flight readers can finish.
GRACE_BATCHES = 3

# Starting a query temporarily changes the session config, so only one may start at a time.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint and output tables under ``folder``.

    Recreating the job with the same folder resumes it. ``read`` returns its main output table.
    """

    stream: DataFrame
    folder: str
    write_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. '1 minute'), or else availableNow."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _QUERY_START_LOCK, _stream_settings(self.stream.sparkSession):
            return (
                self.stream.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self.write_batch)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start().awaitTermination()
        return self.read()


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so that a starting query inherits them."""
    unset_keys = [key for key in STREAM_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STREAM_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch that feeds several writes, so the stream's state is updated only once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
