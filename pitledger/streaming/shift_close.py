"""Shift finalisation: each shift's metrics are published once and are then immutable.

Progress is tracked in event time (the latest load timestamp seen), not wall-clock time, so replays
are deterministic. A shift closes when event time passes its end plus a grace period. This mirrors
Spark's watermark, but late trips go to an adjustments table instead of being silently dropped.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.functions.aggregates import sum_or_zero
from pitledger.functions.shifts import micros_outside_shift, shift_end_micros
from pitledger.layers import gold
from pitledger.operators.columns import union_tables
from pitledger.schema import ENTERED_AT, VOLUME
from pitledger.storage import files
from pitledger.streaming.job import GRACE_BATCHES, StreamJob, held
from pitledger.streaming.repeats import clean_trip_stream
from pitledger.streaming.tables import BatchLog

SHIFT_KEYS = gold.SHIFT.groups

_METRICS_SCHEMA = "operation_date date, work_shift string, material_group string, trips bigint, volume_bcm double"


class ShiftLedger:
    """Tracks ``published`` shifts, late trips in ``adjustments``, and shifts that are still open.

    Every clean trip is counted in exactly one of the three. A batch reads only the previous batch's
    state, so replaying it after a restart writes the same rows. A trip's arrival time is its
    ``entered_at``, or the batch timestamp logged by Spark if that column is absent.
    """

    def __init__(
        self, raw: DataFrame, folder: str, grace_period: timedelta = timedelta(hours=12)
    ):
        spark = raw.sparkSession
        trips = clean_trip_stream(raw)
        if ENTERED_AT not in trips.columns:
            trips = trips.withColumn(ENTERED_AT, F.current_timestamp())
        self.grace_micros = grace_period // timedelta(microseconds=1)
        self.published = BatchLog(spark, f"{folder}/published", _METRICS_SCHEMA)
        self.adjustments = BatchLog(spark, f"{folder}/adjustments", trips.schema)
        self._open = BatchLog(
            spark, f"{folder}/open", f"{_METRICS_SCHEMA}, newest_load bigint"
        )
        self.job = StreamJob(trips, folder, self.write_batch, self.statement)

    def write_batch(self, trips: DataFrame, batch_id: int) -> None:
        """Process one batch of clean trips. Trips with a null operation date go to adjustments."""
        previous_state_df = self._open.read_parts(
            [batch_id - 1] if batch_id else []
        ).drop(BatchLog.column)
        is_late = self._closed_by(previous_state_df) | F.isnull("operation_date")
        with held(trips):
            self.adjustments.append(trips.where(is_late), batch_id)
            with held(
                _aggregate_shift_metrics(
                    previous_state_df.unionByName(
                        _to_shift_metrics(trips.where(~is_late))
                    )
                )
            ) as metrics_df:
                is_closed = self._closed_by(metrics_df)
                self.published.append(
                    metrics_df.where(is_closed).drop("newest_load"), batch_id
                )
                self._open.append(metrics_df.where(~is_closed), batch_id)
        files.remove_if_owned(
            trips.sparkSession, self._open.path(batch_id - 1 - GRACE_BATCHES)
        )

    def statement(self) -> DataFrame:
        """Return published, open and late trip counts and volumes per shift and material group."""
        committed_batches = range(max(self._open.finished(), default=-1) + 1)
        metrics_by_status = {
            "published": self.published.read_parts(committed_batches),
            "open": self._open.read_parts(committed_batches[-1:]),
            "late": _to_shift_metrics(self.adjustments.read_parts(committed_batches)),
        }
        agg_exprs = [
            sum_or_zero(measure, F.col("book") == status).alias(f"{status}_{measure}")
            for status in metrics_by_status
            for measure in ("trips", "volume_bcm")
        ]
        return (
            union_tables(metrics_by_status, "book").groupBy(*SHIFT_KEYS).agg(*agg_exprs)
        )

    def _closed_by(self, metrics_df: DataFrame) -> Column:
        """Return a predicate for shifts that are closed as of the latest load in ``metrics_df``.

        The shift containing that load is still open, so event time carries over between batches.
        """
        (max_event_time,) = metrics_df.agg(F.max("newest_load")).first()
        return F.coalesce(
            shift_end_micros() + self.grace_micros < F.lit(max_event_time), F.lit(False)
        )


def _to_shift_metrics(trips: DataFrame) -> DataFrame:
    """Convert each trip to a shift metrics row.

    A load advances event time only if it is within its shift and no later than its arrival. A
    mistyped year thus can't close shifts, even if it is in both ``operation_date`` and
    ``loaded_at``. The trip is still counted.
    """
    is_valid_load_time = (micros_outside_shift() == 0) & (
        F.col("loaded_at") <= F.col(ENTERED_AT)
    )
    return trips.select(
        *SHIFT_KEYS,
        F.lit(1).alias("trips"),
        F.col(VOLUME).alias("volume_bcm"),
        F.when(is_valid_load_time, F.unix_micros("loaded_at")).alias("newest_load"),
    )


def _aggregate_shift_metrics(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy(*SHIFT_KEYS).agg(
        F.sum("trips").alias("trips"),
        sum_or_zero("volume_bcm").alias("volume_bcm"),
        F.max("newest_load").alias("newest_load"),
    )
