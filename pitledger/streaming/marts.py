"""Keyed tables updated incrementally from a stream of raw trips.

Each job is a streaming aggregation whose changed groups are upserted after every batch. Rows hold
full aggregates rather than deltas, so arrival order and batch replays don't affect the result.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitledger.functions.aggregates import sum_or_zero
from pitledger.functions.dates import MICROS_PER_HOUR, hour_start
from pitledger.layers import gold, silver
from pitledger.operators.columns import filter_not_null
from pitledger.operators.repeats import DIGEST, digest
from pitledger.schema import ORE, VOLUME
from pitledger.streaming.job import StreamJob
from pitledger.streaming.repeats import deduplicate_stream, clean_trip_stream
from pitledger.streaming.tables import KeyedTable

# The sample statuses that still need work from the lab.
OPEN_STATUSES = ("PENDING", "RESAMPLE")


def shift_production(raw: DataFrame, folder: str) -> StreamJob:
    """Maintain the shift mart, excluding null keys. Late trips update shifts of any age."""
    trips = filter_not_null(
        clean_trip_stream(raw, gold.SHIFT.inputs), *gold.SHIFT.groups
    )
    return _build_upsert_job(gold.SHIFT.build(trips), folder, gold.SHIFT.groups)


def hourly_output(raw: DataFrame, folder: str) -> StreamJob:
    """Aggregate trip count, total volume and ore volume by loading area and UTC loading hour."""
    trips = clean_trip_stream(
        raw, ["loading_area", "loaded_at", "material_group", VOLUME]
    )
    hourly_df = (
        filter_not_null(trips, "loaded_at")
        .groupBy("loading_area", hour_start("loaded_at").alias("hour_start"))
        .agg(
            F.count("*").alias("trips"),
            sum_or_zero(VOLUME).alias("volume_bcm"),
            sum_or_zero(VOLUME, F.col("material_group") == ORE).alias("ore_bcm"),
        )
    )
    return _build_upsert_job(hourly_df, folder, ["loading_area", "hour_start"])


def supervisor_performance(raw: DataFrame, folder: str) -> StreamJob:
    """Maintain the supervisor mart with exact distinct machine counts.

    Streaming doesn't support distinct aggregates, and a set of machines per group would be
    unbounded. Instead, each row is unpivoted into three: one each for its trip, excavator and
    truck. These rows are deduplicated and then counted per group.
    """
    group_cols = gold.SUPERVISOR.groups
    distinct_exprs = {
        "total_trips": F.concat_ws(":", *DIGEST),
        "total_excavators": F.col("excavator_code"),
        "total_trucks": F.col("truck_code"),
    }
    unpivoted_df = (
        silver.clean_without_dedup(raw.select("*", *digest(raw.columns)))
        .withColumns(distinct_exprs)
        .unpivot([*group_cols, VOLUME], list(distinct_exprs), "fact", "subject")
        .where(F.col("subject").isNotNull())
        .withColumn(VOLUME, F.when(F.col("fact") == "total_trips", F.col(VOLUME)))
    )
    mart = (
        deduplicate_stream(unpivoted_df, [*group_cols, "fact", VOLUME])
        .groupBy(*group_cols)
        .agg(
            F.sum(VOLUME).alias("total_volume_bcm"),
            *(
                F.count_if(F.col("fact") == metric).alias(metric)
                for metric in distinct_exprs
            ),
        )
    )
    return _build_upsert_job(mart, folder, group_cols)


def open_samples(raw: DataFrame, folder: str) -> StreamJob:
    """Track tickets whose latest record has an open sample status, with that record's timestamp.

    Closed tickets stay in the state store so that an older, late-arriving record can't reopen them.
    Duplicates don't affect which record is the latest, so no deduplication is needed.
    """
    status_record = F.struct(
        -F.unix_micros("sample_updated_at"),
        "sampling_status",
        F.col("sample_updated_at").alias("open_since"),
    )
    latest_status_df = (
        filter_not_null(
            silver.clean_without_dedup(raw),
            "trip_ref",
            "sample_updated_at",
            "sampling_status",
        )
        .groupBy("trip_ref")
        .agg(F.min(status_record).alias("newest"))
        .select("trip_ref", "newest.sampling_status", "newest.open_since")
    )
    is_open = F.col("sampling_status").isin(*OPEN_STATUSES)
    return _build_upsert_job(latest_status_df, folder, ["trip_ref"], keep=is_open)


def truck_sessions(raw: DataFrame, folder: str) -> StreamJob:
    """Sessionise each truck's trips. A gap of more than an hour between loads ends a session.

    Loads in the same clock hour always belong to one session, so the stream stores only an
    aggregate per truck and hour, and these are merged on read. A late trip thus updates one small
    row even if it bridges two sessions, and keying by hour avoids skew from busy trucks.
    """
    trips = clean_trip_stream(raw, ["truck_code", "loaded_at", VOLUME])
    hourly_df = (
        filter_not_null(trips, "truck_code", "loaded_at")
        .groupBy("truck_code", hour_start("loaded_at").alias("hour_start"))
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
            F.count("*").alias("trips"),
            sum_or_zero(VOLUME).alias("volume_bcm"),
        )
    )
    job = _build_upsert_job(hourly_df, folder, ["truck_code", "hour_start"])
    return replace(job, read=lambda: _merge_hours_into_sessions(job.read()))


def _merge_hours_into_sessions(hourly_df: DataFrame) -> DataFrame:
    truck_window = Window.partitionBy("truck_code").orderBy("hour_start")
    gap_micros = F.unix_micros("first_load") - F.unix_micros(
        F.lag("last_load").over(truck_window)
    )
    return (
        hourly_df.withColumn("after_break", gap_micros > MICROS_PER_HOUR)
        .withColumn("session", F.count_if("after_break").over(truck_window))
        .groupBy("truck_code", "session")
        .agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            F.sum("trips").alias("trips"),
            F.sum("volume_bcm").alias("volume_bcm"),
        )
        .drop("session")
    )


def _build_upsert_job(
    updates_df: DataFrame, folder: str, key: Sequence[str], keep: Column | None = None
) -> StreamJob:
    table = KeyedTable(
        updates_df.sparkSession, f"{folder}/table", updates_df.schema, key, keep
    )
    return StreamJob(updates_df, folder, table.upsert, table.read)
