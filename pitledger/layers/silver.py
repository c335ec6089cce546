"""Silver layer: deduplicated, valid trips with standardised labels and parsed dates.

Deduplication runs on the raw rows, before standardisation. Two records of a trip that differ
only in case or whitespace are therefore both kept.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pitledger.functions.dates import as_date, as_instant
from pitledger.functions.text import label
from pitledger.operators.columns import require_columns
from pitledger.operators.repeats import (
    COPIES,
    count_duplicates,
    count_duplicates_clustered,
    deduplicate,
)
from pitledger.schema import (
    FILE_COLUMNS,
    LABEL_COLUMNS,
    RUN_DATE,
    UNKNOWN_DRIVER,
    VOLUME,
)
from pitledger.storage.lake import Lake

log = logging.getLogger(__name__)

DATE_COLUMNS = {"operation_date": as_date, "sample_updated_at": as_instant}
CLEANED_COLUMNS = ("driver_name", VOLUME, *LABEL_COLUMNS, *DATE_COLUMNS)

# An excavator's trips on one day have few distinct trucks, routes and supervisors. Clustering
# them in one file makes map-side aggregation effective for every mart.
CLUSTER_COLUMNS = ("operation_date", "excavator_code")


def is_rejected() -> Column:
    """Return true for a negative volume, the only rejection rule in Silver."""
    return F.col(VOLUME) < 0


def is_valid() -> Column:
    """Return true for a non-negative or null volume, in a form that allows Parquet pushdown."""
    return (F.col(VOLUME) >= 0) | F.col(VOLUME).isNull()


def fill_driver(trips: DataFrame) -> DataFrame:
    """Replace null driver names with ``UNKNOWN_DRIVER``. Empty and blank names are unchanged."""
    if "driver_name" not in trips.columns:
        return trips
    driver_name = F.col("driver_name").cast("string")
    return trips.withColumn(
        "driver_name", F.coalesce(driver_name, F.lit(UNKNOWN_DRIVER))
    )


def standardise_labels(trips: DataFrame) -> DataFrame:
    """Trim and upper-case the labels."""
    existing_columns = set(trips.columns)
    return trips.withColumns(
        {name: label(F.col(name)) for name in LABEL_COLUMNS if name in existing_columns}
    )


def type_dates(trips: DataFrame) -> DataFrame:
    """Parse both date columns from strings or epoch nanoseconds. Invalid values become null."""
    return trips.withColumns(
        {
            field.name: DATE_COLUMNS[field.name](F.col(field.name), field.dataType)
            for field in trips.schema
            if field.name in DATE_COLUMNS
        }
    )


def standardise(trips: DataFrame) -> DataFrame:
    """Fill null driver names, standardise labels and parse dates, skipping missing columns."""
    return (
        trips.transform(fill_driver).transform(standardise_labels).transform(type_dates)
    )


def clean_without_dedup(raw_trips: DataFrame) -> DataFrame:
    """Apply all cleaning steps except deduplication.

    The steps are stateless, so they suit streams and jobs whose results are unaffected by
    duplicates. Such jobs avoid a shuffle and read only the columns they use.
    """
    return standardise(raw_trips.where(is_valid()))


def clean(bronze: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the Silver trips for one Bronze snapshot, or for several identified by ``dt``.

    Pass ``columns`` when only a few are needed. The rows are the same, but the deduplication
    shuffle is several times smaller.
    """
    require_columns(bronze, CLEANED_COLUMNS)
    raw_trips = bronze.drop(*FILE_COLUMNS)
    if columns is None:
        return clean_without_dedup(deduplicate(raw_trips))
    return standardise(deduplicate(raw_trips.where(is_valid()), columns))


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the distinct rejected rows with their raw values and a ``copies`` count."""
    rejected_rows = bronze.drop(*FILE_COLUMNS).where(is_rejected())
    return count_duplicates(rejected_rows).withColumnRenamed(COPIES, "copies")


def compute_run_totals(snapshots: DataFrame) -> DataFrame:
    """Return the raw row count, cleaned row count and cleaned volume for each ``dt``."""
    distinct_rows = count_duplicates(snapshots.drop(*FILE_COLUMNS), [RUN_DATE, VOLUME])
    return distinct_rows.groupBy(RUN_DATE).agg(
        F.sum(COPIES).alias("bronze_rows"),
        F.count_if(is_valid()).alias("silver_rows"),
        F.sum(F.when(is_valid(), F.col(VOLUME))).alias("volume_bcm"),
    )


def publish(bronze: DataFrame, lake: Lake, run_date: date) -> dict[str, int]:
    """Write the run's Silver snapshot and return its row counts. Each row is shuffled once.

    Counts are observed after the shuffle, in the write tasks, which Spark counts exactly once.
    Tasks before the shuffle may be rerun after an executor is lost, which would inflate counts.
    """
    require_columns(bronze, CLEANED_COLUMNS)
    cluster_columns = [name for name in CLUSTER_COLUMNS if name in bronze.columns]
    observation = Observation()
    distinct_rows = count_duplicates_clustered(
        bronze.drop(*FILE_COLUMNS), cluster_columns
    ).observe(
        observation,
        F.coalesce(F.sum(COPIES), F.lit(0)).alias("rows_read"),
        F.count("*").alias("rows_distinct"),
        F.count_if(is_rejected()).alias("rows_rejected"),
        F.count_if(is_valid()).alias("rows_written"),
    )
    lake.silver.replace(clean_without_dedup(distinct_rows.drop(COPIES)), run_date)
    log.info("Silver %s: %s", run_date, observation.get)
    return observation.get


def publish_rejected(bronze: DataFrame, lake: Lake, run_date: date) -> None:
    """Write the run's rejected rows to the ``rejected_trips`` quarantine for manual correction."""
    lake.quarantine("rejected_trips").replace(get_rejected_rows(bronze), run_date)
