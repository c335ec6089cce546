"""Lake jobs that read a table directory and write under ``out`` or to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.layers import gold, silver
from pitledger.layers.metrics import create_metrics_df
from pitledger.operators.columns import union_tables
from pitledger.operators.runs import collect_run_dates
from pitledger.schema import RUN_DATE, VOLUME
from pitledger.storage.lake import Lake
from pitledger.tables import NANO_TRIPS_RUN, read_table, read_trips, get_run_date


def silver_trips(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Clean ``bronze_trips``, then publish and return the run's Silver snapshot."""
    lake = Lake(spark, out)
    silver.publish(
        read_table(spark, tables, "bronze_trips"), lake, get_run_date(tables)
    )
    return lake.silver.read(get_run_date(tables))


def silver_trips_nanos(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Publish and return the Silver snapshot of ``nano_trips``, whose dates are epoch nanoseconds."""
    lake = Lake(spark, out)
    run_date = get_run_date(tables, NANO_TRIPS_RUN)
    silver.publish(read_table(spark, tables, "nano_trips"), lake, run_date)
    return lake.silver.read(run_date)


def rejected_trips(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Quarantine and return trips with a negative volume, preserving their raw values."""
    lake = Lake(spark, out)
    silver.publish_rejected(
        read_table(spark, tables, "bronze_trips"), lake, get_run_date(tables)
    )
    return lake.quarantine("rejected_trips").read(get_run_date(tables))


def mart_shift(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Publish and return production per day, shift and material group."""
    return _publish_and_read_mart(spark, tables, out, gold.SHIFT)


def mart_daily(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Publish and return production per day and material group."""
    return _publish_and_read_mart(spark, tables, out, gold.DAILY)


def mart_equipment(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Publish and return production and distinct truck counts per day, excavator and model."""
    return _publish_and_read_mart(spark, tables, out, gold.EQUIPMENT)


def mart_route(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Publish and return volume and distance per day, route and material group."""
    return _publish_and_read_mart(spark, tables, out, gold.ROUTES)


def mart_supervisor(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Publish and return production and distinct machine counts per day and supervisor."""
    return _publish_and_read_mart(spark, tables, out, gold.SUPERVISOR)


def gold_marts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Publish Silver and all five marts; return each mart's daily row count, trips and volume.

    Daily trip and volume totals match across marts, so this is a quick reconciliation check.
    """
    lake = Lake(spark, out)
    _publish_silver_and_gold(tables, lake)
    audit_columns = ("operation_date", "total_trips", "total_volume_bcm")
    mart_dfs = {
        mart.name: lake.gold(mart.table)
        .read(get_run_date(tables))
        .select(*audit_columns)
        for mart in gold.MARTS
    }
    return (
        union_tables(mart_dfs, "mart")
        .groupBy("mart", "operation_date")
        .agg(
            F.count("*").alias("mart_rows"),
            F.sum("total_trips").alias("total_trips"),
            F.sum("total_volume_bcm").alias("total_volume_bcm"),
        )
    )


def stage_metrics(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Publish Silver and all five marts; return the row counts that the two stages report."""
    return create_metrics_df(spark, _publish_silver_and_gold(tables, Lake(spark, out)))


def snapshot_overwrite(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write each run of ``trip_snapshots``, then overwrite the latest with ``bronze_trips``.

    Return the row count, distinct tickets and volume per run date. Earlier runs are unaffected.
    """
    snapshots = read_table(spark, tables, "trip_snapshots")
    run_dates = collect_run_dates(snapshots)
    bronze = Lake(spark, out).bronze
    if run_dates:
        bronze.write_runs(snapshots, run_dates)
        bronze.replace(read_table(spark, tables, "bronze_trips"), run_dates[-1])
        snapshots = bronze.read_runs()
    return snapshots.groupBy(RUN_DATE).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("trip_ref").alias("tickets"),
        F.sum(VOLUME).alias("volume_bcm"),
    )


def _publish_and_read_mart(
    spark: SparkSession, tables: str, out: str | None, mart: gold.Mart
) -> DataFrame:
    lake = Lake(spark, out)
    gold.publish(
        read_trips(spark, tables, *mart.inputs), lake, get_run_date(tables), [mart]
    )
    return lake.gold(mart.table).read(get_run_date(tables))


def _publish_silver_and_gold(tables: str, lake: Lake) -> dict[str, dict[str, int]]:
    bronze = read_table(lake.spark, tables, "bronze_trips")
    return {
        "silver": silver.publish(bronze, lake, get_run_date(tables)),
        "gold": gold.publish(
            lake.silver.read(get_run_date(tables)), lake, get_run_date(tables)
        ),
    }
