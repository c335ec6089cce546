"""Streaming upserts from full snapshots that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.layers import silver
from pitledger.operators.runs import collect_run_dates
from pitledger.operators.upsert import is_loadable
from pitledger.schema import RUN_DATE
from pitledger.storage import files
from pitledger.storage.lake import Snapshots
from pitledger.storage.versions import DatePartitionedTable, collect_operation_dates
from pitledger.streaming.job import GRACE_BATCHES, StreamJob, held
from pitledger.warehouse.contracts import ROUTES


def quarantined_routes(spark: SparkSession, folder: str) -> Snapshots:
    """Return the mart rows rejected by the :func:`load_routes` job in ``folder``, by run date."""
    return Snapshots(spark, f"{folder}/quarantine")


def load_routes(snapshots: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts snapshots into the route table as if loaded in date order.

    Each row records its source run in ``last_run`` and is never overwritten by an older run, so a
    late snapshot only supplies keys missing from newer ones. Each batch rewrites only the operation
    dates it contains, and a redelivered run overwrites its own quarantine partition.
    """
    spark, mart = snapshots.sparkSession, ROUTES.mart
    table = DatePartitionedTable(
        spark, f"{folder}/table", ROUTES.schema.add("last_run", "date")
    )
    quarantine = quarantined_routes(spark, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        trips = silver.clean(batch_df, [RUN_DATE, *mart.inputs])
        with held(ROUTES.screen(mart.build(trips, by=[RUN_DATE]))) as validated_df:
            quarantine.write_runs(
                validated_df.where(~is_loadable()), collect_run_dates(validated_df)
            )
            updates_df = ROUTES.conform(validated_df).withColumnRenamed(
                RUN_DATE, "last_run"
            )
            if dates := collect_operation_dates(updates_df):
                table.commit(
                    table.stage(_merge_latest_per_key(table.read(dates), updates_df))
                )
        for expired_path in table.superseded(GRACE_BATCHES):
            files.remove_if_owned(spark, expired_path)

    return StreamJob(snapshots, folder, write_batch, table.read)


def _merge_latest_per_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Keep the latest run's row per key. On a tie (a redelivered run), prefer the update."""
    priority = 2 * F.unix_date("last_run")
    candidates = existing_df.withColumn("order", priority).unionByName(
        updates_df.withColumn("order", priority + 1)
    )
    latest_exprs = [
        F.max_by(name, "order").alias(name)
        for name in (*ROUTES.mart.measures, "last_run")
    ]
    return candidates.groupBy(*ROUTES.key).agg(*latest_exprs)
