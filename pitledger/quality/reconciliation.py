"""Reconciliation checks across the lake layers and the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.functions.aggregates import sum_or_zero
from pitledger.layers import gold, silver
from pitledger.operators.columns import union_tables
from pitledger.operators.repeats import COPIES, count_duplicates
from pitledger.operators.upsert import is_loadable
from pitledger.schema import FILE_COLUMNS
from pitledger.storage.scratch import materialise
from pitledger.warehouse.contracts import TABLES, TableContract


def reconcile_layers(bronze_df: DataFrame) -> DataFrame:
    """Reconcile daily Bronze row counts with Silver and each warehouse table's loadable trips.

    ``bronze_rows`` is the sum of the duplicate, rejected and Silver rows. The difference between
    the Silver rows and a table's trip count is the number of trips its load quarantines.
    """
    deduplicated_df = materialise(
        silver.standardise(
            count_duplicates(bronze_df.drop(*FILE_COLUMNS), gold.MART_INPUTS)
        )
    )
    count_dfs = {
        "rows": deduplicated_df.groupBy("operation_date").agg(
            F.sum(COPIES).alias("bronze_rows"),
            F.sum(F.col(COPIES) - 1).alias("repeated_rows"),
            F.count_if(silver.is_rejected()).alias("rejected_rows"),
            F.count_if(silver.is_valid()).alias("silver_rows"),
        )
    }
    for contract in map(TableContract.without_machine_counts, TABLES):
        validated_df = contract.screen(
            contract.mart.build(deduplicated_df.where(silver.is_valid()))
        )
        count_dfs[contract.mart.name] = validated_df.where(is_loadable()).select(
            "operation_date", F.col("total_trips").alias(f"{contract.mart.name}_trips")
        )
    combined_df = union_tables(count_dfs, "tally").drop("tally")
    totals = [
        sum_or_zero(name).alias(name)
        for name in combined_df.columns
        if name != "operation_date"
    ]
    return combined_df.groupBy("operation_date").agg(*totals)


def detect_warehouse_drift(
    stored_df: DataFrame, mart_df: DataFrame, contract: TableContract
) -> DataFrame:
    """Return the keys that differ between a warehouse table and the mart's loadable rows.

    A key is ``missing`` from the table, has ``changed`` measures, or is ``stale``: no longer in
    the sheet but still stored, because upserts never delete rows. The table is not modified.
    """

    def select_key_and_measures(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*contract.key, F.struct(*contract.mart.measures).alias(alias))

    current_df = contract.conform(contract.screen(mart_df))
    status = (
        F.when(F.isnull("current"), "stale")
        .when(F.isnull("stored"), "missing")
        .otherwise("changed")
    )
    return (
        select_key_and_measures(stored_df, "stored")
        .join(
            select_key_and_measures(current_df, "current"), list(contract.key), "full"
        )
        .where(~F.col("stored").eqNullSafe(F.col("current")))
        .select(
            *contract.key,
            status.alias("status"),
            F.col("stored.total_trips").alias("stored_trips"),
            F.col("current.total_trips").alias("current_trips"),
            F.col("stored.total_volume_bcm").alias("stored_volume_bcm"),
            F.col("current.total_volume_bcm").alias("current_volume_bcm"),
        )
    )
