"""Incremental refresh of a mart partitioned by operation date, rewriting only changed partitions.

Corrections mostly affect the last few days, so most historical partitions are never rewritten.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitledger.layers.gold import Mart
from pitledger.operators.columns import union_tables
from pitledger.operators.repeats import digest
from pitledger.storage import files

DATE = "operation_date"

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def find_changed_dates(before_df: DataFrame, after_df: DataFrame) -> list[date | None]:
    """Return the operation dates, including null, that differ between two Silver snapshots.

    Rows are compared by hash and occurrence count. Only the dates are collected to the driver.
    """
    combined_df = union_tables({"before": before_df, "after": after_df}, "_side")
    value_columns = [
        name for name in combined_df.columns if name not in ("_side", DATE)
    ]
    count_delta = F.sum(F.when(F.col("_side") == "after", 1).otherwise(-1))
    diff_df = combined_df.groupBy(DATE, *digest(value_columns)).agg(
        count_delta.alias("surplus")
    )
    return [
        row[DATE]
        for row in diff_df.where("surplus != 0").select(DATE).distinct().collect()
    ]


def operation_date_in(dates: Sequence[date | None]) -> Column:
    """Return a null-safe predicate for rows whose operation date is in ``dates``."""
    non_null_dates = [day for day in dates if day is not None]
    return F.when(F.isnull(DATE), None in dates).otherwise(
        F.col(DATE).isin(non_null_dates)
    )


class PartitionedMart:
    """A mart stored as Parquet and partitioned by operation date."""

    def __init__(self, spark: SparkSession, folder: str, mart: Mart):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.mart = mart

    def store(self, trips_df: DataFrame) -> None:
        """Rebuild the mart, always writing the null partition so that an empty mart is readable."""
        self._replace(trips_df, {None, *self._stored_dates()})

    def refresh(self, before_df: DataFrame, after_df: DataFrame) -> list[date | None]:
        """Rewrite the partitions that changed between two trip snapshots and return their dates.

        An interrupted refresh can be completed by rerunning it.
        """
        changed_dates = find_changed_dates(before_df, after_df)
        if changed_dates:
            self._replace(
                after_df.where(operation_date_in(changed_dates)), set(changed_dates)
            )
        return changed_dates

    def read(self) -> DataFrame:
        """Read the stored mart."""
        df = self.spark.read.parquet(self.folder).withColumn(
            DATE, F.col(DATE).cast("date")
        )
        return df.select(*self.mart.groups, *self.mart.measures)

    def _replace(self, trips_df: DataFrame, dates: set[date | None]) -> None:
        """Overwrite the partitions present in ``trips_df`` and truncate any others in ``dates``.

        Rebalancing avoids small files while still splitting large partitions across several files.
        """
        mart_df = self.mart.build(trips_df)
        observation = Observation()
        (
            mart_df.hint("rebalance", DATE)
            .observe(observation, F.collect_set(F.struct(DATE)).alias("dates"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DATE)
            .parquet(self.folder)
        )
        empty_df = mart_df.drop(DATE).limit(0)
        for day in dates - {row[DATE] for row in observation.get["dates"]}:
            empty_df.write.mode("overwrite").parquet(
                f"{self.folder}/{DATE}={day or _NULL_PARTITION}"
            )

    def _stored_dates(self) -> list[date]:
        folders = files.find(self.spark, self.folder, f"{DATE}=[0-9]*")
        return [date.fromisoformat(folder.rpartition("=")[2]) for folder in folders]
