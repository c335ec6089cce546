"""Warehouse tables stored as versioned Parquet directories, so they scale with the data lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.concurrency import map_concurrently
from pitledger.functions.aggregates import sum_or_zero
from pitledger.operators.upsert import upsert
from pitledger.storage.lake import Lake
from pitledger.storage.versions import DatePartitionedTable, collect_operation_dates
from pitledger.warehouse.base import StagedUpsert, TableRows, Warehouse
from pitledger.warehouse.contracts import TableContract


class ParquetWarehouse(Warehouse):
    """A Parquet warehouse. Each upsert is one full outer join on only the affected partitions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @classmethod
    def within(cls, lake: Lake) -> "ParquetWarehouse":
        """Return the warehouse located under the lake root, alongside the layers."""
        return cls(lake.spark, f"{lake.root}/warehouse")

    def table(self, contract: TableContract) -> DatePartitionedTable:
        """Return the versioned, date-partitioned table for a contract."""
        return DatePartitionedTable(
            self.spark, f"{self.folder}/{contract.mart.table}", contract.schema
        )

    def adopt(self, tables: Sequence[TableRows]) -> None:
        def write_table(contract: TableContract, df: DataFrame) -> None:
            table = self.table(contract)
            totals = F.count("*").alias("rows"), sum_or_zero("total_trips").alias(
                "trips"
            )
            staged = table.stage(df.to(contract.schema), *totals)
            table.commit(staged, staged.counts, whole=True)

        map_concurrently(self.spark, lambda table: write_table(*table), tables)

    def create_missing(self, contracts: Sequence[TableContract]) -> None:
        missing = [
            contract for contract in contracts if not self.table(contract).finished()
        ]
        self.adopt([(contract, self.read(contract)) for contract in missing])

    def read(self, contract: TableContract) -> DataFrame:
        return self.table(contract).read()

    def size(self, contract: TableContract) -> tuple[int, int]:
        totals = self.table(contract).totals()
        return totals.get("rows", 0), totals.get("trips", 0)

    def stage(
        self,
        contract: TableContract,
        updates: DataFrame,
        dates: Sequence[str] | None = None,
    ) -> StagedUpsert:
        table = self.table(contract)
        target_df = table.read(dates or collect_operation_dates(updates))
        target_df = target_df.withColumn("former_trips", F.col("total_trips"))
        source_df = updates.withColumn("former_trips", F.lit(0))
        staged = table.stage(
            upsert(target_df, source_df, contract.key, contract.update_columns),
            *(
                F.count_if(F.col("action") == name).alias(name)
                for name in ("inserted", "updated")
            ),
            (sum_or_zero("total_trips") - sum_or_zero("former_trips")).alias(
                "more_trips"
            ),
        )

        def commit() -> dict[str, int]:
            n_rows, n_trips = self.size(contract)
            inserted = staged.counts["inserted"]
            updated = staged.counts["updated"]
            totals = {
                "rows": n_rows + inserted,
                "trips": n_trips + staged.counts["more_trips"],
            }
            table.commit(staged, totals)
            return {"inserted": inserted, "updated": updated, "kept": n_rows - updated}

        return StagedUpsert(commit)
