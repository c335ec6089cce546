"""Storage-independent warehouse interface used by the load jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.concurrency import submit_and_wait
from pitledger.functions.aggregates import sum_or_zero
from pitledger.warehouse.contracts import TableContract

TableRows = tuple[TableContract, DataFrame]
DatedRows = tuple[TableContract, DataFrame, Sequence[str]]


@dataclass(frozen=True)
class StagedUpsert:
    """An upsert that has been computed but is not visible to readers until ``commit`` is called."""

    commit: Callable[[], dict[str, int]]
    release: Callable[[], None] = lambda: None


class Warehouse(ABC):
    """A set of tables with primary keys. Writes are atomic per table."""

    spark: SparkSession

    @abstractmethod
    def create_missing(self, contracts: Sequence[TableContract]) -> None:
        """Create an empty table for each contract whose table does not exist yet."""

    @abstractmethod
    def read(self, contract: TableContract) -> DataFrame:
        """Return the table's committed rows."""

    @abstractmethod
    def stage(
        self,
        contract: TableContract,
        updates: DataFrame,
        dates: Sequence[str] | None = None,
    ) -> StagedUpsert:
        """Stage an upsert. Rows must match the table's types and have unique, non-null keys.

        If all operation dates in ``updates`` are known, pass them as ``dates`` to avoid a scan.
        """

    def size(self, contract: TableContract) -> tuple[int, int]:
        """Return the table's row count and the sum of ``total_trips``."""
        return tuple(
            self.read(contract).agg(F.count("*"), sum_or_zero("total_trips")).first()
        )

    def adopt(self, tables: Sequence[TableRows]) -> None:
        """Initialise new tables from rows that already satisfy their contracts."""
        self.create_missing([contract for contract, _ in tables])
        self.upsert_in_order(tables)

    def upsert_in_order(
        self, updates: Sequence[TableRows | DatedRows]
    ) -> dict[str, dict[str, int]]:
        """Stage all upserts concurrently, commit them in order and return row counts per mart.

        The first failure is raised. Earlier tables remain committed, while the failed table and
        all later ones are left unchanged.
        """
        futures = submit_and_wait(
            self.spark, lambda update: self.stage(*update), updates
        )
        try:
            return {
                contract.mart.name: future.result().commit()
                for (contract, *_), future in zip(updates, futures)
            }
        finally:
            for future in futures:
                if future.exception() is None:
                    future.result().release()
