"""Operators for tables that contain multiple runs, identified by ``dt``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.schema import RUN_DATE


def collect_run_dates(snapshots: DataFrame) -> list[date]:
    """Return the sorted run dates. Safe to collect, as there is at most one run per day."""
    return sorted(row[0] for row in snapshots.select(RUN_DATE).distinct().collect())


@dataclass(frozen=True)
class RunCalendar:
    """Maps run dates to 1-based sequence numbers that stay consecutive across missed days."""

    dates: Sequence[date]

    def number(self, date_column: str = RUN_DATE) -> Column:
        """Return the run number for the date in ``date_column``."""
        return F.array_position(self._dates(), F.col(date_column)).cast("int")

    def date_of(self, run_number: Column) -> Column:
        """Return the date for ``run_number``, or null if it is out of range."""
        return F.get(self._dates(), run_number - 1)

    def _dates(self) -> Column:
        return F.lit(list(self.dates)).cast("array<date>")


def collapse_runs(
    df: DataFrame, keys: Sequence[str], update_columns: Sequence[str]
) -> DataFrame:
    """Collapse all runs into one update per key, equivalent to upserting them in order.

    Update columns come from the key's ``last_run`` and all others from its ``first_run``.
    Replaying any number of runs therefore takes one aggregation and one upsert.
    """
    aggregates = [
        (F.max_by if name in update_columns else F.min_by)(name, RUN_DATE).alias(name)
        for name in df.columns
        if name not in (*keys, RUN_DATE)
    ]
    return df.groupBy(*keys).agg(
        *aggregates,
        F.min(RUN_DATE).alias("first_run"),
        F.max(RUN_DATE).alias("last_run")
    )
