"""Versioned tables with atomic commits. Concurrent writers to a table are not supported."""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pitledger.storage import files
from pitledger.storage.parts import NumberedPartitions

DATE = "operation_date"

_MANIFEST = "_manifest.json"


class _Versions(NumberedPartitions):
    column = "version"

    def next_version(self) -> int:
        """Return the next unused version number, taking uncommitted versions into account."""
        return max(self.started(), default=0) + 1


class VersionedTable(_Versions):
    """A table that is read from its latest committed version.

    Each new version is written alongside the current one and committed with a single marker file.
    A job can therefore read the table it is overwriting, a failed job leaves the table unchanged,
    and readers get snapshot isolation.
    """

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read_parts(self.finished()[-1:]).drop(self.column)

    def stage(self, df: DataFrame) -> int:
        """Stage the next version and return its number. Pass that to ``finish`` to commit it."""
        version = self.next_version()
        self.write_part(df, version, finish=False)
        return version

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``."""
        self.write_part(df, self.next_version())

    def superseded(self) -> list[str]:
        """Return paths of versions older than the current one, for a retention job to expire."""
        current = max(self.finished(), default=0)
        return [self.path(version) for version in self.started() if version < current]


@dataclass(frozen=True)
class StagedPartitions:
    """A staged :class:`DatePartitionedTable` version, with its dates and write metrics."""

    version: int
    dates: list[str]
    counts: dict[str, int]


class DatePartitionedTable(_Versions):
    """A table where each write overwrites only the operation dates present in the input.

    A version contains all rows for a set of non-null dates. Its manifest maps every date in the
    table to the version that stores it, and records the writer's running ``totals``. As with
    :class:`VersionedTable`, a version is committed with a single marker file.
    """

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``dates`` from :func:`collect_operation_dates`."""
        version_by_date = self._manifest()["dates"]
        dates_by_version = defaultdict(list)
        for day in (
            version_by_date if dates is None else version_by_date.keys() & set(dates)
        ):
            dates_by_version[version_by_date[day]].append(f"DATE '{day}'")
        scans = [
            self.read_part(version).where(f"{DATE} IN ({', '.join(date_literals)})")
            for version, date_literals in dates_by_version.items()
        ]
        return reduce(DataFrame.union, scans) if scans else self._no_rows()

    def totals(self) -> dict[str, int]:
        """Return the table-level totals recorded by the latest commit."""
        return self._manifest()["totals"]

    def stage(self, df: DataFrame, *metric_exprs: Column) -> StagedPartitions:
        """Stage complete date partitions and collect the named aggregates in ``metric_exprs``.

        Columns outside the table schema are available to the aggregates but are not written.
        Each file is sorted by date so that date filters can skip Parquet pages. Metrics are
        collected in the write tasks, so Spark counts each row once even if an executor is lost.
        """
        version = self.next_version()
        observation = Observation()
        dates_expr = F.collect_set(DATE).cast("array<string>").alias("dates")
        observed_df = df.observe(observation, dates_expr, *metric_exprs).select(
            self.schema.names
        )
        self.write_part(observed_df.sortWithinPartitions(DATE), version, finish=False)
        metrics = dict(observation.get)
        return StagedPartitions(version, metrics.pop("dates"), metrics)

    def commit(
        self,
        staged: StagedPartitions,
        totals: Mapping | None = None,
        whole: bool = False,
    ) -> None:
        """Commit a staged version, overwriting its dates, or the entire table if ``whole``."""
        version = staged.version
        retained_dates = {} if whole else self._manifest()["dates"]
        version_by_date = retained_dates | dict.fromkeys(staged.dates, version)
        manifest = json.dumps({"dates": version_by_date, "totals": dict(totals or {})})
        files.write_text(self.spark, f"{self.path(version)}/{_MANIFEST}", manifest)
        self.finish(version)

    def superseded(self, commits_ago: int = 0) -> list[str]:
        """Return paths of versions that were already unreferenced ``commits_ago`` commits ago."""
        commits = self.finished()
        if len(commits) <= commits_ago:
            return []
        cutoff = commits[-1 - commits_ago]
        referenced = set(self._manifest(cutoff)["dates"].values())
        return [
            self.path(v) for v in self.started() if v < cutoff and v not in referenced
        ]

    def _manifest(self, version: int | None = None) -> dict:
        version = version or max(self.finished(), default=None)
        if version is None:
            return {"dates": {}, "totals": {}}
        return json.loads(
            files.read_text(self.spark, f"{self.path(version)}/{_MANIFEST}")
        )


def collect_operation_dates(df: DataFrame) -> list[str]:
    """Return distinct operation dates as strings. Low cardinality makes them safe to collect."""
    dates_df = df.select(DATE).distinct().select(F.col(DATE).cast("string"))
    return [day for (day,) in dates_df.collect()]
