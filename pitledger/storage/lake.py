"""Data lake storage, with one full snapshot per run date in each layer."""

import json
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitledger.concurrency import map_concurrently
from pitledger.errors import IncompleteDataError
from pitledger.schema import RUN_DATE
from pitledger.storage import files
from pitledger.storage.parts import SUCCESS_MARKER, parquet_reader
from pitledger.storage.scratch import scratch_path
from pitledger.storage.versions import VersionedTable

# Tombstone: a revision with this marker has no rows and hides all earlier revisions.
_EXPIRED_MARKER = "_EXPIRED"


class Revisions(VersionedTable):
    """The revision history of one run's snapshot."""

    column = "revision"


class Snapshots:
    """The snapshots of one dataset, partitioned as ``dt=<run date>/revision=<number>``.

    Each snapshot is a full copy of the sheet as of its run, so aggregating across snapshots
    double-counts trips. A rerun writes a new revision alongside the old one and commits it with a
    single marker file. The switch is atomic: readers see either the complete old snapshot or the
    complete new one, even after an interrupted write or on an object store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, run_date: date) -> str:
        """Return the folder containing a run's revisions."""
        return f"{self.folder}/{RUN_DATE}={date.fromisoformat(str(run_date))}"

    def revisions(self, run_date: date) -> Revisions:
        """Return a run's revisions, for jobs that inspect a snapshot before committing it."""
        return Revisions(self.spark, self.path(run_date))

    def current(self, run_dates: Sequence[date] | None = None) -> dict[date, int]:
        """Return the current readable revision of the given runs (default: all), in date order."""
        date_glob = "*" if run_dates is None else f"{{{','.join(map(str, run_dates))}}}"
        pattern = f"{RUN_DATE}={date_glob}/{Revisions.column}=*/{{{SUCCESS_MARKER},{_EXPIRED_MARKER}}}"
        markers = sorted(
            map(_parse_marker, files.find(self.spark, self.folder, pattern))
        )
        latest = {dt: (revision, marker) for dt, revision, marker in markers}
        return {
            dt: revision
            for dt, (revision, marker) in latest.items()
            if marker == SUCCESS_MARKER
        }

    def finished(self) -> list[date]:
        """Return the sorted dates of all readable runs."""
        return list(self.current())

    def started(self) -> list[date]:
        """Return the sorted dates of all runs, including uncommitted and expired ones."""
        folders = files.find(self.spark, self.folder, f"{RUN_DATE}=*")
        return sorted(
            date.fromisoformat(folder.rpartition("=")[2]) for folder in folders
        )

    def replace(self, df: DataFrame, run_date: date) -> None:
        """Replace the snapshot for ``run_date`` with ``df``, leaving other runs unchanged."""
        self.revisions(run_date).replace(df)

    def write(self, df: DataFrame, run_date: date) -> int:
        """Write a snapshot with :meth:`replace` and return its row count."""
        observation = Observation()
        self.replace(df.observe(observation, F.count("*").alias("rows")), run_date)
        return observation.get["rows"]

    def write_runs(self, df: DataFrame, run_dates: Sequence[date]) -> None:
        """Replace the snapshots of several run dates in one job. ``df`` must have a ``dt`` column.

        A run date with no rows gets an empty snapshot, so readers don't see stale data.
        """
        runs = {run_date: self.revisions(run_date) for run_date in run_dates}
        revision = max((run.next_version() for run in runs.values()), default=1)
        for run in runs.values():
            files.register_owned_path(self.spark, run.path(revision))
        observation = Observation()
        (
            df.where(F.col(RUN_DATE).isin(list(run_dates)))
            .observe(observation, F.collect_set(RUN_DATE).alias("written"))
            .withColumn(Revisions.column, F.lit(revision))
            .write.mode("append")
            .partitionBy(RUN_DATE, Revisions.column)
            .parquet(self.folder)
        )
        for run_date, run in runs.items():
            if run_date in observation.get["written"]:
                run.finish(revision)
            else:
                run.write_part(df.drop(RUN_DATE).limit(0), revision)

    def read(self, run_date: date) -> DataFrame:
        """Read one run's snapshot, without the ``dt`` column."""
        return parquet_reader(self.spark).parquet(*self._current_paths([run_date]))

    def read_runs(self, run_dates: Sequence[date] | None = None) -> DataFrame:
        """Read the given runs (default: all readable runs), with ``dt`` as a date column."""
        paths = self._current_paths(run_dates)
        reader = parquet_reader(self.spark).option("basePath", self.folder)
        df = reader.parquet(*paths, mergeSchema=len(paths) > 1).drop(Revisions.column)
        return df.withColumn(RUN_DATE, F.col(RUN_DATE).cast("date"))

    def runs_by_schema(
        self, run_dates: Sequence[date] | None = None
    ) -> list[list[date]]:
        """Group the given runs (default: all) by schema, so each group can be read together."""
        run_dates = self.finished() if run_dates is None else run_dates
        schemas = map_concurrently(
            self.spark, lambda run_date: self.read(run_date).dtypes, run_dates
        )
        groups = defaultdict(list)
        for run_date, schema in zip(run_dates, schemas):
            groups[tuple(schema)].append(run_date)
        return list(groups.values())

    def withdraw(self, run_dates: Sequence[date]) -> None:
        """Soft-delete runs by writing a tombstone marker for each, superseding their data files."""
        for run_date in self.current(run_dates):
            run = self.revisions(run_date)
            files.write_text(
                self.spark, f"{run.path(run.next_version())}/{_EXPIRED_MARKER}"
            )

    def superseded(self, run_date: date) -> list[str]:
        """List a run's revision folders that a later commit or tombstone has superseded."""
        run = self.revisions(run_date)
        pattern = f"{Revisions.column}=*/{_EXPIRED_MARKER}"
        tombstones = [
            _parse_marker(path)[1]
            for path in files.find(self.spark, run.folder, pattern)
        ]
        latest = max(run.finished() + tombstones, default=0)
        return [
            run.path(rev)
            for rev in run.started()
            if rev < latest and rev not in tombstones
        ]

    def _current_paths(self, run_dates: Sequence[date] | None) -> list[str]:
        current = self.current(run_dates)
        for run_date in run_dates or ():
            if date.fromisoformat(str(run_date)) not in current:
                raise IncompleteDataError(
                    f"{self.path(run_date)} is absent or only half written"
                )
        if not current:
            raise IncompleteDataError(f"nothing has been written to {self.folder}")
        return [
            files.escape_glob(self.revisions(dt).path(current[dt])) for dt in current
        ]


class Lake:
    """The data lake's folder layout under a root path, which defaults to a scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or scratch_path(spark, "lake")).rstrip("/")
        self.bronze = Snapshots(spark, f"{self.root}/bronze/trips")
        self.silver = Snapshots(spark, f"{self.root}/silver/trips")
        self.archive = Snapshots(spark, f"{self.root}/archive/trips")

    def gold(self, table: str) -> Snapshots:
        """Return the snapshots of a Gold mart."""
        return Snapshots(self.spark, f"{self.root}/gold/{table}")

    def quarantine(self, name: str) -> Snapshots:
        """Return the snapshots of records quarantined from the dataset ``name``."""
        return Snapshots(self.spark, f"{self.root}/quarantine/{name}")

    def report(self, name: str) -> Snapshots:
        """Return the result snapshots of a check, report or estimate."""
        return Snapshots(self.spark, f"{self.root}/reports/{name}")

    def write_note(self, run_date: date, name: str, metadata: dict | None) -> None:
        """Write run metadata as JSON. Passing ``None`` clears the previous value."""
        text = "" if metadata is None else json.dumps(metadata)
        files.write_text(self.spark, self._note_path(run_date, name), text)

    def read_note(self, run_date: date, name: str) -> dict | None:
        """Return the metadata written by :meth:`write_note`, or ``None`` if missing or cleared."""
        path = self._note_path(run_date, name)
        text = files.exists(self.spark, path) and files.read_text(self.spark, path)
        return json.loads(text) if text else None

    def _note_path(self, run_date: date, name: str) -> str:
        return f"{self.root}/runs/{run_date}/{name}.json"


def _parse_marker(path: str) -> tuple[date, int, str]:
    run_date, revision, marker = (
        segment.rpartition("=")[2] for segment in path.split("/")[-3:]
    )
    return date.fromisoformat(run_date), int(revision), marker
