from datetime import date
from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitledger.concurrency import run_concurrently
from pitledger.errors import PitledgerError, IncompleteDataError
from pitledger.storage import files
from pitledger.storage.lake import Snapshots
from pitledger.storage.scratch import (
    materialise,
    materialise_with_metrics,
    releasing_steps,
    scratch_path,
)
from pitledger.storage.versions import DatePartitionedTable, VersionedTable
from tests.support.compare import rows, values

MONDAY = date(2026, 6, 1)
TUESDAY = date(2026, 6, 2)
FRIDAY = date(2026, 6, 5)


def make_failing_df(spark):
    return spark.range(4).where(F.assert_true(F.col("id") < 3).isNull())


def list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


class TestSnapshots:
    def test_rerun_overwrites_only_its_own_snapshot(self, spark, lake):
        assert lake.bronze.write(spark.range(2), MONDAY) == 2
        lake.bronze.write(spark.range(5), TUESDAY)
        monday_files = list_parquet_files(lake.bronze.path(MONDAY))
        lake.bronze.write(spark.range(9, 10), TUESDAY)

        assert rows(lake.bronze.read(TUESDAY)) == [(9,)]
        assert rows(lake.bronze.read_runs()) == [(0, MONDAY), (1, MONDAY), (9, TUESDAY)]
        assert list_parquet_files(lake.bronze.path(MONDAY)) == monday_files

    def test_uncommitted_snapshot_is_not_readable(self, spark, lake):
        lake.bronze.write(spark.range(1), MONDAY)
        lake.bronze.revisions(TUESDAY).stage(spark.range(3))
        assert values(lake.bronze.read_runs(), "dt") == [MONDAY]
        for run_date in (TUESDAY, FRIDAY):
            with pytest.raises(IncompleteDataError):
                lake.bronze.read(run_date)

    def test_failed_overwrite_leaves_previous_snapshot_readable(self, spark, lake):
        lake.bronze.write(spark.range(2), MONDAY)
        original_df = lake.bronze.read(MONDAY)
        with pytest.raises(PySparkException):
            lake.bronze.write(make_failing_df(spark), MONDAY)
        with pytest.raises(PySparkException):
            lake.bronze.write_runs(
                make_failing_df(spark).withColumn("dt", F.lit(MONDAY)), [MONDAY]
            )
        assert rows(lake.bronze.read_runs()) == [(0, MONDAY), (1, MONDAY)]

        lake.bronze.write_runs(
            spark.range(7, 8).withColumn("dt", F.lit(MONDAY)), [MONDAY]
        )
        assert values(lake.bronze.read(MONDAY), "id") == [7]
        assert values(original_df, "id") == [0, 1]
        assert lake.bronze.superseded(MONDAY)[0] == lake.bronze.revisions(MONDAY).path(
            1
        )

    def test_withdrawn_run_is_hidden_until_rewritten(self, spark, lake):
        lake.bronze.write(spark.range(1), MONDAY)
        lake.bronze.withdraw([MONDAY, TUESDAY])
        assert lake.bronze.finished() == []
        lake.bronze.write(spark.range(2), MONDAY)
        assert values(lake.bronze.read(MONDAY), "id") == [0, 1]

    def test_write_runs_writes_empty_snapshot_for_date_without_rows(self, spark, lake):
        for run_date in (MONDAY, TUESDAY, FRIDAY):
            lake.silver.write(spark.range(1), run_date)
        lake.silver.write_runs(
            spark.range(7, 8).withColumn("dt", F.lit(MONDAY)), [MONDAY, TUESDAY]
        )
        assert lake.silver.finished() == [MONDAY, TUESDAY, FRIDAY]
        assert rows(lake.silver.read_runs()) == [(0, FRIDAY), (7, MONDAY)]

    def test_rejects_invalid_run_date(self, spark, lake):
        with pytest.raises(ValueError):
            lake.bronze.write(spark.range(1), "x/../..")

    def test_glob_characters_in_paths_are_treated_literally(self, spark, tmp_path):
        snapshots = Snapshots(spark, tmp_path / "site [a] {b}")
        snapshots.write(spark.range(1), MONDAY)
        assert rows(snapshots.read_runs()) == [(0, MONDAY)]


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> VersionedTable:
        table = VersionedTable(spark, tmp_path / "table")
        table.replace(spark.range(2))
        return table

    def test_replace_accepts_dataframe_derived_from_same_table(self, table):
        original_df = table.read()
        table.replace(table.read().withColumn("id", F.col("id") + 10))
        assert values(table.read(), "id") == [10, 11]
        assert values(original_df, "id") == [0, 1]
        assert table.superseded() == [table.path(1)]

    def test_staged_version_is_visible_only_after_commit(self, spark, table):
        version = table.stage(spark.range(5, 6))
        assert values(table.read(), "id") == [0, 1]
        table.finish(version)
        assert values(table.read(), "id") == [5]

    def test_failed_write_leaves_table_unchanged(self, spark, table):
        with pytest.raises(PySparkException):
            table.replace(make_failing_df(spark))
        assert values(table.read(), "id") == [0, 1]


class TestDatedTable:
    def commit(self, table: DatePartitionedTable, *records: tuple) -> None:
        table.commit(
            table.stage(table.spark.createDataFrame(list(records), table.schema))
        )

    def test_reads_latest_committed_version_of_each_partition(self, spark, tmp_path):
        table = DatePartitionedTable(
            spark, tmp_path, StructType.fromDDL("operation_date date, n int")
        )
        self.commit(table, (MONDAY, 1), (MONDAY, 2), (TUESDAY, 3))
        self.commit(table, (MONDAY, 4), (FRIDAY, 5))
        table.stage(table.read().withColumn("n", F.lit(0)))
        assert rows(table.read()) == [(MONDAY, 4), (TUESDAY, 3), (FRIDAY, 5)]
        assert rows(table.read([str(TUESDAY), "2030-01-01"])) == [(TUESDAY, 3)]
        assert table.superseded() == []

        self.commit(table, (TUESDAY, 6))
        assert table.superseded() == [table.path(1), table.path(3)]
        assert table.superseded(commits_ago=1) == []


class TestScratch:
    def test_releasing_steps_deletes_intermediates_and_keeps_input_and_result(
        self, spark
    ):
        intermediate_dfs = []

        @releasing_steps
        def double_twice(df):
            intermediate_dfs.append(materialise(df.selectExpr("id * 2 AS id")))
            return intermediate_dfs[0].selectExpr("id * 2 AS id")

        input_df = materialise(spark.range(2))
        assert values(double_twice(input_df), "id") == [0, 4]
        assert values(input_df, "id") == [0, 1]
        assert not any(
            files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
        )

    def test_preexisting_directory_is_not_removed(self, spark, tmp_path):
        files.register_owned_path(spark, str(tmp_path))
        assert not files.remove_if_owned(spark, str(tmp_path)) and tmp_path.exists()

    def test_materialised_rows_are_read_from_files(self, spark):
        materialised_df, metrics = materialise_with_metrics(
            spark.range(3), F.sum("id").alias("total")
        )
        assert metrics == {"total": 3}
        assert materialised_df.inputFiles() and values(materialised_df, "id") == [
            0,
            1,
            2,
        ]

    def test_scratch_path_uses_configured_checkpoint_dir(self, spark, tmp_path):
        conf = {"spark.checkpoint.dir": str(tmp_path)}
        session = Mock(_jvm=spark._jvm, _jsc=spark._jsc, conf=conf)
        assert scratch_path(session, "step").startswith(f"file:{tmp_path}/")

    def test_scratch_path_requires_checkpoint_dir_on_cluster(self):
        context = Mock(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(PitledgerError, match="spark.checkpoint.dir"):
            scratch_path(Mock(conf={}, sparkContext=context), "step")


def test_run_concurrently_waits_for_other_jobs_before_raising(spark):
    failed, completed = Event(), Event()

    def fail():
        failed.set()
        raise OSError("disk full")

    def complete_after_failure():
        failed.wait()
        spark.range(1).count()
        completed.set()

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, fail, complete_after_failure)
    assert completed.is_set()
