"""Physical plan tests for scalability: scan pruning, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from pitledger.estimates import queries as estimates
from pitledger.layers import gold, silver
from pitledger.operators.joins import lookup_join
from pitledger.operators.repeats import COPIES, count_duplicates_clustered
from pitledger.reports import queries as reports
from pitledger.session import INPUT_BYTES_PER_PARTITION, configure_shuffle_partitions
from pitledger.sources.exports import blocks_from_content
from pitledger.sources.sheets import extract_trip_cells, cast_cells
from pitledger.tables import read_table, read_trips
from tests.support.compare import values
from tests.support.plans import get_final_plan, get_physical_plan
from tests.support.trips import RUN_DATE, make_bronze_trips, trip


def count_scanned_columns(plan: str) -> int:
    return len(re.search(r"FileScan parquet \[(.*?)]", plan).group(1).split(","))


def test_cleaning_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, odd_tables
):
    plan = get_physical_plan(read_trips(spark, odd_tables))
    assert "PushedFilters: [Or(GreaterThanOrEqual(production_volume_bcm,0.0)" in plan
    _, exchange_subtree = plan.split("Exchange")
    assert "HashAggregate" in exchange_subtree


def test_unused_columns_are_hashed_before_shuffle(spark, odd_tables):
    plan = get_physical_plan(read_trips(spark, odd_tables, "work_shift"))
    assert (
        len(re.findall("#", re.search(r"hashpartitioning\(.*?\)", plan).group())) == 3
    )


def test_silver_files_are_clustered_by_date_and_excavator(spark, lake):
    overrides = {
        "trip_ref": F.col("id"),
        "operation_date": F.format_string("2026-07-%02d", F.col("id") % 31 + 1),
        "excavator_code": F.format_string("EX-%d", F.col("id") % 100),
    }
    bronze_df = (
        spark.range(150_000)
        .crossJoin(make_bronze_trips(spark, [trip()]))
        .withColumns(overrides)
        .drop("id")
    )
    silver.publish(bronze_df, lake, RUN_DATE)

    silver_df = lake.silver.read(RUN_DATE).withColumn(
        "file", F.col("_metadata.file_name")
    )
    grouped = silver_df.groupBy("operation_date", "excavator_code")
    assert len(silver_df.inputFiles()) > 1
    assert (
        values(grouped.agg(F.count_distinct("file").alias("files")), "files")
        == [1] * 3100
    )


@pytest.mark.parametrize(("size", "tasks"), [(10, 30), (20, 60)])
def test_clustering_uses_single_shuffle_scaled_to_input_size(
    spark, small_clusters, size, tasks
):
    session = spark.newSession()
    configure_shuffle_partitions(session, size * INPUT_BYTES_PER_PARTITION)
    df = session.range(60_000).withColumn("k", F.col("id") % 20_000)
    _, exchange_subtree = get_physical_plan(
        count_duplicates_clustered(df, ["k"])
    ).split("Exchange")
    assert re.match(rf" hashpartitioning\(k#\w+, {tasks}\)", exchange_subtree)


def test_clustering_uses_single_partition_for_small_input(spark):
    assert (
        count_duplicates_clustered(spark.range(100), ["id"]).rdd.getNumPartitions() == 1
    )


@pytest.mark.parametrize("hot", [0, None])
def test_clustering_splits_hot_key_and_colocates_other_keys(
    spark, configure, small_clusters, hot
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    key = F.when(F.col("id") % 3 == 0, hot).otherwise(F.col("id") % 6000)
    distinct_df = count_duplicates_clustered(
        spark.range(60_000).withColumn("k", key), ["k"]
    )

    assignments = distinct_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(assignments) == 60_000 and assignments.task.value_counts().max() < 4000
    assert (assignments.groupby("k").task.nunique() == 1).mean() > 0.9


def test_hot_key_duplicates_are_partially_aggregated_before_shuffle(
    spark, small_clusters
):
    df = spark.range(60_000).select(F.greatest("id", F.lit(20_000)).alias("k"))
    distinct_df = count_duplicates_clustered(df, ["k"])
    assert "partial_count" in get_physical_plan(distinct_df).rpartition("Exchange")[2]
    assert values(distinct_df.where("k = 20000"), COPIES) == [20_001]


def test_marts_scan_only_required_columns(spark, odd_tables, lake):
    silver.publish(read_table(spark, odd_tables, "bronze_trips"), lake, RUN_DATE)
    for mart in gold.MARTS:
        plan = get_physical_plan(mart.build(lake.silver.read(RUN_DATE)))
        assert count_scanned_columns(plan) == len(mart.inputs)
        assert "partial_sum" in plan.rpartition("Exchange")[2]


def test_duplicate_insensitive_job_scans_only_required_columns(spark, odd_tables):
    assert (
        count_scanned_columns(
            get_physical_plan(reports.shift_change_losses(spark, odd_tables))
        )
        == 5
    )


def test_small_exports_are_parsed_in_the_jvm_without_a_shuffle(spark, odd_tables):
    files = read_table(spark, odd_tables, "sheet_exports")
    records = cast_cells(extract_trip_cells(blocks_from_content(files)))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(records))


@pytest.mark.parametrize(
    "query", [reports.top_excavators, estimates.ticket_audit_sample]
)
def test_top_n_queries_use_partial_window_group_limit(spark, odd_tables, query):
    assert re.search(
        "WindowGroupLimit .*Partial", get_physical_plan(query(spark, odd_tables))
    )


def test_lookup_join_splits_skewed_partitions_without_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", 40)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(60_000, numPartitions=8).withColumn("k", key)

    joined_df = lookup_join(df, df.groupBy("k").count(), ["k"])
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("k").agg(F.sum(F.col("id") / F.col("count")))
    )
