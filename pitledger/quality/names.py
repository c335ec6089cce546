"""Fuzzy matching that clusters misspelled driver names under their most frequent spelling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitledger.functions.aggregates import weighted_mode
from pitledger.functions.text import label
from pitledger.operators.columns import filter_not_null
from pitledger.operators.components import connected_components
from pitledger.operators.joins import lookup_join
from pitledger.schema import UNKNOWN_DRIVER
from pitledger.storage.scratch import materialise


def cluster_names(trips_df: DataFrame) -> DataFrame:
    """Return each trimmed, uppercased ``name`` with its trip count, ``usual_name`` and cluster size.

    Two names share an edge if they appear on the same truck and differ by one insertion,
    deletion or substitution. Clusters are the connected components of that graph.
    """
    name_truck_counts_df = materialise(
        trips_df.groupBy(label(F.col("driver_name")).alias("name"), "truck_code").agg(
            F.count("*").alias("trips")
        )
    ).where(~F.col("name").isin("", UNKNOWN_DRIVER))
    components_df = connected_components(
        build_single_edit_edges(name_truck_counts_df)
    ).toDF("name", "cluster")
    name_counts_df = name_truck_counts_df.groupBy("name").agg(
        F.sum("trips").alias("trips")
    )
    names_df = materialise(
        name_counts_df.join(components_df, "name", "left").withColumn(
            "cluster", F.coalesce("cluster", "name")
        )
    )
    clusters_df = names_df.groupBy("cluster").agg(
        weighted_mode("name", "trips").alias("usual_name"),
        F.count("*").alias("cluster_names"),
    )
    return lookup_join(names_df, clusters_df, ["cluster"]).drop("cluster")


def build_single_edit_edges(names_df: DataFrame) -> DataFrame:
    """Build edges connecting names one edit apart, given distinct ``name``, ``truck_code`` pairs.

    Blocking avoids pairwise comparisons. Each name is split at every position into a prefix and
    a suffix, skipping zero or one character between them. Names share such a blocking key if and
    only if they are at most one edit apart, so an edge to the block's minimum name connects them
    all. Block size is bounded by the alphabet size, regardless of how many names a truck has.
    """
    block_window = Window.partitionBy("truck_code", "head", "tail")
    name = F.col("name")
    split_position = F.col("at")
    skip_length = F.col("gap")
    return (
        filter_not_null(names_df, "truck_code")
        .withColumn("gap", F.explode(F.lit([0, 1])))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(name) - skip_length)))
        .select(
            "truck_code",
            "name",
            F.left(name, split_position).alias("head"),
            F.substr(name, split_position + skip_length + 1).alias("tail"),
        )
        .select("name", F.min("name").over(block_window).alias("first_name"))
        .where(name != F.col("first_name"))
        .distinct()
    )
