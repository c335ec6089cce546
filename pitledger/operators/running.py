"""Running totals, ranks and exact quantiles over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitledger.operators.joins import lookup_join
from pitledger.storage.scratch import materialise


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column | str,
) -> DataFrame:
    """Add each group's cumulative sum of ``amount`` as ``running``, and its full sum as ``total``.

    A plain window would sort each group in one task. Instead, rows are range-partitioned into
    roughly equal partitions, so a large group spans many. Each partition is summed separately
    and offset by the sum of the preceding ones; only those subtotals are shuffled to a single
    task. The partitions are materialised because their bounds are sampled, and both reads must
    see the same bounds.
    """
    partitioned = materialise(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    offset_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Safe to broadcast: only a partition's first and last groups can span partitions, so this has
    # at most two rows per partition, regardless of the number of groups.
    offsets = F.broadcast(
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *partition_keys,
            F.sum("_amount").over(offset_window).alias("_offset"),
            F.sum("_amount").over(full_group_window).alias("_total"),
            F.count("*").over(full_group_window).alias("_slices"),
        )
        .where(F.col("_slices") > 1)
    )
    partition_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    full_partition_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lookup_join(partitioned, offsets, partition_keys, "left").select(
        *df.columns,
        (F.zeroifnull("_offset") + F.sum(amount).over(running_window)).alias("running"),
        F.coalesce("_total", F.sum(amount).over(full_partition_window)).alias("total"),
    )


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: str | None = None
) -> DataFrame:
    """Return ``occurrences``, ``running`` and ``total`` per group and distinct non-null value.

    ``weight`` names a column of frequency weights: how many values each row represents.
    """
    occurrences = F.sum(weight) if weight else F.count("*")
    histogram = (
        df.where(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(occurrences.alias("occurrences"))
    )
    return add_running_total(histogram, keys, [value_column], "occurrences")


def quantile(value_column: str, fraction: float) -> Column:
    """Aggregate a :func:`cumulative_distribution` into an exact, linearly interpolated quantile.

    The result matches Spark's ``percentile`` without holding a group's distinct values in memory.
    """

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("running") > position, F.col(value_column)))

    position = (F.col("total") - 1) * fraction
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + F.max(position - F.floor(position)) * (upper - lower)


def rank_descending(
    df: DataFrame, keys: Sequence[str], score: Column, rank_column: str
) -> DataFrame:
    """Add ``rank_column``: the 1-based rank per group by descending score, with gaps after ties."""
    scored = materialise(df.withColumn("_score", score))
    ranks = cumulative_distribution(scored, keys, "_score").select(
        *keys, "_score", (F.col("total") - F.col("running") + 1).alias(rank_column)
    )
    return lookup_join(scored, ranks, [*keys, "_score"], "left").drop("_score")
