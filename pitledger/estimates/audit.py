"""Stratified random sampling of tickets for auditing against the paper originals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitledger.functions.dates import operation_month
from pitledger.operators.columns import filter_not_null


def sample_tickets(trips: DataFrame, sample_size: int = 5, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``sample_size`` tickets per month and supervisor.

    Selects the tickets with the lowest hashes, so the sample depends on the seed but not on row
    order, and each task emits only its local bottom-k. ``weight`` is the number of tickets that
    each sampled ticket represents.
    """
    strata_cols = ["month", "supervisor_name"]
    tickets = (
        filter_not_null(trips, "trip_ref", "supervisor_name", "operation_date")
        .select(operation_month(), "supervisor_name", "trip_ref")
        .distinct()
    )
    sample_window = Window.partitionBy(*strata_cols).orderBy(
        F.xxhash64(F.lit(seed), *strata_cols, "trip_ref"), "trip_ref"
    )
    sampled = tickets.withColumn("draw", F.row_number().over(sample_window)).where(
        F.col("draw") <= sample_size
    )
    counts = tickets.groupBy(*strata_cols).agg(F.count("*").alias("tickets"))
    weight = F.col("tickets") / F.least("tickets", F.lit(sample_size))
    return sampled.join(counts, strata_cols).drop("draw").withColumn("weight", weight)
