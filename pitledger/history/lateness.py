"""Arrival lag of late trips, and the resulting restatements of previously reported totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitledger.functions.aggregates import sum_or_zero
from pitledger.layers.silver import type_dates
from pitledger.operators.columns import filter_not_null
from pitledger.operators.runs import RunCalendar
from pitledger.schema import RUN_DATE, VOLUME

# Half a unit in the last decimal place reported by the warehouse.
RESTATEMENT_THRESHOLD_BCM = 0.005


def find_restatements(trips: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return the daily totals that each run changed, for dates covered by the previous run.

    ``trips`` contains Silver rows with ``dt``. Each run's totals are exploded into its own "after"
    and the next run's "before", which compares consecutive runs without a self-join.
    """
    group_columns = ["operation_date", "material_group"]
    is_before = F.col("runs_ahead") == 1
    is_after = F.col("runs_ahead") == 0
    comparison_run = calendar.number() + F.col("runs_ahead")
    return (
        trips.groupBy(RUN_DATE, *group_columns)
        .agg(F.count("*").alias("trips"), F.sum(VOLUME).alias("volume"))
        .withColumn("runs_ahead", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                RUN_DATE: calendar.date_of(comparison_run),
                "previous_dt": calendar.date_of(comparison_run - 1),
            }
        )
        .where(
            F.col(RUN_DATE).isNotNull()
            & (F.col("operation_date") <= F.col("previous_dt"))
        )
        .groupBy(RUN_DATE, *group_columns, "previous_dt")
        .agg(
            sum_or_zero("trips", is_before).alias("trips_before"),
            sum_or_zero("trips", is_after).alias("trips_after"),
            sum_or_zero("volume", is_before).alias("volume_before_bcm"),
            sum_or_zero("volume", is_after).alias("volume_after_bcm"),
        )
        .where(
            (F.col("trips_before") != F.col("trips_after"))
            | (
                F.abs(F.col("volume_before_bcm") - F.col("volume_after_bcm"))
                > RESTATEMENT_THRESHOLD_BCM
            )
        )
    )


def compute_entry_lag(snapshots: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return ticket counts and cumulative share by ``lag_days`` from trip to first appearance.

    Tickets in the first run are excluded because their arrival date is unknown. The final
    unpartitioned window processes only one row per lag value.
    """
    typed_trips = type_dates(filter_not_null(snapshots, "trip_ref"))
    first_entry = F.min(
        F.struct(RUN_DATE, F.isnull("operation_date"), "operation_date")
    )
    lag_counts = (
        typed_trips.groupBy("trip_ref")
        .agg(first_entry.alias("first"))
        .select(f"first.{RUN_DATE}", "first.operation_date")
        .where((calendar.number() > 1) & F.col("operation_date").isNotNull())
        .groupBy(F.datediff(RUN_DATE, "operation_date").alias("lag_days"))
        .agg(F.count("*").alias("tickets"))
    )
    cumulative_window = Window.orderBy("lag_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("tickets").over(cumulative_window) / F.sum("tickets").over(
        total_window
    )
    return lag_counts.withColumn("cumulative_share", cumulative_share)
