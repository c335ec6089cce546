"""Pre-load data quality checks that compare each snapshot with the last healthy run."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.layers import bronze, silver
from pitledger.layers.metrics import create_report_df
from pitledger.schema import RUN_DATE, VOLUME
from pitledger.storage.lake import Lake
from pitledger.warehouse.contracts import TABLES

# Sheets only grow, apart from a few deleted trips. A larger relative drop indicates truncation.
MAX_ROW_COUNT_DROP = 0.05

# An error rate increase above this threshold suggests that the sheet format has changed.
MAX_ERROR_RATE_INCREASE = 0.01

ERROR_RATE_METRICS = ("rejected_share", "unmeasured_share", "unkeyed_share")

HealthMetrics = dict[str, float]


def snapshot_health(snapshots: DataFrame) -> DataFrame:
    """Return the raw row count, error rates and ``alerts`` for each run.

    Check this before loading, since upserting a corrupt snapshot overwrites valid data.
    It takes a single scan, shuffles no trip rows and collects one row per run.
    """
    run_metrics = compute_health_metrics(snapshots)
    rows = [
        (day, *run_metrics[day].values(), ",".join(run_alerts))
        for day, run_alerts in alerts(run_metrics).items()
    ]
    rate_fields = ", ".join(f"{name} double" for name in ERROR_RATE_METRICS)
    schema = f"{RUN_DATE} date, row_count bigint, {rate_fields}, alerts string"
    return create_report_df(snapshots.sparkSession, rows, schema)


def check_run(lake: Lake, run_date: date, accept: bool = False) -> list[str]:
    """Return a stored run's alerts. ``accept`` suppresses them and makes the run the new baseline.

    Metrics are cached in the lake per snapshot, so a daily check scans only the new snapshot.
    """
    note_names = {
        day: f"health-{revision}"
        for day, revision in lake.bronze.current().items()
        if day <= run_date
    }
    if run_date not in note_names or len(note_names) == 1:
        return []
    run_metrics = {day: lake.read_note(day, name) for day, name in note_names.items()}
    if uncached_dates := [day for day in run_metrics if run_metrics[day] is None]:
        new_metrics = compute_health_metrics(bronze.read_history(lake, uncached_dates))
        for day in uncached_dates:
            run_metrics[day] = new_metrics.get(
                day, dict.fromkeys(("row_count", *ERROR_RATE_METRICS), 0)
            )
            lake.write_note(day, note_names[day], run_metrics[day])
    if accept:
        run_metrics[run_date]["accepted"] = True
        lake.write_note(run_date, note_names[run_date], run_metrics[run_date])
    return alerts(
        run_metrics, [day for day in run_metrics if run_metrics[day].get("accepted")]
    )[run_date]


def compute_health_metrics(snapshots: DataFrame) -> dict[date, HealthMetrics]:
    """Compute ``row_count`` and :data:`ERROR_RATE_METRICS` for each run.

    ``unkeyed_share`` is the fraction of rows with a null in any warehouse table's key columns.
    """
    key_columns = dict.fromkeys(name for table in TABLES for name in table.key)
    error_conditions = (
        silver.is_rejected(),
        F.isnull(VOLUME),
        F.greatest(*map(F.isnull, key_columns)),
    )
    error_rates = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(ERROR_RATE_METRICS, error_conditions)
    ]
    metrics_df = (
        silver.type_dates(snapshots).groupBy(RUN_DATE).agg(F.count("*"), *error_rates)
    )
    return {
        day: dict(zip(("row_count", *ERROR_RATE_METRICS), values))
        for day, *values in metrics_df.collect()
    }


def alerts(
    run_metrics: Mapping[date, HealthMetrics], accepted_dates: Collection[date] = ()
) -> dict[date, list[str]]:
    """Return, per run, the metrics that breach a threshold relative to the last alert-free run."""
    alerts_by_run, baseline = {}, None
    for day in sorted(run_metrics):
        metrics, alerts_by_run[day] = run_metrics[day], []
        if baseline and day not in accepted_dates:
            if metrics["row_count"] < (1 - MAX_ROW_COUNT_DROP) * baseline["row_count"]:
                alerts_by_run[day].append("row_count")
            alerts_by_run[day] += [
                name
                for name in ERROR_RATE_METRICS
                if metrics[name] > baseline[name] + MAX_ERROR_RATE_INCREASE
            ]
        if not alerts_by_run[day]:
            baseline = metrics
    return alerts_by_run
