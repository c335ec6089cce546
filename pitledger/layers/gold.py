"""Gold layer: five marts that aggregate Silver trips by day."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pitledger.concurrency import map_concurrently
from pitledger.functions.aggregates import exact_mean, exact_sum
from pitledger.operators.columns import require_columns
from pitledger.schema import DISTANCE, ROUTE, VOLUME
from pitledger.storage.lake import Lake

log = logging.getLogger(__name__)

# Aggregate function and input column per measure. Trips with a null volume are counted but
# excluded from the mean, so the mean may differ from total / trips. Distinct counts are exact.
MEASURES = {
    "total_volume_bcm": (exact_sum, VOLUME),
    "total_trips": (F.count, "*"),
    "avg_volume_per_trip": (exact_mean, VOLUME),
    "total_distance_m": (exact_sum, DISTANCE),
    "avg_hauling_distance_m": (exact_mean, DISTANCE),
    "total_trucks_used": (F.count_distinct, "truck_code"),
    "total_trucks": (F.count_distinct, "truck_code"),
    "total_excavators": (F.count_distinct, "excavator_code"),
}
MACHINE_COUNTS = tuple(
    name for name, (agg_func, _) in MEASURES.items() if agg_func is F.count_distinct
)


@dataclass(frozen=True)
class Mart:
    """A mart's grouping columns and measures. Null keys are kept and values are not rounded."""

    name: str
    table: str
    groups: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def inputs(self) -> tuple[str, ...]:
        """The Silver columns that the mart reads."""
        measure_inputs = (MEASURES[name][1] for name in self.measures)
        return tuple(
            dict.fromkeys(
                name for name in (*self.groups, *measure_inputs) if name != "*"
            )
        )

    def build(self, trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate trips into the mart. ``by`` adds grouping columns, e.g. ``dt`` for many runs."""
        measures = [
            MEASURES[name][0](MEASURES[name][1]).alias(name) for name in self.measures
        ]
        return trips.groupBy(*by, *self.groups).agg(*measures)


SHIFT = Mart(
    "shift",
    "shift_production",
    ("operation_date", "work_shift", "material_group"),
    ("total_volume_bcm", "total_trips", "avg_volume_per_trip", "total_distance_m"),
)
DAILY = Mart(
    "daily",
    "daily_production",
    ("operation_date", "material_group"),
    ("total_volume_bcm", "total_trips", "avg_volume_per_trip", "total_distance_m"),
)
EQUIPMENT = Mart(
    "equipment",
    "equipment_performance",
    ("operation_date", "excavator_code", "excavator_model"),
    ("total_volume_bcm", "total_trips", "avg_volume_per_trip", "total_trucks_used"),
)
ROUTES = Mart(
    "route",
    "route_summary",
    ("operation_date", *ROUTE, "material_group"),
    ("total_volume_bcm", "total_trips", "avg_hauling_distance_m", "total_distance_m"),
)
SUPERVISOR = Mart(
    "supervisor",
    "supervisor_performance",
    ("operation_date", "supervisor_name"),
    ("total_volume_bcm", "total_trips", "total_excavators", "total_trucks"),
)

MARTS = (SHIFT, DAILY, EQUIPMENT, ROUTES, SUPERVISOR)
MART_INPUTS = tuple(dict.fromkeys(name for mart in MARTS for name in mart.inputs))


def publish(
    trips: DataFrame, lake: Lake, run_date: date, marts: Sequence[Mart] = MARTS
) -> dict[str, int]:
    """Write the run's marts concurrently and return the input and per-mart row counts.

    ``trips`` should be a stored Silver snapshot, so each mart scans only the columns it needs.
    """
    require_columns(trips, {name for mart in marts for name in mart.inputs})

    def write_mart(mart: Mart) -> dict[str, int]:
        observation = Observation()
        mart_df = mart.build(trips).observe(
            observation, F.count("*").alias("rows"), F.sum("total_trips").alias("trips")
        )
        lake.gold(mart.table).replace(mart_df, run_date)
        return observation.get

    mart_metrics = map_concurrently(lake.spark, write_mart, marts)
    counts = {"rows_read": mart_metrics[0]["trips"] or 0}
    counts |= {
        f"{mart.name}_rows": metrics["rows"]
        for mart, metrics in zip(marts, mart_metrics)
    }
    log.info("Gold %s: %s", run_date, counts)
    return counts
