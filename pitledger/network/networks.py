"""Group areas into haul networks using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.functions.aggregates import sum_or_zero
from pitledger.operators.components import connected_components
from pitledger.operators.joins import lookup_join
from pitledger.schema import ROUTE
from pitledger.storage.scratch import materialise


def filter_named_areas(trips: DataFrame) -> DataFrame:
    """Drop trips whose loading or dumping area is null or empty."""
    return trips.where((F.col("loading_area") != "") & (F.col("dumping_area") != ""))


def haul_networks(trips: DataFrame) -> DataFrame:
    """Assign each area to its ``network``, a weakly connected component of the haul graph.

    A network is named after its first area in sort order. No material moves between networks,
    so each can be planned and balanced independently.
    """
    edges = materialise(
        filter_named_areas(trips).groupBy(*ROUTE).agg(F.count("*").alias("trips"))
    )
    departures = edges.groupBy("loading_area").sum("trips").toDF("area", "trips")
    components = connected_components(edges.select(*ROUTE)).toDF("area", "component")
    areas = materialise(components.join(departures, "area", "left"))
    networks = areas.groupBy("component").agg(
        F.min("area").alias("network"),
        F.count("*").alias("network_areas"),
        sum_or_zero("trips").alias("network_trips"),
    )
    return lookup_join(areas, networks, ["component"]).drop("component", "trips")
