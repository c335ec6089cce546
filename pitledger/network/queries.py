"""Haul network jobs that read from a table directory or a stored run."""

from pyspark.sql import DataFrame, SparkSession

from pitledger.network import flows, networks
from pitledger.schema import DISTANCE, ROUTE, VOLUME
from pitledger.tables import Tables, read_trips


def haul_networks(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group all areas into networks that exchange no material with each other."""
    return networks.haul_networks(read_trips(spark, tables, *ROUTE))


def shortest_haul_chains(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the minimum haul count and distance from each pit to every reachable area."""
    return flows.shortest_chains(read_trips(spark, tables, *ROUTE, DISTANCE))


def stockpile_origin_shares(spark: SparkSession, tables: Tables) -> DataFrame:
    """Trace the ore in each stockpile, crusher and jetty back to its source pits."""
    return flows.origin_shares(
        read_trips(spark, tables, *ROUTE, "material_group", VOLUME)
    )
