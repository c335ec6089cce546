"""Trace material flows from the pits, through stockpiles and cycles, to their destinations.

An *origin* is an area with outgoing but no incoming edges. Both jobs keep one row per origin
and reached area, and propagate those rows along one edge per iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.network.networks import filter_named_areas
from pitledger.operators.joins import lookup_join
from pitledger.schema import DISTANCE, ORE, VOLUME
from pitledger.storage.scratch import (
    materialise,
    materialise_with_metrics,
    release,
    releasing_steps,
)

# Iterations accumulate in one query plan; materialise after this many to truncate the lineage.
STEPS_PER_WRITE = 5


@releasing_steps
def shortest_chains(trips: DataFrame) -> DataFrame:
    """Compute ``fewest_legs`` and ``shortest_m`` over all paths, per origin and reachable area.

    Edges are weighted by mean trip distance. Runs Bellman-Ford from all origins at once,
    propagating only newly improved rows until convergence. The frontier advances several hops
    before it is merged with the full state, which keeps a long path's final iterations cheap.
    """
    edges = _build_edges(
        trips.where(F.col(DISTANCE) > 0), F.avg(DISTANCE).alias("metres")
    )
    nodes = edges.select(
        F.explode(F.array("area", "next_area")).alias("area")
    ).distinct()
    transitions = materialise(
        edges.withColumn("legs", F.lit(1)).unionByName(
            nodes.withColumns(
                {"next_area": F.col("area"), "metres": F.lit(0.0), "legs": F.lit(0)}
            )
        )
    )
    best_paths = _get_origins(edges).withColumns(
        {"fewest_legs": F.lit(0), "shortest_m": F.lit(0.0), "improved": F.lit(True)}
    )
    has_improved = True
    while has_improved:
        frontier = best_paths.where("improved")
        for _ in range(STEPS_PER_WRITE):
            frontier = _extend_paths(frontier, transitions)
        known_paths = best_paths.withColumns(
            {"known": F.lit(True), "improved": F.lit(False)}
        )
        merged = _select_shortest_paths(
            known_paths.unionByName(frontier.withColumn("known", F.lit(False)))
        )
        updated_paths, metrics = materialise_with_metrics(
            merged, F.count_if("improved").alias("improved")
        )
        release(best_paths)
        best_paths = updated_paths
        has_improved = metrics["improved"] > 0
    return best_paths.where(F.col("fewest_legs") > 0).drop("improved")


def _extend_paths(paths: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one relaxation step. Each area's zero-cost self-loop preserves its best known costs."""
    is_self_loop = F.col("legs") == 0
    return _select_shortest_paths(
        lookup_join(paths, transitions, ["area"])
        .where(is_self_loop | F.col("improved"))
        .select(
            "origin",
            F.col("next_area").alias("area"),
            (F.col("fewest_legs") + F.col("legs")).alias("fewest_legs"),
            (F.col("shortest_m") + F.col("metres")).alias("shortest_m"),
            is_self_loop.alias("known"),
            (~is_self_loop).alias("improved"),
        )
    )


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    """Return the minimum costs per origin and area, flagging those that still need propagating.

    ``improved`` is set if a cost beats the ``known`` one, unless all of the group's paths have
    already been propagated.
    """
    costs = ("fewest_legs", "shortest_m")
    has_fewer_legs, is_shorter = (
        ~F.min(c).eqNullSafe(F.min(F.when(F.col("known"), F.col(c)))) for c in costs
    )
    return paths.groupBy("origin", "area").agg(
        *(F.min(cost).alias(cost) for cost in costs),
        (F.bool_or("improved") & (has_fewer_legs | is_shorter)).alias("improved"),
    )


@releasing_steps
def origin_shares(trips: DataFrame, steps: int = 20) -> DataFrame:
    """Compute each origin's ``share`` of the ore received by each area.

    Each iteration sets an area's shares to the volume-weighted mean of its upstream areas'
    shares. Ore in a cycle is only traced for ``steps`` hops, so shares may sum to less than 1.
    """
    ore_trips = trips.where((F.col("material_group") == ORE) & (F.col(VOLUME) > 0))
    edges = _build_edges(ore_trips, F.sum(VOLUME).alias("sent"))
    inflows = edges.groupBy("next_area").agg(F.sum("sent").alias("received"))
    origins = _get_origins(edges)
    weighted_edges = materialise(
        lookup_join(edges, inflows, ["next_area"])
        .select(
            "area", "next_area", (F.col("sent") / F.col("received")).alias("weight")
        )
        .unionByName(origins.toDF("area", "next_area").withColumn("weight", F.lit(1.0)))
    )
    shares = checkpoint = origins.withColumn("share", F.lit(1.0))
    for step in range(1, steps + 1):
        shares = (
            lookup_join(shares, weighted_edges, ["area"])
            .groupBy(F.col("next_area").alias("area"), "origin")
            .agg(F.sum(F.col("share") * F.col("weight")).alias("share"))
        )
        if step % STEPS_PER_WRITE == 0:
            shares = materialise(shares)
            release(checkpoint)
            checkpoint = shares
    return shares.where((F.col("area") != F.col("origin")) & (F.col("share") > 0))


def _build_edges(trips: DataFrame, measure: Column) -> DataFrame:
    """Aggregate trips into directed edges from ``area`` to ``next_area``, excluding self-loops."""
    return materialise(
        filter_named_areas(trips)
        .groupBy(
            F.col("loading_area").alias("area"),
            F.col("dumping_area").alias("next_area"),
        )
        .agg(measure)
        .where(F.col("area") != F.col("next_area"))
    )


def _get_origins(edges: DataFrame) -> DataFrame:
    """Return the areas with no incoming edges, as both ``origin`` and ``area``."""
    destinations = edges.select(F.col("next_area").alias("area")).distinct()
    sources = edges.select("area").distinct()
    origins = sources.join(destinations, "area", "left_anti")
    return origins.select(F.col("area").alias("origin"), "area")
