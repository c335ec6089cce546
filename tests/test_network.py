from random import Random

import numpy as np

from pitledger.network import flows, networks
from tests.support.compare import assert_same_rows, rows
from tests.support.trips import make_silver_trips, trip


def make_route_trips(spark, edges):
    """Build one trip per (source, destination, weight) edge, using weight as volume and distance."""
    trips = [
        trip(1, weight, weight, loading_area=src, dumping_area=dst)
        for src, dst, weight in edges
    ]
    return make_silver_trips(spark, trips)


def test_networks_ignore_direction_and_unnamed_areas(spark):
    edges = [("C", "B", 1.0), ("A", "B", 1.0), ("A", "B", 2.0), ("Y", "Y", 1.0)]
    incomplete_edges = [("A", "", 1.0), ("", "Y", 1.0), ("Z", None, 1.0)]
    assert rows(
        networks.haul_networks(make_route_trips(spark, edges + incomplete_edges))
    ) == [
        ("A", "A", 3, 3),
        ("B", "A", 3, 3),
        ("C", "A", 3, 3),
        ("Y", "Y", 1, 1),
    ]


def test_min_hops_and_min_distance_can_use_different_paths(spark):
    chain = [(f"S{step:02}", f"S{step + 1:02}", 1.0) for step in range(12)]
    edges = [
        *chain,
        ("S00", "S12", 100.0),
        ("S12", "S05", 1.0),
        ("X", "Y", 1.0),
        ("Y", "X", 1.0),
    ]
    actual = {
        area: costs
        for _, area, *costs in rows(
            flows.shortest_chains(make_route_trips(spark, edges))
        )
    }
    assert list(actual) == [area for _, area, _ in chain]
    assert (actual["S04"], actual["S05"], actual["S12"]) == (
        [4, 4.0],
        [2, 5.0],
        [1, 12.0],
    )


def test_shortest_paths_match_floyd_warshall_on_deep_cyclic_graph(spark):
    rng, num_areas = Random(0), 40
    distances = np.full((num_areas, num_areas), np.inf)
    for area in range(num_areas):
        for neighbour in (area + 1, area + rng.randint(2, 4), area - rng.randint(1, 6)):
            if 2 <= neighbour < num_areas:
                distances[area, neighbour] = rng.randint(1, 9) * (neighbour - area) ** 2
    edges = [
        (str(src), str(dst), distances[src, dst])
        for src, dst in np.argwhere(distances < np.inf)
    ]

    hops = np.where(distances < np.inf, 1, np.inf)
    for costs in (hops, distances):
        for via in range(num_areas):
            np.minimum(costs, costs[:, [via]] + costs[[via], :], out=costs)
    expected = [
        (str(origin), str(area), int(hops[origin, area]), distances[origin, area])
        for origin, area in np.argwhere(distances[:2] < np.inf)
    ]
    assert_same_rows(
        rows(flows.shortest_chains(make_route_trips(spark, edges))), expected
    )


def test_origin_shares_propagate_through_cycles(spark):
    areas = "PQABJ"
    edges = [
        ("P", "A", 3.0),
        ("Q", "B", 1.0),
        ("A", "B", 9.0),
        ("B", "A", 7.0),
        ("B", "J", 2.0),
    ]
    mixing = np.diag([1.0, 1.0, 0, 0, 0])
    for src, dst, volume in edges:
        mixing[areas.index(dst), areas.index(src)] = volume
    shares = np.linalg.matrix_power(mixing / mixing.sum(axis=1, keepdims=True), 20)

    expected = [
        (areas[area], areas[pit], shares[area, pit])
        for area in (2, 3, 4)
        for pit in (0, 1)
    ]
    assert_same_rows(
        rows(flows.origin_shares(make_route_trips(spark, edges))), expected
    )
