"""Test cut vertices, shortest paths, closures and stock against brute force and worked examples."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import median_low

import pytest

from tests import brute_force
from tests.comparison import collect_sorted_rows
from tests.made_up import format_timestamp, make_trip, write_tables
from tests.test_graph_algorithms import (
    EDGE_CASE_GRAPH,
    make_network,
    path,
    random_edges,
)
from wayfold.operators.graph.closures import compute_closure_impact
from wayfold.operators.graph.cuts import find_cut_vertices
from wayfold.operators.graph.travel_times import (
    compute_median_route_times,
    find_quickest_paths,
)
from wayfold.plans.trips import planning
from wayfold.sources.tables import create_literal_table

RIDES_SCHEMA = "src int, dst int, seconds bigint"


def brute_force_cuts(edges) -> dict:
    neighbours = brute_force.build_adjacency(
        [*edges, *brute_force.reverse_edges(edges)]
    )
    cuts = {}
    for vertex in brute_force.get_vertices(edges):
        pruned_graph = neighbours | {vertex: set()}
        unvisited = neighbours[vertex] - {vertex}
        sizes = []
        while unvisited:
            component = brute_force.bfs_distances(
                pruned_graph, unvisited.pop()
            ).keys() - {vertex}
            unvisited -= component
            sizes.append(len(component))
        cuts[vertex] = sum(sizes) + 1, len(sizes), sum(sizes) - max(sizes, default=0)
    return cuts


def reference_shortest_paths(routes, source) -> dict:
    out_edges = defaultdict(list)
    settled = {}
    queue = [(0, 0, None, source)]
    for src, dst, seconds in routes:
        out_edges[src].append((dst, seconds))
    while queue:
        seconds, hops, predecessor, vertex = heapq.heappop(queue)
        if vertex not in settled:
            settled[vertex] = seconds, hops, predecessor
            for dst, edge_seconds in out_edges[vertex]:
                heapq.heappush(queue, (seconds + edge_seconds, hops + 1, vertex, dst))
    return settled


def collect_by_id(df) -> dict:
    return {row[0]: row[1:] for row in df.collect()}


@pytest.mark.parametrize(
    "session, edges",
    [("spark", EDGE_CASE_GRAPH), ("large_spark", [*random_edges(60, 80), (99, 99)])],
)
def test_cut_vertices_match_brute_force(request, session, edges):
    network = make_network(request.getfixturevalue(session), edges)
    assert collect_by_id(find_cut_vertices(network)) == brute_force_cuts(edges)


def test_route_time_is_lower_median_of_ride_durations(any_spark):
    rng = random.Random(1)
    times = {dst: [rng.randrange(1, 12) for _ in range(dst)] for dst in range(1, 30)}
    rides = [(0, dst, seconds) for dst, values in times.items() for seconds in values]
    result = compute_median_route_times(
        create_literal_table(any_spark, RIDES_SCHEMA, rides)
    )
    assert sorted(collect_sorted_rows(result)) == [
        (0, dst, median_low(values)) for dst, values in times.items()
    ]


@pytest.mark.parametrize("session, chain", [("spark", 300), ("large_spark", 3)])
def test_quickest_paths_prioritize_time_over_hops_and_break_ties(
    request, session, chain
):
    spark = request.getfixturevalue(session)
    rng = random.Random(2)
    routes = [
        *((src, dst, rng.randrange(1, 4)) for src, dst in set(random_edges(40, 200))),
        *((src, dst, 1) for src, dst in path(1000, 1000 + chain)),
        *((0, 1000 + step, 1 + 2 * step) for step in range(0, chain, 50)),
        *[(1000 + chain, 5000, 10**11), (6000, 0, 1)],
    ]
    edges = [route[:2] for route in routes]
    vertices = make_network(spark, edges).vertices
    unreachable = dict.fromkeys(brute_force.get_vertices(edges), (None, None, None))
    routes_df = create_literal_table(spark, RIDES_SCHEMA, routes)
    assert collect_by_id(
        find_quickest_paths(vertices, routes_df, 0)
    ) == unreachable | reference_shortest_paths(routes, 0)
    assert collect_by_id(find_quickest_paths(vertices, routes_df, -1)) == unreachable


@pytest.mark.parametrize("closed", [[1, 2, 100], [0], [-1]])
def test_closure_impact_is_computed_on_remaining_subgraph(spark, closed):
    edges = [*random_edges(30, 70), (0, 1), (1, 2), (100, 101), (100, 101)]
    remaining_vertices = brute_force.get_vertices(edges) - set(closed)
    remaining_edges = [edge for edge in edges if remaining_vertices.issuperset(edge)]
    result = compute_closure_impact(
        make_network(spark, edges), closed, 0, iterations=4, max_hops=2
    ).collect()
    trips_lost = Counter(
        endpoint for edge in edges if edge not in remaining_edges for endpoint in edge
    )
    assert {row.id: row.trips_lost for row in result} == {
        v: trips_lost[v] for v in remaining_vertices
    }
    for phase, graph, vertices in (
        ("before", edges, None),
        ("after", remaining_edges, remaining_vertices),
    ):
        ranks = brute_force.pagerank(graph, 4, vertices)
        hops = brute_force.bfs_distances(brute_force.build_adjacency(graph), 0)
        hops_within_limit = {
            vertex: distance for vertex, distance in hops.items() if distance <= 2
        }
        neighbours = brute_force.build_adjacency(
            [*graph, *brute_force.reverse_edges(graph)]
        )
        for row in result:
            assert row[f"pagerank_{phase}"] == pytest.approx(ranks[row.id])
            assert row[f"hops_{phase}"] == hops_within_limit.get(row.id)
            assert row[f"network_{phase}"] == len(
                brute_force.bfs_distances(neighbours, row.id)
            )


def test_stock_needs_use_running_balance_per_whole_second(spark, tmp_path):
    trips = [
        *[
            make_trip(
                1, "A", "B", start=format_timestamp(10), end=format_timestamp(86400)
            )
        ]
        * 2,
        make_trip(
            2, "A", None, start=format_timestamp(20, ".1000"), end=format_timestamp(25)
        ),
        make_trip(3, "B", "A", start="unreadable", end=format_timestamp(20, ".9000")),
        *(
            make_trip(trip_id, None, "A", end=format_timestamp(30))
            for trip_id in (4, 5, 6)
        ),
        make_trip(7, "A", "B", start=format_timestamp(40)),
    ]
    assert collect_sorted_rows(
        planning.station_stock_needs(spark, write_tables(tmp_path, trips=trips))
    ) == [
        ("A", date(2018, 3, 11), 1, 2, 1, datetime(2018, 3, 11, 0, 0, 10)),
        ("B", date(2018, 3, 12), 0, 1, 1, None),
    ]


@pytest.mark.parametrize(
    "query",
    [
        planning.fastest_paths,
        planning.critical_stations,
        planning.station_closure_impact,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
