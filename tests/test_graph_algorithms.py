"""Test iterative graph algorithms against brute force on topologies rare in real trip data."""

from __future__ import annotations

import random
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import collect_sorted_rows
from wayfold.operators.graph import components, distances
from wayfold.operators.graph.communities import label_propagation
from wayfold.operators.graph.core import Graph, Network
from wayfold.operators.graph.messaging import VertexIndex
from wayfold.operators.graph.pagerank import (
    converged_pagerank,
    pagerank,
    personalized_pagerank,
)
from wayfold.operators.graph.paths import answer_path_requests, shortest_paths
from wayfold.operators.graph.route_motifs import cycles
from wayfold.scratch import checkpoint_folder, store
from wayfold.sources.tables import create_literal_table


def make_network(spark, edges) -> Network:
    return Network.from_records(create_literal_table(spark, "src int, dst int", edges))


def path(start: int, end: int) -> list:
    return [(vertex, vertex + 1) for vertex in range(start, end)]


def random_edges(num_vertices: int, num_edges: int, seed: int = 0) -> list:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_vertices), rng.randrange(num_vertices))
        for _ in range(num_edges)
    ]


def collect_component_labels(df) -> dict:
    return {row.id: row.component for row in df.collect()}


EDGE_CASE_GRAPH = [
    *random_edges(300, 420),
    # A long cycle, a chain of 2-cycles linked one way, and a chain of triangles sharing vertices.
    *path(1000, 1400),
    (1400, 1000),
    *path(2000, 2100),
    *((vertex + 1, vertex) for vertex in range(2000, 2100, 2)),
    *path(3000, 3200),
    *((vertex + 2, vertex) for vertex in range(3000, 3200, 2)),
]


def test_weak_components_match_brute_force(spark):
    result_df = components.weak_components(make_network(spark, EDGE_CASE_GRAPH))
    assert collect_component_labels(result_df) == brute_force.label_weak_components(
        EDGE_CASE_GRAPH
    )


def test_strong_components_are_exact_and_checkpointed_to_given_directory(
    spark, tmp_path
):
    result_df = components.strong_components(
        make_network(spark, EDGE_CASE_GRAPH), str(tmp_path)
    )
    assert collect_component_labels(result_df) == brute_force.label_strong_components(
        EDGE_CASE_GRAPH
    )
    assert 1 < len(list(tmp_path.glob("*/labels-*"))) < 20


def test_capped_components_are_exact_or_unresolved_singletons(spark):
    exact_labels = brute_force.label_strong_components(EDGE_CASE_GRAPH)
    rows = components.capped_strong_components(
        make_network(spark, EDGE_CASE_GRAPH), 2
    ).collect()
    assert sorted(row.id for row in rows) == sorted(exact_labels)
    assert {row.resolved for row in rows} == {True, False}
    assert all(
        row.component == (exact_labels[row.id] if row.resolved else row.id)
        for row in rows
    )


def test_component_updates_contain_only_new_or_changed_labels(any_spark):
    old_edges = random_edges(80, 40)
    new_edges = random_edges(100, 25, seed=1)
    before = brute_force.label_weak_components(old_edges)
    after = brute_force.label_weak_components(old_edges + new_edges)
    labels_df = create_literal_table(
        any_spark, "id int, component int", list(before.items())
    )
    updates_df = components.compute_weak_component_updates(
        labels_df, make_network(any_spark, new_edges)
    )
    assert sorted(collect_sorted_rows(updates_df)) == sorted(
        after.items() - before.items()
    )


def test_component_updates_skip_full_label_scan_when_no_component_is_relabelled(spark):
    affected_labels_df = create_literal_table(
        spark, "id int, component int", [(1, 1), (2, 1)]
    )
    fail_on_read_df = spark.range(1).selectExpr(
        "int(raise_error('read')) AS id", "1 AS component"
    )
    delta_network = make_network(spark, [(1, 2), (2, 7)])
    assert collect_sorted_rows(
        components.compute_weak_component_updates(
            fail_on_read_df, delta_network, affected_labels_df
        )
    ) == [(7, 1)]


def test_vertex_index_stays_one_to_one_when_hashes_collide(spark):
    edges = path(0, 40)
    network = make_network(spark, edges)
    vertex_index = VertexIndex(network.vertices, bits=5)
    id_by_node = {row.node: row.id for row in vertex_index.nodes.frame.collect()}
    indexed_edges = vertex_index.translate(network.routes.frame).collect()
    assert (
        sorted((id_by_node[row.src], id_by_node[row.dst]) for row in indexed_edges)
        == edges
    )


def test_pagerank_handles_parallel_edge_self_loop_source_and_sink(spark):
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (3, 4), (5, 1)]
    ranks = [
        row.pagerank
        for row in pagerank(make_network(spark, edges)).orderBy("id").collect()
    ]
    assert ranks == pytest.approx(
        [1.019702, 1.144555, 1.774887, 0.786496, 0.274360], abs=1e-6
    )


def test_converged_pagerank_is_within_tolerance_far_from_hub(spark):
    edges = [
        *((spoke, 0) for spoke in range(100, 400)),
        *path(0, 30),
        *random_edges(20, 10),
    ]
    ranks = {
        row.id: row.pagerank
        for row in converged_pagerank(make_network(spark, edges)).collect()
    }
    assert ranks == pytest.approx(brute_force.pagerank(edges, 300), rel=0.001)


def test_personalized_pagerank_is_empty_for_unknown_source(spark):
    assert personalized_pagerank(
        make_network(spark, path(0, 3)), 9, iterations=1
    ).isEmpty()


def test_hop_distances_match_bfs_on_high_diameter_graph(spark):
    edges = [
        *random_edges(20, 60),
        *path(0, 500),
        *brute_force.reverse_edges(path(0, 200)),
        *((vertex + 2, vertex) for vertex in range(200, 400, 2)),
        *[(90, 130), (300, 250), (600, 450), (700, 701)],
    ]
    hops_from_source = brute_force.bfs_distances(brute_force.build_adjacency(edges), 0)
    hops_to_source = brute_force.bfs_distances(
        brute_force.build_adjacency(brute_force.reverse_edges(edges)), 0
    )
    expected = [
        (v, hops_from_source.get(v), hops_to_source.get(v))
        for v in brute_force.get_vertices(edges)
    ]
    result_df = distances.hop_distances(make_network(spark, edges), 0)
    assert collect_sorted_rows(result_df) == sorted(expected, key=repr)


def make_diamond_chain(num_diamonds: int) -> list:
    """Return the edges of a diamond chain from 0 to 3 * num_diamonds, with two paths per diamond."""
    return [
        edge
        for start in range(0, 3 * num_diamonds, 3)
        for middle in (start + 1, start + 2)
        for edge in ((start, middle), (middle, start + 3))
    ]


def layers(num_layers: int, width: int) -> list:
    """Return edges from 0 to 1 through fully connected layers whose IDs start at 100, 200, etc."""
    layer_vertices = [
        [0],
        *(range(100 * n, 100 * n + width) for n in range(1, num_layers + 1)),
        [1],
    ]
    return [edge for pair in pairwise(layer_vertices) for edge in product(*pair)]


def test_shortest_path_search_stops_when_target_is_reached(spark, tmp_path):
    with checkpoint_folder(str(tmp_path)):
        assert (
            shortest_paths(make_network(spark, path(0, 9)), "id = 0", "id = 1").count()
            == 1
        )
    assert (
        spark.read.parquet(f"{tmp_path}/*/reached-*/*").agg(F.max("id")).head()[0] == 1
    )


@pytest.mark.parametrize(
    ("targets", "max_hops", "paths", "hops"),
    [
        ("id >= 9", 8, 8, 6),
        ("id = 9", 5, 0, None),
        ("id < 5", 0, 1, 0),
        ("id = 0", -1, 0, None),
    ],
)
def test_shortest_paths_respect_max_hops(spark, targets, max_hops, paths, hops):
    rows = shortest_paths(
        make_network(spark, make_diamond_chain(4)), "id = 0", targets, max_hops
    ).collect()
    assert len(rows) == len({tuple(row.vertices) for row in rows}) == paths
    assert all(row.hops == hops == len(row.vertices) - 1 for row in rows)


def test_shortest_paths_select_endpoints_by_attribute(spark):
    graph = Graph.from_records(
        create_literal_table(spark, "src int, dst int", [*path(0, 3), (1, 2)])
    )
    vertices = graph.vertices.withColumn(
        "zone", F.expr("array('hill', 'a', 'b', 'port')[id]")
    )
    result_df = shortest_paths(
        Graph(vertices, graph.edges).network(), "zone = 'hill'", "zone = 'port'"
    )
    assert collect_sorted_rows(result_df) == [(3, [0, 1, 2, 3], [1, 2, 1])]


def test_path_requests_apply_max_hops_per_request(spark):
    requests_df = create_literal_table(
        spark,
        "request_id int, from_station int, to_station int, max_hops int",
        [
            (1, 0, 18, 12),
            (2, 0, 18, 11),
            (3, 0, 6, None),
            (4, 3, 15, 50),
            (5, 18, 0, 50),
        ],
    )
    result_df = answer_path_requests(
        make_network(spark, make_diamond_chain(6) * 2), requests_df
    )
    assert collect_sorted_rows(result_df) == [
        (1, 12, 64),
        (2, None, 0),
        (3, 4, 4),
        (4, 8, 16),
        (5, None, 0),
    ]


def test_shortest_paths_return_first_n_without_enumerating_all(spark):
    result_df = shortest_paths(
        make_network(spark, layers(7, 40)), "id = 0", "id = 1", 8, first=2
    )
    prefix = [0, *range(100, 700, 100)]
    assert [row.vertices for row in result_df.collect()] == [
        [*prefix, 700, 1],
        [*prefix, 701, 1],
    ]


def test_path_counts_are_exact_beyond_bigint_range_and_null_beyond_38_digits(spark):
    schema = "request_id int, from_station int, to_station int, max_hops int"
    requests_df = create_literal_table(spark, schema, [(1, 0, 1200, 99), (2, 0, 1, 99)])
    result_df = answer_path_requests(make_network(spark, layers(21, 99)), requests_df)
    assert collect_sorted_rows(result_df) == [(1, 12, 99**11), (2, 22, None)]


def test_cycle_counts_are_exact_beyond_bigint_range(spark):
    routes_df = create_literal_table(
        spark, "src int, dst int, n_trips long", [(1, 1, 2_100_001)]
    )
    assert collect_sorted_rows(cycles(store(routes_df, "routes"))) == [
        (1, 1, 1, 2_100_001**3)
    ]


def test_label_propagation_separates_two_cliques_joined_by_one_edge(spark):
    clique_edges = [(a, b) for a in range(10) for b in range(a) if a // 5 == b // 5]
    result_df = label_propagation(
        make_network(spark, [*clique_edges, (4, 9), (20, 20)]), iterations=6
    )
    assert sorted(collect_sorted_rows(result_df)) == [
        *((v, v // 5 * 5, 5) for v in range(10)),
        (20, 20, 1),
    ]
