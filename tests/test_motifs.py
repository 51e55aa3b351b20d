"""Test motif matching against a brute-force enumeration of edge combinations."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from wayfold.operators.graph.core import Graph
from wayfold.operators.graph.motifs import find
from wayfold.operators.graph.pattern import CYCLE, SHORTCUT, Pattern
from wayfold.plans.trips.patterns import motif_cycles
from wayfold.sources.tables import create_literal_table, table_path

PATTERNS = {
    "cycle": CYCLE,
    "cycle in order": replace(CYCLE, same=["bike"], rising="n"),
    "shortcut of one bike": replace(SHORTCUT, same=["bike"], different=[("a", "c")]),
    "triangle with a tail": Pattern([("d", "da", "a"), *CYCLE.steps]),
    "open path": Pattern(
        [("a", "ab", "b"), ("b", "bc", "c")], absent=[("a", "c")], same=["bike"]
    ),
    "loop and exit": Pattern([("a", "aa", "a"), ("a", "ab", "b")], absent=[("b", "b")]),
}


def make_graph(spark, edges) -> Graph:
    schema = "n int, src string, dst string, bike int"
    return Graph.from_records(create_literal_table(spark, schema, edges))


def brute_force_matches(edges, pattern: Pattern) -> list[tuple]:
    matches = []
    for candidate in product(edges, repeat=len(pattern.steps)):
        bindings = {}
        is_consistent = all(
            bindings.setdefault(source, src) == src
            and bindings.setdefault(target, dst) == dst
            for (source, _, target), (_, src, dst, _) in zip(pattern.steps, candidate)
        )
        bikes = {bike for *_, bike in candidate}
        if not is_consistent or (pattern.same and (len(bikes) > 1 or None in bikes)):
            continue
        if pattern.rising and any(a[0] >= b[0] for a, b in pairwise(candidate)):
            continue
        routes = {
            (src, dst)
            for _, src, dst, bike in edges
            if not pattern.same or bike in bikes
        }
        if any((bindings[a], bindings[b]) in routes for a, b in pattern.absent):
            continue
        if all(bindings[a] != bindings[b] for a, b in pattern.different):
            matches.append(
                (
                    *map(bindings.get, pattern.vertex_names),
                    *(edge[0] for edge in candidate),
                )
            )
    return sorted(matches, key=repr)


def collect_matches(graph: Graph, pattern: Pattern) -> list[tuple]:
    id_cols = (f"{name}.id" for name in pattern.vertex_names)
    return collect_sorted_rows(
        find(graph, pattern).select(*id_cols, *(f"{e}.n" for e in pattern.edge_names))
    )


@pytest.mark.parametrize("name", PATTERNS)
def test_find_matches_brute_force(any_spark, name):
    rng = random.Random(3)
    bikes = [1] * 12 + [2] * 5 + [None] * 2
    edges = [
        (n, rng.choice("ABCD"), rng.choice("ABCDE"), bike)
        for n, bike in enumerate(bikes)
    ]
    edges.append(edges[0])
    expected = brute_force_matches(edges, PATTERNS[name])
    assert expected
    assert collect_matches(make_graph(any_spark, edges), PATTERNS[name]) == expected


@pytest.mark.parametrize("rising", [None, "n"])
def test_find_returns_all_combinations_of_parallel_edges(spark, rising):
    edges = [(n // 4, *route, 1) for n, route in enumerate(["AB", "AB", "BA"] * 70)]
    pattern = Pattern([("a", "ab", "b"), ("b", "ba", "a")], rising=rising)
    assert collect_matches(make_graph(spark, edges), pattern) == brute_force_matches(
        edges, pattern
    )


def test_out_of_order_combinations_are_pruned_before_expansion(spark):
    edges = [(n, *("AB", "CA", "BC")[n // 10_000], 1) for n in range(30_000)]
    assert find(make_graph(spark, edges), replace(CYCLE, rising="n")).count() == 0


def test_matches_include_vertex_and_edge_attributes(spark):
    graph = make_graph(spark, [(1, "A", "B", 7)])
    enriched_graph = Graph(
        graph.vertices.withColumn("code", F.ascii("id")), graph.edges
    )
    (match,) = find(
        enriched_graph, Pattern([("a", "ride", "b")], same=["bike"])
    ).collect()
    assert match.asDict(recursive=True) == {
        "a": {"id": "A", "code": 65},
        "ride": {"n": 1, "src": "A", "dst": "B", "bike": 7},
        "b": {"id": "B", "code": 66},
    }


@pytest.mark.parametrize(
    "arguments",
    [
        {"steps": []},
        {"steps": [("a", "e", "b"), ("c", "f", "d")]},
        {"steps": [("a", "e", "b"), ("b", "e", "a")]},
        {"steps": [("a", "a", "b")]},
        {"steps": [("a", "e", "b")], "absent": [("b", "c")]},
    ],
)
def test_invalid_patterns_raise_value_error(arguments):
    with pytest.raises(ValueError):
        Pattern(**arguments)


def test_cycle_count_does_not_overflow_int64(spark, tmp_path):
    self_loops = spark.range(2_100_001).selectExpr(
        "'A' start_station_name", "'A' end_station_name"
    )
    self_loops.write.parquet(table_path(str(tmp_path), "trips"))
    assert collect_sorted_rows(motif_cycles(spark, str(tmp_path))) == [
        ("A", "A", "A", 2_100_001**3)
    ]
