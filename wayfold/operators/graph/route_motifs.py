"""Motif matching on routes, with parallel edges aggregated into counts rather than enumerated."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.pattern import (
    CYCLE,
    SHORTCUT,
    Pattern,
    Step,
    self_loop_condition,
    alias_endpoints,
    get_common_columns,
)
from wayfold.operators.graph.triangles import (
    CORNERS,
    find_triangles,
    build_vertex_pairs,
)
from wayfold.operators.skew import join_many_to_many, lookup
from wayfold.scratch import MaterialisedFrame


def match_routes(routes: MaterialisedFrame, pattern: Pattern) -> DataFrame:
    """Match `pattern` against routes with columns `src, dst, n_trips`.

    In the result, vertex columns hold ids and edge columns hold trip counts. If the pattern
    contains a triangle, it is matched first, because triangles can be found without expanding
    paths through hubs. Routes are unordered, so `rising` is ignored.
    """

    def select_routes(source: str, target: str, *columns: Column) -> MaterialisedFrame:
        filtered = routes.where(self_loop_condition(source, target))
        return filtered.select(
            *pattern.same, *alias_endpoints(source, target), *columns
        )

    def select_trip_counts(source: str, edge: str, target: str) -> MaterialisedFrame:
        return select_routes(source, target, F.col("n_trips").alias(edge))

    initial_steps = next(
        filter(_is_triangle, combinations(pattern.steps, 3)), pattern.steps[:1]
    )
    if len(initial_steps) == 3:
        matches = _match_triangle(routes, Pattern(initial_steps, same=pattern.same))
    else:
        matches = select_trip_counts(*initial_steps[0]).frame
    remaining = [step for step in pattern.steps if step not in initial_steps]
    while remaining:
        # Join steps with both endpoints bound first, since they filter matches without fan-out.
        step = max(
            remaining, key=lambda s: sum(name in matches.columns for name in s[::2])
        )
        remaining.remove(step)
        candidates = select_trip_counts(*step)
        matches = join_many_to_many(
            matches, candidates, get_common_columns(matches, candidates.frame)
        )
    for source, target in pattern.absent:
        negated_edges = select_routes(source, target)
        matches = lookup(
            matches, negated_edges, negated_edges.frame.columns, "left_anti"
        )
    return matches.where(pattern.vertex_condition)


def cycles(routes: MaterialisedFrame) -> DataFrame:
    """Return the directed three-edge cycles as `a_id, b_id, c_id, n_matches`.

    `n_matches` counts the trip combinations that form each cycle. It is an exact 38-digit decimal,
    enough for four trillion trips per route.
    """
    match_count_sql = "cast(ab AS decimal(38, 0)) * bc * ca AS n_matches"
    return match_routes(routes, CYCLE).selectExpr(
        "a AS a_id", "b AS b_id", "c AS c_id", match_count_sql
    )


def find_shortcuts(routes: MaterialisedFrame) -> DataFrame:
    """Find direct routes that also have a two-hop path, and count their `stopovers`.

    `best_stopover` maximises the smaller of the two legs' trip counts. Ties go to the smallest id.
    """
    return (
        match_routes(routes.where("src != dst"), SHORTCUT)
        .groupBy(F.expr("a AS src"), F.expr("c AS dst"), F.expr("ac AS n_trips"))
        .agg(
            F.expr("count(*) AS stopovers"),
            F.expr("min(struct(-least(ab, bc) AS scarcity, b)).b AS best_stopover"),
        )
    )


def one_way_routes(edges: DataFrame) -> DataFrame:
    """Return `src, dst, n_trips` for routes with no reverse edge, using a single aggregation."""
    pairs = build_vertex_pairs(edges.selectExpr("src", "dst", "1L AS n_trips"))
    return pairs.where("onward = 0 OR back = 0").selectExpr(
        "if(back = 0, src, dst) AS src",
        "if(back = 0, dst, src) AS dst",
        "onward + back AS n_trips",
    )


def _is_triangle(steps: Sequence[Step]) -> bool:
    undirected_edges = {
        frozenset((source, target)) for source, _, target in steps if source != target
    }
    return len(undirected_edges) == 3 and len(frozenset.union(*undirected_edges)) == 3


def _match_triangle(routes: MaterialisedFrame, pattern: Pattern) -> DataFrame:
    """Match a triangle pattern by testing all six vertex permutations of each triangle."""
    stack_rows = []
    for vertex_cols in permutations(CORNERS):
        col_by_vertex = dict(zip(pattern.vertex_names, vertex_cols))
        count_cols = [
            col_by_vertex[source] + col_by_vertex[target]
            for source, _, target in pattern.steps
        ]
        # Skip permutations that swap identical vertices, as they would produce duplicate matches.
        dedup_conditions = [
            f"{a} != {b}" for a, b in combinations(vertex_cols, 2) if a > b
        ]
        match_condition = " AND ".join(
            [*(f"{count_col} > 0" for count_col in count_cols), *dedup_conditions]
        )
        stack_rows.append(", ".join([match_condition, *vertex_cols, *count_cols]))
    columns = ", ".join(
        f"`{name}`" for name in (*pattern.vertex_names, *pattern.edge_names)
    )
    stack_sql = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (_fits, {columns})"
    )
    candidates = find_triangles(routes.frame, pattern.same).selectExpr(
        *pattern.same, stack_sql
    )
    return candidates.where("_fits").drop("_fits")
