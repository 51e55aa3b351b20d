"""Motif finding: match a pattern against a graph's edges, preserving all attributes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold import settings
from wayfold.operators.graph.core import Graph
from wayfold.operators.graph.pattern import (
    Pattern,
    Step,
    self_loop_condition,
    alias_endpoints,
    get_common_columns,
)
from wayfold.operators.graph.route_motifs import match_routes
from wayfold.operators.ranking import with_group_row_number
from wayfold.operators.skew import join_many_to_many, lookup, split_large_groups
from wayfold.scratch import MaterialisedFrame, store

_EDGES_PER_BUNDLE = 32


def find(graph: Graph, pattern: Pattern, drop_copies: bool = False) -> DataFrame:
    """Return all matches, with one struct column of attributes per named vertex and edge.

    Spark pushes filters on the result down into the matching. With `drop_copies`, edges are
    deduplicated on all columns.

    Edges are grouped by the `pattern.same` attributes. Small groups are matched within their
    partition after a single shuffle. Large groups are matched at route level first, and only the
    matching routes are expanded into their parallel edges.
    """

    def maybe_deduplicate(edges: DataFrame) -> DataFrame:
        return edges.distinct() if drop_copies else edges

    small_groups = None
    large_groups = maybe_deduplicate(graph.edges)
    if pattern.same:
        small_groups, large_groups = split_by_group_size(
            graph.edges, pattern.same, maybe_deduplicate
        )
    match_dfs = []
    if small_groups is not None:
        match_dfs.append(match_small_groups(maybe_deduplicate(small_groups), pattern))
    if large_groups is not None:
        match_dfs.append(_match_large_groups(large_groups, pattern))
    matches = reduce(DataFrame.unionByName, match_dfs)
    matches = _attach_vertices(matches, graph.vertices, pattern.vertex_names)
    return matches.select(
        *dict.fromkeys(name for step in pattern.steps for name in step)
    )


def split_by_group_size(
    edges: DataFrame, keys: Sequence[str], deduplicate: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame | None]:
    """Split edges into groups small enough for `match_small_groups` and large groups (or None).

    A group may be large only because of duplicate edges, so large groups are recounted after
    applying `deduplicate`. They are materialised because they are read several times. Small groups
    are partitioned by `keys`, so later per-group operations can reuse that partitioning.
    """
    max_rows = settings.get_small_group_max_rows(edges.sparkSession)
    small_groups, large_groups = split_large_groups(
        edges.dropna(subset=list(keys)), keys, max_rows
    )
    if large_groups is not None:
        newly_small, large_groups = split_large_groups(
            store(deduplicate(large_groups), "edges").frame, keys, max_rows
        )
        small_groups = small_groups.unionByName(newly_small)
    return small_groups.repartition(*keys), large_groups


def match_small_groups(edges: DataFrame, pattern: Pattern) -> DataFrame:
    """Find matches within groups of bounded size, returning vertices as ids and edges as structs.

    Each group is aggregated into one row holding an adjacency map, and each pattern step explodes
    the edges of an already bound vertex. Unlike a chain of joins, this never shuffles the partial
    matches, which outnumber the edges.
    """
    group_keys = list(pattern.same)
    bound_vertices = {pattern.steps[0][0]}
    anchors = []
    for source, _, target in pattern.steps:
        anchors.append(source if source in bound_vertices else target)
        bound_vertices |= {source, target}
    is_forward_only = anchors == [source for source, _, _ in pattern.steps]
    vertex_expr = (
        "src" if is_forward_only else "explode(array_distinct(array(src, dst)))"
    )

    matches = (
        edges.selectExpr(*group_keys, f"{vertex_expr} AS _vertex", "struct(*) AS _edge")
        .groupBy(*group_keys, "_vertex")
        .agg(F.expr("collect_list(_edge) AS _edges"))
        .groupBy(*group_keys)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(_vertex, _edges))) AS _edges_at"
            )
        )
        .withColumn(anchors[0], F.explode(F.map_keys("_edges_at")))
    )
    for (source, edge, target), anchor in zip(pattern.steps, anchors):
        matches = matches.withColumn(edge, F.expr(f"explode(_edges_at[`{anchor}`])"))
        for name, endpoint in (
            (source, F.col(edge)["src"]),
            (target, F.col(edge)["dst"]),
        ):
            if name in matches.columns:
                matches = matches.where(F.col(name) == endpoint)
            else:
                matches = matches.withColumn(name, endpoint)
    for source, target in pattern.absent:
        is_forbidden_edge = (
            f"_edge -> _edge.src = `{source}` AND _edge.dst = `{target}`"
        )
        matches = matches.where(
            f"exists(_edges_at[`{source}`], {is_forbidden_edge}) IS NOT TRUE"
        )
    return (
        matches.where(pattern.vertex_condition)
        .where(pattern.edge_condition)
        .drop("_edges_at")
    )


def _match_large_groups(edges: DataFrame, pattern: Pattern) -> DataFrame:
    """Match routes, then expand each match into combinations of parallel edges.

    Each route's edges are split into consecutive bundles. A block combines one bundle per pattern
    step, making it a bounded unit of work that can be assigned to any task.
    """
    route_keys = [*pattern.same, "src", "dst"]
    sort_key = F.col(pattern.rising) if pattern.rising else F.xxhash64(*edges.columns)
    bundles = store(
        with_group_row_number(edges, route_keys, [sort_key], "_place")
        .groupBy(*route_keys, F.expr(f"_place div {_EDGES_PER_BUNDLE} AS _bundle"))
        .agg(
            F.collect_list(F.struct(*edges.columns)).alias("_edges"),
            F.count("*").alias("n_trips"),
            F.min(sort_key).alias("_first"),
            F.max(sort_key).alias("_last"),
        ),
        "bundles",
    )
    bundle_stats = store(bundles.frame.drop("_edges"), "spans")
    matches = blocks = store(
        _build_candidate_blocks(bundle_stats, pattern), "blocks"
    ).frame
    for step in pattern.steps:
        step_bundles = _get_step_bundles(
            bundles, pattern, step, F.col("_edges").alias(step[1])
        )
        matches = lookup(
            matches,
            step_bundles,
            get_common_columns(blocks, step_bundles.frame),
            origin=blocks,
        )
    matches = matches.repartition(
        settings.get_shuffle_partitions(edges.sparkSession), *blocks.columns
    )
    for edge in pattern.edge_names:
        matches = matches.withColumn(edge, F.explode(edge)).drop(f"_{edge}_bundle")
    return matches.where(pattern.edge_condition)


def _build_candidate_blocks(
    bundle_stats: MaterialisedFrame, pattern: Pattern
) -> DataFrame:
    """Return each block's vertices and bundle ids, pruning blocks that cannot satisfy `rising`."""
    routes = bundle_stats.frame.groupBy(*pattern.same, "src", "dst").agg(
        F.sum("n_trips").alias("n_trips")
    )
    blocks = match_routes(store(routes, "routes"), pattern).drop(*pattern.edge_names)
    for step_index, step in enumerate(pattern.steps):
        candidates = _get_step_bundles(bundle_stats, pattern, step, "_first", "_last")
        blocks = join_many_to_many(
            blocks, candidates, get_common_columns(blocks, candidates.frame)
        )
        if pattern.rising and step_index:
            blocks = blocks.where("_reached < _last")
        lower_bound = (
            F.greatest("_reached", "_first") if step_index else F.col("_first")
        )
        blocks = blocks.withColumn("_reached", lower_bound).drop("_first", "_last")
    return blocks.drop("_reached")


def _get_step_bundles(
    bundles: MaterialisedFrame, pattern: Pattern, step: Step, *columns: Column | str
) -> MaterialisedFrame:
    source, edge, target = step
    bundle_id = F.col("_bundle").alias(f"_{edge}_bundle")
    eligible_bundles = bundles.where(self_loop_condition(source, target))
    return eligible_bundles.select(
        *pattern.same, *alias_endpoints(source, target), bundle_id, *columns
    )


def _attach_vertices(
    matches: DataFrame, vertices: DataFrame, names: Sequence[str]
) -> DataFrame:
    if vertices.columns == ["id"]:
        return matches.withColumns(
            {name: F.struct(F.col(name).alias("id")) for name in names}
        )
    materialised = store(vertices, "vertices")
    for name in names:
        attributes = materialised.select(
            F.col("id").alias(name), F.struct("*").alias("_vertex")
        )
        matches = (
            lookup(matches, attributes, [name])
            .drop(name)
            .withColumnRenamed("_vertex", name)
        )
    return matches
