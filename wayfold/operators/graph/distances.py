"""Shortest distances from source vertices to all others, by hop count or edge length.

Plain breadth-first search (BFS) takes one iteration per hop and covers most of a transport network
in a few iterations. The remainder tends to consist of long, sparse chains. There, low-degree
vertices are replaced with shortcut edges, as in contraction hierarchies (Geisberger et al., 2008),
so the number of iterations is logarithmic in the distance.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.core import Network
from wayfold.operators.graph.messaging import VertexIndex, SendMessages, sending_along
from wayfold.operators.skew import lookup_endpoints
from wayfold.scratch import MaterialisedFrame, IterationCheckpointer, store
from wayfold.sources.tables import create_literal_table

_CHECKPOINT_INTERVAL = 10
_CHECKPOINTS_BEFORE_CONTRACTION = 3
_CONTRACTIONS_PER_CHECKPOINT = 4
_MAX_CONTRACTION_DEGREE = 12
# Virtual node representing all vertices reached by the initial search. No real vertex has this id.
_SUPER_SOURCE = 2**63 - 1


def hop_distances(
    network: Network, source: str, both_ways: bool = True, max_hops: int | None = None
) -> DataFrame:
    """Return `id, hops_from`: the hop distance from `source`, null if not within `max_hops`.

    With `both_ways`, also return `hops_to`, the hop distance back to `source`. The reverse search
    runs in the same iterations, on a transposed copy of the graph where node n is encoded as ~n.
    """
    index = VertexIndex(network.vertices.select("id"))
    nodes = index.nodes.frame
    edges = index.translate(network.routes.frame.where("src != dst"))
    self_loops = nodes.selectExpr("node", "node", "0")
    links = edges.selectExpr("src", "dst", "1 AS length").union(self_loops)
    sources = nodes.where(F.col("id") == source).selectExpr("node AS src")
    agg_exprs = [F.expr("min(if(src >= 0, hops, NULL)) AS hops_from")]
    if both_ways:
        links = links.selectExpr(
            "stack(2, src, dst, ~dst, ~src) AS (src, dst)", "length"
        )
        sources = sources.selectExpr("stack(2, src, ~src) AS src")
        agg_exprs.append(F.expr("min(if(src < 0, hops, NULL)) AS hops_to"))

    links = store(links, "links")
    state = sources.selectExpr("src", "0 AS hops", "true AS fresh")
    reached = (
        _search_until_converged(links, state)
        if max_hops is None
        else _search_within_hops(links, state, max_hops)
    )
    distances = reached.groupBy(F.expr("greatest(src, ~src) AS node")).agg(*agg_exprs)
    return nodes.join(distances, "node", "left").drop("node")


def compute_shortest_distances(
    sources: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return `node, distance` from the nearest source for each reachable indexed node.

    Edges are weighted by `length`, which must be non-negative, or by 1 if that column is missing.
    """
    weighted = "length" in edges.columns
    links = edges.where("src != dst").selectExpr(
        "src", "dst", "length" if weighted else "1 AS length"
    )
    links = store(links.union(nodes.selectExpr("node", "node", "0")), "links")
    state = sources.selectExpr("node AS src", "0 AS hops", "true AS fresh")
    return _search_until_converged(links, state, weighted).selectExpr(
        "src AS node", "hops AS distance"
    )


def _search_within_hops(
    links: MaterialisedFrame, state: DataFrame, max_hops: int
) -> DataFrame:
    checkpointer = IterationCheckpointer("distances")
    with sending_along(links) as send:
        for completed in range(0, max_hops, _CHECKPOINT_INTERVAL):
            reached = _relax(
                state,
                send,
                checkpointer,
                min(_CHECKPOINT_INTERVAL, max_hops - completed),
            )
            state = reached.frame
            if not reached.metrics["fresh"]:
                break
    return state


def _search_until_converged(
    links: MaterialisedFrame, state: DataFrame, weighted: bool = False
) -> DataFrame:
    checkpointer = IterationCheckpointer("distances")
    with sending_along(links) as send:
        for _ in range(_CHECKPOINTS_BEFORE_CONTRACTION):
            reached = _relax(state, send, checkpointer)
            state = reached.frame
            if not reached.metrics["fresh"]:
                return state
    if not weighted:
        return state.union(_search_unreached(links, reached))
    # A path with more edges may still be shorter, so use the current distances only as shortcuts.
    shortcuts = state.selectExpr(str(_SUPER_SOURCE), "src", "hops", "false")
    return _search_with_contraction(
        links.frame.selectExpr("*", "src = dst AS final").union(shortcuts)
    )


def _relax(
    state: DataFrame,
    send: SendMessages,
    checkpointer: IterationCheckpointer,
    iterations: int = _CHECKPOINT_INTERVAL,
) -> MaterialisedFrame:
    """Relax edges for `iterations` rounds, propagating only newly improved (`fresh`) distances."""
    target = F.expr("dst AS src")
    hops = F.expr("min(hops + length) AS hops")
    is_improved = F.expr(
        "NOT min(hops + length) <=> min(if(src = dst, hops, NULL)) AS fresh"
    )
    for _ in range(iterations):
        state = (
            send(state)
            .where("fresh OR src = dst")
            .groupBy(target)
            .agg(hops, is_improved)
        )
    return checkpointer.store(state, fresh=F.count_if("fresh"))


def _search_unreached(
    links: MaterialisedFrame, reached: MaterialisedFrame
) -> DataFrame:
    """Compute distances for the vertices that are not in `reached`."""
    remaining_links = lookup_endpoints(
        links.frame, reached.select_expr("src AS node", "hops"), "node", "left"
    )
    remaining_links = remaining_links.where("dst_hops IS NULL").selectExpr(
        f"if(src_hops IS NULL, src, {_SUPER_SOURCE}) AS src",
        "dst",
        "coalesce(src_hops, 0) + length AS length",
        "src = dst AS final",
    )
    return _search_with_contraction(remaining_links)


def _search_with_contraction(remaining_links: DataFrame) -> DataFrame:
    """Compute distances from `_SUPER_SOURCE` over links with columns `src, dst, length, final`."""
    spark = remaining_links.sparkSession
    source = create_literal_table(spark, "src bigint, hops int", [(_SUPER_SOURCE, 0)])
    links = store(
        remaining_links.union(source.selectExpr("src", "src", "0", "true")), "links"
    )
    state, seeds = source, count()
    state_checkpointer = IterationCheckpointer("distances")
    link_checkpointer = IterationCheckpointer("links")
    while True:
        for _ in range(_CONTRACTIONS_PER_CHECKPOINT):
            links = link_checkpointer.store(
                _contract_vertices(links.frame, next(seeds))
            )
        with sending_along(links) as send:
            distances = _relax(
                state.withColumn("fresh", F.lit(True)), send, state_checkpointer
            )
        state = distances.frame
        if not distances.metrics["fresh"]:
            return state.where(F.col("src") != _SUPER_SOURCE)


def _contract_vertices(links: DataFrame, seed: int) -> DataFrame:
    """Replace paths through an independent set of low-degree vertices with shortcut edges.

    A contracted vertex keeps its incoming edges, marked `final`, so its distance is still computed.
    """
    active_edges = links.where("NOT final")
    independent_set = (
        active_edges.selectExpr("stack(2, src, dst, dst, src) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            F.expr("count(*) AS edges"),
            F.expr(f"min(xxhash64({seed}, neighbour)) AS rival"),
        )
        .where(f"edges <= {_MAX_CONTRACTION_DEGREE} AND xxhash64({seed}, node) < rival")
        .where(F.col("node") != _SUPER_SOURCE)
        .selectExpr("node", "true AS chosen")
    )
    flagged_edges = lookup_endpoints(
        active_edges, store(independent_set, "bypassed"), "node", "left"
    )
    incoming = flagged_edges.where("dst_chosen").selectExpr(
        "src", "dst AS via", "length AS first"
    )
    outgoing = flagged_edges.where("src_chosen").selectExpr(
        "src AS via", "dst", "length AS second"
    )
    shortcuts = incoming.join(outgoing, "via").where("src != dst")
    retained_edges = flagged_edges.where("src_chosen IS NULL")
    return (
        retained_edges.selectExpr(
            "src", "dst", "dst_chosen IS NOT NULL AS final", "length"
        )
        .union(shortcuts.selectExpr("src", "dst", "false", "first + second"))
        .groupBy("src", "dst", "final")
        .agg(F.min("length").alias("length"))
        .unionByName(links.where("final"))
    )
