"""Cut vertex (articulation point) detection, based on Tarjan and Vishkin (1985).

Removing each vertex in turn would require one traversal per vertex. Instead, the edges of a single
spanning forest are grouped into biconnected components (blocks), in which any two edges lie on a
common cycle. Removing a vertex splits its component into one part per incident block. Each tree
edge is identified by its child node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.components import weak_components
from wayfold.operators.graph.core import Network
from wayfold.operators.graph.distances import compute_shortest_distances
from wayfold.operators.graph.forests import Forest
from wayfold.operators.graph.messaging import VertexIndex
from wayfold.operators.skew import lookup, lookup_endpoints
from wayfold.scratch import MaterialisedFrame, store


def find_cut_vertices(network: Network) -> DataFrame:
    """Return `id, component_size, pieces, cut_off` for every vertex, treating edges as undirected.

    `pieces` is the number of components that the vertex's component splits into when it is removed.
    `cut_off` is the number of vertices in those components, excluding the single largest.
    """
    index = VertexIndex(network.vertices.select("id"))
    nodes = index.nodes.frame
    routes = index.translate(network.routes.frame.where("src != dst"))
    symmetric_edges = routes.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    edges = store(symmetric_edges.distinct(), "edges")
    forest = Forest(_build_bfs_forest(nodes.select("node"), edges))
    tree = store(forest.in_preorder(), "tree")
    blocks = store(
        tree.frame.join(_find_biconnected_components(forest, tree, edges), "node"),
        "blocks",
    )

    parent_blocks = blocks.select_expr("node AS parent", "block AS parent_block")
    child_block_stats = (
        lookup(blocks.frame, parent_blocks, ["parent"])
        .where("block != parent_block")
        .groupBy("parent", "block")
        .agg(F.sum("size").alias("piece"))
        .groupBy(F.col("parent").alias("node"))
        .agg(
            *map(
                F.expr,
                ("count(*) AS n_below", "sum(piece) AS below", "max(piece) AS largest"),
            )
        )
    )
    return (
        nodes.join(tree.frame, "node")
        .join(child_block_stats, "node", "left")
        .fillna(0, ["n_below", "below", "largest"])
        .withColumn("above", F.expr("component_size - 1 - below"))
        .selectExpr(
            "id",
            "component_size",
            "n_below + if(above > 0, 1, 0) AS pieces",
            "component_size - 1 - greatest(largest, above) AS cut_off",
        )
    )


def _build_bfs_forest(nodes: DataFrame, edges: MaterialisedFrame) -> MaterialisedFrame:
    """Return `node, parent, component_size`. No non-tree edge connects a node to an ancestor."""
    components = store(
        weak_components(Network(nodes.toDF("id"), edges)), "components"
    ).frame
    roots = components.where("id = component").selectExpr("id AS node")
    depths = store(compute_shortest_distances(roots, nodes, edges.frame), "depths")
    parents = (
        lookup_endpoints(edges.frame, depths, "node")
        .where("src_distance < dst_distance")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.min("src").alias("parent"))
    )
    component_sizes = components.selectExpr("id AS node", "component_size")
    return store(component_sizes.join(parents, "node", "left"), "parents")


def _find_biconnected_components(
    forest: Forest, tree: MaterialisedFrame, edges: MaterialisedFrame
) -> DataFrame:
    """Return `node, block` for each node's parent edge. Each root is assigned its own block."""
    annotated_edges = lookup_endpoints(
        edges.frame, tree.select("node", "parent", "place"), "node"
    )
    non_tree_edges = annotated_edges.where(
        "NOT (src_parent <=> dst OR dst_parent <=> src)"
    )
    cross_edges = store(
        non_tree_edges.select("src", "dst", "dst_place"), "crossings"
    ).frame
    positions = tree.frame.select("node", "place").union(
        cross_edges.select("src", "dst_place")
    )
    ranges = positions.groupBy("node").agg(
        F.min("place").alias("low"), F.max("place").alias("high")
    )
    low_high = store(
        forest.over_subtrees(ranges, {"low": F.min, "high": F.max}), "reach"
    ).frame
    # A tree edge shares a cycle with its parent edge if a cross edge leads from the child's subtree
    # to a node outside the parent's subtree.
    bounds = tree.select_expr(
        "node AS parent", "place AS first", "place + size - 1 AS last"
    )
    children = lookup(tree.frame.select("node", "parent"), bounds, ["parent"]).join(
        low_high, "node"
    )
    parent_links = children.where("low < first OR high > last").select("node", "parent")
    auxiliary_edges = store(
        cross_edges.where("src < dst").select("src", "dst").union(parent_links),
        "cycles",
    )
    components = weak_components(
        Network(tree.frame.selectExpr("node AS id"), auxiliary_edges)
    )
    return components.selectExpr("id AS node", "component AS block")
