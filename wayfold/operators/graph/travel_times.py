"""Median travel time per route, and shortest paths weighted by travel time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.distances import compute_shortest_distances
from wayfold.operators.graph.messaging import VertexIndex
from wayfold.operators.running import with_running_aggregates
from wayfold.operators.skew import lookup_endpoints
from wayfold.scratch import store

# Larger than any path's hop count, so a single cost orders paths by time and then by hops.
_COST_PER_SECOND = 10**12


def compute_median_route_times(rides: DataFrame) -> DataFrame:
    """Return `src, dst, seconds` with the exact lower median of ride `seconds` for each route."""
    counts = rides.groupBy("src", "dst", F.col("seconds").alias("at")).count()
    histogram = store(counts, "times").frame.selectExpr(
        "*", "count AS quicker", "count AS slower"
    )
    cumulative_counts = with_running_aggregates(
        histogram,
        ["src", "dst"],
        earlier={"quicker": F.sum},
        later={"slower": F.sum},
        sliced=True,
    )
    return (
        cumulative_counts.fillna(0, ["quicker", "slower"])
        .where("quicker < count + slower AND slower <= count + quicker")
        .selectExpr("src", "dst", "at AS seconds")
    )


def find_quickest_paths(
    vertices: DataFrame, routes: DataFrame, source_id: str
) -> DataFrame:
    """Find the quickest path from `source_id` to every vertex.

    Returns `id, seconds, hops, previous_id`; the last three are null for unreachable vertices.
    `routes` must have `src, dst` and non-negative integer `seconds`. Ties are broken by fewest
    hops, then by smallest `previous_id`. There is no limit on path length.
    """
    vertex_index = VertexIndex(vertices.select("id"))
    nodes = vertex_index.nodes.frame
    weight_sql = f"cast(seconds AS decimal(38, 0)) * {_COST_PER_SECOND} + 1 AS length"
    edges = store(
        routes.where("src != dst").selectExpr("src", "dst", weight_sql), "routes"
    ).frame
    distances = compute_shortest_distances(
        nodes.where(F.col("id") == source_id), nodes, vertex_index.translate(edges)
    )
    costs = store(nodes.join(distances, "node", "left").drop("node"), "costs")
    predecessors = (
        lookup_endpoints(edges, costs, "id")
        .where("src_distance + length = dst_distance")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.min("src").alias("previous_id"))
    )
    return costs.frame.join(predecessors, "id", "left").selectExpr(
        "id",
        f"distance div {_COST_PER_SECOND} AS seconds",
        f"int(distance % {_COST_PER_SECOND}) AS hops",
        "previous_id",
    )
