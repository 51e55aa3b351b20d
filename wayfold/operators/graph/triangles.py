"""Triangle enumeration from each triangle's lowest-degree vertex (Suri and Vassilvitskii, 2011).

A naive self-join would pair every route into a hub with every route out of it. Instead, a vertex
forms wedges (two-edge paths) only with neighbours that rank above it by degree. Hubs therefore
generate almost none, and the work is O(m ** 1.5) for m routes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold import settings
from wayfold.operators.graph.core import explode_endpoints
from wayfold.operators.skew import (
    SaltCounts,
    join_many_to_many,
    lookup,
    lookup_endpoints,
    salted_join,
)
from wayfold.scratch import MaterialisedFrame, store

CORNERS = ("x", "y", "z")


def build_vertex_pairs(routes: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate both directions of each route into one row with `src <= dst`.

    `onward` and `back` hold the trip counts in each direction. `routes` has `src, dst, n_trips` and
    may contain duplicate routes. Each combination of `group_keys` values is a separate graph.
    """
    endpoints = F.expr("least(src, dst) AS src"), F.expr("greatest(src, dst) AS dst")
    return routes.groupBy(*group_keys, *endpoints).agg(
        F.expr("sum(if(src <= dst, n_trips, 0L)) AS onward"),
        F.expr("sum(if(src >= dst, n_trips, 0L)) AS back"),
    )


def find_triangles(routes: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per triangle, with its vertices `x, y, z` in no particular order.

    `xy, yx, xz, zx, yz, zy` count the trips in each direction, 0 if none. Degenerate triangles are
    included: a vertex with a self-loop may appear as both `x` and `y`, or as all three vertices.
    """
    oriented_edges = _orient_edges_by_degree(
        store(build_vertex_pairs(routes, group_keys), "pairs"), group_keys
    )
    with_self_loop = oriented_edges.frame.selectExpr(
        *group_keys,
        "stack(2, low, high, low_loops, up, down, "
        "high, low, if(low = high, 0L, high_loops), down, up) AS (x, z, xy, xz, zx)",
    ).where("xy > 0")
    degenerate_triangles = with_self_loop.selectExpr(
        "*", "x AS y", "xy AS yx", "xz AS yz", "zx AS zy"
    )
    return _find_proper_triangles(
        oriented_edges.where("low != high"), group_keys
    ).unionByName(degenerate_triangles)


def compute_clustering_coefficients(routes: DataFrame) -> DataFrame:
    """Return `id, neighbours, triangles, clustering` for each vertex with at least one neighbour.

    `clustering` is the local clustering coefficient: the fraction of neighbour pairs that are
    connected, or null for a single neighbour. Direction, parallel edges and self-loops are ignored.
    """
    pairs = store(build_vertex_pairs(routes.where("src != dst")), "pairs")
    triangle_vertices = _find_proper_triangles(
        _orient_edges_by_degree(pairs, ()), ()
    ).selectExpr("explode(array(x, y, z))", "true")
    return (
        explode_endpoints(pairs.frame, F.lit(False).alias("is_corner"))
        .union(triangle_vertices)
        .groupBy("id")
        .agg(
            F.count_if(~F.col("is_corner")).alias("neighbours"),
            F.count_if("is_corner").alias("triangles"),
        )
        .selectExpr(
            "*",
            "try_divide(triangles, neighbours / 2 * (neighbours - 1)) AS clustering",
        )
    )


def _orient_edges_by_degree(
    pairs: MaterialisedFrame, group_keys: Sequence[str]
) -> MaterialisedFrame:
    """Orient each pair from its lower-degree endpoint, `low`, to the other endpoint, `high`.

    `up` counts the trips from `low` to `high`, and `down` counts the reverse.
    """
    vertices = (
        explode_endpoints(
            pairs.frame, *group_keys, F.expr("if(src = dst, onward, 0L) AS loops")
        )
        .groupBy(*group_keys, "id")
        .agg(F.count("*").alias("degree"), F.max("loops").alias("loops"))
    )
    column_mapping = {
        ("low", "high"): ("src", "dst"),
        ("low_degree", "high_degree"): ("src_degree", "dst_degree"),
        ("low_loops", "high_loops"): ("src_loops", "dst_loops"),
        ("up", "down"): ("onward", "back"),
    }
    columns = []
    for (low_col, high_col), (src_col, dst_col) in column_mapping.items():
        columns.append(
            f"if(src_degree <= dst_degree, {src_col}, {dst_col}) AS {low_col}"
        )
        columns.append(
            f"if(src_degree <= dst_degree, {dst_col}, {src_col}) AS {high_col}"
        )
    pairs_with_degrees = lookup_endpoints(pairs.frame, store(vertices, "degrees"), "id")
    return store(pairs_with_degrees.selectExpr(*group_keys, *columns), "sides")


def _find_proper_triangles(
    oriented_edges: MaterialisedFrame, group_keys: Sequence[str]
) -> DataFrame:
    def alias_edges(low: str, high: str, degree_sql: str) -> MaterialisedFrame:
        columns = (
            f"low AS {low}",
            f"high AS {high}",
            f"up AS {low}{high}",
            f"down AS {high}{low}",
        )
        return oriented_edges.select_expr(*group_keys, *columns, degree_sql)

    xy_edges = alias_edges("x", "y", "high_degree AS y_degree")
    xz_edges = alias_edges("x", "z", "high_degree AS z_degree")
    wedges = join_many_to_many(xy_edges, xz_edges, [*group_keys, "x"]).where(
        "y_degree < z_degree OR (y_degree = z_degree AND y < z)"
    )
    closing_edges = alias_edges("y", "z", "low_degree AS y_degree")
    join_keys = [*group_keys, "y", "z", "y_degree"]
    if closing_edges.fits_broadcast:
        triangles = lookup(wedges, closing_edges, join_keys)
    else:
        # Two hubs have up to one wedge per common neighbour, so the smaller degree bounds the skew.
        num_salts = F.ceil(
            F.col("y_degree") / settings.hot_key_rows(wedges.sparkSession)
        )
        triangles = salted_join(
            wedges, closing_edges.frame, join_keys, left_parts=SaltCounts(num_salts)
        )
    return triangles.drop("y_degree", "z_degree")
