"""Edge aggregations: graph size, busiest routes and per-vertex flow."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.times import parse_time
from wayfold.operators.graph.core import HAS_BOTH_ENDS, Graph
from wayfold.operators.ranking import top_k, top_k_per_group
from wayfold.operators.skew import lookup
from wayfold.scratch import store

# 2 ** 14 buckets give a sketch a standard error of 0.8%.
_SKETCH_PRECISION = 14
_BUCKETS_PER_HEAVY_ROUTE = 16


def compute_graph_counts(records: DataFrame) -> DataFrame:
    """Summarise `src, dst` records in one row of graph size and row reconciliation counts.

    The input is scanned once. Each route is exploded to both endpoints so that every vertex is
    counted, but its metrics are attributed only to the source to avoid double counting.
    """
    routes = records.groupBy("src", "dst").agg(F.count("*").alias("n"))
    metric_exprs = {
        "edges": f"if({HAS_BOTH_ENDS}, n, 0)",
        "trip_rows": "n",
        "incomplete_rows": f"if({HAS_BOTH_ENDS}, 0, n)",
        "routes": f"if({HAS_BOTH_ENDS}, 1, 0)",
        "self_loops": "if(src = dst, n, 0)",
    }
    per_vertex = (
        routes.selectExpr("*", "posexplode(array(src, dst)) AS (side, id)")
        .groupBy("id")
        .agg(
            *(
                F.expr(f"sum(if(side = 0, {expr}, 0)) AS {name}")
                for name, expr in metric_exprs.items()
            )
        )
    )
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_exprs)
    return per_vertex.agg(F.count("id").alias("stations"), *totals)


def get_top_routes(graph: Graph, k: int = 10) -> DataFrame:
    """Return `place, src, dst, n_trips` for the top `k` routes by edge count."""
    return top_k(graph.routes(), [F.desc("n_trips"), "src", "dst"], k)


def get_top_routes_per_vertex(graph: Graph, k: int = 10) -> DataFrame:
    """Return the `k` busiest routes into or out of each vertex, with their `share` of its edges."""
    routes = store(graph.routes(), "routes").frame
    incident_routes = routes.selectExpr(
        "explode(array_distinct(array(src, dst))) AS id", "*"
    )
    totals = incident_routes.groupBy("id").agg(F.sum("n_trips").alias("all_trips"))
    top_routes = top_k_per_group(
        incident_routes, ["id"], [F.desc("n_trips"), "src", "dst"], k
    )
    return top_routes.join(totals, "id").selectExpr(
        "id", "place", "src", "dst", "n_trips", "n_trips / all_trips AS share"
    )


def find_heavy_hitter_routes(
    edges: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find the routes that account for at least 1 / `inverse_support` of all edges.

    Returns `src, dst, n_trips, total_trips`.

    Uses two passes to avoid shuffling every route. The first counts edges in a fixed number of hash
    buckets, giving an upper bound for each route. The second counts only the routes in buckets that
    meet the threshold (Fang et al., Computing Iceberg Queries Efficiently, 1998).
    """
    bucket = F.pmod(
        F.xxhash64("src", "dst"), F.lit(inverse_support * _BUCKETS_PER_HEAVY_ROUTE)
    )
    bucketed = edges.select("src", "dst", bucket.alias("bucket"))
    n_trips = F.count("*").alias("n_trips")
    bucket_counts = store(
        bucketed.groupBy("bucket").agg(n_trips), "buckets", total=F.sum("n_trips")
    )
    total = F.lit(bucket_counts.metrics["total"] or 0).cast("long")
    meets_threshold = F.col("n_trips") * inverse_support >= total
    candidates = lookup(
        bucketed, bucket_counts.where(meets_threshold).select("bucket"), ["bucket"]
    )
    heavy_hitters = candidates.groupBy("src", "dst").agg(n_trips).where(meets_threshold)
    return heavy_hitters.withColumn("total_trips", total)


def compute_station_flow(
    edges: DataFrame, period_col: str, period_fn: Callable[[Column], Column]
) -> DataFrame:
    """Count `arrivals` and `departures` per station `id` and period, such as hour or date.

    An unparseable timestamp drops only the affected arrival or departure, not the whole trip.
    `edges` may be a streaming DataFrame.
    """

    def build_event(station_col: str, time_col: str, is_arrival: bool) -> Column:
        return F.struct(
            F.col(station_col).alias("id"),
            period_fn(parse_time(time_col)).alias(period_col),
            F.lit(is_arrival).alias("arriving"),
        )

    events = F.array(
        build_event("src", "start_time", False), build_event("dst", "end_time", True)
    )
    return (
        edges.select(F.inline(events))
        .where(F.col(period_col).isNotNull())
        .groupBy("id", period_col)
        .agg(
            F.count_if("arriving").alias("arrivals"),
            F.count_if(~F.col("arriving")).alias("departures"),
        )
    )


def estimate_graph_size(records: DataFrame, period_col: str) -> DataFrame:
    """Estimate distinct `stations, routes, bikes` per period, plus a total row with period "all".

    The input is scanned once; the totals are estimated by merging the per-period sketches.
    """

    def build_sketch(*columns: str) -> Column:
        all_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        return F.hll_sketch_agg(
            F.when(all_not_null, F.xxhash64(*columns)), _SKETCH_PRECISION
        )

    sketches = {
        "stations": F.hll_union(build_sketch("src"), build_sketch("dst")),
        "routes": build_sketch("src", "dst"),
        "bikes": build_sketch("bike_id"),
    }
    per_period = records.groupBy(F.col(period_col).alias("period")).agg(
        F.count("*").alias("trip_rows"),
        *(column.alias(name) for name, column in sketches.items()),
    )
    period_sketches = store(per_period, "sketches").frame
    overall_sketches = period_sketches.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("trip_rows"), F.lit(0)).alias("trip_rows"),
        *(F.hll_union_agg(name).alias(name) for name in sketches),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in sketches}
    return period_sketches.union(overall_sketches).withColumns(estimates)
