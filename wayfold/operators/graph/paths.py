"""Shortest paths by breadth-first search.

The search keeps one row per visited vertex rather than one per path. Only the frontier (the
vertices reached by the last hop) is expanded, and the search stops as soon as the result is known.
Paths are then reconstructed backwards from the targets, so only those that belong to the result
are built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.core import Network
from wayfold.operators.graph.messaging import sending_along
from wayfold.operators.ranking import top_k_per_group
from wayfold.operators.skew import join_many_to_many, lookup, lookup_endpoints
from wayfold.scratch import (
    MaterialisedFrame,
    IterationCheckpointer,
    store,
    store_result,
)

# Default maximum path length. Callers and individual requests can override it.
MAX_HOPS = 5

_PATH_COUNT_TYPE = "decimal(38, 0)"


def shortest_paths(
    network: Network,
    sources: Column | str,
    targets: Column | str,
    max_hops: int = MAX_HOPS,
    first: int | None = None,
) -> DataFrame:
    """Return all paths of the minimum length from any source to any target, up to `max_hops`.

    `sources` and `targets` are vertex predicates. The result has one row per vertex sequence, with
    `hops`, the ids in `vertices`, and each hop's parallel edge count in `hop_trips`. A vertex that
    matches both predicates is a zero-hop path. If `first` is set, only that many paths are built,
    ordered by `format_path`.
    """
    checkpointer = IterationCheckpointer("reached")

    def checkpoint(state: DataFrame) -> MaterialisedFrame:
        min_target_hops = F.expr("min(if(is_goal, hops, NULL))")
        return checkpointer.store(state, length=min_target_hops, furthest=F.max("hops"))

    # Targets are included in the state from the start, with null `hops` until they are reached.
    initial_hops = F.when(_to_column(sources) & F.lit(max_hops >= 0), 0).alias("hops")
    initial_state = network.vertices.select(
        "id", initial_hops, _to_column(targets).alias("is_goal")
    )
    reached = checkpoint(initial_state.where("hops = 0 OR is_goal"))
    for hops in range(max_hops):
        if reached.metrics["length"] is not None or reached.metrics["furthest"] != hops:
            break
        frontier = reached.where(f"hops = {hops}").select_expr("id AS src")
        outgoing = lookup(network.routes.frame, frontier, ["src"], "left_semi")
        combined = reached.frame.union(
            outgoing.selectExpr("dst", f"{hops + 1}", "false")
        )
        agg_exprs = F.min("hops").alias("hops"), F.max("is_goal").alias("is_goal")
        reached = checkpoint(combined.groupBy("id").agg(*agg_exprs))
    return _reconstruct_paths(network, reached, first)


def format_path(vertices: Column | str) -> Column:
    """Format a path as a readable string of vertex ids separated by " > "."""
    return F.array_join(vertices, " > ")


def answer_path_requests(
    network: Network, requests: DataFrame, default_max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return `request_id, hops, n_paths` per `request_id, from_station, to_station, max_hops` row.

    One search runs per distinct origin. All searches share the same iterations, and each stops once
    its requests are resolved. Paths are counted exactly without being enumerated, as a decimal of
    up to 38 digits; the count is null on overflow. If no path exists within the limit, `hops` is
    null and `n_paths` is 0.
    """
    queries = requests.select(
        "request_id",
        F.col("from_station").alias("origin"),
        F.col("to_station").alias("src"),
        F.coalesce("max_hops", F.lit(default_max_hops)).alias("max_hops"),
    )

    def compute_results() -> DataFrame:
        path_counts = _count_paths(network, queries).select(
            "origin", "src", "hops", "n_paths"
        )
        return lookup(queries, path_counts, ["origin", "src"], "left").selectExpr(
            "request_id",
            "if(hops <= max_hops, hops, NULL) AS hops",
            "if(hops <= max_hops, n_paths, 0) AS n_paths",
        )

    return store_result(requests.sparkSession, "answers", compute_results).frame


def _count_paths(network: Network, queries: DataFrame) -> MaterialisedFrame:
    """Return `origin, src, hops, n_paths` for at least the requested pairs within `max_hops`."""
    state_checkpointer = IterationCheckpointer("reached")
    origin_checkpointer = IterationCheckpointer("searches")

    def merge_and_checkpoint(df: DataFrame, hops: int) -> MaterialisedFrame:
        # Propagate overflow: if any incoming count overflowed to null, the sum must be null too.
        incoming_count = (
            f"if(count(n_paths) = count_if(hops = {hops}), try_sum(n_paths), NULL)"
        )
        previous_count = f"max(if(hops < {hops}, n_paths, NULL))"
        state = df.groupBy("origin", "src").agg(
            F.min("hops").alias("hops"),
            F.expr(
                f"if(min(hops) < {hops}, {previous_count}, {incoming_count}) AS n_paths"
            ),
            F.max("max_hops").alias("max_hops"),
        )
        return state_checkpointer.store(
            state, furthest=F.max("hops"), open=F.count_if(is_pending(hops))
        )

    def is_pending(hops: int) -> Column:
        return F.col("hops").isNull() & (F.col("max_hops") > hops)

    origins = (
        queries.selectExpr("origin AS id")
        .distinct()
        .join(network.vertices, "id", "left_semi")
    )
    sources = origins.selectExpr("id AS origin", "id AS src", "0 AS hops")
    sources = sources.withColumn("n_paths", F.lit(1).cast(_PATH_COUNT_TYPE))
    targets = queries.select("origin", "src", "max_hops").dropna()
    reached, hops = (
        merge_and_checkpoint(sources.unionByName(targets, allowMissingColumns=True), 0),
        0,
    )
    with sending_along(network.routes.select("src", "dst")) as send:
        while reached.metrics["open"] and reached.metrics["furthest"] == hops:
            active_origins = origin_checkpointer.store(
                reached.frame.where(is_pending(hops)).select("origin").distinct()
            )
            frontier = lookup(
                reached.frame.where(f"hops = {hops}"), active_origins, ["origin"]
            )
            hops += 1
            messages = send(frontier).selectExpr(
                "origin", "dst AS src", f"{hops} AS hops", "n_paths"
            )
            reached = merge_and_checkpoint(
                reached.frame.unionByName(messages, allowMissingColumns=True), hops
            )
    return reached


def _to_column(condition: Column | str) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


def _reconstruct_paths(
    network: Network, reached: MaterialisedFrame, first: int | None
) -> DataFrame:
    """Reconstruct paths backwards from the reached targets to the sources."""
    length = reached.metrics["length"]
    sort_key = format_path(F.col("vertices").cast("array<string>"))
    paths = reached.frame.where("is_goal AND hops IS NOT NULL").selectExpr(
        "id AS dst",
        "hops",
        "array(id) AS vertices",
        "cast(array() AS array<bigint>) AS hop_trips",
    )
    if length:
        levels = reached.where(f"hops < {length} OR is_goal").select("id", "hops")
        next_level_routes = lookup_endpoints(network.routes.frame, levels, "id").where(
            "dst_hops = src_hops + 1"
        )
        dag_edges = store(next_level_routes.select("src", "dst", "n_trips"), "steps")
        for _ in range(length):
            paths = join_many_to_many(paths, dag_edges, ["dst"]).selectExpr(
                "src AS dst",
                "hops",
                "array_prepend(vertices, src) AS vertices",
                "array_prepend(hop_trips, n_trips) AS hop_trips",
            )
            if first is not None:
                # For any prefix, only a vertex's top `first` suffixes can appear in the result.
                paths = top_k_per_group(paths, ["dst"], [sort_key], first).drop("place")
    return (
        paths.drop("dst")
        if first is None
        else paths.drop("dst").orderBy(sort_key).limit(first)
    )
