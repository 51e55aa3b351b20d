"""Measure the impact of removing vertices on the rest of the graph."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.components import weak_components
from wayfold.operators.graph.core import Network
from wayfold.operators.graph.distances import hop_distances
from wayfold.operators.graph.pagerank import ITERATIONS, RESET_PROBABILITY, pagerank
from wayfold.operators.graph.paths import MAX_HOPS
from wayfold.parallel import run_concurrently


def compute_closure_impact(
    network: Network,
    closed_ids: Sequence[str],
    source_id: str,
    reset_probability: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return each remaining vertex's `trips_lost` and metrics `_before` and `_after` the closure.

    The metrics are `pagerank`, `hops` from `source_id` (null beyond `max_hops`) and `network`, the
    size of the vertex's weakly connected component. Unknown ids in `closed_ids` are ignored.
    """
    spark = network.vertices.sparkSession
    is_open = {
        column: ~F.col(column).isin(list(closed_ids)) for column in ("id", "src", "dst")
    }
    subgraph = Network(
        network.vertices.where(is_open["id"]),
        network.routes.where(is_open["src"] & is_open["dst"]),
    )

    def compute_metrics(graph: Network, suffix: str) -> DataFrame:
        metric_dfs = run_concurrently(
            spark,
            lambda: pagerank(graph, iterations, reset_probability),
            lambda: hop_distances(graph, source_id, both_ways=False, max_hops=max_hops),
            lambda: weak_components(graph),
        )
        return reduce(
            lambda left, right: left.join(right, "id"), metric_dfs
        ).selectExpr(
            "id",
            f"in_degree + out_degree AS degree_{suffix}",
            f"pagerank AS pagerank_{suffix}",
            f"hops_from AS hops_{suffix}",
            f"component_size AS network_{suffix}",
        )

    before, after = run_concurrently(
        spark,
        lambda: compute_metrics(network, "before"),
        lambda: compute_metrics(subgraph, "after"),
    )
    metric_names = "pagerank", "hops", "network"
    return before.join(after, "id").selectExpr(
        "id",
        "degree_before - degree_after AS trips_lost",
        *(
            f"{name}_{suffix}"
            for name in metric_names
            for suffix in ("before", "after")
        ),
    )
