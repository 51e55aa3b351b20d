"""PageRank over weighted routes.

Each iteration updates all ranks synchronously:

    r(v) = reset + (1 - reset) * sum over edges u -> v of r(u) / out_degree(u)

Parallel edges and self-loops are counted. The rank of dangling vertices (those with no outgoing
edges) is not redistributed; instead, ranks are normalised once at the end. Results have the columns
`id, in_degree, out_degree, pagerank`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.operators.graph.core import Network
from wayfold.operators.graph.messaging import VertexIndex, SendMessages, sending_along
from wayfold.operators.skew import lookup
from wayfold.scratch import MaterialisedFrame, IterationCheckpointer, store

# Conventional defaults for the probability of jumping to a random vertex and the iteration count.
RESET_PROBABILITY = 0.15
ITERATIONS = 10

_CHECKPOINT_INTERVAL = 10
# Relative rank changes this small are floating-point noise and would never converge to zero.
_ROUNDING_TOLERANCE = 1e-12


def pagerank(
    network: Network, iterations: int = ITERATIONS, reset: float = RESET_PROBABILITY
) -> DataFrame:
    """Run fixed-iteration PageRank from initial ranks of 1. The ranks sum to the vertex count."""
    nodes, ranks = _run_fixed_iterations(network, F.lit(1.0), iterations, reset)
    return _normalise_ranks(nodes, ranks, nodes.rows)


def pagerank_per_period(
    records: DataFrame,
    period: str,
    iterations: int = ITERATIONS,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Return `period, id, pagerank, previous_pagerank`, treating each period as a separate graph.

    Vertices are keyed by (period, id), so all periods are ranked in the same iterations.
    """

    def build_vertex_key(endpoint: str) -> Column:
        return F.when(
            F.col(endpoint).isNotNull(), F.struct(period, F.col(endpoint).alias("id"))
        )

    keyed_records = records.withColumns(
        {endpoint: build_vertex_key(endpoint) for endpoint in ("src", "dst")}
    )
    nodes, ranks = _run_fixed_iterations(
        Network.from_records(keyed_records), F.lit(1.0), iterations, reset
    )
    ranked = _attach_vertex_ids(nodes, ranks).select("id.*", "rank")
    scale_factors = ranked.groupBy(period).agg(
        (F.count("*") / F.sum("rank")).alias("scale")
    )
    periods = (
        records.agg(F.sort_array(F.collect_set(period)).alias("calendar"))
        .select(F.posexplode("calendar").alias("position", period))
        .join(scale_factors, period)
    )
    previous_period_window = (
        Window.partitionBy("id").orderBy("position").rangeBetween(-1, -1)
    )
    return (
        lookup(ranked, store(periods, "periods"), [period])
        .withColumn("pagerank", F.col("rank") * F.col("scale"))
        .withColumn("previous_pagerank", F.max("pagerank").over(previous_period_window))
        .select(period, "id", "pagerank", "previous_pagerank")
    )


def personalized_pagerank(
    network: Network,
    source: str,
    iterations: int = ITERATIONS,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Run PageRank with all rank starting at and resetting to `source`.

    The ranks sum to 1. The result is empty if `source` is not in the graph.
    """
    initial_rank = (F.col("id") == source).cast("double")
    return _normalise_ranks(
        *_run_fixed_iterations(network, initial_rank, iterations, reset), 1.0
    )


def converged_pagerank(
    network: Network, tolerance: float = 0.001, reset: float = RESET_PROBABILITY
) -> DataFrame:
    """Run PageRank until every rank is within the relative `tolerance` of its limit.

    The remaining error is the last change propagated through all later iterations. Propagating
    `reset` the same way gives the true ranks, and propagating `reset * (1 + inflow)` gives at most
    twice those, where a vertex's inflow is the sum of its incoming link weights (`share`). So once
    no change exceeds a given fraction of that term, no rank has a relative error above twice that
    fraction. Hubs have a large inflow, so they need not converge to more digits than other
    vertices. Half of the tolerance is reserved for the final normalisation.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    convergence_threshold = reset / 2 * tolerance / (2 + tolerance)
    nodes, links, ranks = _initialise_pagerank(network, F.lit(1.0), reset)
    checkpointer = IterationCheckpointer("ranks")
    with sending_along(links) as send:
        ranks = _iterate(ranks, send, checkpointer, _CHECKPOINT_INTERVAL)
        while ranks.rows and ranks.metrics["change"] > convergence_threshold:
            ranks = _iterate(ranks, send, checkpointer, _CHECKPOINT_INTERVAL)
    return _normalise_ranks(nodes, ranks, nodes.rows)


def _run_fixed_iterations(
    network: Network, initial_rank: Column, iterations: int, reset: float
) -> tuple[MaterialisedFrame, MaterialisedFrame]:
    if iterations < 1:
        raise ValueError(f"iterations must be positive, not {iterations}")
    nodes, links, ranks = _initialise_pagerank(network, initial_rank, reset)
    checkpointer = IterationCheckpointer("ranks")
    with sending_along(links) as send:
        for completed in range(0, iterations, _CHECKPOINT_INTERVAL):
            ranks = _iterate(
                ranks,
                send,
                checkpointer,
                min(_CHECKPOINT_INTERVAL, iterations - completed),
            )
    return nodes, ranks


def _initialise_pagerank(
    network: Network, initial_rank: Column, reset: float
) -> tuple[MaterialisedFrame, MaterialisedFrame, MaterialisedFrame]:
    """Return the nodes, links and initial ranks. Each link contributes `base + share * rank`."""
    if not 0 < reset <= 1:
        raise ValueError(f"reset must be above 0 and at most 1, not {reset}")
    index = VertexIndex(network.degrees())
    nodes = index.nodes
    routes = lookup(
        network.routes.frame, nodes.select_expr("id AS src", "out_degree"), ["src"]
    )
    weight = (1 - reset) * (F.col("n_trips") / F.col("out_degree"))
    route_links = index.translate(routes).select(
        "src", "dst", F.lit(0.0).alias("base"), weight.alias("share")
    )
    self_loops = nodes.frame.select("node", "node", initial_rank * reset, F.lit(0.0))
    links = store(route_links.union(self_loops), "links")
    return (
        nodes,
        links,
        nodes.select(F.col("node").alias("src"), initial_rank.alias("rank")),
    )


def _iterate(
    ranks: MaterialisedFrame,
    send: SendMessages,
    checkpointer: IterationCheckpointer,
    iterations: int,
) -> MaterialisedFrame:
    target = F.expr("dst AS src")
    rank = F.expr("sum(base + share * rank) AS rank")
    previous_rank = F.expr("max(if(src = dst, rank, NULL)) AS previous")
    inflow = F.expr("sum(share) AS inflow")
    state = ranks.frame
    for _ in range(iterations):
        state = send(state).groupBy(target).agg(rank, previous_rank, inflow)
    delta = F.abs(F.col("rank") - F.col("previous")) - _ROUNDING_TOLERANCE * F.col(
        "rank"
    )
    max_delta = F.max(delta / (1 + F.col("inflow")))
    return checkpointer.store(state, total=F.sum("rank"), change=max_delta)


def _attach_vertex_ids(nodes: MaterialisedFrame, ranks: MaterialisedFrame) -> DataFrame:
    return nodes.frame.join(ranks.frame.selectExpr("src AS node", "rank"), "node")


def _normalise_ranks(
    nodes: MaterialisedFrame, ranks: MaterialisedFrame, target_total: float
) -> DataFrame:
    total = ranks.metrics["total"]
    scale = target_total / total if total else 0.0
    normalised = _attach_vertex_ids(nodes, ranks).select(
        "id", "in_degree", "out_degree", (F.col("rank") * scale).alias("pagerank")
    )
    return normalised if total else normalised.limit(0)
