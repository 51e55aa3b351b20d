"""Weakly and strongly connected components by iterative graph contraction.

Vertices are assigned numeric ids in random order. Each iteration propagates the minimum ids for a
few hops, merges vertices found to be in the same component, and rebuilds the edges between the
merged vertices. The graph shrinks geometrically, so the first iteration dominates the cost, and
the iteration count for long chains is logarithmic rather than linear in their length. Results
contain `id, component, component_size`, where `component` is the component's smallest vertex id.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.core import Network
from wayfold.operators.graph.messaging import VertexIndex, sending_along
from wayfold.operators.skew import lookup, lookup_endpoints
from wayfold.parallel import run_concurrently
from wayfold.scratch import MaterialisedFrame, checkpoint_folder, store, store_if_large

# Label propagation hops for the first iterations, and for later ones when the graph is small.
_FIRST_WEAK_HOPS = (4,)
_FIRST_STRONG_HOPS = (3, 4, 5)
_LATER_HOPS = 8

# Each label maps to two SQL expressions: its initial value and its aggregate of incoming messages.
_WEAK_LABELS = {
    "root": ("src", "min(root)"),
    "moved": ("true", "min(root) < min(if(src = dst, root, NULL))"),
}
_STRONG_LABELS = {
    # The smallest vertex that can reach this one, and the smallest reachable from it.
    "upstream": ("src", "min(if(along OR src = dst, upstream, NULL))"),
    "downstream": ("src", "min(if(against OR src = dst, downstream, NULL))"),
    # The smallest vertex connected to this one by bidirectional edges.
    "partner": ("src", "min(if(along = against, partner, NULL))"),
    # Whether walks of the current hop count end and start at this vertex. Both hold on a cycle.
    "entered": ("true", "max(along AND entered)"),
    "exited": ("true", "max(against AND exited)"),
    "moved": (
        "true",
        "min(if(along, upstream, NULL)) < min(if(src = dst, upstream, NULL)) OR "
        "min(if(against, downstream, NULL)) < min(if(src = dst, downstream, NULL))",
    ),
}


def weak_components(network: Network, checkpoint_dir: str | None = None) -> DataFrame:
    """Compute weakly connected components, ignoring edge direction."""
    with checkpoint_folder(checkpoint_dir):
        return _compute_weak_components(*_prepare_graph(network))


def strong_components(network: Network, checkpoint_dir: str | None = None) -> DataFrame:
    """Compute exact strongly connected components."""
    with checkpoint_folder(checkpoint_dir):
        return _compute_strong_components(*_prepare_graph(network))


def weak_and_strong_components(
    network: Network, max_iterations: int | None = None
) -> DataFrame:
    """Return `id, weak_component, strong_component, strong_size`, preparing the graph only once.

    `max_iterations` caps the search for strong components, as in `capped_strong_components`.
    """
    nodes, links = _prepare_graph(network)
    weak, strong = run_concurrently(
        nodes.frame.sparkSession,
        lambda: _compute_weak_components(nodes, links).selectExpr(
            "id", "component AS weak_component"
        ),
        lambda: _compute_strong_components(nodes, links, max_iterations).selectExpr(
            "id", "component AS strong_component", "component_size AS strong_size"
        ),
    )
    return weak.join(strong, "id")


def capped_strong_components(network: Network, max_iterations: int = 3) -> DataFrame:
    """Compute strongly connected components in at most `max_iterations` iterations.

    Vertices with `resolved` true have their exact component. Others are reported as singletons.
    """
    return _compute_strong_components(*_prepare_graph(network), max_iterations)


def count_routes_between_components(
    network: Network, components: DataFrame
) -> DataFrame:
    """Return `src_component, dst_component, n_trips, n_routes`, including intra-component pairs."""
    labels = store(components.select("id", "component"), "components")
    return (
        lookup_endpoints(network.routes.frame, labels, "id")
        .groupBy("src_component", "dst_component")
        .agg(F.sum("n_trips").alias("n_trips"), F.count("*").alias("n_routes"))
    )


def component_sizes(network: Network, components: DataFrame) -> DataFrame:
    """Return vertex (`stations`) and internal edge (`inner_trips`) counts per `component`."""
    internal_counts = count_routes_between_components(network, components).where(
        "src_component = dst_component"
    )
    return (
        components.where("id = component")
        .join(
            internal_counts.withColumnRenamed("src_component", "component"),
            "component",
            "left",
        )
        .selectExpr("component", "component_size AS stations", "n_trips AS inner_trips")
        .fillna({"inner_trips": 0})
    )


def compute_weak_component_updates(
    labels: DataFrame, increment: Network, affected_labels: DataFrame | None = None
) -> DataFrame:
    """Return the `id, component` rows to upsert into `labels` when `increment` is added.

    Existing edges are not needed: each existing component is contracted to one vertex identified
    by its label, so the smallest label in a merged component is still its smallest vertex id. If
    `affected_labels` supplies the existing labels of the vertices in `increment`, the full `labels`
    table is read only when an existing component is relabelled.
    """
    labelled_vertices = increment.vertices.join(
        labels if affected_labels is None else affected_labels, "id", "left"
    )
    columns = "id", "coalesce(component, id) AS anchor", "component IS NULL AS new"
    anchors = store(labelled_vertices.selectExpr(*columns), "anchors")
    routes = lookup_endpoints(
        increment.routes.frame, anchors.select("id", "anchor"), "id"
    )
    cross_component_routes = routes.where("src_anchor != dst_anchor")
    contracted_graph = Network.from_records(
        cross_component_routes, "src_anchor", "dst_anchor"
    )
    if not contracted_graph.routes.rows:
        return anchors.frame.where("new").selectExpr("id", "anchor AS component")

    merged = weak_components(contracted_graph).where("id != component")
    label_mapping = store(merged.selectExpr("id AS anchor", "component"), "renames")
    remapped = lookup(anchors.frame, label_mapping, ["anchor"], "left")
    inserts = remapped.where("new").selectExpr(
        "id", "coalesce(component, anchor) AS component"
    )
    if remapped.where("NOT new AND component IS NOT NULL").isEmpty():
        return inserts
    updates = lookup(
        labels.selectExpr("id", "component AS anchor"), label_mapping, ["anchor"]
    )
    return inserts.union(updates.select("id", "component"))


def _compute_weak_components(
    nodes: MaterialisedFrame, links: MaterialisedFrame
) -> DataFrame:
    hop_schedule = chain(_FIRST_WEAK_HOPS, repeat(_LATER_HOPS))
    merges = []
    while links.rows:
        labels = _propagate_labels(links, _WEAK_LABELS, next(hop_schedule))
        merges.append(labels.select("node", "root"))
        if not labels.metrics["moved"]:
            break
        edges = lookup_endpoints(
            links.unshuffled.where("src < dst"), merges[-1], "node"
        )
        links = _store_links(edges.selectExpr("src_root AS src", "dst_root AS dst"))
    return _assign_component_ids(_resolve_roots(nodes, merges)).drop("root")


def _compute_strong_components(
    nodes: MaterialisedFrame,
    links: MaterialisedFrame,
    max_iterations: int | None = None,
) -> DataFrame:
    members, unresolved_links = _contract_cycles(nodes, links, max_iterations)
    if max_iterations is None:
        return _assign_component_ids(members).drop("root")
    unresolved_roots = unresolved_links.where("src = dst").select_expr(
        "src AS root", "true AS open"
    )
    return lookup(
        _assign_component_ids(members), unresolved_roots, ["root"], "left"
    ).selectExpr(
        "id",
        "if(open, id, component) AS component",
        "if(open, 1L, component_size) AS component_size",
        "open IS NULL AS resolved",
    )


def _contract_cycles(
    nodes: MaterialisedFrame, links: MaterialisedFrame, max_iterations: int | None
) -> tuple[MaterialisedFrame, MaterialisedFrame]:
    """Return `id, root` for all vertices and the remaining links between unresolved roots."""
    unresolved_count = F.expr(
        "count_if(entered AND exited AND (moved OR upstream != downstream))"
    )
    hop_schedule = chain(_FIRST_STRONG_HOPS, repeat(_LATER_HOPS))
    merges = []
    while links.rows and len(merges) != max_iterations:
        labels = _propagate_labels(
            links, _STRONG_LABELS, next(hop_schedule), undecided=unresolved_count
        )
        # Mutually reachable vertices belong to the same strongly connected component.
        labels = labels.select_expr(
            "*", "if(upstream = downstream, upstream, partner) AS root"
        )
        merges.append(labels.select("node", "root"))
        if not labels.metrics["undecided"]:
            links = links.where("false")
            break
        links = _store_links(_prune_acyclic_edges(links, labels))
    return _resolve_roots(nodes, merges), links


def _prune_acyclic_edges(
    links: MaterialisedFrame, labels: MaterialisedFrame
) -> DataFrame:
    """Return the next iteration's edges between roots, dropping any that cannot be on a cycle."""
    candidates = labels.where("entered AND exited").select(
        "node", "root", "upstream", "downstream"
    )
    edges = links.unshuffled.where("along").select("src", "dst")
    if labels.metrics["moved"]:
        # Add shortcut edges for known paths so label propagation resumes instead of restarting.
        shortcuts = candidates.frame.selectExpr(
            "stack(2, upstream, node, node, downstream)"
        )
        edges = lookup_endpoints(edges.union(shortcuts), candidates, "node")
    else:
        # After convergence, all vertices in a strong component share both labels.
        edges = lookup_endpoints(edges, candidates, "node").where(
            "src_upstream = dst_upstream AND src_downstream = dst_downstream"
        )
    return edges.selectExpr("src_root AS src", "dst_root AS dst")


def _prepare_graph(network: Network) -> tuple[MaterialisedFrame, MaterialisedFrame]:
    vertex_index = VertexIndex(network.vertices.select("id"))
    return vertex_index.nodes, _store_links(
        vertex_index.translate(network.routes.frame)
    )


def _store_links(edges: DataFrame) -> MaterialisedFrame:
    """Materialise symmetric links and self-loops. `along` and `against` flag the edge direction."""
    links = edges.where("src != dst").selectExpr(
        "stack(4, src, dst, true, false, dst, src, false, true, "
        "src, src, false, false, dst, dst, false, false) AS (src, dst, along, against)"
    )
    directions = F.max("along").alias("along"), F.max("against").alias("against")
    return store(links.groupBy("src", "dst").agg(*directions), "links")


def _propagate_labels(
    links: MaterialisedFrame,
    label_specs: dict[str, tuple[str, str]],
    hops: int,
    **metrics: Column,
) -> MaterialisedFrame:
    """Return each `node` with its labels after `hops` rounds of propagation."""
    init_exprs = [f"{init} AS {name}" for name, (init, _) in label_specs.items()]
    update_exprs = [
        F.expr(update).alias(name) for name, (_, update) in label_specs.items()
    ]
    group_key = F.expr("dst AS src")
    state = (
        links.unshuffled.selectExpr("*", *init_exprs)
        .groupBy(group_key)
        .agg(*update_exprs)
    )
    with sending_along(links) as send:
        for _ in range(hops - 1):
            state = send(state).groupBy(group_key).agg(*update_exprs)
        labels = state.withColumnRenamed("src", "node")
        return store(labels, "labels", moved=F.count_if("moved"), **metrics)


def _resolve_roots(
    nodes: MaterialisedFrame, merges: Sequence[MaterialisedFrame]
) -> MaterialisedFrame:
    """Return `id, root` by composing the merge mappings from last (smallest) to first."""

    def remap_roots(df: DataFrame, root_mapping: MaterialisedFrame | None) -> DataFrame:
        if root_mapping is None:
            return df
        joined = lookup(
            df,
            root_mapping.select_expr("node AS root", "root AS final"),
            ["root"],
            "left",
        )
        return joined.withColumn("root", F.coalesce("final", "root")).drop("final")

    final_roots = None
    for merge in reversed(merges):
        final_roots = store_if_large(
            remap_roots(merge.frame, final_roots), "roots", merge
        )
    return store(
        remap_roots(nodes.frame.selectExpr("id", "node AS root"), final_roots),
        "members",
    )


def _assign_component_ids(members: MaterialisedFrame) -> DataFrame:
    components = members.unshuffled.groupBy("root").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(members.frame, store_if_large(components, "names", members), ["root"])
