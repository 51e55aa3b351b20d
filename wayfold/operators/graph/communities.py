"""Community detection by label propagation (Raghavan, Albert and Kumara, 2007)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.core import Network
from wayfold.operators.graph.messaging import sending_along
from wayfold.operators.skew import lookup, lookup_endpoints
from wayfold.scratch import IterationCheckpointer, store, store_if_large

_CHECKPOINT_INTERVAL = 5


def label_propagation(network: Network, iterations: int = 5) -> DataFrame:
    """Detect communities and return `id, community, community_size` for each vertex.

    Each vertex starts with its own id as its label. In each iteration, all vertices synchronously
    adopt the most frequent label among their neighbours, breaking ties by the smallest label.
    Edge direction, parallel edges and self-loops are ignored. Isolated vertices keep their label.
    """
    # Numeric node ids follow vertex id order, so the smallest node id is the smallest label.
    sorted_vertices = network.vertices.select("id").orderBy("id")
    nodes = store(
        sorted_vertices.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    symmetric_edges = lookup_endpoints(
        network.routes.frame.where("src != dst"), nodes, "id"
    ).selectExpr("stack(2, src_node, dst_node, dst_node, src_node) AS (src, dst)")
    links = store(symmetric_edges.distinct(), "links")

    # Count and compare votes in two aggregations, so no task holds all of a hub's label counts.
    most_frequent_label = F.expr("min(struct(-count AS against, label)).label AS label")
    labels = nodes.frame.selectExpr("node AS src", "node AS label")
    checkpointer = IterationCheckpointer("labels")
    with sending_along(links) as send:
        for iteration in range(1, iterations + 1):
            label_counts = send(labels).groupBy("dst", "label").count()
            labels = label_counts.groupBy(F.expr("dst AS src")).agg(most_frequent_label)
            if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
                labels = checkpointer.store(labels).frame
        labelled = nodes.frame.join(
            labels.withColumnRenamed("src", "node"), "node", "left"
        )
        members = store(
            labelled.withColumn("label", F.coalesce("label", "node")), "members"
        )

    community_ids = members.frame.selectExpr("node AS label", "id AS community")
    sizes = members.frame.groupBy("label").agg(F.count("*").alias("community_size"))
    communities = store_if_large(sizes.join(community_ids, "label"), "names", members)
    return lookup(members.frame, communities, ["label"]).select(
        "id", "community", "community_size"
    )
