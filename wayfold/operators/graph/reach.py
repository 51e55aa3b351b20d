"""Approximate per-vertex reachability counts with HyperANF (Boldi, Rosa and Vigna, 2011).

Exact counts require all vertex pairs. Instead, each vertex keeps a HyperLogLog sketch of its
reachable set and merges in its successors' sketches once per hop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfold.operators.graph.core import Network
from wayfold.operators.graph.messaging import sending_along
from wayfold.scratch import store


def approximate_reach(
    network: Network, max_hops: int = 5, precision: int = 11
) -> DataFrame:
    """Estimate the number of vertices reachable from each vertex within 1 to `max_hops` hops.

    Returns `id, hops, reach`, where `reach` includes the vertex itself.

    Each sketch has 2 ** `precision` buckets. The default uses up to 2 KB and has a standard error
    of 2.3%; small counts are nearly exact.
    """
    reversed_edges = network.routes.frame.where("src != dst").selectExpr(
        "dst AS src", "src AS dst"
    )
    links = store(reversed_edges.union(network.vertices.select("id", "id")), "links")

    neighbour_sketch = F.hll_sketch_agg(F.xxhash64("src"), precision).alias("sketch")
    sketch_union = F.hll_union_agg("sketch").alias("sketch")
    target = F.expr("dst AS src")
    sketches = [
        store(links.frame.groupBy(target).agg(neighbour_sketch), "sketches").frame
    ]
    with sending_along(links) as send:
        while len(sketches) < max_hops:
            merged = send(sketches[-1]).groupBy(target).agg(sketch_union)
            sketches.append(store(merged, "sketches").frame)

    estimates = reduce(
        DataFrame.union,
        (
            df.selectExpr(
                "src AS id", f"{hops} AS hops", "hll_sketch_estimate(sketch) AS reach"
            )
            for hops, df in enumerate(sketches, start=1)
        ),
    )
    # Use a running max: true counts never decrease, but estimates can when a sketch changes mode.
    running_window = Window.partitionBy("id").orderBy("hops")
    return estimates.withColumn("reach", F.max("reach").over(running_window))
