"""Vertex indexing and a reusable message-passing join for iterative graph algorithms.

Each iteration joins the vertex state to the outgoing links and aggregates the incoming messages.
Every vertex has a self-loop that carries its own state forward. An iteration therefore reads the
state only once, and several iterations fit in one query plan before a checkpoint is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold import settings
from wayfold.operators.skew import compute_salt_counts, lookup_endpoints
from wayfold.scratch import MaterialisedFrame, store

SendMessages = Callable[[DataFrame], DataFrame]


class VertexIndex:
    """Unique, non-negative, randomly ordered numeric ids to shuffle in place of vertex names.

    Each id is a hash of the name, so edges can be encoded without a join. With billions of names a
    few hashes will collide; those names are detected and assigned ids from a reserved range.
    `nodes` holds the vertices with their numeric id in the `node` column.
    """

    def __init__(self, vertices: DataFrame, bits: int = 62):
        self._bits = bits
        is_unique = F.count("*").over(Window.partitionBy("node")) == 1
        fallback_id = 2**bits + F.monotonically_increasing_id()
        indexed = vertices.withColumn("node", self._hash("id")).withColumn(
            "node", F.when(is_unique, F.col("node")).otherwise(fallback_id)
        )
        self._collided = F.col("node") >= 2**bits
        self.nodes = store(indexed, "nodes", collisions=F.count_if(self._collided))

    def translate(self, edges: DataFrame) -> DataFrame:
        """Replace the vertex names in `src` and `dst` with their numeric ids."""
        node_ids = {endpoint: self._hash(endpoint) for endpoint in ("src", "dst")}
        if self.nodes.metrics["collisions"]:
            fallback_ids = self.nodes.frame.where(self._collided).selectExpr(
                "id", "node AS spare"
            )
            edges = lookup_endpoints(edges, store(fallback_ids, "spares"), "id", "left")
            node_ids = {
                endpoint: F.coalesce(f"{endpoint}_spare", hashed)
                for endpoint, hashed in node_ids.items()
            }
        return edges.withColumns(node_ids).drop("src_spare", "dst_spare")

    def _hash(self, column: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(column), 64 - self._bits)


@contextmanager
def sending_along(links: MaterialisedFrame) -> Iterator[SendMessages]:
    """Yield a function that joins vertex state to each vertex's outgoing links on `src`.

    A small link table is broadcast. A large one is partitioned and sorted once, with high-degree
    vertices salted across partitions, so each iteration shuffles only the state. Results must be
    materialised before the context exits.
    """
    if links.fits_broadcast:
        broadcast_links = F.broadcast(links.frame)
        yield lambda state: state.join(broadcast_links, "src")
        return

    salt_counts = compute_salt_counts(links.frame, ["src"])
    join_keys = ["src"] if salt_counts is None else ["src", "_part"]
    partitioned_links = (
        (
            links.frame
            if salt_counts is None
            else salt_counts.scatter(links.frame, "_part")
        )
        .repartition(
            settings.get_shuffle_partitions(links.frame.sparkSession), *join_keys
        )
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def send(state: DataFrame) -> DataFrame:
        state = state if salt_counts is None else salt_counts.replicate(state, "_part")
        return state.join(partitioned_links, join_keys).drop("_part")

    try:
        # Populate the cache eagerly, or every iteration in the first plan would do so concurrently.
        partitioned_links.count()
        yield send
    finally:
        partitioned_links.unpersist()
