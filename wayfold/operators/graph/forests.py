"""Aggregations over the subtrees and root paths of a forest, using pointer doubling.

Each iteration doubles the number of levels aggregated into a node, so the number of iterations is
logarithmic in the tree depth. Node ids are numeric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.running import Aggregates, with_running_aggregates
from wayfold.operators.skew import lookup
from wayfold.scratch import MaterialisedFrame, IterationCheckpointer, store


class Forest:
    """A set of trees defined by `node, parent` rows. Roots have a null parent."""

    def __init__(self, parents: MaterialisedFrame):
        # Jump table k maps each node to its ancestor 2^k levels up, if it has one.
        self._jumps: list[MaterialisedFrame] = []
        jump_table = store(
            parents.frame.selectExpr("node", "parent AS above").dropna(), "jumps"
        )
        while jump_table.rows:
            self._jumps.append(jump_table)
            next_ancestors = jump_table.select_expr("node AS above", "above AS higher")
            doubled = lookup(jump_table.frame, next_ancestors, ["above"])
            jump_table = store(doubled.selectExpr("node", "higher AS above"), "jumps")
        sizes = self.over_subtrees(
            parents.frame.selectExpr("node", "1L AS size"), {"size": F.sum}
        )
        self._sized = store(parents.frame.join(sizes, "node"), "sizes")

    def over_subtrees(self, values: DataFrame, aggregates: Aggregates) -> DataFrame:
        """Aggregate `values` over each node's subtree using sum, min or max."""
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in aggregates.items()
        ]
        receiver = F.explode(F.array_compact(F.array("node", "above"))).alias("node")
        for jump_table in self._jumps:
            messages = values.join(jump_table.frame, "node", "left").select(
                receiver, *aggregates
            )
            values = messages.groupBy("node").agg(*agg_exprs)
        return values

    def in_preorder(self) -> DataFrame:
        """Return each node with its preorder position in its tree (`place`) and subtree `size`.

        A node's descendants occupy the `size - 1` positions after its own.
        """
        nodes = self._sized.frame
        children = nodes.where("parent IS NOT NULL").selectExpr(
            "parent", "node AS at", "size"
        )
        sibling_prefix_sums = with_running_aggregates(
            children, ["parent"], earlier={"size": F.sum}, sliced=True
        )
        offsets = sibling_prefix_sums.selectExpr(
            "at AS node", "1 + coalesce(size, 0) AS place"
        )
        checkpointer = IterationCheckpointer("places")
        positions = checkpointer.store(
            offsets.union(nodes.where("parent IS NULL").selectExpr("node", "0L"))
        )
        for jump_table in self._jumps:
            ancestor_offsets = lookup(
                jump_table.frame,
                positions.select_expr("node AS above", "place"),
                ["above"],
            )
            terms = positions.frame.union(ancestor_offsets.select("node", "place"))
            positions = checkpointer.store(
                terms.groupBy("node").agg(F.sum("place").alias("place"))
            )
        return nodes.join(positions.frame, "node")
