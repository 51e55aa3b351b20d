"""Exact Jaccard self-join on word shingles, using prefix filters under multiple global orderings.

Two sets with similarity of at least `t` share a token among their first `n - ceil(t n) + 1`, under
any global token ordering. Each extra ordering therefore adds a filter with no false negatives
(Rong et al., Efficient and Scalable Processing of String Similarity Join, 2013).

1. Documents with identical shingle sets are deduplicated into one node.
2. Shingles are counted across the corpus. The first ordering is by ascending frequency, so a node
   whose prefix contains only shingles unique to it can be pruned.
3. The remaining nodes are partitioned into cells by a prefix token, which co-locates most near
   duplicates. A node also probes each larger cell that contains one of its prefix tokens.
4. Within a cell, candidates must share a prefix token under the first ordering and under every
   hashed ordering. Only pairs that pass all these filters are verified against the full sets.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm import arrays, cells
from wayfold.llm.batches import map_texts
from wayfold.llm.prefix_filters import PrefixJoin
from wayfold.llm.rows import join_by_row_key, releasing_shuffles, row_key
from wayfold.llm.shingle_counts import KEY_BITS, count_shingles, compute_key_divisor
from wayfold.llm.words import set_digests, shingle_sets
from wayfold.operators.skew import join_many_to_many, lookup
from wayfold.scratch import MaterialisedFrame, store, store_result

_SET_TYPE = "digest struct<high: long, low: long>, size long, tokens array<long>"
# Per-node load added to a tile on top of the shingle count, to account for comparison cost.
_NODE_LOAD = 1000


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. `orders` is the number of global
    orderings, and `tile_shingles` bounds per-task memory; neither affects the result.

    A text with fewer than `width` words is one shingle. A null or blank text has no shingles and
    no links. Duplicate rows count separately and link to each other. A row with a null id can be
    linked but never supplies the component id. Other columns are not read, and empty input
    produces an empty result.
    """

    threshold: float = 0.8
    width: int = 5
    orders: int = 3
    id_column: str = "doc_id"
    text_column: str = "text"
    tile_shingles: int = 1_000_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1 or self.orders < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and width and orders be positive"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, `n_shingles`, `component_id` and direct link count `n_links`."""
        id_col = F.col("id").alias(self.id_column)
        return self._labels(docs).select(
            id_col, "n_shingles", "component_id", "n_links"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep all unlinked rows and the row with the smallest id in each connected component."""
        linked = self._labels(docs).where("n_links > 0")
        min_key = F.min_by("row_key", F.struct(F.col("id").isNull(), "row_key"))
        canonical = (
            linked.groupBy("component").agg(min_key.alias("row_key")).select("row_key")
        )
        key_counts = linked.groupBy("row_key").count()
        flagged = key_counts.join(
            canonical.withColumn("kept", F.lit(True)), "row_key", "left"
        )
        flagged = flagged.where("kept IS NULL OR count > 1")
        duplicate_keys = store(flagged, "surplus", kept=F.count("kept"))
        result = self._join(docs, duplicate_keys.select("row_key"), "left_anti")
        if not duplicate_keys.metrics["kept"]:
            return result
        duplicates = self._join(
            docs, duplicate_keys.where("kept").select("row_key"), "left_semi"
        )
        first_row = F.min_by(
            F.struct("*"), F.xxhash64(F.struct("*").cast("string"))
        ).alias("row")
        return result.union(
            duplicates.groupBy(self._row_key()).agg(first_row).select("row.*")
        )

    def _labels(self, docs: DataFrame) -> DataFrame:
        spark, docs = docs.sparkSession, docs.select(self.id_column, self.text_column)

        def compute_labels() -> DataFrame:
            shingled = docs.select(self._row_key(), self._set_of(self.text_column))
            members = store(
                shingled.selectExpr("row_key", "row_key.id", "set.digest", "set.size"),
                "members",
                shingles=F.expr("coalesce(sum(size), 0)"),
            )
            node_aggs = F.min("size").alias("size"), F.min("row_key").alias("row_key")
            nodes = cells.deduplicate_nodes(members.frame, *node_aggs)
            key_divisor = compute_key_divisor(spark, members.metrics["shingles"])
            counts = count_shingles(docs, self.text_column, self.width, key_divisor)
            counts = store(counts, "counts").frame
            sets = self._sets_that_may_link(docs, nodes, counts)
            prefixes = self._rarest_prefixes(sets, counts, key_divisor)
            payloads = store(
                sets.frame.join(prefixes.select("node", "prefix"), "node"), "payloads"
            )
            join = PrefixJoin(self._ratio, self.orders)
            matches = cells.join_cells(
                self._place(prefixes), payloads, self.tile_shingles, join
            )
            labels = cells.assign_components(members.frame, nodes, matches)
            return labels.withColumnRenamed("size", "n_shingles").drop("digest")

        with releasing_shuffles(spark):
            return store_result(spark, "jaccard", compute_labels).frame

    def _sets_that_may_link(
        self, docs: DataFrame, nodes: MaterialisedFrame, counts: DataFrame
    ) -> MaterialisedFrame:
        """Return `node, copies, size, tokens` for nodes with a shared shingle in their prefix."""
        shared = counts.where("of_set").groupBy("key").agg(F.sum("n").alias("shared"))
        # Key collisions can only overestimate the shared count, so they cause no false negatives.
        keyed = nodes.frame.withColumn("key", F.col("digest.high")).join(shared, "key")
        candidates = keyed.where(
            F.expr("size - shared div copies") < self._prefix_length()
        )
        candidates = store(candidates.select("row_key", "node", "copies"), "remaining")

        texts = docs.toDF("id", "text")
        joined = join_by_row_key(
            texts, candidates, "inner", "id", "text"
        ).dropDuplicates(["node"])
        sets = joined.select("node", "copies", self._set_of("text", with_tokens=True))
        return store(sets.select("node", "copies", "set.size", "set.tokens"), "sets")

    def _rarest_prefixes(
        self, sets: MaterialisedFrame, counts: DataFrame, key_divisor: int
    ) -> DataFrame:
        """Return `node, size, prefix`, with the ranks of the shared prefix shingles, rarest first.

        A rank packs log2 of the shingle's count into the high bits and its key into the low bits.
        """
        rank_expr = f"shiftleft(bigint(log2(n)), {KEY_BITS}) | key AS rank"
        ranks = store(counts.where("NOT of_set").selectExpr(rank_expr), "ranks")
        ranks = ranks.select_expr(f"rank & {2**KEY_BITS - 1} AS key", "rank")
        tokens = sets.frame.select("node", "size", F.explode("tokens").alias("token"))
        key_expr = f"shiftrightunsigned(token, 1) div {key_divisor} AS key"
        keys = tokens.selectExpr("node", "size", key_expr)
        sorted_ranks = F.sort_array(F.collect_list("rank")).alias("ranks")
        ranked = lookup(keys, ranks, ["key"]).groupBy("node", "size").agg(sorted_ranks)
        length = self._prefix_length() - (F.col("size") - F.size("ranks"))
        prefix = F.slice("ranks", 1, length.cast("int")).alias("prefix")
        return store(
            ranked.where(length > 0).select("node", "size", prefix), "prefixes"
        ).frame

    def _place(self, prefixes: DataFrame) -> DataFrame:
        """Assign nodes to cells, returning `node, cell, resident, load`.

        Nodes that share a prefix token are compared in exactly one cell. A node's home cell is
        keyed by the first token in its prefix's highest frequency bucket. This is a MinHash of its
        most widely shared prefix tokens, so most near duplicates get the same cell.
        """
        bucket = f"shiftright({{}}, {KEY_BITS})".format
        cell = f"filter(prefix, r -> {bucket('r')} = {bucket('element_at(prefix, -1)')})[0] AS cell"
        assigned = prefixes.selectExpr("*", cell, f"size + {_NODE_LOAD} AS load")
        cell_sizes = store(
            assigned.groupBy("cell").agg(F.count("*").alias("population")), "cells"
        )
        postings = lookup(assigned, cell_sizes, ["cell"]).selectExpr(
            "node", "size", "load", "population", "cell", "explode(prefix) AS rank"
        )
        postings = store(postings, "postings")
        index = postings.frame.groupBy(
            "rank",
            F.col("population").alias("host_population"),
            F.col("cell").alias("host"),
        ).agg(F.min("size").alias("least"), F.max("size").alias("most"))
        numer, denom = self._ratio.as_integer_ratio()
        probes = (
            join_many_to_many(postings, store(index, "index"), ["rank"])
            .where(
                "population < host_population OR (population = host_population AND cell < host)"
            )
            .where(
                f"{denom} * size >= {numer} * least AND {numer} * size <= {denom} * most"
            )
            .selectExpr("node", "host AS cell", "false AS resident", "load")
        )
        home_placements = assigned.selectExpr(
            "node", "cell", "true AS resident", "load"
        )
        return store(home_placements.union(probes.distinct()), "placements").frame

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _prefix_length(self) -> Column:
        numer, denom = self._ratio.as_integer_ratio()
        return F.expr(f"size * {denom - numer} div {denom} + 1")

    def _row_key(self) -> Column:
        return row_key(self.id_column, self.text_column).alias("row_key")

    def _join(self, docs: DataFrame, keys: MaterialisedFrame, how: str) -> DataFrame:
        return join_by_row_key(docs, keys, how, self.id_column, self.text_column)

    def _set_of(self, text_column: str, with_tokens: bool = False) -> Column:
        width = self.width

        def build_sets(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, width)
            sizes, (high, low) = np.diff(sets.offsets), set_digests(sets).T
            is_empty = pa.array(sizes == 0)
            digest = pa.StructArray.from_arrays(
                [high, low], ["high", "low"], mask=is_empty
            )
            tokens = pa.nulls(len(texts), pa.list_(pa.int64()))
            if with_tokens:
                tokens = arrays.to_lists(sets.values.view(np.int64), sets.offsets)
            return arrays.to_struct(digest=digest, size=sizes, tokens=tokens)

        return map_texts(text_column, _SET_TYPE, build_sets).alias("set")
