"""Detect verbatim or lightly edited benchmark items in documents.

Each document shingle is looked up in an index of the items' shingles. A passage can reach a
weighted Jaccard similarity of `t` with an item only if it contains that fraction of the item's
weight, so exact comparison is limited to those candidates without missing any leaks. The benchmark
is broadcast in blocks of bounded size, so the search scans the corpus without shuffling it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.llm import arrays
from wayfold.llm.batches import map_texts
from wayfold.llm.rows import join_by_row_key, row_key
from wayfold.llm.simhash import CumulativeBitCounts
from wayfold.llm.words import Hashes, hash_shingles, hash_words
from wayfold.operators.skew import lookup
from wayfold.scratch import MaterialisedFrame, store

_LEAK = pa.struct(
    {"item": "i8", "first_word": "i8", "distance": "i4", "similarity": "f8"}
)
_LEAKS_TYPE = (
    "array<struct<item: long, first_word: long, distance: int, similarity: double>>"
)
_HIT_BATCH_SIZE = 2**19
# Bounds are computed from prefix sums, whose rounding errors must not prune a valid passage.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Decontaminator:
    """Detect benchmark `items` (`item_id, text`) in documents.

    Text is lowercased and split on ASCII whitespace and punctuation. A passage is a leak if its
    Jaccard similarity to an item reaches `threshold`, using shingles of `width` words weighted by
    count and inverse document frequency (IDF) across items. Passages are sliding windows of the
    item's length, or the whole document if it is shorter. A window truncated at a document boundary
    also qualifies if at least one shingle aligns with its position in the item. `distance` is the
    Hamming distance between the word SimHashes of passage and item, and is not used for filtering.
    The corpus is scanned once per `block_words` benchmark words.

    Items that are null or have no words match nothing, and such documents are clean. There is no
    other minimum item length. Duplicate items are reported once per ID, and duplicate documents get
    the same result. Similarity ties are broken by smallest distance, then earliest position. Other
    columns are not read, and either table may be empty.
    """

    items: DataFrame
    threshold: float = 0.5
    width: int = 3
    block_words: int = 500_000
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie in (0, 1]")

    def leaks(self, docs: DataFrame) -> DataFrame:
        """Return each leak's best passage: doc ID, `item_id, first_word, distance, similarity`."""
        doc_id = F.col("row_key.id").alias(self.id_column)
        return self._leaks(docs).select(doc_id, "*").drop("row_key")

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ID, `contaminated` flag, `n_items` matched and highest `similarity`."""
        leaks_by_row = self._leaks(docs).groupBy("row_key")
        stats_df = leaks_by_row.agg(
            F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
        )
        keys_df = docs.select(
            row_key(self.id_column, self.text_column).alias("row_key")
        )
        return lookup(
            store(keys_df, "rows").frame, store(stats_df, "found"), ["row_key"], "left"
        ).select(
            F.col("row_key.id").alias(self.id_column),
            F.expr("n_items IS NOT NULL AS contaminated"),
            F.expr("coalesce(n_items, 0) AS n_items"),
            F.expr("coalesce(similarity, 0) AS similarity"),
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that contain no benchmark item."""
        leaked_keys = store(self._leaks(docs).select("row_key").distinct(), "found")
        return join_by_row_key(
            docs, leaked_keys, "left_anti", self.id_column, self.text_column
        )

    def _leaks(self, docs: DataFrame) -> DataFrame:
        items = self._weighted_items()
        n_blocks = max(1, math.ceil(items.metrics["words"] / self.block_words))
        key = row_key(self.id_column, self.text_column).alias("row_key")
        block_results = []
        for block_id in range(n_blocks):
            block_df = items.frame.where(
                F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block_id
            )
            scanner = _LeakScanner(
                block_df.drop("item_id").toArrow(),
                unseen_weight=math.log1p(items.rows),
                threshold=self.threshold,
                width=self.width,
            )
            leaks = map_texts(self.text_column, _LEAKS_TYPE, scanner).alias("leaks")
            scanned_df = docs.select(key, leaks).selectExpr("row_key", "inline(leaks)")
            block_results.append(store(scanned_df, "leaks").frame)
        leaks_df = lookup(
            reduce(DataFrame.union, block_results),
            items.select("item", "item_id"),
            ["item"],
        )
        passage = F.struct("first_word", "distance", "similarity")
        best = F.min_by(passage, F.expr("struct(-similarity, distance, first_word)"))
        best_passages = leaks_df.groupBy("row_key", "item_id").agg(best.alias("best"))
        return best_passages.select("row_key", "item_id", "best.*")

    def _weighted_items(self) -> MaterialisedFrame:
        """Return `item, item_id, words, shingles` and the shingles' IDF `weights`."""
        width = self.width

        def hash_texts(texts: pa.Array) -> pa.Array:
            words = _words(texts)
            shingles = hash_shingles(words, width)
            return arrays.to_struct(
                words=_hashes_to_lists(words), shingles=_hashes_to_lists(shingles)
            )

        hashed = map_texts(
            "text", "words array<long>, shingles array<long>", hash_texts
        )
        items = self.items.select("item_id", hashed.alias("hashed")).select(
            "item_id", "hashed.*"
        )
        items = items.where("size(words) > 0").withColumn(
            "item", F.monotonically_increasing_id()
        )
        items = store(items, "items")
        shingles_df = items.frame.selectExpr(
            "item", "explode(array_distinct(shingles)) AS shingle"
        )
        idf_df = shingles_df.groupBy("shingle").agg(
            F.log1p(items.rows / F.count("*")).alias("weight")
        )
        shingles_by_item = lookup(
            shingles_df, store(idf_df, "rarity"), ["shingle"]
        ).groupBy("item")
        weights_df = shingles_by_item.agg(
            F.collect_list(F.struct("shingle", "weight")).alias("weights")
        )
        return store(
            items.frame.join(weights_df, "item"),
            "items",
            words=F.expr("coalesce(sum(size(words)), 0)"),
        )


class _BenchmarkItem(NamedTuple):
    """A hashed item. `counts` and `weights` align with the ascending `distinct` shingles."""

    words: np.ndarray
    shingles: np.ndarray
    distinct: np.ndarray
    counts: np.ndarray
    weights: np.ndarray


class _ShingleIndex:
    """Inverted index from shingle to items, for items with the same shingle width."""

    def __init__(self, items_by_key: dict[int, _BenchmarkItem], threshold: float):
        self._names = np.array(list(items_by_key))
        items = list(items_by_key.values())
        self._spans = np.array([len(item.shingles) for item in items])
        self._needed = (
            np.array([item.counts @ item.weights for item in items]) * threshold
        )
        shingles = np.concatenate([item.distinct for item in items])
        order = np.argsort(shingles)
        self._items = np.repeat(
            np.arange(len(items)), [len(item.distinct) for item in items]
        )[order]
        self._weights = np.concatenate([item.weights for item in items])[order]
        self._offsets = arrays.run_offsets(shingles[order])
        self._shingles = shingles[order][self._offsets[:-1]]

    def candidates(self, shingles: Hashes) -> Iterator[list[int]]:
        """Yield `row, item` pairs where an item-length window has enough weighted overlap."""
        for items, positions, weights in self._hits(shingles.values):
            rows = np.searchsorted(shingles.offsets, positions, "right") - 1
            ends = np.minimum(
                positions + self._spans[items], shingles.offsets[rows + 1]
            )
            bases = items * len(shingles.values)
            cum_weights = _prefix_sums(weights)
            overlap = (
                cum_weights[np.searchsorted(bases + positions, bases + ends)]
                - cum_weights[:-1]
            )
            is_candidate = overlap >= self._needed[items] * (1 - _ROUNDING_TOLERANCE)
            pairs = np.column_stack(
                (rows[is_candidate], self._names[items[is_candidate]])
            )
            yield from np.unique(pairs, axis=0).tolist()

    def _hits(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of `items, positions, weights` for the matching shingles.

        Hits are sorted by item, then position. An item is never split across batches.
        """
        shingle_ids = arrays.find(self._shingles, shingles)
        positions = np.flatnonzero(shingle_ids >= 0)
        positions = positions[np.argsort(shingle_ids[positions])]
        matched, starts, counts = np.unique(
            shingle_ids[positions], return_index=True, return_counts=True
        )
        n_postings = self._offsets[matched + 1] - self._offsets[matched]
        postings = arrays.concat_ranges(self._offsets[matched], n_postings)
        by_item = np.argsort(self._items[postings])
        postings = postings[by_item]
        match_ids = np.repeat(np.arange(len(matched)), n_postings)[by_item]
        item_offsets = arrays.run_offsets(self._items[postings])
        hits_per_item = arrays.segment_sums(counts[match_ids], item_offsets, np.int64)
        for item_slice in arrays.slices_by_load(hits_per_item, _HIT_BATCH_SIZE):
            batch = slice(item_offsets[item_slice.start], item_offsets[item_slice.stop])
            hits = np.repeat(postings[batch], counts[match_ids[batch]])
            hit_positions = positions[
                arrays.concat_ranges(starts[match_ids[batch]], counts[match_ids[batch]])
            ]
            order = np.lexsort((hit_positions, self._items[hits]))
            yield self._items[hits[order]], hit_positions[order], self._weights[
                hits[order]
            ]


@dataclass
class _LeakScanner:
    """Scan texts for one block of benchmark items. Each task builds its own indexes."""

    items: pa.Table
    unseen_weight: float
    threshold: float
    width: int

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        leaks = [[] for _ in range(len(texts))]
        for width, index in self._indexes.items():
            shingles = hash_shingles(words, width)
            for row, item_key in index.candidates(shingles):
                row_hashes = (
                    values[slice(*offsets[row : row + 2])]
                    for values, offsets in (words, shingles)
                )
                if passage := self._best_passage(*row_hashes, self._items[item_key]):
                    leaks[row].append((item_key, *passage))
        return pa.array(leaks, pa.list_(_LEAK))

    def _best_passage(
        self, words: np.ndarray, shingles: np.ndarray, item: _BenchmarkItem
    ) -> tuple | None:
        """Return the best passage's `first_word, distance, similarity`, or None if not a leak."""
        span = len(item.shingles)
        item_weight = item.counts @ item.weights
        # ID 0 represents every shingle that is not in the item.
        shingle_ids = arrays.find(item.distinct, shingles) + 1
        weights = np.append(self.unseen_weight, item.weights)
        item_counts = np.append(0, item.counts)
        positions = np.arange(1 - span, len(shingles))
        starts = np.maximum(positions, 0)
        ends = np.minimum(positions + span, len(shingles))
        cum_total = _prefix_sums(weights[shingle_ids])
        cum_matched = _prefix_sums(weights[shingle_ids] * (shingle_ids > 0))
        overlap = np.minimum(cum_matched[ends] - cum_matched[starts], item_weight)
        upper_bounds = (
            overlap / (item_weight + cum_total[ends] - cum_total[starts] - overlap)
            + _ROUNDING_TOLERANCE
        )

        candidates = np.flatnonzero(upper_bounds >= self.threshold)
        best = (self.threshold, -math.inf, 0)
        item_simhash = _compute_simhash(item.words)
        for i in candidates[np.argsort(-upper_bounds[candidates])]:
            if upper_bounds[i] < best[0]:
                break
            start = int(starts[i])
            passage = shingles[starts[i] : ends[i]]
            if best >= (1, 0, -start):
                continue
            is_truncated = len(passage) < min(span, len(shingles))
            if (
                is_truncated
                and (
                    passage != item.shingles[start - positions[i] :][: len(passage)]
                ).all()
            ):
                continue
            passage_counts = np.bincount(
                shingle_ids[start : ends[i]], minlength=len(weights)
            )
            intersection = np.minimum(passage_counts, item_counts)
            union = np.maximum(passage_counts, item_counts)
            similarity = math.fsum(intersection * weights) / math.fsum(union * weights)
            if similarity >= best[0]:
                simhash = _compute_simhash(
                    words[start : ends[i] + len(item.words) - span]
                )
                best = max(
                    best, (similarity, -(simhash ^ item_simhash).bit_count(), -start)
                )
        return (-best[2], -best[1], best[0]) if math.isfinite(best[1]) else None

    @cached_property
    def _items(self) -> dict[int, _BenchmarkItem]:
        items = {}
        columns = self.items.select(["item", "words", "shingles", "weights"]).columns
        for item_key, words, shingles, shingle_weights in zip(*columns):
            words, shingles = (
                x.values.to_numpy().view(np.uint64) for x in (words, shingles)
            )
            keys, weights = (
                column.to_numpy() for column in shingle_weights.values.flatten()
            )
            distinct, counts = np.unique(shingles, return_counts=True)
            weights = weights[np.argsort(keys.view(np.uint64))]
            items[item_key.as_py()] = _BenchmarkItem(
                words, shingles, distinct, counts, weights
            )
        return items

    @cached_property
    def _indexes(self) -> dict[int, _ShingleIndex]:
        """Indexes keyed by shingle width, since an item shorter than `width` is one shingle."""
        groups = {}
        for item_key, item in self._items.items():
            groups.setdefault(min(len(item.words), self.width), {})[item_key] = item
        return {
            width: _ShingleIndex(items, self.threshold)
            for width, items in groups.items()
        }


def _prefix_sums(weights: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(weights))


def _compute_simhash(words: np.ndarray) -> int:
    return int(CumulativeBitCounts(words, len(words)).fingerprints(len(words))[0])


def _words(texts: pa.Array) -> Hashes:
    return hash_words(pc.utf8_lower(texts), ignore_punctuation=True)


def _hashes_to_lists(hashes: Hashes) -> pa.ListArray:
    return arrays.to_lists(hashes.values.view(np.int64), hashes.offsets)
