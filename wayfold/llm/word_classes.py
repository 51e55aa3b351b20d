"""Exchange clustering: find word classes that maximise the likelihood of a class bigram model.

The sequential algorithm reassigns each word in turn to the class with the highest likelihood
(Martin, Liermann and Ney, 1998). Here Spark evaluates many moves in parallel, each against the
class counts at the start of the step. Only a subset of the words moves per step, which prevents
oscillation (Uszkoreit and Brants, 2008). Word pairs and class assignments stay in DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfold.llm import arrays, word_pairs
from wayfold.llm.word_pairs import Tiling
from wayfold.scratch import store, store_result, temporary_results

_STEPS_PER_SWEEP = 2
# Stop once every step of a sweep changes the log-likelihood by less than this, in nats per token.
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class WordClasses:
    """A `table` mapping each `word` to its class `label`, sent to tasks one block at a time."""

    table: DataFrame
    tiling: Tiling

    def block(self, block_id: int) -> np.ndarray:
        return self._fetch(block_id) if block_id else self._first_block

    @cached_property
    def _first_block(self) -> np.ndarray:
        return self._fetch(0)

    def _fetch(self, block_id: int) -> np.ndarray:
        rows = self.table.where(
            f"word div {self.tiling.block_words} = {block_id}"
        ).toArrow()
        labels = rows.sort_by("word")["label"].to_numpy()
        return labels.astype(np.min_scalar_type(labels.max()))


def exchange_classes(
    tiles: DataFrame, tiling: Tiling, n_classes: int, max_sweeps: int
) -> WordClasses:
    """Assign a class to each word in `tiling`, using the materialised pair counts in `tiles`.

    Word 0 is the end-of-text marker and the only member of class 0; other words get classes 1 to
    `n_classes`. A step that lowers the likelihood is rolled back, and later steps move half as many
    words. All sums are order-independent, so the result does not depend on partitioning.
    """
    spark = tiles.sparkSession
    initial_label = f"if(id = 0, 0, (id - 1) % {n_classes} + 1) AS label"
    classes = WordClasses(
        spark.range(tiling.n_words).selectExpr("id AS word", initial_label), tiling
    )
    counts = _count_class_bigrams(tiles, classes, n_classes + 1)
    n_subsets, stalled_steps = _STEPS_PER_SWEEP, 0
    for step in range(max_sweeps * _STEPS_PER_SWEEP if counts.any() else 0):
        movers = f"pmod(hash(int(word), {step // n_subsets}), {n_subsets}) = {step % n_subsets}"
        reassigned = store_result(
            spark, "classes", partial(_apply_best_moves, tiles, classes, counts, movers)
        )
        candidate = WordClasses(reassigned.frame, tiling)
        candidate_counts = _count_class_bigrams(tiles, candidate, n_classes + 1)
        gain = (
            log_likelihood(candidate_counts) - log_likelihood(counts)
        ) / counts.sum()
        if gain < 0:
            n_subsets *= 2
        else:
            classes, counts = candidate, candidate_counts
        stalled_steps = stalled_steps + 1 if abs(gain) < _MIN_GAIN else 0
        if stalled_steps == _STEPS_PER_SWEEP:
            break
    return classes


def log_likelihood(counts: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood from class bigram counts."""
    return (
        _xlogx(counts).sum() - _xlogx(counts.sum(0)).sum() - _xlogx(counts.sum(1)).sum()
    )


def exchange_gains(
    counts: np.ndarray,
    current_labels,
    successors: np.ndarray,
    predecessors: np.ndarray,
    repeats,
) -> np.ndarray:
    """Return the log-likelihood, up to a constant, after moving a word to each class.

    `successors` and `predecessors` count the adjacent words by class, excluding the word itself;
    `repeats` counts how often it follows itself. Batched input returns one row per word.
    """
    if successors.ndim == 1:
        batched_args = (
            np.array([value])
            for value in (current_labels, successors, predecessors, repeats)
        )
        return exchange_gains(counts, *batched_args)[0]
    current_idx = np.arange(len(current_labels)), current_labels
    diagonal = np.tile(np.diag(counts).astype(float), (len(current_labels), 1))
    diagonal[current_idx] -= (
        successors[current_idx] + predecessors[current_idx] + repeats
    )
    return (
        _row_gains(counts, current_labels, successors, predecessors, repeats)
        + _row_gains(counts.T, current_labels, predecessors, successors, repeats)
        + _xlogx_delta(diagonal + successors, predecessors + repeats[:, None])
        - _xlogx_delta(diagonal, predecessors)
    )


def _row_gains(
    counts: np.ndarray,
    current_labels: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    repeats,
) -> np.ndarray:
    """Return each class row's gain from a word's successors, with the word removed from its class."""
    current_idx = (np.arange(len(current_labels)), current_labels)
    n_labels = len(counts)
    other_class_counts = successors.copy()
    other_class_counts[current_idx] = 0
    # Most words share a few small counts, so compute the delta once per distinct (count, class).
    words, columns = np.nonzero(other_class_counts)
    keys, inverse = np.unique(
        successors[words, columns].astype(int) * n_labels + columns, return_inverse=True
    )
    deltas = _xlogx_delta(counts.T[keys % n_labels], (keys // n_labels)[:, None])
    gains = np.zeros(successors.shape)
    for column in range(n_labels):
        indices = np.flatnonzero(columns == column)
        gains[words[indices]] += deltas[inverse[indices]]
    gains[current_idx] = _xlogx_delta(
        counts[current_labels] - other_class_counts, other_class_counts
    ).sum(1)

    current_column = counts.T[current_labels] - predecessors
    token_counts = successors.sum(1) + repeats
    current_column[current_idx] -= successors[current_idx] + repeats
    row_sums = np.tile(counts.sum(1).astype(float), (len(current_labels), 1))
    row_sums[current_idx] -= token_counts
    return (
        gains
        + _xlogx_delta(current_column, successors[current_idx][:, None])
        - _xlogx_delta(row_sums, token_counts[:, None])
    )


def _count_class_bigrams(
    tiles: DataFrame, classes: WordClasses, n_labels: int
) -> np.ndarray:
    def count_partition(contexts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_labels, n_labels))
        for _, current_labels, successors, _, repeats in contexts:
            np.add.at(counts, current_labels, successors)
            np.add.at(counts, (current_labels, current_labels), repeats)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})

    with temporary_results(tiles.sparkSession):
        partial_counts = _map_contexts(
            tiles, classes, n_labels, count_partition, "cell long, n double"
        )
        cell_totals = (
            partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
    counts = np.zeros((n_labels, n_labels))
    counts.flat[cell_totals["cell"].to_numpy()] = cell_totals["n"].to_numpy()
    return counts


def _apply_best_moves(
    tiles: DataFrame, classes: WordClasses, counts: np.ndarray, movers: str
) -> DataFrame:
    """Reassign the words matching the `movers` predicate to their best class, highest gain first.

    A class stops accepting words once its token count has doubled, as the gains are stale by then.
    """

    def find_best_moves(contexts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for words, current_labels, successors, predecessors, repeats in contexts:
            scores = exchange_gains(
                counts, current_labels, successors, predecessors, repeats
            )
            gain = (
                scores[:, 1:].max(axis=1)
                - scores[np.arange(len(current_labels)), current_labels]
            )
            best_labels = 1 + scores[:, 1:].argmax(axis=1)
            columns = [
                gain,
                words,
                best_labels,
                successors.sum(1) + repeats,
                counts.sum(1)[best_labels],
            ]
            moves = pa.record_batch(columns, ["gain", "word", "best", "tokens", "room"])
            yield moves.filter((gain > 0) & (words > 0))

    move_schema = "gain double, word long, best long, tokens double, room double"
    moves = _map_contexts(
        tiles, classes, len(counts), find_best_moves, move_schema
    ).where(movers)
    window = Window.partitionBy("best").orderBy(F.desc("gain"), F.desc("word"))
    ranked_moves = moves.withColumn("taken", F.sum("tokens").over(window))
    joined = classes.table.join(
        ranked_moves.where("taken - tokens <= room"), "word", "left"
    )
    return joined.selectExpr("word", "coalesce(best, label) AS label")


def _map_contexts(
    tiles: DataFrame, classes: WordClasses, n_labels: int, func: Callable, schema: str
) -> DataFrame:
    """Apply `func` to each bucket's `(words, current_labels, successors, predecessors, repeats)`.

    With multiple blocks, each block's tiles are aggregated by class and the partial counts merged.
    """
    tiling, width = classes.tiling, 2 * n_labels + 3

    def iter_cell_counts(
        labels: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        for bucket, block, packed_counts in word_pairs.iter_tile_rows(batches):
            word_idx, sides, neighbour_idx, counts = tiling.entries(packed_counts)
            words = word_idx * tiling.n_buckets + bucket
            self_pairs = np.flatnonzero(
                words == neighbour_idx + block * tiling.block_words
            )
            cells = word_idx * width + sides * n_labels + labels[neighbour_idx]
            cells[self_pairs] = (
                word_idx[self_pairs] * width + 2 * n_labels + sides[self_pairs]
            )
            # A word's last cell stores its class label, which is only available in its own block.
            forward_self_pairs = self_pairs[sides[self_pairs] == 0]
            label_cells = word_idx[forward_self_pairs] * width + width - 1
            yield bucket, np.append(cells, label_cells), np.append(
                counts, labels[neighbour_idx[forward_self_pairs]]
            )

    def iter_contexts(cell_counts: Iterator[tuple]) -> Iterator[tuple]:
        for bucket, cells, counts in cell_counts:
            matrix = np.bincount(
                cells, counts, (cells.max() // width + 1) * width
            ).reshape(-1, width)
            matrix = matrix[word_idx := np.flatnonzero(matrix.any(axis=1))]
            words = word_idx * tiling.n_buckets + bucket
            current_labels = matrix[:, -1].astype(np.int64)
            yield words, current_labels, matrix[:, :n_labels], matrix[
                :, n_labels : 2 * n_labels
            ], matrix[:, 2 * n_labels]

    def pack_cell_counts(
        labels: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for bucket, cells, counts in iter_cell_counts(labels, batches):
            packed_counts = word_pairs.pack_counts(
                *word_pairs.sum_by_code(cells, counts)
            )
            yield word_pairs.make_tile_batch([bucket], [0], [packed_counts])

    def unpack_cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for bucket, _, packed_counts in word_pairs.iter_tile_rows(batches):
            yield bucket, *word_pairs.unpack_counts(packed_counts)

    def aggregate_block(block: int) -> DataFrame:
        labels = classes.block(block)
        block_tiles = tiles.where(F.col("block") == block)
        partial_counts = block_tiles.mapInArrow(
            lambda batches: pack_cell_counts(labels, batches), word_pairs.TILE_TYPE
        )
        return store(partial_counts, "contexts").frame

    if tiling.n_blocks == 1:
        labels = classes.block(0)
        return tiles.mapInArrow(
            lambda batches: func(iter_contexts(iter_cell_counts(labels, batches))),
            schema,
        )
    merged = word_pairs.merge_tiles(
        reduce(DataFrame.union, map(aggregate_block, range(tiling.n_blocks)))
    )
    return merged.mapInArrow(
        lambda batches: func(iter_contexts(unpack_cell_counts(batches))), schema
    )


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _xlogx_delta(counts: np.ndarray, increment) -> np.ndarray:
    return _xlogx(counts + increment) - _xlogx(counts)
