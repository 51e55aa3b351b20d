"""Find near-duplicate embeddings with an exact range join in a metric space.

On the unit sphere, a cosine similarity of at least `t` is equivalent to a distance of at most
`sqrt(2 - 2t)`. Each vector's home cell is that of its nearest pivot. If a vector within that radius
of `x` belongs to pivot `q`, the triangle inequality puts `q` at most two radii further from `x`
than the home pivot of `x`. So `x` is replicated to those cells, and each cell is joined
independently (Das Sarma, He and Chaudhuri, ClusterJoin, 2014). Pivot selection affects the cost,
but never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.llm import arrays, cells
from wayfold.llm.rows import releasing_shuffles
from wayfold.scratch import MaterialisedFrame, store, store_result

# Size limits for the pivot set, which is sent to every task.
_LEAST_PIVOTS = 32
_MOST_PIVOTS = 16_384
_MOST_PIVOT_COMPONENTS = 2**22
_BLOCK_ROWS = 256
# Larger than the rounding error of a distance, so boundary checks never drop a valid pair.
_TOLERANCE = 1e-6


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    cell_vectors: int = 4000,
) -> DataFrame:
    """Link vectors that share a label and have a cosine similarity of at least `threshold`.

    Returns each row's ID, `n_links` (the number of other rows directly linked to it),
    `component_id` (the smallest ID in its connected component) and `kept` (whether that ID is its
    own). Similarity is computed in double precision. Cells hold up to `cell_vectors` vectors on
    average.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or has a
    null or non-finite element. Vectors of different lengths are never linked. Duplicate rows link
    to each other. Rows with a null ID can be linked but never supply the component ID. Other
    columns are not read, and empty input gives an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie in [-1, 1]")
    # Upcast float32 vectors only inside tasks, which halves the shuffle size.
    is_float32 = vectors.select(vector_column).dtypes[0][1] == "array<float>"
    input_df = vectors.select(
        F.col(id_column).alias("id"),
        F.col(vector_column)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
        (F.col(label_column) if label_column else F.lit(0)).alias("label"),
    )
    is_valid = F.expr(
        "label IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> abs(x) < double('infinity'))"
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "vector").alias(seed) for seed in "ab")
    )
    hashed_df = input_df.withColumn("digest", F.when(is_valid, digest))

    def compute_components() -> DataFrame:
        nodes = cells.deduplicate_nodes(
            hashed_df, *(F.first(c).alias(c) for c in ("label", "vector"))
        )
        assignments_df = _place(
            nodes, math.sqrt(2 - 2 * threshold) + _TOLERANCE, cell_vectors
        )
        payloads = nodes.select("node", "copies", "vector")
        join_func = partial(_join_tile, threshold=threshold)
        join_results = cells.join_cells(
            assignments_df, payloads, 2 * cell_vectors, join_func
        )
        return cells.assign_components(
            hashed_df.select("id", "digest"), nodes, join_results
        ).select(
            F.col("id").alias(id_column),
            "n_links",
            "component_id",
            F.expr("id <=> component_id AS kept"),
        )

    with releasing_shuffles(vectors.sparkSession):
        return store_result(
            vectors.sparkSession, "embedding-groups", compute_components
        ).frame


def _place(nodes: MaterialisedFrame, radius: float, cell_vectors: int) -> DataFrame:
    """Assign nodes to cells, returning `node, cell, resident, load`.

    `space` is the blocking key, shared by vectors with the same label and dimension.
    """
    keyed_df = nodes.frame.withColumn("space", F.xxhash64("label", F.size("vector")))
    pivots = _sample_pivots(keyed_df, max(nodes.rows // cell_vectors, _LEAST_PIVOTS))

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assignments = []
            for space, rows in _group_by_space(batch):
                for start in range(0, len(rows), _BLOCK_ROWS):
                    block = rows[start : start + _BLOCK_ROWS]
                    row_idx, pivot_idx, is_home = _assign_cells(
                        _to_unit_vectors(block), pivots.get(space), radius
                    )
                    columns = block.select(["node", "space"]).take(row_idx)
                    columns = columns.append_column("centre", pa.array(pivot_idx))
                    assignments.append(
                        columns.append_column("resident", pa.array(is_home))
                    )
            yield pa.concat_batches(assignments)

    schema = "node long, space long, centre long, resident boolean"
    assigned_df = keyed_df.select("node", "space", "vector").mapInArrow(
        assign_batches, schema
    )
    cell_expr = "xxhash64(space, centre) AS cell"
    return store(
        assigned_df.selectExpr("node", cell_expr, "resident", "1 AS load"), "placements"
    ).frame


def _sample_pivots(nodes: DataFrame, target_count: int) -> dict[int, np.ndarray]:
    """Draw a deterministic, bounded sample of pivots, roughly proportional to each space's size."""
    dimensions = nodes.agg(F.max(F.size("vector"))).head()[0] or 1
    n_pivots = min(target_count, _MOST_PIVOTS, _MOST_PIVOT_COMPONENTS // dimensions)
    digests_df = nodes.select("digest").orderBy("digest").limit(n_pivots)
    sample = (
        nodes.join(F.broadcast(digests_df), "digest")
        .select("space", "vector")
        .toArrow()
    )
    return {
        space: _to_unit_vectors(rows)
        for batch in sample.combine_chunks().to_batches()
        for space, rows in _group_by_space(batch)
    }


def _assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray | None, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, pivot index and home-cell flag of each cell assignment.

    Vectors are replicated only to cells with a higher index, so each pair is compared once.
    Replication is also skipped if the hyperplane bisecting the two pivots is over `radius` away.
    """
    if pivots is None:
        return (
            np.arange(len(unit_vectors)),
            np.zeros(len(unit_vectors), np.int64),
            np.ones(len(unit_vectors), bool),
        )
    distances = _pairwise_distances(unit_vectors, pivots)
    home = distances.argmin(axis=1, keepdims=True)
    home_distances = np.take_along_axis(distances, home, axis=1)
    in_range = distances <= home_distances + 2 * radius
    pivot_distances = _pairwise_distances(pivots[home[:, 0]], pivots)
    near_boundary = (
        distances**2 - home_distances**2 <= 2 * radius * pivot_distances + _TOLERANCE
    )
    row_idx, pivot_idx = np.nonzero(
        in_range & near_boundary & (np.arange(len(pivots)) >= home)
    )
    return row_idx, pivot_idx, pivot_idx == home[row_idx, 0]


def _join_tile(tile: cells.Tile, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    vectors = _to_scaled_matrix(tile.rows)
    norms = np.linalg.norm(vectors, axis=1)
    for start in range(tile.first_probe, len(vectors), _BLOCK_ROWS):
        probes = slice(start, start + _BLOCK_ROWS)
        indexed = slice(min(tile.n_indexed, probes.stop))
        cosines = (
            vectors[probes]
            @ vectors[indexed].T
            / np.outer(norms[probes], norms[indexed])
        )
        is_match = np.tril(cosines >= threshold, start - 1)
        for row in np.flatnonzero(is_match.any(axis=1)):
            yield start + row, np.flatnonzero(is_match[row])


def _group_by_space(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    batch = batch.sort_by("space")
    spaces = batch["space"].to_numpy()
    offsets = arrays.run_offsets(spaces).tolist()
    return (
        (int(spaces[start]), batch[start:end])
        for start, end in zip(offsets, offsets[1:])
    )


def _to_scaled_matrix(rows: pa.RecordBatch) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and prevents overflow when squaring."""
    vectors = (
        arrays.from_lists(rows["vector"])[0].astype(np.float64).reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    vectors = _to_scaled_matrix(rows)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pairwise_distances(
    unit_vectors: np.ndarray, other_vectors: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (unit_vectors @ other_vectors.T), 0))
