"""Shared similarity join utilities: partitioning into independent cells and clustering matches.

Exact duplicates are first collapsed into one node. Each node is a resident of one home cell and may
probe other cells. Within a cell, residents are compared with each other and with non-resident
probes. A cell too large for one task is split into bounded-size tiles, with each comparison
assigned to exactly one tile. The number of matching pairs (links) can be quadratic, so a tile
emits only per-node link counts and a spanning forest with the same connectivity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold import settings
from wayfold.llm.arrays import run_offsets
from wayfold.operators.graph.components import weak_components
from wayfold.operators.graph.core import Network
from wayfold.operators.skew import lookup
from wayfold.scratch import MaterialisedFrame, store

_TILE_KEYS = ("cell", "part", "slice")
_LINK_SUMMARY_SCHEMA = pa.schema(
    [("node", pa.int64()), ("n_links", pa.int64()), ("joined", pa.int64())]
)
_LINK_SUMMARY_BATCH_SIZE = 10_000


class Tile(NamedTuple):
    """A unit of join work in which rows from `first_probe` on probe the first `n_indexed` rows.

    A probe row that is also indexed is compared only with the rows before it.
    """

    rows: pa.RecordBatch
    n_indexed: int
    first_probe: int


# Yields a probe row's position and the positions of the indexed rows it matches.
TileJoin = Callable[[Tile], Iterable[tuple[int, np.ndarray]]]


def deduplicate_nodes(records: DataFrame, *payload: Column) -> MaterialisedFrame:
    """Deduplicate `records` (`id, digest`) into `digest, copies, first_id, node` plus `payload`."""
    grouped = records.where("digest IS NOT NULL").groupBy("digest")
    nodes = grouped.agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"), *payload
    )
    return store(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")


def join_cells(
    assignments: DataFrame,
    payloads: MaterialisedFrame,
    tile_load: int,
    join_fn: TileJoin,
) -> MaterialisedFrame:
    """Join within each cell and materialise the per-tile link summaries (`node, n_links, joined`).

    `assignments` has `node, cell, resident, load` and is read twice. `payloads` has `node, copies`
    and the columns `join_fn` needs. The load on each side of a tile is capped at about `tile_load`.
    """
    n_partitions = settings.get_shuffle_partitions(assignments.sparkSession)
    tile_rows = lookup(_assign_tiles(assignments, tile_load), payloads, ["node"])
    sorted_rows = tile_rows.repartition(n_partitions, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, F.desc("indexed")
    )

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = []
        for tile in _iter_tiles(batches):
            summaries += _summarise_links(tile, join_fn(tile))
            if len(summaries) >= _LINK_SUMMARY_BATCH_SIZE:
                yield pa.record_batch(list(zip(*summaries)), _LINK_SUMMARY_SCHEMA)
                summaries = []
        if summaries:
            yield pa.record_batch(list(zip(*summaries)), _LINK_SUMMARY_SCHEMA)

    return store(
        sorted_rows.mapInArrow(join_tiles, "node long, n_links long, joined long"),
        "links",
    )


def assign_components(
    records: DataFrame, nodes: MaterialisedFrame, summaries: MaterialisedFrame
) -> DataFrame:
    """Add `n_links` and `component_id` (the smallest id in the connected component) to `records`.

    Linked records also get a numeric `component`, which is unique even when ids are not.
    """
    forest = summaries.frame.where("joined IS NOT NULL")
    components = weak_components(Network.from_records(forest, "node", "joined"))
    link_counts = summaries.frame.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = store(
        nodes.frame.join(
            components.selectExpr("id AS node", "component"), "node", "left"
        )
        .join(link_counts, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(component, node) AS component",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        ),
        "grouped",
    ).frame
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = lookup(linked_nodes, store(component_ids, "names"), ["component"])
    labelled = lookup(
        records, store(labels.drop("first_id"), "labels"), ["digest"], "left"
    )
    component_id = F.coalesce("component_id", "id")
    return labelled.fillna({"n_links": 0}).withColumn("component_id", component_id)


def _assign_tiles(assignments: DataFrame, tile_load: int) -> DataFrame:
    """Assign each node to the tiles that need it, returning `node, cell, part, slice, indexed`.

    Residents are hashed into an odd number of parts, arranged in a ring. Each part is indexed in
    all of its slices. Slice 0 is a self-join, and slice `s` is probed by the part `s` positions
    ahead, up to half the ring. Non-residents are hashed into slices and probe every part.
    """
    split_counts = assignments.groupBy("cell").agg(
        F.expr(f"int(ceil(sum(if(resident, load, 0)) / {tile_load})) | 1 AS parts"),
        F.expr(f"int(ceil(sum(if(resident, 0, load)) / {tile_load})) AS slices"),
    )
    grids = split_counts.withColumn(
        "slices", F.expr("greatest(slices, shiftright(parts, 1) + 1)")
    )
    with_grids = lookup(
        assignments, store(grids.where("slices > 1"), "grids"), ["cell"], "left"
    )

    def tile_sql(part_expr: str, slice_expr: str, indexed: bool) -> str:
        return f"named_struct('part', {part_expr}, 'slice', {slice_expr}, 'indexed', {indexed})"

    node_part = "pmod(hash(node), parts)"
    index_tiles = (
        f"transform(sequence(0, slices - 1), s -> {tile_sql(node_part, 's', True)})"
    )
    ring_offsets = "slice(sequence(0, parts), 2, shiftright(parts, 1))"
    target_part = f"pmod({node_part} - s, parts)"
    probe_tiles = f"transform({ring_offsets}, s -> {tile_sql(target_part, 's', False)})"
    node_slice = "pmod(hash(node), slices)"
    nonresident_tiles = (
        f"transform(sequence(0, parts - 1), p -> {tile_sql('p', node_slice, False)})"
    )
    return with_grids.fillna({"parts": 1, "slices": 1}).selectExpr(
        "node",
        "cell",
        f"inline(if(resident, concat({index_tiles}, {probe_tiles}), {nonresident_tiles}))",
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    """Stream tiles from a sorted partition one at a time, skipping any with nothing to compare."""
    for rows in _group_batches_by_tile(batches):
        n_indexed = rows["indexed"].true_count
        first_probe = 1 if rows["slice"][0].as_py() == 0 else n_indexed
        if n_indexed and first_probe < len(rows):
            yield Tile(rows, n_indexed, first_probe)


def _group_batches_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_key, chunks = None, []
    for batch in batches:
        keys = [batch[name].to_numpy() for name in _TILE_KEYS]
        offsets = run_offsets(*keys).tolist()
        for start, end in zip(offsets, offsets[1:]):
            key = [column[start] for column in keys]
            if chunks and key != current_key:
                yield pa.concat_batches(chunks)
                chunks = []
            current_key = key
            chunks.append(batch[start:end])
    if chunks:
        yield pa.concat_batches(chunks)


def _summarise_links(
    tile: Tile, links: Iterable[tuple[int, np.ndarray]]
) -> list[tuple]:
    """Count each node's links, weighted by `copies`, and reduce the links to a spanning forest."""
    nodes = tile.rows["node"].to_pylist()
    copies = tile.rows["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for probe, matches in links:
        link_counts[probe] += copies[matches].sum()
        link_counts[matches] += copies[probe]
        matched_roots = roots[matches]
        roots[probe] = matched_roots[0]
        if (matched_roots != matched_roots[0]).any():
            roots[np.isin(roots, matched_roots)] = matched_roots[0]
    return [
        (
            nodes[row],
            int(link_counts[row]),
            nodes[roots[row]] if roots[row] != row else None,
        )
        for row in np.flatnonzero(link_counts)
    ]
