"""Byte-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

Records are hashed to slots, and a small map assigns slots to shards. Rebalancing updates the map
and moves only the slots whose entry changed. Records with equal keys share a slot and therefore a
shard. A hot key that would overfill a shard on its own is salted by record id across the slots.

Null text counts as zero bytes, and null keys and ids hash like any other value. Duplicate rows are
each counted and given a position, and always share a slot. An empty table produces a map of empty
slots. Existing columns with the same names as the output columns are overwritten.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.ranking import with_group_row_number
from wayfold.scratch import store, temporary_results
from wayfold.sources.tables import create_literal_table
from wayfold.sources.versioned import VersionedTable

RECORD_OVERHEAD = 16
_MAP_SCHEMA = "virtual_slot int, shard int, bytes long, spread_keys array<long>"
_MAX_SLOTS = 2**18


def record_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of `text` plus the fixed per-record overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD


@dataclass(frozen=True)
class ShardMap:
    """A versioned slot-to-shard map stored in `folder`, with one row for each of `n_slots` slots."""

    spark: SparkSession
    folder: str
    n_slots: int = 8192
    key_column: str = "text"
    id_column: str = "doc_id"
    text_column: str = "text"

    def rebalance(
        self, docs: DataFrame, n_shards: int, tolerance: float = 0.002
    ) -> int:
        """Compute slot sizes for `docs`, write a new map version, and return its version number.

        A slot moves only if its shard was removed, or if the largest and smallest shards differ by
        more than `tolerance` times the mean size and the move narrows the gap.
        """
        if not 1 <= n_shards <= self.n_slots <= _MAX_SLOTS:
            raise ValueError(f"expected 1 <= n_shards <= n_slots <= {_MAX_SLOTS}")
        previous_map = sorted(self.read().select("virtual_slot", "shard").collect())
        self._check_slots(len(previous_map) or self.n_slots)
        weights, hot_keys = self._weigh(docs, n_shards)
        shards = balance_shards(
            weights, n_shards, [row.shard for row in previous_map], tolerance
        )
        keys_by_slot = [[] for _ in range(self.n_slots)]
        for key in hot_keys:
            keys_by_slot[key % self.n_slots].append(key)
        rows = list(
            zip(range(self.n_slots), shards.tolist(), weights.tolist(), keys_by_slot)
        )
        self._table.replace(
            create_literal_table(self.spark, _MAP_SCHEMA, rows).coalesce(1)
        )
        return self._table.version()

    def read(self, version: int | None = None) -> DataFrame:
        """Read `virtual_slot, shard, bytes, spread_keys` at `version` (default: latest)."""
        return self._table.read(as_of=version)

    def moves(self, old_version: int, new_version: int) -> DataFrame:
        """Return `virtual_slot, old_shard, shard, bytes` for slots reassigned between versions."""
        old_df = self.read(old_version).selectExpr("virtual_slot", "shard AS old_shard")
        joined_df = old_df.join(
            self.read(new_version).drop("spread_keys"), "virtual_slot"
        )
        return joined_df.where("shard != old_shard")

    def assign(self, docs: DataFrame, version: int | None = None) -> DataFrame:
        """Add `virtual_slot` and `shard` columns without a shuffle."""
        map_df = self.read(version)
        count, hot_keys = map_df.agg(
            F.count("*"), F.flatten(F.collect_list("spread_keys"))
        ).head()
        self._check_slots(count)
        slot = self._slot(F.xxhash64(self.key_column), F.col(self.id_column), hot_keys)
        slotted_df = docs.withColumn("virtual_slot", slot).drop("shard")
        joined_df = slotted_df.join(
            F.broadcast(map_df.select("virtual_slot", "shard")), "virtual_slot"
        )
        return joined_df.select(slotted_df["*"], "shard")

    def write(
        self, docs: DataFrame, output_dir: str, version: int | None = None
    ) -> None:
        """Write `docs` as Parquet to a new directory, partitioned by shard."""
        assigned_df = self.assign(docs, version).hint("rebalance", "shard")
        assigned_df.write.partitionBy("shard").parquet(output_dir)

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.folder, _MAP_SCHEMA)

    def _check_slots(self, n_stored: int) -> None:
        if n_stored != self.n_slots:
            raise ValueError(
                f"the map in {self.folder} has {n_stored} slots, not {self.n_slots}"
            )

    def _weigh(self, docs: DataFrame, n_shards: int) -> tuple[np.ndarray, list[int]]:
        """Return the bytes per slot and the hashes of hot keys to salt (fewer than `n_shards`)."""
        records = docs.select(
            F.xxhash64(self.key_column).alias("key"),
            F.col(self.id_column).alias("id"),
            record_size(self.text_column).alias("size"),
        )
        with temporary_results(self.spark):
            records = store(records, "sizes", total=F.expr("coalesce(sum(size), 0)"))
            key_sizes_df = records.frame.groupBy("key").agg(F.sum("size").alias("size"))
            hot_keys_df = key_sizes_df.where(
                F.col("size") > records.metrics["total"] / n_shards
            )
            hot_keys = [row.key for row in hot_keys_df.collect()]
            slot = self._slot(F.col("key"), F.col("id"), hot_keys)
            weights = np.zeros(self.n_slots, np.int64)
            for slot_id, size in records.frame.groupBy(slot).sum("size").collect():
                weights[slot_id] = size
        return weights, hot_keys

    def _slot(self, key: Column, record_id: Column, hot_keys: Sequence[int]) -> Column:
        salted_key = F.when(
            key.isin(list(hot_keys)), F.xxhash64(key, record_id)
        ).otherwise(key)
        return F.pmod(salted_key, F.lit(self.n_slots)).cast("int")


def with_positions(assigned_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add a consecutive, zero-based `position` within each shard, ordered by slot and id."""
    records_df = assigned_df.drop("position").select(
        "shard", F.struct("*").alias("record")
    )
    order_by = ["record.virtual_slot", F.col("record")[id_column]]
    numbered_df = with_group_row_number(records_df, ["shard"], order_by, "position")
    return numbered_df.select("record.*", "position")


def balance_shards(
    weights: np.ndarray, n_shards: int, previous_shards: Sequence[int], tolerance: float
) -> np.ndarray:
    """Return each slot's shard. Unassigned slots go to the least-loaded shard, largest first."""
    shards = (
        np.array(previous_shards)
        if len(previous_shards)
        else np.full(len(weights), n_shards)
    )
    is_assigned = shards < n_shards
    loads = np.bincount(shards[is_assigned], weights[is_assigned], n_shards).astype(
        np.int64
    )
    load_heap = sorted(zip(loads.tolist(), range(n_shards)))
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -weights[slot]):
        shard = shards[slot] = load_heap[0][1] if weights[slot] else slot % n_shards
        if weights[slot]:
            loads[shard] += weights[slot]
            heapq.heapreplace(load_heap, (loads[shard], shard))
    while move := _find_best_move(weights, shards, loads, tolerance * loads.mean()):
        slot, target = move
        loads[shards[slot]] -= weights[slot]
        loads[target] += weights[slot]
        shards[slot] = target
    return shards


def _find_best_move(
    weights: np.ndarray, shards: np.ndarray, loads: np.ndarray, allowed_gap: float
) -> tuple[int, int] | None:
    """Return the best `(slot, target)` move from the largest eligible shard to the smallest."""
    target, mean_load = loads.argmin(), loads.mean()
    gaps = loads[shards] - loads[target]
    candidates = np.flatnonzero((weights > 0) & (weights < gaps) & (gaps > allowed_gap))
    if not len(candidates):
        return None
    candidates = candidates[gaps[candidates] == gaps[candidates].max()]
    ideal_weight = min(
        loads[shards[candidates[0]]] - mean_load, mean_load - loads[target]
    )
    return candidates[np.abs(weights[candidates] - ideal_weight).argmin()], target
