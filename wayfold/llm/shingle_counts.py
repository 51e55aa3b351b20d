"""Count all shingles in a corpus using map-side aggregation and a packed shuffle.

Tasks pre-aggregate shingle counts over chunks of text and pack them into one row per bucket, so
even a shingle found in a third of all documents is shuffled only once every few megabytes. Each
bucket merges its rows incrementally, so it holds little more than its distinct shingles in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wayfold import settings
from wayfold.llm import arrays
from wayfold.llm.batches import sanitize_utf8, iter_text_chunks
from wayfold.llm.words import Hashes, set_digests, shingle_sets

KEY_BITS = 57

_PARTIAL_COUNTS_TYPE = (
    "bucket int, owners array<long>, lengths array<int>, keys array<int>, n array<int>, "
    "sharers array<long>, n_shared array<long>"
)
# Bytes of text per pre-aggregated chunk before the shuffle, and shingles per bucket after it.
_TALLY_BYTES, _BUCKET_SHINGLES = 2**22, 1_500_000


def compute_key_divisor(spark: SparkSession, n_shingles: int) -> int:
    """Return the divisor that maps a shingle's upper 63 bits to its key (32 bits per bucket)."""
    n_buckets = max(
        math.ceil(n_shingles / _BUCKET_SHINGLES), settings.get_shuffle_partitions(spark)
    )
    return max(math.ceil(2**31 / n_buckets), 2 ** (63 - KEY_BITS))


def count_shingles(
    docs: DataFrame, text_column: str, width: int, key_divisor: int
) -> DataFrame:
    """Return `of_set, key, n` rows for shingles shared by distinct sets. Others are omitted.

    Rows with `of_set` true are keyed by the high half of a set's digest and sum to its number of
    shared shingles, counted once per copy of the set. The remaining rows give the document frequency
    of each shared key. Key collisions can only overestimate a shingle's frequency.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_chunks((batch[0] for batch in batches), _TALLY_BYTES):
            yield _compute_partial_counts(shingle_sets(texts, width), key_divisor)

    partial_df = docs.select(sanitize_utf8(text_column)).mapInArrow(
        count_partition, _PARTIAL_COUNTS_TYPE
    )
    bucketed_df = partial_df.repartition(
        settings.get_shuffle_partitions(docs.sparkSession), "bucket"
    )
    schema = "of_set boolean, key long, n long"
    return bucketed_df.groupBy("bucket").applyInArrow(_merge_partial_counts, schema)


def _compute_partial_counts(sets: Hashes, key_divisor: int) -> pa.RecordBatch:
    """Count the keys in a batch of shingle sets and pack the counts into one row per bucket.

    Each key takes four bytes because the bucket id holds its high bits. Keys are grouped by owner,
    the only set containing them. A shared key is stored under any of its sets with a negated count.
    Those sets (`sharers`) and their shared-key counts are spread arbitrarily across the rows.
    """
    owners = set_digests(sets)[:, 0]
    rows = arrays.parent_indices(sets.offsets)
    keys = (sets.values >> np.uint64(1)).view(np.int64) // key_divisor
    unique_idx, counts, shared_idx = _count_keys(
        keys, owners[rows], np.ones(len(keys), np.int32)
    )
    n = np.zeros(len(keys), np.int32)
    n[unique_idx] = counts
    by_bucket = np.sort((keys[unique_idx] >> 32 << 32) | unique_idx)
    buckets = by_bucket >> 32
    key_idx = by_bucket & 0xFFFFFFFF
    key_offsets = arrays.run_offsets(buckets)
    runs = arrays.run_offsets(buckets, rows[key_idx])
    owner_offsets = np.searchsorted(runs, key_offsets)
    sharers, n_shared = np.unique(rows[shared_idx], return_counts=True)
    sharer_offsets = np.linspace(0, len(sharers), len(key_offsets), dtype=np.int64)
    return pa.record_batch(
        {
            "bucket": buckets[key_offsets[:-1]].astype(np.int32),
            "owners": arrays.to_lists(owners[rows[key_idx[runs[:-1]]]], owner_offsets),
            "lengths": arrays.to_lists(np.diff(runs).astype(np.int32), owner_offsets),
            "keys": arrays.to_lists(keys[key_idx].astype(np.int32), key_offsets),
            "n": arrays.to_lists(n[key_idx], key_offsets),
            "sharers": arrays.to_lists(owners[sharers], sharer_offsets),
            "n_shared": arrays.to_lists(n_shared, sharer_offsets),
        }
    )


def _merge_partial_counts(
    tallies: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge one bucket's partial counts into counts per shared key and per set that shares one."""
    entries, merged_size = [], _BUCKET_SHINGLES
    for batch in tallies:
        columns = (arrays.from_lists(column)[0] for column in batch.columns[1:])
        owners, lengths, keys, n, sharers, n_shared = columns
        yield _make_count_batch(sharers, n_shared, of_set=True)
        entries.append((keys, np.repeat(owners, lengths), n))
        if sum(len(keys) for keys, _, _ in entries) > 2 * merged_size:
            merged, shared_counts = _merge_entries(entries)
            entries, merged_size = [merged], max(merged_size, len(merged[0]))
            yield shared_counts
    (keys, _, n), shared_counts = _merge_entries(entries)
    yield shared_counts
    shared_keys = keys[n < 0].view(np.uint32) + np.int64(
        batch["bucket"][0].as_py() << 32
    )
    yield _make_count_batch(shared_keys, -n[n < 0], of_set=False)


def _merge_entries(
    entries: list[tuple[np.ndarray, ...]],
) -> tuple[tuple[np.ndarray, ...], pa.RecordBatch]:
    """Return one merged entry per key, and per-owner counts of newly detected shared shingles."""
    keys, owners, n = map(np.concatenate, zip(*entries))
    unique_idx, counts, shared_idx = _count_keys(keys, owners, n)
    sharers, inverse = np.unique(owners[shared_idx], return_inverse=True)
    n_shared = np.bincount(inverse, n[shared_idx]).astype(np.int64)
    return (keys[unique_idx], owners[unique_idx], counts), _make_count_batch(
        sharers, n_shared, of_set=True
    )


def _make_count_batch(keys: np.ndarray, n: np.ndarray, of_set: bool) -> pa.RecordBatch:
    return pa.record_batch({"of_set": np.full(len(keys), of_set), "key": keys, "n": n})


def _count_keys(
    keys: np.ndarray, owners: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one index per distinct key and its total `n`, negated if it has multiple owners.

    The third array holds the indices of entries that are newly detected as shared.
    """
    order = np.argsort(keys)
    offsets = arrays.run_offsets(keys[order])
    unique_idx = order[offsets[:-1]]
    lengths = np.diff(offsets)
    counts = n[unique_idx].astype(np.int64)
    repeated = np.flatnonzero(lengths > 1)
    dup_idx = order[arrays.concat_ranges(offsets[repeated], lengths[repeated])]
    dup_offsets = arrays.lengths_to_offsets(lengths[repeated])
    owner_differs = owners[dup_idx] != np.repeat(
        owners[unique_idx[repeated]], lengths[repeated]
    )
    is_shared = (
        arrays.segment_sums(owner_differs | (n[dup_idx] < 0), dup_offsets, np.int64) > 0
    )
    counts[repeated] = np.where(is_shared, -1, 1) * arrays.segment_sums(
        np.abs(n[dup_idx]), dup_offsets, np.int64
    )
    return (
        unique_idx,
        counts,
        dup_idx[np.repeat(is_shared, lengths[repeated]) & (n[dup_idx] > 0)],
    )
