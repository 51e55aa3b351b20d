"""Counts of adjacent word pairs (bigrams), stored as a table of `bucket, block, tally` tiles.

A tile counts the neighbours of one bucket of words that fall within one block of words, so a task
reading it only needs that block's class labels. `tally` packs the sorted codes and their counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from wayfold.llm import arrays

TILE_TYPE = "bucket long, block long, tally binary"

_BUCKET_TOKENS, _BUCKET_WORDS = 2**17, 2**12
_CODE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class Tiling:
    """Partitions word IDs 0 to `n_words - 1` into round-robin buckets and contiguous blocks."""

    n_words: int
    n_tokens: int
    block_words: int

    @property
    def n_buckets(self) -> int:
        return 1 + max(self.n_tokens // _BUCKET_TOKENS, self.n_words // _BUCKET_WORDS)

    @property
    def n_blocks(self) -> int:
        return -(-self.n_words // self.block_words)

    def tiles(self, left_words: np.ndarray, right_words: np.ndarray) -> pa.RecordBatch:
        """Count each pair under both words. Every word gets a self-pair, even if its count is 0."""
        codes_per_tile = (self.n_words // self.n_buckets + 1) * 2 * self.block_words

        def encode_keys(
            words: np.ndarray, side: int, neighbours: np.ndarray
        ) -> np.ndarray:
            word_idx, buckets = np.divmod(words, self.n_buckets)
            blocks, neighbours = np.divmod(neighbours, self.block_words)
            codes = (2 * word_idx + side) * self.block_words + neighbours
            return (buckets * self.n_blocks + blocks) * codes_per_tile + codes

        words = pa.chunked_array([left_words, right_words]).unique().to_numpy()
        self_pair_keys = encode_keys(words, 0, words)
        keys = np.concatenate(
            (
                encode_keys(left_words, 0, right_words),
                encode_keys(right_words, 1, left_words),
                self_pair_keys,
            )
        )
        keys, counts = np.unique(keys, return_counts=True)
        counts[np.searchsorted(keys, np.sort(self_pair_keys))] -= 1
        tile_ids, codes = np.divmod(keys, codes_per_tile)
        offsets = arrays.run_offsets(tile_ids)
        packed_counts = [
            pack_counts(codes[start:end], counts[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        return make_tile_batch(
            *np.divmod(tile_ids[offsets[:-1]], self.n_blocks), packed_counts
        )

    def entries(self, packed_counts: bytes) -> tuple[np.ndarray, ...]:
        """Decode a tile into (word index in bucket, side, neighbour index in block, count) arrays.

        The side is 0 for a successor and 1 for a predecessor.
        """
        codes, counts = unpack_counts(packed_counts)
        word_and_side, neighbour_idx = np.divmod(codes, self.block_words)
        return word_and_side >> 1, word_and_side & 1, neighbour_idx, counts


def merge_tiles(tiles: DataFrame) -> DataFrame:
    """Merge tiles with the same bucket and block by summing their counts."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bucket, block), rows in groupby(
            iter_tile_rows(batches), lambda row: row[:2]
        ):
            chunks, n_buffered = [], 0
            for *_, packed_counts in rows:
                chunks.append(unpack_counts(packed_counts))
                if (n_buffered := n_buffered + chunks[-1].shape[1]) > _CODE_BATCH_SIZE:
                    chunks = [sum_by_code(*np.hstack(chunks))]
                    n_buffered = 0
            yield make_tile_batch(
                [bucket], [block], [pack_counts(*sum_by_code(*np.hstack(chunks)))]
            )

    partitioned = tiles.repartition("bucket", "block").sortWithinPartitions(
        "bucket", "block"
    )
    return partitioned.mapInArrow(merge_partition, TILE_TYPE)


def make_tile_batch(buckets, blocks, packed_counts: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch({"bucket": buckets, "block": blocks, "tally": packed_counts})


def iter_tile_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def sum_by_code(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the distinct codes in ascending order and the total count for each."""
    order = np.argsort(codes)
    offsets = arrays.run_offsets(codes := codes[order])
    return np.stack(
        (codes[offsets[:-1]], arrays.segment_sums(counts[order], offsets, np.int64))
    )


def pack_counts(codes: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the codes, then byte-shuffle and compress them along with the counts.

    Deltas and counts are small, so grouping bytes of equal significance improves compression.
    """
    values = np.concatenate((np.diff(codes, prepend=0), counts), dtype="<i8")
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_counts(packed_counts: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed_counts), np.uint8).reshape(
        8, -1
    )
    values = np.stack(byte_planes, axis=1).view("<i8").reshape(2, -1)
    np.cumsum(values[0], out=values[0])
    return values
