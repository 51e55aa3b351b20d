"""Sliding-window SimHash fingerprints and an index for exact Hamming radius search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wayfold.llm import arrays

_BLOCKS, _BLOCK_VALUES = 4, 2**16
_CANDIDATE_BATCH_SIZE = 2**20


class CumulativeBitCounts:
    """Per-bit prefix sums over a sequence of feature hashes (Charikar, 2002).

    The counts for any window are the difference of two rows. Integer wraparound is harmless, so the
    smallest dtype that can hold `max_window` is sufficient.
    """

    def __init__(self, features: np.ndarray, max_window: int):
        dtype = np.min_scalar_type(max_window)
        bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
        # Vectorize the sums across 64-row chunks, which is much faster than one long `cumsum`.
        counts = np.zeros((len(features) // 64 + 1, 64, 64), dtype)
        counts.reshape(-1, 64)[1 : len(features) + 1] = bits
        for step in range(1, 64):
            counts[:, step] += counts[:, step - 1]
        counts[1:] += np.cumsum(counts[:-1, -1], axis=0, dtype=dtype)[:, None]
        self._counts = counts.reshape(-1, 64)[: len(features) + 1]

    def fingerprints(self, window: int) -> np.ndarray:
        """Return the bitwise strict majority of each sliding window of `window` hashes."""
        majority = self._counts[window:] - self._counts[:-window] > window // 2
        return np.packbits(majority).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within distance `radius` differ by at most `radius // 4` bits in one of their four
    blocks. Each is indexed under all such variants of each block, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            variants = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(variants, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            counts = np.bincount(variants, minlength=_BLOCK_VALUES)
            self._tables.append(
                (
                    counts > 0,
                    arrays.lengths_to_offsets(counts).astype(np.int32),
                    entries,
                )
            )

    def search(self, probes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of `probe, entry, distance` rows. A pair may appear once per block."""
        for block, (occupied, offsets, entries) in zip(
            _split_into_blocks(probes), self._tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            values = block[hits].astype(np.int64)
            starts = offsets[values]
            counts = offsets[values + 1] - starts
            needs_split = counts.sum() > _CANDIDATE_BATCH_SIZE
            for batch in (
                arrays.slices_by_load(counts, _CANDIDATE_BATCH_SIZE)
                if needs_split
                else [...]
            ):
                probe_idx = np.repeat(hits[batch], counts[batch])
                entry_idx = entries[arrays.concat_ranges(starts[batch], counts[batch])]
                distance = np.bitwise_count(
                    probes[probe_idx] ^ self._fingerprints[entry_idx]
                )
                if (is_match := distance <= self._radius).any():
                    yield np.column_stack(
                        (probe_idx[is_match], entry_idx[is_match], distance[is_match])
                    )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
