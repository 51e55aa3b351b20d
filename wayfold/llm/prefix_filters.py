"""Per-tile Jaccard join: prefix filtering under multiple global orderings, then verification."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from wayfold.llm import arrays, cells


@dataclass(frozen=True)
class PrefixJoin:
    """Intersects the prefix filters of all orderings and verifies the remaining candidates.

    Each row provides its `tokens` and its `prefix` under the first ordering. The other orderings
    are hash-based. Sets of indexed rows are integer bitmaps, so a filter takes a few bitwise ORs.
    """

    threshold: Fraction
    orders: int

    def __call__(self, tile: cells.Tile) -> Iterator[tuple[int, np.ndarray]]:
        tokens, offsets = arrays.from_lists(tile.rows["tokens"])
        sizes, (numer, denom) = np.diff(offsets), self.threshold.as_integer_ratio()
        dictionary, codes = np.unique(tokens, return_inverse=True)
        row_codes = np.split(codes, offsets[1:-1])
        in_probe = np.zeros(len(dictionary), np.int32)
        for probe, candidates in self.candidates(tile):
            size = sizes[probe]
            other_sizes = sizes[candidates]
            size_ok = denom * np.minimum(size, other_sizes) >= numer * np.maximum(
                size, other_sizes
            )
            candidates, other_sizes = candidates[size_ok], other_sizes[size_ok]
            if not len(candidates):
                continue
            in_probe[row_codes[probe]] = 1
            hits = in_probe.take(
                np.concatenate([row_codes[row] for row in candidates.tolist()])
            )
            in_probe[row_codes[probe]] = 0
            overlap = np.add.reduceat(
                hits, np.cumsum(other_sizes) - other_sizes, dtype=np.int32
            )
            matches = candidates[
                np.int64(denom + numer) * overlap >= numer * (size + other_sizes)
            ]
            if len(matches):
                yield probe, matches

    def candidates(self, tile: cells.Tile) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe and the indexed rows that share a prefix token in every ordering."""
        tokens, offsets = arrays.from_lists(tile.rows["tokens"])
        ranks, rank_offsets = arrays.from_lists(tile.rows["prefix"])
        numer, denom = self.threshold.as_integer_ratio()
        hashed = [
            arrays.mix64(tokens.view(np.uint64) + np.uint64(n))
            for n in range(1, self.orders)
        ]
        indexes = [defaultdict(int) for _ in range(self.orders)]
        for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
            prefix_length = (end - start) * (denom - numer) // denom + 1
            prefixes = [ranks[rank_offsets[row] : rank_offsets[row + 1]].tolist()]
            prefixes += [
                np.sort(hashes[start:end])[:prefix_length].tolist() for hashes in hashed
            ]
            bitmap = -1 if row >= tile.first_probe else 0
            for index, prefix in zip(indexes, prefixes):
                prefix_bitmap = 0
                for token in index.keys() & prefix if bitmap else ():
                    prefix_bitmap |= index[token]
                bitmap &= prefix_bitmap
            if bitmap:
                packed = np.frombuffer(
                    bitmap.to_bytes(tile.n_indexed // 8 + 1, "little"), np.uint8
                )
                yield row, np.flatnonzero(np.unpackbits(packed, bitorder="little"))
            if row < tile.n_indexed:
                row_bit = 1 << row
                for index, prefix in zip(indexes, prefixes):
                    for token in prefix:
                        index[token] |= row_bit
