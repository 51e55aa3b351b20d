"""Vectorised 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wayfold.llm.arrays import mix64, lengths_to_offsets, concat_ranges

_LONG_WORD_BYTES = 32
_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Hashes(NamedTuple):
    """The hashes of text `i` are `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array, ignore_punctuation: bool = False) -> Hashes:
    """Lowercase A-Z, split on ASCII whitespace (and optionally punctuation), and hash each word."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    text_offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    data = np.zeros(text_offsets[-1] + 8, np.uint8)
    data[:-8] = content = np.frombuffer(
        terminated.buffers()[2], np.uint8, text_offsets[-1]
    )

    if ignore_punctuation:
        in_word = (
            (content - ord("a") < 26) | (content - ord("0") < 10) | (content > 0x7F)
        )
    else:
        in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    return Hashes(
        _hash_spans(data, starts, lengths), np.searchsorted(starts, text_offsets)
    )


def hash_shingles(words: Hashes, shingle_size: int) -> Hashes:
    """Hash each shingle of `shingle_size` words, in order. A shorter, non-empty text yields one."""
    lengths = np.diff(words.offsets)
    rolling_hashes = words.values.copy()
    short_text_hashes = np.zeros(len(lengths), np.uint64)
    for length in range(1, shingle_size):
        short_text_hashes[lengths == length] = rolling_hashes[
            words.offsets[:-1][lengths == length]
        ]
        rolling_hashes[:-length] *= _SHINGLE_BASE
        rolling_hashes[:-length] += words.values[length:]
    is_short = (lengths > 0) & (lengths < shingle_size)
    rolling_hashes[words.offsets[:-1][is_short]] = short_text_hashes[is_short]
    counts = np.maximum(lengths - shingle_size + 1, is_short)
    return Hashes(
        mix64(rolling_hashes[concat_ranges(words.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> Hashes:
    """Return the distinct shingle hashes of each text, in ascending order."""
    values, offsets = hash_shingles(hash_words(texts), shingle_size)
    boundaries = offsets.tolist()
    for start, end in zip(boundaries, boundaries[1:]):
        values[start:end].sort()
    keep_mask = np.ones(len(values) + 1, bool)
    keep_mask[1:-1] = values[1:] != values[:-1]
    keep_mask[offsets] = True
    return Hashes(
        values[keep_mask[:-1]],
        offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
    )


def set_digests(sets: Hashes) -> np.ndarray:
    """Return a 128-bit digest of each set as two signed 64-bit integers."""
    boundaries = sets.offsets.tolist()
    digests = (
        xxhash.xxh3_128_digest(sets.values[start:end])
        for start, end in zip(boundaries, boundaries[1:])
    )
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in vectorised 8-byte steps, falling back to a loop for the rare long spans."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_block = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_block + lengths.view(np.uint64) * _SHINGLE_BASE)
    pending_spans = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending_spans] - offset
        block = (
            uint64_view[starts[pending_spans] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_spans] = mix64(hashes[pending_spans] ^ block)
        pending_spans = pending_spans[remaining_bytes > 8]
    for span in pending_spans:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes
