"""Byte-level BPE encoding and decoding, with a vocabulary in the `tokenizers` JSON format.

Each pre-token starts as a doubly linked list of bytes. A priority queue orders candidate merges by
rank and position, and entries invalidated by an earlier merge are skipped when popped, so encoding
is O(n log n) even for a million-byte pre-token. Decoding concatenates the tokens' byte strings.
Both are column functions and require no shuffle.

Null text is treated as empty and yields no tokens. Rows are processed independently, so duplicate
rows and empty tables need no special handling, and other columns pass through unchanged.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from wayfold.llm import arrays
from wayfold.llm.batches import map_texts

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern, with placeholders for letters, numbers and whitespace.
_PRETOKEN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}+", "N": r"\p{N}+", "S": r"\s+"}
# Limits of the per-task token id cache: maximum entries and maximum pre-token length.
_REMEMBERED_PIECES = 500_000
_REMEMBERED_LENGTH = 48
# A heap entry packs the merge position into the low 32 bits and the rank into the higher bits.
_POSITION_MASK = 2**32 - 1
_DECODE_BATCH_SIZE = 2**18


class BytePairCodec:
    """Byte-level BPE tokenizer loaded from `path` (default: `DEFAULT_FILE` in `$TOKENIZER_DIR`).

    Special tokens are recognised in the input but never added. The file's truncation and padding
    settings are ignored. Other tokenizer types are rejected.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self._vocabulary = _Vocabulary(
            json.loads(Path(path).read_text(encoding="utf-8"))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an `array<int>` of token ids."""
        encoder = _Encoder(self._vocabulary)
        return map_texts(
            text, "array<int>", lambda texts: _unpack_token_ids(encoder.packed(texts))
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        vocabulary = self._vocabulary

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in arrays.slices_by_load(
                    np.diff(batch.offsets), _DECODE_BATCH_SIZE
                ):
                    yield vocabulary.decode(batch[row_slice])

        return F.arrow_udf(decode, "string")(
            F.coalesce(ids, F.array()).cast("array<long>")
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of `n_tokens, packed_ids, decoded`.

        `packed_ids` holds little-endian unsigned 32-bit integers, the format trainers memory-map.
        """
        vocabulary = self._vocabulary
        encoder = _Encoder(self._vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            packed = encoder.packed(texts)
            ids = _unpack_token_ids(packed)
            return arrays.to_struct(
                n_tokens=pc.list_value_length(ids).cast(pa.int64()),
                packed_ids=pa.array(packed, pa.binary()),
                decoded=vocabulary.decode(ids),
            )

        return map_texts(
            text, "n_tokens long, packed_ids binary, decoded string", encode_and_decode
        )


class MergeRules:
    """BPE merge rules `(left, right, merged)` in rank order, over symbol ids below `n_symbols`."""

    def __init__(self, rules: Sequence[tuple[int, int, int]], n_symbols: int):
        self._results = [merged for _, _, merged in rules]
        self._border = n_symbols
        ranks, empty_ranks = {}, {}
        for rank, (left, right, _) in enumerate(rules):
            ranks.setdefault(left, {})[right] = rank << 32
        self._ranks = [ranks.get(left, empty_ranks) for left in range(n_symbols + 1)]

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge until no rule applies, lowest rank first, breaking ties by leftmost position."""
        ranks = self._ranks
        merged_ids = self._results
        count = len(symbols)
        # A sentinel with no merge rules acts as the neighbour at both ends of the list.
        symbols = [*symbols, self._border]
        prev_pos = list(range(-1, count))
        next_pos = list(range(1, count + 2))
        heap, active = [], [None] * (count + 1)
        for left in range(count - 1):
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None:
                active[left] = entry = rank | left
                heap.append(entry)
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & _POSITION_MASK
            if active[left] != entry:
                continue
            right = next_pos[left]
            predecessor = prev_pos[left]
            merged = symbols[left] = merged_ids[entry >> 32]
            successor = next_pos[left] = next_pos[right]
            prev_pos[successor] = left
            symbols[right] = active[right] = active[left] = active[predecessor] = None
            if (rank := ranks[symbols[predecessor]].get(merged)) is not None:
                active[predecessor] = entry = rank | predecessor
                heappush(heap, entry)
            if (rank := ranks[merged].get(symbols[successor])) is not None:
                active[left] = entry = rank | left
                heappush(heap, entry)
        return [symbol for symbol in symbols[:-1] if symbol is not None]


class _Vocabulary:
    def __init__(self, config: dict):
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or config.get("normalizer")
            or any(map(model.get, unsupported))
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")

        ids = model["vocab"]
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        rules = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self.merges = MergeRules(rules, max(ids.values()) + 1)

        # The file remaps space and non-printable bytes to code points starting at 256.
        remapped = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        self.byte_ids = [
            ids[chr(256 + remapped.index(b) if b in remapped else b)]
            for b in range(256)
        ]
        byte_decoder = dict(enumerate(remapped, 256))
        regular_tokens = ids.items() - self.special_ids.items()
        token_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in regular_tokens
        }
        token_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self._strings = pa.array(
            [token_bytes.get(n, b"") for n in range(max(token_bytes) + 2)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._strings) - 1
        token_bytes = self._strings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = arrays.lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        joined = pc.binary_join(arrays.to_lists(token_bytes, offsets), b"")
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )


class _Encoder:
    def __init__(self, vocabulary: _Vocabulary):
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        # A pattern limited to the Basic Multilingual Plane (BMP) is several times faster.
        self._basic_piece = _compile_pretoken_pattern(planes=1)
        self._any_piece = _compile_pretoken_pattern(planes=4)

    def packed(self, texts: pa.Array) -> list[bytes]:
        return [self._encode_text(text) for text in texts.to_pylist()]

    @cached_property
    def _pieces(self) -> _BoundedCache:
        return _BoundedCache(self._encode_piece)

    def _encode_text(self, text: str) -> bytes:
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        pattern = self._basic_piece if is_bmp else self._any_piece
        packed = []
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                packed.append(struct.pack("<I", self._vocabulary.special_ids[segment]))
            else:
                packed.extend(map(self._pieces.__getitem__, pattern.findall(segment)))
        return b"".join(packed)

    def _encode_piece(self, pretoken: str) -> bytes:
        byte_ids = self._vocabulary.byte_ids
        ids = self._vocabulary.merges.apply(
            [byte_ids[byte] for byte in pretoken.encode()]
        )
        return struct.pack(f"<{len(ids)}I", *ids)


class _BoundedCache(dict):
    """Cache of encoded pre-tokens that is cleared when full. Long pre-tokens are not cached."""

    def __init__(self, func: Callable[[str], bytes]):
        self._function = func

    def __missing__(self, pretoken: str) -> bytes:
        result = self._function(pretoken)
        if len(self) >= _REMEMBERED_PIECES:
            self.clear()
        if len(pretoken) <= _REMEMBERED_LENGTH:
            self[pretoken] = result
        return result


def _compile_pretoken_pattern(planes: int) -> re.Pattern:
    """Compile the pre-tokenization regex for the first `planes` Unicode planes.

    There are no letters or numbers beyond the fourth plane. Character classes vary by Unicode
    version, so they are derived from `tokenizers`.
    """
    code_points = range(planes << 16)
    characters = "".join(
        "?" if 0xD800 <= point < 0xE000 else chr(point) for point in code_points
    )

    def expand_class(regex: str) -> str:
        matches = Split(Regex(regex), "removed", invert=True).pre_tokenize_str(
            characters
        )
        return "".join(f"{match[0]}-{match[-1]}" for match, _ in matches)

    return re.compile(
        _PRETOKEN_PATTERN.format(
            **{name: expand_class(regex) for name, regex in _CHAR_CLASSES.items()}
        )
    )


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = arrays.lengths_to_offsets([len(ids) // 4 for ids in packed])
    return arrays.to_lists(np.frombuffer(b"".join(packed), "<i4"), offsets)
