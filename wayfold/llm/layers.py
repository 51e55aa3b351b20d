"""Decode nested encodings while tracking each character's source span in the original text.

Decoded bytes that are not UTF-8 are stored as lone surrogates, so a layer can hold binary data.
"""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash
import zstandard

from wayfold.llm import arrays

_BASE64 = r"[A-Za-z0-9+/_-]"
# A run may continue after a line break if the line was full, as in MIME and PEM line wrapping.
_BASE64_RUN = re.compile(
    rf"{_BASE64}{{16,}}+(?:(?<={_BASE64}{{60}})\r?\n{_BASE64}++)*={{0,2}}"
)
_STANDARD_ALPHABET = str.maketrans("-_", "+/", "\r\n=")
_PERCENT_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}(?:%[89ABab][0-9A-Fa-f])*")
_BACKSLASH_ESCAPE = re.compile(
    r"""\\(?:u\{(H{1,6})\}|u(H{4})|U(H{8})|x(H{2})|[\\/"'])""".replace(
        "H", "[0-9A-Fa-f]"
    )
)
_ENTITY = re.compile(r"&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});")
# Soft hyphen, zero-width space and joiners, word joiner and byte order mark.
_INVISIBLE = "\xad\u200b\u200c\u200d\u2060\ufeff"
_NOT_ASCII = re.compile(r"[^\x00-\x7f]")
# Magic bytes of the supported compression formats.
_COMPRESSION_MAGIC = re.compile(
    rb"(?P<deflate>\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_PRINTABLE_RUN = re.compile(rb"(?:[\t-\r -~]|[\xc2-\xef][\x80-\xbf]{1,2}){12}")
# Decompress in small chunks so that a corrupt stream still yields its leading content.
_DECOMPRESS_CHUNK_BYTES = 64


class Layer(NamedTuple):
    """Text decoded via `path`. Character `i` maps to `starts[i] : ends[i]` in the original."""

    text: str
    starts: np.ndarray | range
    ends: np.ndarray | range
    path: tuple[str, ...] = ()

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])


class OversizedSpan(NamedTuple):
    """A source span whose decompressed size exceeds the budget, such as a decompression bomb."""

    start: int
    end: int
    path: tuple[str, ...]


def decode_layers(text: str, budget: int) -> Iterator[Layer | OversizedSpan]:
    """Yield the original text and every decoded layer, at any depth, in breadth-first order.

    Layers are deduplicated by source span and content to break cycles. Only decompression can grow
    without bound, so only its output counts against the character `budget`. A stream that would
    exceed it is reported as an `OversizedSpan` and not decoded further.
    """
    queue = deque([Layer(text, range(len(text)), range(1, len(text) + 1))])
    seen = set()
    while queue:
        yield (layer := queue.popleft())
        for inner in _decodings(layer, budget):
            span = inner.origin(0, len(inner.text))
            dedup_key = span, xxhash.xxh3_128_digest(
                inner.text.encode(errors="surrogatepass")
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if inner.path[-1] not in _COMPRESSION_MAGIC.groupindex:
                queue.append(inner)
            elif len(inner.text) > budget:
                yield OversizedSpan(*span, inner.path)
            else:
                budget -= len(inner.text)
                queue.append(inner)


def _decodings(layer: Layer, budget: int) -> Iterator[Layer]:
    text = layer.text
    if "%" in text:
        yield from _substitute(layer, "url", _PERCENT_ESCAPE, _unquote)
    if "\\" in text:
        yield from _substitute(layer, "unicode", _BACKSLASH_ESCAPE, _unescape)
    if "&" in text:
        yield from _substitute(
            layer, "unicode", _ENTITY, lambda match: html.unescape(match[0])
        )
    if any(c in text for c in _INVISIBLE) or not unicodedata.is_normalized(
        "NFKC", text
    ):
        yield from _substitute(layer, "unicode", _NOT_ASCII, _normalize_unicode)
    yield from _base64_layers(layer)
    if layer.path:
        yield from _decompressed_layers(layer, budget)


def _substitute(
    layer: Layer, name: str, pattern: re.Pattern, decode: Callable[[re.Match], str]
) -> Iterator[Layer]:
    """Decode matches in place to preserve their context, yielding one layer per changed line."""
    text, line_end = layer.text, 0
    while first_match := pattern.search(text, line_end):
        line_start = text.rfind("\n", 0, first_match.start()) + 1
        line_end = text.find("\n", first_match.end()) % (len(text) + 1)
        segments, bounds = [], [line_start]
        for match in pattern.finditer(text, line_start, line_end):
            segments += text[bounds[-1] : match.start()], decode(match)
            bounds += match.span()
        segments.append(text[bounds[-1] : line_end])
        if (line := "".join(segments)) and line != text[line_start:line_end]:
            yield _make_inner_layer(
                layer,
                name,
                line,
                *_map_source_spans(segments, np.array([*bounds, line_end])),
            )


def _map_source_spans(
    segments: list[str], bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's first and last source index.

    `segments` alternates between literal and decoded text.
    """
    lengths = np.array([len(segment) for segment in segments])
    segment_ids = np.repeat(np.arange(len(segments)), lengths)
    positions = arrays.concat_ranges(bounds[:-1], lengths)
    is_decoded = segment_ids % 2 == 1
    first_indices = np.where(is_decoded, bounds[segment_ids], positions)
    return first_indices, np.where(is_decoded, bounds[segment_ids + 1] - 1, positions)


def _unquote(match: re.Match) -> str:
    return _as_text(bytes.fromhex(match[0].replace("%", "")))


def _unescape(match: re.Match) -> str:
    if not match.lastindex:
        return match[0][1]
    code_point = int(match[match.lastindex], 16)
    if match[0][1] == "x":
        return _as_text(bytes([code_point]))
    return (
        chr(code_point)
        if code_point < 0xD800 or 0xE000 <= code_point < 0x110000
        else "\ufffd"
    )


def _normalize_unicode(match: re.Match) -> str:
    return "" if match[0] in _INVISIBLE else unicodedata.normalize("NFKC", match[0])


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    """Decode base64 runs at all four alignments, since a run may have a prefix such as a path."""
    for run in _BASE64_RUN.finditer(layer.text):
        encoded = run[0].translate(_STANDARD_ALPHABET)
        for shift in range(min(4, len(encoded) - 15)):
            end = len(encoded) - ((len(encoded) - shift) % 4 == 1)
            data = binascii.a2b_base64(encoded[shift:end] + "==")
            if not (_PRINTABLE_RUN.search(data) or _COMPRESSION_MAGIC.search(data)):
                continue
            text = _as_text(data)
            offsets = _byte_offsets(text)
            positions = run.start() + np.flatnonzero(
                np.frombuffer(run[0].encode(), np.uint8) > 32
            )
            first_indices = positions[shift + offsets[:-1] * 4 // 3]
            last_indices = positions[shift + (offsets[1:] * 4 - 1) // 3]
            last_indices[-1] = run.end() - 1
            yield _make_inner_layer(layer, "base64", text, first_indices, last_indices)


def _decompressed_layers(layer: Layer, budget: int) -> Iterator[Layer]:
    """Yield a layer for each compressed stream.

    Any input byte can affect any output character, so every character maps to the whole stream.
    """
    data, offsets = _as_bytes(layer.text), None
    for magic in _COMPRESSION_MAGIC.finditer(data):
        content, consumed = _decompress(
            memoryview(data)[magic.start() :], magic.lastgroup, budget
        )
        if content:
            offsets = _byte_offsets(layer.text) if offsets is None else offsets
            first, end = np.searchsorted(
                offsets, [magic.start() + 1, magic.start() + consumed]
            )
            text = (
                content.decode("latin-1")
                if len(content) > budget
                else _as_text(content)
            )
            starts, ends = (
                np.broadcast_to(pos, len(text)) for pos in layer.origin(first - 1, end)
            )
            yield Layer(text, starts, ends, (*layer.path, magic.lastgroup))


def _decompress(data: memoryview, kind: str, budget: int) -> tuple[bytes, int]:
    """Return the decompressed content and bytes consumed, stopping once output exceeds `budget`."""
    decoder = {
        "deflate": lambda: zlib.decompressobj(zlib.MAX_WBITS | 32),
        "bzip2": bz2.BZ2Decompressor,
        "xz": lambda: lzma.LZMADecompressor(memlimit=2**27),
        "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    }[kind]()
    # Zstandard accepts no output limit, but each block decompresses to at most 128 KB.
    limit_args = () if kind == "zstd" else (budget + 1,)
    content, consumed = bytearray(), 0
    try:
        while consumed < len(data) and len(content) <= budget and not decoder.eof:
            chunk = data[consumed : consumed + _DECOMPRESS_CHUNK_BYTES]
            consumed += len(chunk)
            content += decoder.decompress(chunk, *limit_args)
    except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
        return bytes(content), consumed
    return bytes(content), (
        consumed - len(decoder.unused_data) if decoder.eof else len(data)
    )


def _make_inner_layer(
    outer: Layer,
    name: str,
    text: str,
    first_indices: np.ndarray,
    last_indices: np.ndarray,
) -> Layer:
    """Build a layer from each character's first and last source index (inclusive) in `outer`."""
    if not outer.path:
        return Layer(text, first_indices, last_indices + 1, (name,))
    return Layer(
        text, outer.starts[first_indices], outer.ends[last_indices], (*outer.path, name)
    )


def _byte_offsets(text: str) -> np.ndarray:
    """Return each character's UTF-8 byte offset, followed by the total byte length."""
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    widths = np.where(
        code_points >> 8 == 0xDC, 1, np.digitize(code_points, (0, 0x80, 0x800, 0x10000))
    )
    return arrays.lengths_to_offsets(widths)


def _as_text(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _as_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")
