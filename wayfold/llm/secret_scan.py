"""Detect and redact credentials, including URL-, Unicode- or base64-encoded and compressed ones.

Each decoded layer is scanned with the same rules, and matches are mapped back to spans in the
original text. Spans are in code points and end-exclusive. Rows are processed independently without
a shuffle, so duplicate rows and empty tables need no special handling. Null text is scanned as
empty and stays null when redacted; other columns pass through unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfold.llm.batches import map_texts
from wayfold.llm.layers import OversizedSpan, decode_layers

UNOPENED = "unopened"

_FINDING = pa.struct(
    {"kind": "string", "start": "i8", "end": "i8", "layers": pa.list_(pa.utf8())}
)
_FINDINGS_TYPE = (
    "array<struct<kind: string, start: long, end: long, layers: array<string>>>"
)


class Rule(NamedTuple):
    """A rule reporting `group` of each leftmost `pattern` match, with minimum length `shortest`."""

    kind: str
    pattern: re.Pattern
    group: int = 0
    shortest: int = 1


DEFAULT_RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        group=2,
        shortest=6,
    ),
    Rule("access", re.compile("AKIA[A-Z0-9]+"), shortest=20),
    Rule("hex", re.compile("[0-9a-f][0-9a-f]{23,}")),
)


class Finding(NamedTuple):
    """A detected secret. `layers` lists its encodings, outermost first; empty for plain text."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for secrets matching `rules`.

    Decompressed output per text is limited to `least_allowance` characters plus `growth` times the
    text length. A stream that exceeds the limit is reported with kind `unopened`, not skipped.

    A span covers only the secret. With `whole_matches` it covers the entire regex match, including,
    for example, the name that the secret is assigned to.
    """

    rules: Sequence[Rule] = DEFAULT_RULES
    least_allowance: int = 2**22
    growth: int = 16
    whole_matches: bool = False

    def findings(self, text: Column | str) -> Column:
        """Return an array of `kind, start, end, layers`, sorted by start, then by rule order."""

        def scan_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.scan(t) for t in texts.to_pylist()], pa.list_(_FINDING)
            )

        return map_texts(text, _FINDINGS_TYPE, scan_batch)

    def redacted(self, text: Column | str, placeholder: str = "[REDACTED]") -> Column:
        """Replace findings with `placeholder`, merging overlapping or adjacent spans."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._redact(t, placeholder) for t in texts.to_pylist()], pa.string()
            )

        return F.coalesce(map_texts(text, "string", redact_batch), text)

    def scan(self, text: str) -> list[Finding]:
        """Return the findings in one text, deduplicated across layers by keeping the outermost."""
        unique_findings = {}
        for finding in self._all_findings(text):
            unique_findings.setdefault(finding[:3], finding)
        kinds = [*(rule.kind for rule in self.rules), UNOPENED]
        return sorted(
            unique_findings.values(),
            key=lambda f: (f.start, kinds.index(f.kind), f.end),
        )

    def _all_findings(self, text: str) -> Iterator[Finding]:
        for layer in decode_layers(
            text, self.least_allowance + self.growth * len(text)
        ):
            if isinstance(layer, OversizedSpan):
                yield Finding(UNOPENED, *layer)
                continue
            for kind, pattern, group, min_length in self.rules:
                for match in pattern.finditer(layer.text):
                    if len(match[group]) >= min_length:
                        span = match.span(0 if self.whole_matches else group)
                        yield Finding(kind, *layer.origin(*span), layer.path)

    def _redact(self, text: str, placeholder: str) -> str | None:
        """Redact one text. Return None if it is clean, to avoid sending it back to the JVM."""
        parts, cursor = [], 0
        for _, start, end, _ in self.scan(text):
            if start > cursor or not parts:
                parts += text[cursor:start], placeholder
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:] if parts else None
