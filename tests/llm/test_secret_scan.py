"""Tests for secret detection in nested encodings. All credentials are fake."""

from __future__ import annotations

import base64
import bz2
import gzip
import itertools
import lzma
import random
import zlib

import pytest
import zstandard

from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df
from wayfold.llm import layers
from wayfold.llm.secret_scan import SecretScanner

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
SCANNER = SecretScanner()


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(c):04x}" for c in text),
    "entities": lambda text: "".join(f"&#{ord(c)};" for c in text),
    "full width": lambda text: "".join(
        chr(ord(c) + 0xFEE0) if " " < c <= "~" else c for c in text
    ),
    "base64": lambda text: encode_base64(text.encode()),
    "url-safe": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "gzip": lambda text: encode_base64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: encode_base64(zlib.compress(text.encode())),
    "bzip2": lambda text: encode_base64(bz2.compress(text.encode())),
    "xz": lambda text: encode_base64(lzma.compress(text.encode(), preset=0)),
    "zstd": lambda text: encode_base64(zstandard.compress(text.encode())),
}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('é API_Key" : "abc+def"', [("assign", 14, 21)]),
        ("token=short, passwd = 123456", [("assign", 22, 28)]),
        ("token: token: abcdefg", []),
        ("\N{LATIN SMALL LETTER LONG S}ecret=abcdefg", []),
        (f"{ACCESS_KEY} {ACCESS_KEY[:-1]}", [("access", 0, 20)]),
        (f"secret={'a1' * 12} {'b' * 23}", [("assign", 7, 31), ("hex", 7, 31)]),
    ],
)
def test_plaintext_detection_rules(text, expected):
    assert [
        finding[:3] for finding in SCANNER.scan(text) if not finding.layers
    ] == expected


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_key_in_nested_encodings_maps_to_source_span(depth):
    encoding_chains = list(itertools.product(ENCODERS, repeat=depth))
    for chain in random.Random(0).sample(
        encoding_chains, min(len(encoding_chains), 121)
    ):
        encoded = ACCESS_KEY
        for encoding in chain:
            encoded = ENCODERS[encoding](encoded)
        spans = [
            f[1:3] for f in SCANNER.scan(f"née\n😀 {encoded} end") if f.kind == "access"
        ]
        assert (6, 6 + len(encoded)) in spans, chain


def test_decoded_matches_have_narrow_spans_and_use_surrounding_context():
    assert SCANNER.scan("a?password%253Dmadeup99&b") == [
        ("assign", 15, 23, ("url", "url"))
    ]
    blob = encode_base64(f"{'é' * 15}{ACCESS_KEY}X{'.' * 30}".encode())
    assert SCANNER.scan(f"/path/{blob}") == [("access", 46, 74, ("base64",))]
    line_wrapped = base64.encodebytes(f"{'.' * 45}{ACCESS_KEY}".encode()).decode()
    assert [finding.kind for finding in SCANNER.scan(line_wrapped)] == ["access"]


def test_decoding_depth_is_unlimited():
    assert ("assign", 408, 416, ("url",) * 201) in SCANNER.scan(
        f"token%{'25' * 200}3Dmadeup99"
    )


def test_long_line_with_mixed_escapes_is_fully_decoded():
    # The line is synthetic and its credential is fake.
    line = "some text " * 30_000 + "%2520 &amp;amp; \\u0041 \xa0 "
    assert SCANNER.scan(line) == []
    findings = SCANNER.scan(f"{line}\\u0074oken\xa0&amp;#32;%253Dmadeup99")
    assert [finding[:3] for finding in findings] == [
        ("assign", len(line) + 25, len(line) + 33)
    ]


def test_cyclic_decoding_terminates(monkeypatch):
    def reverse_layer(layer, allowance):
        yield layer._replace(text=layer.text[::-1], path=(*layer.path, "reverse"))

    monkeypatch.setattr(layers, "_decodings", reverse_layer)
    assert [layer.text for layer in layers.decode_layers("ab", 10**9)] == [
        "ab",
        "ba",
        "ab",
    ]


@pytest.mark.parametrize("name", ["gzip", "bzip2", "xz", "zstd"])
def test_reports_decompression_bomb(name):
    findings = SecretScanner(least_allowance=10_000).scan(ENCODERS[name](" " * 10**6))
    assert [finding.kind for finding in findings] == ["unopened"]


def test_handles_malformed_encodings():
    rng = random.Random(1)
    fragments = [
        "%",
        "%C3",
        "%ff",
        "\\",
        "\\ud800",
        "\\U00110000",
        "\\x9c",
        "&#0;",
        "&#xD800;",
    ]
    fragments += [
        encode(ACCESS_KEY)[: rng.randint(10, 60)] for encode in ENCODERS.values()
    ]
    for _ in range(1000):
        text = "".join(
            rng.choices([*fragments, *"=\n\N{ZERO WIDTH SPACE}"], k=rng.randint(1, 6))
        )
        assert all(
            0 <= finding.start < finding.end <= len(text)
            for finding in SCANNER.scan(text)
        )


def test_redaction_replaces_only_secrets(spark):
    secret_text = f"a token={'f' * 30} b {ENCODERS['gzip'](ACCESS_KEY)} c"
    docs_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (99, secret_text), (99, secret_text)]
    )
    rows = docs_df.select(
        "doc_id", SCANNER.redacted("text", "#"), SCANNER.findings("text")
    ).collect()
    actual = [(text, len(findings)) for _, text, findings in sorted(rows)]
    assert (
        actual == [(text, 0) for text in EDGE_CASE_TEXTS] + [("a token=# b # c", 3)] * 2
    )
