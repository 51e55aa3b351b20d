"""Tests that URL filter verdicts match a brute-force evaluation of every rule."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from wayfold.llm.urls import UrlFilter
from wayfold.sources.tables import create_literal_table

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.com/en/",
    "://",
    "x://com",
    "x://A.COM?/en/",
    "x://É.com#/",
    "x://acom/",
]
EDGE_CASE_URLS += [
    "x://b.net/\n/y://com/",
    "x://a.com:80/",
    f"x://{'a.' * 9000}com/{'en/' * 9000}",
]


def brute_force_verdict(url, rules) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize(
    "options", [{}, {"digest_bits": 3, "file_bytes": 300}, {"most_bytes": 0}]
)
def test_verdicts_match_brute_force(spark, options):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        labels = [
            *rng.choices(["a", "b", "www"], k=rng.randint(0, 3)),
            rng.choice(["com", "net"]),
        ]
        return ".".join(labels), "".join(
            rng.choices(["/", "/en", "/é"], k=rng.randint(0, 3))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    urls = [
        "https://{}{}?q=/en".format(*generate_host_and_path()) for _ in range(400)
    ] + EDGE_CASE_URLS * 2
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("com", "/", None)]
    pages_df = create_literal_table(spark, "url string", [(url,) for url in urls])
    pages_df = pages_df.withColumns(
        dict.fromkeys(["match", "place", "key", "host"], F.lit("mine"))
    )
    verdicts_df = UrlFilter(
        create_literal_table(spark, RULES_SCHEMA, rules + invalid_rules), **options
    ).judge(pages_df)
    assert verdicts_df.columns == [*pages_df.columns, "path", "rule", "verdict"]
    expected = sorted((brute_force_verdict(url, rules) for url in urls), key=repr)
    assert (
        collect_sorted_rows(
            verdicts_df.select("url", "host", "path", "rule", "verdict")
        )
        == expected
    )


def test_uses_default_verdict_without_rules(spark):
    pages_df = create_literal_table(spark, "url string", [("x://a/",)])
    verdicts_df = UrlFilter(
        create_literal_table(spark, RULES_SCHEMA), default="block"
    ).judge(pages_df)
    assert collect_sorted_rows(verdicts_df) == [("x://a/", "a", "/", None, "block")]
