"""Check that the documentation is in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from wayfold.plans.catalog import get_all_queries


def test_documented_queries_match_catalog():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(get_all_queries())
