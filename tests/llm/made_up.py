"""Synthetic texts and tables for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Sequence

from wayfold.llm.queries import SCHEMAS
from wayfold.sources.tables import create_literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "É é \x00 \xa0 \x1f 😀",
    "x" * 70_000,
    "ha " * 30_000,
]
SYLLABLES = {
    "north": "sk ve rd hj al um fj or".split(),
    "south": "la mi to né ca ri po za".split(),
    "east": "ко ва ни ст ре му да зо".split(),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + n_deleted] = generate_text(rng, n_inserted).split()
    return " ".join(words)


def make_documents_df(spark, rows: Sequence[tuple]):
    """Build a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang)` tuples."""
    full_rows = [(*row, None)[:3] + ("test", len(row[1] or "")) for row in rows]
    return create_literal_table(spark, SCHEMAS["documents"], full_rows)


def brute_force_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's degree and the smallest id in its component, comparing all pairs."""
    rows = range(len(ids))
    adjacency = [
        {other for other in rows if other != row and has_edge(row, other)}
        for row in rows
    ]
    results = []
    for row in rows:
        visited, frontier = set(), {row}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[other] for other in frontier)) - visited
        member_ids = [ids[other] for other in visited if ids[other] is not None]
        results.append((len(adjacency[row]), min(member_ids, default=None)))
    return results
