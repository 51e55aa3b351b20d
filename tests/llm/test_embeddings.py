"""Tests that the embedding range join matches a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.made_up import brute_force_components
from wayfold.llm.embeddings import embedding_groups
from wayfold.sources.tables import create_literal_table


def vectors() -> list[tuple]:
    rng = np.random.default_rng(0)
    # In 3D, many similar pairs cross cell boundaries. A third of the rows form a dense cluster.
    scattered = rng.normal(size=(200, 3))
    clustered = rng.normal([1, 2, 3], 0.15, size=(100, 3))
    rows = [(v.tolist(), i % 2) for i, v in enumerate(scattered)] + [
        (v.tolist(), 0) for v in clustered
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [1.0, math.inf, 3.0],
    ]
    rows += [(vector, 0) for vector in invalid_vectors * 2]
    rows += [([1.0, 2.0, 3.0], label) for label in (None, None, 0, 0, 7)]
    rows += [([1.0, 2.0], 0), ([2.0, 4.0], 0), ([1e200, 2e200, 3e200], 0)]
    return [*((i, *row) for i, row in enumerate(rows)), (0, *rows[0]), (None, *rows[1])]


def brute_force_groups(rows, threshold) -> list[tuple]:
    def normalize(vector):
        if (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            return [x / math.hypot(*vector) for x in vector]

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]

    def is_similar(a: int, b: int) -> bool:
        if not (
            unit_vectors[a]
            and unit_vectors[b]
            and rows[a][2] is not None
            and rows[a][2] == rows[b][2]
        ):
            return False
        cosine = sum(x * y for x, y in zip(unit_vectors[a], unit_vectors[b]))
        return len(unit_vectors[a]) == len(unit_vectors[b]) and cosine >= threshold

    groups = brute_force_components(ids, is_similar)
    return sorted(
        ((i, *group, i == group[1]) for i, group in zip(ids, groups)), key=repr
    )


@pytest.mark.parametrize(
    ("session", "threshold", "cell_vectors"),
    [("spark", 0.98, 2000), ("large_spark", 0.99, 6)],
)
def test_groups_match_brute_force(request, session, threshold, cell_vectors):
    rows = vectors()
    schema = "vec_id long, embedding array<double>, label int"
    df = create_literal_table(request.getfixturevalue(session), schema, rows)
    df = df.withColumns({"vector": F.lit(1), "kept": F.lit("mine")})
    groups_df = embedding_groups(df, threshold, cell_vectors=cell_vectors)
    assert collect_sorted_rows(groups_df) == brute_force_groups(rows, threshold)
