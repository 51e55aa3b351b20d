"""Test that the pre-shuffle filter skips exactly the rows an operation cannot change."""

from __future__ import annotations

from tests.comparison import collect_sorted_rows
from wayfold.operators.sieve import split_duplicate_candidates


def test_splits_duplicate_keys_using_null_safe_equality(spark):
    df = spark.range(1000).selectExpr(
        "id", "nullif(if(id < 10, id div 2, id), 0) AS key"
    )
    duplicate_df, unique_df = split_duplicate_candidates(df, ["key"])
    assert collect_sorted_rows(duplicate_df) == collect_sorted_rows(df.where("id < 10"))
    assert collect_sorted_rows(unique_df) == collect_sorted_rows(df.where("id >= 10"))
