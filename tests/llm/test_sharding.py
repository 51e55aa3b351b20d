"""Tests that shards are balanced and that rebalancing limits data movement."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df
from wayfold.llm.sharding import ShardMap, balance_shards, record_size, with_positions


@pytest.fixture(scope="module")
def docs(large_spark):
    """Return skewed documents: a third share one text, and the rest are duplicate pairs."""
    text_expr = "if(id % 3 = 0, repeat('hot', 30), repeat(string(id div 3), 1 + id div 3 % 50)) AS text"
    return large_spark.range(6000).selectExpr("id AS doc_id", text_expr)


def get_shard_bytes(assigned_df) -> list[int]:
    return [
        row[1]
        for row in assigned_df.groupBy("shard")
        .agg(F.sum(record_size("text")))
        .collect()
    ]


def test_shards_are_balanced_contiguous_and_split_only_hot_key(docs, tmp_path):
    shard_map = ShardMap(docs.sparkSession, str(tmp_path))
    shard_map.rebalance(docs, 10)
    sizes = get_shard_bytes(shard_map.assign(docs))
    assert len(sizes) == 10 and max(sizes) < 1.01 * min(sizes)
    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in with_positions(shard_map.assign(docs)).collect():
        positions_by_shard[row.shard].append(row.position)
        shards_by_text[row.text].add(row.shard)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert sum(map(len, positions_by_shard.values())) == 6000
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot" * 30
    ]


def test_adding_shard_limits_data_movement_and_preserves_old_version(docs, tmp_path):
    shard_map = ShardMap(docs.sparkSession, str(tmp_path / "map"))
    old_version = shard_map.rebalance(docs, 10)
    old_assignments = collect_sorted_rows(shard_map.assign(docs))
    new_version = shard_map.rebalance(docs, 11)
    sizes = get_shard_bytes(shard_map.assign(docs, new_version))
    assert (old_version, new_version, len(sizes)) == (0, 1, 11) and max(
        sizes
    ) < 1.01 * min(sizes)
    assert (
        sum(row.bytes for row in shard_map.moves(old_version, new_version).collect())
        < 1.1 * sum(sizes) / 11
    )
    shard_map.write(docs, str(tmp_path / "shards"), old_version)
    assert (
        collect_sorted_rows(docs.sparkSession.read.parquet(str(tmp_path / "shards")))
        == old_assignments
    )
    with pytest.raises(ValueError, match="8192 slots"):
        ShardMap(docs.sparkSession, str(tmp_path / "map"), n_slots=64).assign(docs)


def test_removing_shard_moves_only_its_slots():
    weights = np.random.default_rng(0).integers(0, 1000, 4096)
    before = balance_shards(weights, 8, [], 0.002)
    after = balance_shards(weights, 7, before, 0.002)
    assert set(before[before != after]) == {7}
    assert np.ptp(np.bincount(after, weights)) < 0.002 * weights.sum() / 7
    assert (balance_shards(weights, 7, after, 0.002) == after).all()


def test_edge_case_rows_get_unique_shard_positions(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "one"), (3, "one")]
    docs_df = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["shard", "_row"], F.lit("mine"))
    )
    shard_map = ShardMap(spark, str(tmp_path), n_slots=64)
    shard_map.rebalance(docs_df, 3)
    assigned_rows = with_positions(shard_map.assign(docs_df)).collect()
    assert len({(row.shard, row.position) for row in assigned_rows}) == len(rows)
    assert {row.shard for row in assigned_rows} == {0, 1, 2} and assigned_rows[0][
        "_row"
    ] == "mine"
