"""Tests for checkpointed intermediate results and versioned tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from wayfold import settings
from wayfold.parallel import run_concurrently
from wayfold.scratch import (
    IterationCheckpointer,
    checkpoint_folder,
    scratch_path,
    store,
    store_result,
)
from wayfold.sources import filesystem, versioned
from wayfold.sources.tables import create_literal_table
from wayfold.sources.versioned import VersionedTable

SCHEMA = "key string, n bigint"


def test_store_writes_to_configured_checkpoint_dir(spark):
    stored = store(spark.range(10), "numbers", total=F.sum("id"))
    assert (stored.rows, stored.metrics["total"]) == (10, 45)
    checkpoint_dir = spark.conf.get(settings.CHECKPOINT_DIR)
    assert all(checkpoint_dir in file for file in stored.frame.inputFiles())


def test_checkpoint_folder_is_scoped_to_block_and_inherited_by_threads(spark, tmp_path):
    with checkpoint_folder(str(tmp_path)):
        (stored_df,) = run_concurrently(
            spark, lambda: store(spark.range(1), "numbers").frame
        )
    assert str(tmp_path) in stored_df.inputFiles()[0]
    assert str(tmp_path) not in scratch_path(spark, "numbers")


def test_store_result_deletes_only_its_intermediate_results(spark, tmp_path):
    (tmp_path / "someone else's").touch()
    with checkpoint_folder(str(tmp_path)):
        result = store_result(
            spark, "outcome", lambda: store(spark.range(5), "step").frame
        )
    assert result.rows == 5 and (tmp_path / "someone else's").exists()
    assert [path.name.split("-")[0] for path in tmp_path.glob("*/*")] == ["outcome"]


def test_iteration_checkpointer_keeps_only_latest_state(spark, tmp_path):
    checkpointer = IterationCheckpointer("state")
    state_df = spark.range(1)
    with checkpoint_folder(str(tmp_path)):
        for _ in range(3):
            state_df = checkpointer.store(state_df.selectExpr("id + 1 AS id")).frame
    assert (
        collect_sorted_rows(state_df) == [(3,)] and len(list(tmp_path.glob("*/*"))) == 1
    )


def test_scratch_path_falls_back_to_temp_dir_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(settings, "CHECKPOINT_DIR", "spark.wayfold.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch_path(spark, "numbers").startswith(
        f"{tempfile.gettempdir()}/wayfold-"
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        scratch_path(spark, "numbers")


@pytest.mark.parametrize("value", ["{}", "array({})", "struct({})", "map(1, {})"])
def test_broadcast_check_uses_uncompressed_size(spark, value):
    wide_df = spark.range(6000).selectExpr(
        value.format("repeat('x', 2000)") + " AS value"
    )
    assert not store(wide_df, "wide").fits_broadcast
    assert store(wide_df.limit(10), "wide").fits_broadcast


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("512", 512), ("10b", 10), ("2MB", 2**21)]
)
def test_broadcast_threshold_parses_size_units(spark, text, size):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES, text)
    assert settings.broadcast_bytes(session) == size


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], compact_after=2
    )


def test_upsert_replaces_by_key_across_compaction(spark, table):
    assert (table.version(), collect_sorted_rows(table.read())) == (-1, [])
    for rows in ([("a", 1), ("b", 1)], [("b", 2)], [("c", 3), ("a", 3)], [("c", 4)]):
        table.upsert(create_literal_table(spark, SCHEMA, rows))
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 2), ("c", 4)]
    assert collect_sorted_rows(table.read(as_of=1)) == [("a", 1), ("b", 2)]
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 2


def test_accumulate_is_idempotent_per_version(spark, table):
    for version in (0, 1, 1, 0):
        table.accumulate(
            create_literal_table(spark, SCHEMA, [("a", 5)]), {"n": F.sum}, version
        )
    assert collect_sorted_rows(table.read()) == [("a", 10)]


def test_failed_replace_leaves_table_unchanged(spark, table):
    table.replace(create_literal_table(spark, SCHEMA, [("a", 1)]))
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('stop'), 'x') AS key", "id AS n"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(create_literal_table(spark, SCHEMA, [("b", 2)]))
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_tiered_compaction_preserves_append_history(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, part="n % 2", compact_after=1)
    for version in range(6):
        table.append(create_literal_table(spark, SCHEMA, [("a", version)]))
    assert collect_sorted_rows(table.read()) == [("a", version) for version in range(6)]
    assert collect_sorted_rows(table.read(as_of=2)) == [("a", 0), ("a", 1), ("a", 2)]
    assert collect_sorted_rows(table.changes_after(3)) == [("a", 4), ("a", 5)]
    odd_df = table.read(near=create_literal_table(spark, SCHEMA, [("b", 7)]))
    assert (len(odd_df.inputFiles()), collect_sorted_rows(odd_df)) == (
        2,
        [("a", 1), ("a", 3), ("a", 5)],
    )


def test_read_does_not_list_full_version_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_SHELF_VERSIONS", 2)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, compact_after=3)
    versions = [0, 1, 2, 7, 8]
    for version in versions:
        table.append(create_literal_table(spark, SCHEMA, [("a", version)]), version)
    (tmp_path / "from-0000000010" / "0000000010-00-10-stopped").mkdir(parents=True)
    assert table.version() == 8
    assert collect_sorted_rows(table.read(as_of=5)) == [("a", 0), ("a", 1), ("a", 2)]
    assert collect_sorted_rows(table.changes_after(1)) == [("a", 2), ("a", 7), ("a", 8)]

    listed_paths, original_glob = [], filesystem.glob

    def recording_glob(session, pattern):
        listed_paths.extend(paths := original_glob(session, pattern))
        return paths

    monkeypatch.setattr(filesystem, "glob", recording_glob)
    assert collect_sorted_rows(table.read()) == [("a", version) for version in versions]
    assert sum(path.endswith("_COMMITTED") for path in listed_paths) == 3
