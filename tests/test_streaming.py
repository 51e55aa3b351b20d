"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.comparison import assert_matches_sql, collect_sorted_rows
from wayfold import settings
from wayfold.jobs import flight_delays, streams
from wayfold.plans.flights import ingest_sql
from wayfold.plans.flights.models import delay_binary_classifier, stream_delay_scoring
from wayfold.plans.trips import components_sql, patterns_sql, traffic_sql
from wayfold.sources import filesystem
from wayfold.sources.tables import read_table, table_path
from wayfold.streaming.runner import run_available_now, replay_table


def write_micro_batches(source_dir: Path, table: str, rows: list[dict]):
    """Write the rows in random order as two Parquet files, yielding `source_dir` after each."""
    rows = random.Random(0).sample(rows, len(rows))
    source_dir.mkdir()
    for index in range(2):
        pq.write_table(
            made_up.make_arrow_table(table, rows[index::2]),
            source_dir / f"{index}.parquet",
        )
        yield str(source_dir)


def delete_last_commits(job_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after the sink write."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        for file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
            file.unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("table", "last_output", "sql"),
    [
        pytest.param(
            "routes", "routes", traffic_sql.DISTINCT_TRIPS_PER_ROUTE, id="routes"
        ),
        pytest.param("flow", "flow", traffic_sql.DAILY_FLOW, id="flow"),
        pytest.param(
            "round-trips", "closings", patterns_sql.CLOSING_TRIPS, id="closings"
        ),
        pytest.param(
            "components", "labels", components_sql.WEAK_LABELS_WITH_SIZES, id="labels"
        ),
    ],
)
def test_trip_streams_recover_from_failures_before_and_after_write(
    spark, odd_dir, tmp_path, monkeypatch, table, last_output, sql
):
    batches = write_micro_batches(
        tmp_path / "arrivals", "trips", made_up.edge_case_trips()
    )
    job_dir = tmp_path / "job"
    original_touch = filesystem.touch

    def fail_before_commit(session, marker):
        if marker.startswith(str(job_dir / last_output)):
            raise OSError("stopped for the test")
        original_touch(session, marker)

    streams.follow_trips(spark, table, next(batches), str(job_dir))
    delete_last_commits(job_dir)
    source_dir = next(batches)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(filesystem, "touch", fail_before_commit)
        streams.follow_trips(spark, table, source_dir, str(job_dir))
    assert_matches_sql(
        streams.follow_trips(spark, table, source_dir, str(job_dir)), sql, odd_dir
    )


@pytest.mark.parametrize("table", ["routes", "flow", "round-trips"])
def test_late_batch_prunes_partitions_and_leaves_no_state_or_scratch_files(
    spark, tmp_path, table
):
    source_dir = tmp_path / "arrivals"
    job_dir = tmp_path / "job"
    scratch_dir = Path(spark.conf.get(settings.CHECKPOINT_DIR))
    scratch_before = set(scratch_dir.glob("*/*"))
    source_dir.mkdir()

    def ingest_trip(trip_id: int, bike_id: str, day: int) -> None:
        row = made_up.make_trip(
            trip_id, "A", "B", bike_id, made_up.format_timestamp(86_400 * day)
        )
        pq.write_table(
            made_up.make_arrow_table("trips", [row]), source_dir / f"{trip_id}.parquet"
        )
        streams.follow_trips(spark, table, str(source_dir), str(job_dir))

    ingest_trip(10**9, "1", 30)
    made_up.corrupt_partition_files(job_dir)
    ingest_trip(1, "2", 0)
    assert not list(job_dir.glob("checkpoints/*/state"))
    assert set(scratch_dir.glob("*/*")) == scratch_before


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_exactly_once_across_batches(
    spark, odd_dir, tmp_path, files
):
    trips = read_table(spark, odd_dir, "trips")
    trips.repartition(files).write.parquet(table_path(str(tmp_path), "trips"))
    batches = []
    writer = replay_table(spark, str(tmp_path), "trips").writeStream
    run_available_now(
        str(tmp_path),
        rows=writer.foreachBatch(lambda df, _: batches.append(collect_sorted_rows(df))),
    )
    assert len(batches) >= 3
    assert sorted(
        (row for batch in batches for row in batch), key=repr
    ) == collect_sorted_rows(trips)


def test_flights_and_malformed_lines_are_appended_exactly_once_across_restart(
    spark, odd_dir, tmp_path
):
    job_dir = tmp_path / "job"
    for source_dir in write_micro_batches(
        tmp_path / "arrivals", "flight_lines", made_up.edge_case_flight_lines()
    ):
        flights = streams.follow_flights(spark, source_dir, str(job_dir))
        delete_last_commits(job_dir)
    assert_matches_sql(flights, ingest_sql.TRAIN_AND_TEST_FLIGHTS, odd_dir)
    quarantine_df = spark.read.parquet(str(job_dir / "quarantine")).drop(
        "file_year", "line"
    )
    assert_matches_sql(quarantine_df, ingest_sql.MALFORMED_LINES, odd_dir)


def test_restarted_stream_predictions_match_batch_job(spark, odd_dir, tmp_path):
    lines_path = table_path(odd_dir, "flight_lines")
    model_dir = str(tmp_path / "model")
    job_dir = tmp_path / "job"
    flight_delays.train_models(spark, lines_path, model_dir)
    for source_dir in write_micro_batches(
        tmp_path / "arrivals", "flight_lines", made_up.edge_case_flight_lines()
    ):
        streamed_df = streams.follow_predictions(
            spark, source_dir, str(job_dir), model_dir
        )
        delete_last_commits(job_dir)
    batch_df = flight_delays.score_flights(
        spark, lines_path, model_dir, str(tmp_path / "scores"), "ORD"
    )
    expected = collect_sorted_rows(
        batch_df.select("line_id", "probability", "binary_prediction")
    )
    assert collect_sorted_rows(streamed_df.drop("label")) == expected


def test_replayed_stream_predictions_match_in_memory_model(spark, odd_dir):
    columns = "line_id", "label", "round(probability, 9)", "prediction"
    streamed_df = stream_delay_scoring(spark, odd_dir).selectExpr(*columns)
    batch_df = delay_binary_classifier(spark, odd_dir).selectExpr(*columns)
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(batch_df)
