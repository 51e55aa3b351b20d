"""Test that readers never silently drop a file, column or line."""

from __future__ import annotations

import pytest

from tests.comparison import collect_sorted_rows
from tests.made_up import make_flight_line
from wayfold.jobs import flight_delays, station_graph
from wayfold.sources.flight_files import read_flight_lines
from wayfold.sources.tables import SCHEMAS, create_literal_table
from wayfold.sources.text_files import describe_files, read_archive, write_archive
from wayfold.sources.trip_files import REQUIRED_COLUMNS


def write_flight_files(directory, *file_names: str) -> str:
    directory.mkdir(exist_ok=True)
    for name in file_names:
        (directory / name).write_text(make_flight_line() + "\n")
    return str(directory)


def test_single_year_input_reads_all_files_regardless_of_name(spark, tmp_path):
    train_dir = write_flight_files(
        tmp_path / "a", "part-1899", "part-1900", "part-2008", "part-2050"
    )
    test_dir = write_flight_files(tmp_path / "b", "part-2007")
    flights = flight_delays.prepare_flights(spark, train_dir, test_dir)
    assert collect_sorted_rows(flights.groupBy("split").count()) == [
        ("test", 1),
        ("train", 4),
    ]
    assert read_flight_lines(spark, train_dir, 2007).count() == 4


def test_shared_train_test_directory_logs_skipped_files(spark, tmp_path, caplog):
    input_dir = write_flight_files(
        tmp_path, "1999-of-2007.csv", "year 2008.csv", "2006.csv", "notes.txt"
    )
    flights = flight_delays.prepare_flights(spark, input_dir, input_dir)
    assert collect_sorted_rows(flights.groupBy("split").count()) == [
        ("test", 1),
        ("train", 1),
    ]
    assert "2006.csv" in caplog.text and "notes.txt" in caplog.text
    with pytest.raises(ValueError, match="2009"):
        flight_delays.prepare_flights(spark, input_dir, input_dir, test_year=2009)


def test_edges_preserve_columns_with_arbitrary_names(spark, tmp_path):
    extra_columns = [
        "Member Gender",
        "bikeType",
        "rental-method",
        "a.b`c",
        "src",
        "BIKE_ID",
        "x",
        "x",
        "",
    ]
    header = ",".join([*REQUIRED_COLUMNS, *extra_columns])
    (tmp_path / "trips.csv").write_text(f"{header}\nA,B,,,7,1,2,3,4,5,6,7,8,9\n")
    station_graph.build_graph(
        spark, str(tmp_path / "trips.csv"), str(tmp_path / "graph")
    )
    (edge,) = station_graph.read_graph(spark, str(tmp_path / "graph")).edges.collect()
    output_columns = [*extra_columns[:4], "src_", "BIKE_ID_", "x", "x_13", "_14"]
    assert [edge[name] for name in ["src", "bike_id", *output_columns]] == list(
        "A7123456789"
    )


@pytest.mark.parametrize("quarantine", [None, "quarantine"])
def test_graph_jobs_report_malformed_lines_and_files_with_missing_columns(
    spark, tmp_path, caplog, quarantine
):
    # The lines with unclosed quotes are synthetic test data.
    (tmp_path / "a.csv").write_text(f'{",".join(REQUIRED_COLUMNS)}\nA,B\n"A,B\nA,"B\n')
    (tmp_path / "b.csv").write_text("from,to\nA,B\n")
    quarantine_dir = quarantine and str(tmp_path / quarantine)
    station_graph.find_round_trips(
        spark, f"{tmp_path}/*.csv", quarantine=quarantine_dir
    )
    assert "broken_lines: 2" in caplog.text and "incomplete_files: 1" in caplog.text
    if quarantine_dir:
        malformed_df = spark.read.parquet(f"{quarantine_dir}/broken_lines").select(
            "line"
        )
        assert collect_sorted_rows(malformed_df) == [('"A,B',), ('A,"B',)]


def test_archive_round_trips_arbitrary_file_names(any_spark, tmp_path):
    names = [
        "данные_о_задержках_рейсов_за_год_2007.csv",
        "x" * 1000,
        "",
        None,
        "../a/b%20.csv",
    ]
    names.append("__HIVE_DEFAULT_PARTITION__")
    rows = [(line_id, name, "x" * line_id) for name in names for line_id in range(3)]
    write_archive(
        create_literal_table(any_spark, SCHEMAS["trip_lines"], rows), str(tmp_path)
    )
    file_stats_df = describe_files(read_archive(any_spark, str(tmp_path)))
    assert collect_sorted_rows(file_stats_df) == sorted(
        ((name, 3, 1, 3, 2) for name in names), key=repr
    )
