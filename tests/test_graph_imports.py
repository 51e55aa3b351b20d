"""Test graph import and cleaning. All files and trips, including malformed ones, are synthetic."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.made_up import format_timestamp, make_trip, write_tables
from wayfold.jobs.clean_graph import clean_graph_table, publish_clean_graph
from wayfold.jobs.csv_import import import_graph, imported_fields
from wayfold.jobs.station_graph import read_graph
from wayfold.operators import trip_quality
from wayfold.operators.skew import lookup
from wayfold.plans.trips.ingest_sql import CLEAN_EDGES
from wayfold.sources.tables import table_path

EDGE_CASE_HEADER = [
    *(
        "a",
        "a",
        "a_2",
        "a_2_",
        "A",
        "",
        "_6",
        "src",
        "LINE_ID",
        "fields",
        "Member Gender",
        " x ",
    ),
    *(
        "a.b",
        "`q`",
        "*",
        "größe",
        "Start_Station_Name",
        "start_station_name",
        "end_station_name",
    ),
    *("\N{LATIN SMALL LETTER LONG S}rc", "start_station_name", "it's"),
]


def test_import_preserves_all_columns_and_reconciles_line_counts(any_spark, tmp_path):
    values = [f"v{position}" for position in range(len(EDGE_CASE_HEADER))]
    minimal_header = "end_station_name,start_station_name"
    files = {
        "awkward": [",".join(EDGE_CASE_HEADER), ",".join(values)],
        "faulty.txt": [minimal_header, "", minimal_header, '"B,A', "Lonely,"],
        "foreign.csv": ["from,to", "A,B"],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines), encoding="utf-8")
    graph_dir = str(tmp_path / "graph")

    import_report_df = import_graph(any_spark, str(tmp_path / "in"), graph_dir)
    assert [row[1:] for row in collect_sorted_rows(import_report_df)] == [
        (2, 0, 0, 1, 1, 0),
        (5, 1, 1, 2, 0, 1),
        (2, 0, 0, 1, 0, 1),
    ]
    fields = sorted(row[1:] for row in imported_fields(any_spark, graph_dir).collect())
    cells = enumerate(zip(EDGE_CASE_HEADER, values), start=1)
    assert fields == [(position, "v17", "v18", *cell) for position, cell in cells]
    assert collect_sorted_rows(read_graph(any_spark, graph_dir).vertices) == [
        ("Lonely",),
        ("v17",),
        ("v18",),
    ]
    incomplete_files_df = any_spark.read.parquet(
        f"{graph_dir}/quarantine/incomplete_files"
    )
    (incomplete_file,) = incomplete_files_df.where(
        "array_contains(missing_columns, 'end_station_name')"
    ).collect()
    assert incomplete_file.file_name.endswith("foreign.csv")


def test_clean_graph_normalises_station_names_and_overwrites_previous_graph(
    spark, tmp_path
):
    trips = [
        *[make_trip(1, "Mill ", "Pier")] * 3,
        make_trip(2, "Mill", "Pier", file_month="2018-04"),
        make_trip(3, "Pier", "Mill", bike=None),
        make_trip(4, "Pier", "NULL", bike=None, end_station_id="Mil"),
        make_trip(5, "Pier", "NULL"),
    ]
    graph_dir = str(tmp_path / "graph")
    for name, rows in (
        ("earlier", [make_trip(9, "Old", None), make_trip(8, "Old", "Old")]),
        ("now", trips),
    ):
        source_path = table_path(write_tables(tmp_path / name, trips=rows), "trips")
        edges = publish_clean_graph(spark, source_path, graph_dir)

    assert collect_sorted_rows(edges) == [
        (1, "Mill", "Pier", "1", None, None, 4, True),
        (3, "Pier", "Mill", None, None, None, 2, False),
    ]
    stations, vertices, quarantine = (
        collect_sorted_rows(clean_graph_table(spark, graph_dir, name).read())
        for name in ("stations", "vertices", "quarantine")
    )
    assert stations == [("Mil", "Mill"), ("Pie", "Pier")]
    assert vertices == [("Mill",), ("Pier",)]
    assert [row[0] for row in quarantine] == [5]


@pytest.fixture
def mostly_clean_dir(tmp_path) -> str:
    """Write 1,000 valid trips, 50 with bad names, 50 exact duplicates and 50 duplicates with new IDs."""
    trips = [
        make_trip(n, f"{n % 200:03} Mill", "Pier", start=format_timestamp(n))
        for n in range(1000)
    ]
    trips += [
        make_trip(1000 + n, f"{n:03} mill", "Pier", start=format_timestamp(n))
        for n in range(25)
    ]
    trips += [
        make_trip(1100 + n, "Pier", None, end_station_id=f"{n:03}") for n in range(25)
    ]
    trips += trips[100:150] + [
        row | {"trip_id": -row["trip_id"]} for row in trips[200:250]
    ]
    return write_tables(tmp_path / "data", trips=trips)


def test_only_trips_needing_name_correction_are_joined(
    large_spark, mostly_clean_dir, tmp_path, monkeypatch
):
    join_row_counts = []

    def lookup_spy(df, *args, **kwargs):
        join_row_counts.append(df.count())
        return lookup(df, *args, **kwargs)

    monkeypatch.setattr(trip_quality, "lookup", lookup_spy)
    source_path = table_path(mostly_clean_dir, "trips")
    edges = publish_clean_graph(large_spark, source_path, str(tmp_path / "graph"))
    assert_matches_sql(edges, CLEAN_EDGES, mostly_clean_dir)
    assert join_row_counts == [50, 50]


def test_saturated_bloom_filters_do_not_change_edges(
    spark, mostly_clean_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("wayfold.operators.sieve._FILTER_WORDS", 1)
    source_path = table_path(mostly_clean_dir, "trips")
    edges = publish_clean_graph(spark, source_path, str(tmp_path / "graph"))
    assert_matches_sql(edges, CLEAN_EDGES, mostly_clean_dir)
