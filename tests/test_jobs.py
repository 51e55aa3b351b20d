"""Job integration tests: text inputs, quarantine, idempotency and recovery from partial failures."""

from __future__ import annotations

import bz2
import csv
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel

from tests import made_up
from tests.comparison import assert_matches_sql, collect_sorted_rows
from wayfold import cli
from wayfold.jobs import flight_delays, flight_table, monthly_merge, station_graph
from wayfold.operators.delays.models import score
from wayfold.operators.flights.cleaning import FLIGHT_COLUMNS
from wayfold.plans.flights import ingest_sql as flight_sql
from wayfold.plans.trips import components_sql, ingest_sql, patterns_sql, ranks_sql
from wayfold.plans.trips.inputs import MARKET, ORCHARD, TERMINAL
from wayfold.sources.tables import table_path
from wayfold.sources.text_files import read_lines
from wayfold.sources.trip_files import REQUIRED_COLUMNS, TripFiles, read_trip_lines
from wayfold.sources.versioned import VersionedTable


def texts_by_file(rows: list[dict]) -> dict[str, str]:
    texts = defaultdict(str)
    for row in sorted(rows, key=lambda row: row["line_id"]):
        texts[row["file_name"]] += row["line"] + "\n"
    return texts


@pytest.fixture(scope="module")
def flight_inputs(tmp_path_factory) -> tuple[str, str]:
    """Write the same flights as bzip2 files and as a table, and return both directories."""
    rows = [
        row
        for row in made_up.edge_case_flight_lines()
        if not set(row["line"]) & set("\r\n")
    ]
    bzip2_dir = tmp_path_factory.mktemp("bzip2")
    for name, text in texts_by_file(rows).items():
        (bzip2_dir / f"flights_{name[:4]}.csv.bz2").write_bytes(
            bz2.compress(text.encode())
        )
    return str(bzip2_dir), made_up.write_tables(
        tmp_path_factory.mktemp("lines"), flight_lines=rows
    )


@pytest.fixture(scope="module")
def trip_csv_folder(tmp_path_factory) -> str:
    """Split the edge-case trips across two CSV files with different column order and quoting."""
    csv_dir = tmp_path_factory.mktemp("csv")
    trips = made_up.edge_case_trips()
    for part, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]):
        with open(
            csv_dir / f"20180{part + 1}-trips.csv", "w", newline="", encoding="utf-8"
        ) as file:
            columns = sorted(REQUIRED_COLUMNS, reverse=bool(part))
            writer = csv.DictWriter(
                file, columns, extrasaction="ignore", quoting=quoting
            )
            writer.writeheader()
            writer.writerows(trips[part::2])
    return str(csv_dir)


@pytest.fixture(scope="module")
def loaded_trips_dir(tmp_path_factory) -> str:
    """Write the CSV trips as a table, with empty strings as null since CSV conflates the two."""
    trips = [
        {k: None if v == "" else v for k, v in row.items()}
        for row in made_up.edge_case_trips()
    ]
    return made_up.write_tables(tmp_path_factory.mktemp("loaded"), trips=trips)


@pytest.fixture(scope="module")
def new_files(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("april")
    for name, text in texts_by_file(made_up.edge_case_trip_lines()).items():
        (input_dir / name).write_text(text, encoding="utf-8")
    return str(input_dir)


def test_line_ids_preserve_file_order_across_input_splits(spark, tmp_path):
    (tmp_path / "numbers.txt").write_text(
        "".join(f"{number}\n" for number in range(3000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = sorted(read_lines(session, str(tmp_path)).collect())
    assert [int(row.line) for row in lines] == list(range(3000))


def test_bzip2_input_matches_table_input(spark, flight_inputs, tmp_path):
    bzip2_dir, data_dir = flight_inputs
    quarantine_dir = str(tmp_path / "quarantine")
    flights = flight_delays.prepare_flights(
        spark, bzip2_dir, bzip2_dir, quarantine=quarantine_dir
    )
    sql = f"SELECT * EXCLUDE (line_id) FROM ({flight_sql.TRAIN_AND_TEST_FLIGHTS})"
    assert_matches_sql(flights.select("split", *FLIGHT_COLUMNS), sql, data_dir)
    assert flights.select("line_id").distinct().count() == flights.count()

    sql = f"""SELECT line, reason FROM ({flight_sql.MALFORMED_LINES})
        JOIN flight_lines USING (line_id) WHERE file_year > 2006"""
    assert_matches_sql(
        spark.read.parquet(quarantine_dir).select("line", "reason"), sql, data_dir
    )


@pytest.mark.parametrize(
    "bad_line", ["2007,1", made_up.make_flight_line(air_time="NA")]
)
def test_strict_cleaning_raises_only_on_malformed_lines(spark, tmp_path, bad_line):
    def prepare_strict(name, lines):
        rows = made_up.make_flight_rows({2007: lines})
        data_dir = made_up.write_tables(tmp_path / name, flight_lines=rows)
        path = table_path(data_dir, "flight_lines")
        return flight_delays.prepare_flights(spark, path, path, strict=True)

    overrides = [{}, {"arr_delay": "NA"}, {"dest": "X"}]
    well_formed_lines = [made_up.make_flight_line(**fields) for fields in overrides]
    assert prepare_strict("good", well_formed_lines).count() == 1
    with pytest.raises(PySparkException, match="flight line"):
        prepare_strict("bad", [*well_formed_lines, bad_line]).count()


def test_rerun_completes_partially_committed_load(spark, odd_dir, tmp_path):
    lines_path = table_path(odd_dir, "flight_lines")
    table_dir = tmp_path / "flights"
    flight_table.load_flights(spark, lines_path, str(table_dir), 2008)
    # Simulate a failure during job commit, which leaves some files in temporary task directories.
    for file in sorted(table_dir.glob("flight_year=*/flight_month=*/*.parquet"))[::2]:
        uncommitted = (
            table_dir
            / "_temporary/0/task_1_0001_m_000000"
            / file.relative_to(table_dir)
        )
        uncommitted.parent.mkdir(parents=True)
        file.rename(uncommitted)
    for year in (2008, 2007):
        flight_table.load_flights(spark, lines_path, str(table_dir), year)
    totals = flight_table.monthly_totals(spark, str(table_dir))
    assert_matches_sql(totals, flight_sql.MONTHLY_TOTALS, odd_dir)


def test_graph_jobs_read_csv_files(spark, trip_csv_folder, loaded_trips_dir):
    report = station_graph.graph_report(
        spark, trip_csv_folder, MARKET, TERMINAL, ORCHARD
    )
    assert_matches_sql(report, ranks_sql.GRAPH_REPORT, loaded_trips_dir)
    round_trips = station_graph.find_round_trips(spark, trip_csv_folder)
    assert_matches_sql(round_trips, patterns_sql.QUICKEST_ROUND_TRIPS, loaded_trips_dir)


def test_all_csv_columns_become_edge_attributes(spark, tmp_path):
    station_columns = "start_station_name,end_station_name"
    (tmp_path / "201805-a.csv").write_text(f"{station_columns},trip_id\nA,B,17\n")
    (tmp_path / "201806-b.csv").write_text(f"latitude,{station_columns}\n37.7,B,C\n")
    station_graph.build_graph(spark, f"{tmp_path}/*.csv", str(tmp_path / "graph"))
    graph = station_graph.read_graph(spark, str(tmp_path / "graph"))
    first, second = graph.edges.orderBy("src").collect()
    assert (first.trip_id, first.file_month, first.latitude) == (17, "2018-05", None)
    assert (second.dst, second.file_month, second.latitude) == ("C", "2018-06", "37.7")
    assert second.trip_id is not None


def test_full_sample_matches_unsampled_components(
    spark, trip_csv_folder, loaded_trips_dir, tmp_path
):
    components = station_graph.sampled_components(
        spark, trip_csv_folder, share=1, checkpoint_dir=str(tmp_path)
    )
    strong_labels = components.selectExpr("id", "strong_component AS component")
    assert_matches_sql(strong_labels, components_sql.STRONG_LABELS, loaded_trips_dir)
    assert list(tmp_path.glob("*/labels-*"))


def test_publish_profile_overwrites_previous_run(spark, tmp_path):
    profile_dir = str(tmp_path / "profile")
    for station in ("Old", "New"):
        data_dir = made_up.write_tables(
            tmp_path / station, trips=[made_up.make_trip(1, station, None)]
        )
        station_graph.publish_profile(
            spark, table_path(data_dir, "trips"), station, profile_dir
        )
    published = station_graph.profile_table(spark, profile_dir).read()
    assert collect_sorted_rows(published) == [("New", 0, 0, None, 1.0, "New", "New", 0)]


def test_quarantines_malformed_lines_and_files_with_missing_columns(
    spark, new_files, odd_dir, tmp_path
):
    files = TripFiles(read_trip_lines(spark, new_files))
    sql = f"SELECT * EXCLUDE (line_id, file_name) FROM ({ingest_sql.PARSED_TRIP_FILES})"
    assert_matches_sql(files.records().drop("line_id", "file_name"), sql, odd_dir)

    files.set_aside(str(tmp_path))
    malformed_lines = spark.read.parquet(str(tmp_path / "broken_lines")).collect()
    prefixes = sorted(row.line[:8] for row in malformed_lines)
    assert prefixes == ['"bike_id', '"closed"', '"unclose', 'in"side,']
    incomplete_files = spark.read.parquet(str(tmp_path / "incomplete_files")).collect()
    assert {
        Path(row.file_name).name[:6]: row.missing_columns for row in incomplete_files
    } == {
        "broken": list(REQUIRED_COLUMNS),
        "quoted": ["start_time", "end_time"],
    }


def test_merge_recovers_from_partial_failure_and_is_idempotent(
    spark, odd_dir, new_files, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    store_dir = str(tmp_path)
    monthly_merge.store_trips(spark, table_path(odd_dir, "trips"), store_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "upsert", raise_interrupted)
        monthly_merge.merge_trip_files(spark, new_files, store_dir)
    growth = monthly_merge.merge_trip_files(spark, new_files, store_dir)
    assert_matches_sql(growth, ingest_sql.ROUTE_GROWTH, odd_dir)

    store = monthly_merge.TripStore(spark, store_dir)
    before = collect_sorted_rows(store.edges.read()), collect_sorted_rows(
        store.route_counts.read()
    )
    monthly_merge.merge_trip_files(spark, new_files, store_dir)
    assert (
        collect_sorted_rows(store.edges.read()),
        collect_sorted_rows(store.route_counts.read()),
    ) == before


def test_merge_reads_only_affected_month_partitions(spark, tmp_path):
    store = monthly_merge.TripStore(spark, str(tmp_path))
    for day in (40, 0):
        row = made_up.make_trip(
            1, "A", "B", start=made_up.format_timestamp(86_400 * day)
        )
        store.merge(spark.createDataFrame(made_up.make_arrow_table("trips", [row])))
        made_up.corrupt_partition_files(tmp_path)
    assert collect_sorted_rows(store.route_counts.read()) == [("A", "B", 2)]


def test_graph_jobs_forward_algorithm_parameters(spark, tmp_path):
    trips = [made_up.make_trip(n, *route) for n, route in enumerate(["AB", "BC", "CB"])]
    path = table_path(made_up.write_tables(tmp_path, trips=trips), "trips")
    report = station_graph.graph_report(
        spark, path, *"AAC", reset=0.5, iterations=1, max_hops=1
    )
    scores = report.where("section IN ('pagerank', 'paths')").select("item", "score")
    assert collect_sorted_rows(scores) == [("A", 0.5), ("B", 1.5), ("C", 1.0)]
    components = station_graph.sampled_components(
        spark, path, share=1, max_iterations=0
    )
    assert collect_sorted_rows(components) == [(name, "A", name, 1) for name in "ABC"]


def test_saved_model_preserves_threshold_and_hyperparameters(spark, odd_dir, tmp_path):
    lines_path = table_path(odd_dir, "flight_lines")
    model_dir = str(tmp_path / "model")
    options = (
        "--late-minutes 40 --strength 0.01 --components 3 --category-values 4".split()
    )
    cli.main(["train-models", lines_path, model_dir, *options])
    model = PipelineModel.load(model_dir)
    scored = score(
        model, flight_delays.prepare_flights(spark, lines_path, lines_path)
    ).collect()
    assert all(row.binary_label == (row.arr_delay > 40) for row in scored)
    assert (
        any(15 < row.arr_delay < 40 for row in scored)
        and len(scored[0].components) == 3
    )
    params = {
        p.name: v for stage in model.stages for p, v in stage.extractParamMap().items()
    }
    assert (params["regParam"], params["maxCategories"]) == (0.01, 4)


def test_component_update_is_idempotent(spark, odd_dir, new_files, tmp_path):
    table_dir = str(tmp_path)
    monthly_merge.label_components(spark, table_path(odd_dir, "trips"), table_dir)
    is_changed = "NOT old_component <=> component"
    assert (
        not monthly_merge.update_components(spark, new_files, table_dir)
        .where(is_changed)
        .isEmpty()
    )
    assert (
        monthly_merge.update_components(spark, new_files, table_dir)
        .where(is_changed)
        .isEmpty()
    )


def test_cli_passes_options_to_job(spark, flight_inputs, tmp_path):
    bzip2_dir, data_dir = flight_inputs
    output_dir = str(tmp_path / "predictions")
    cli.main(
        [
            "predict-delays",
            bzip2_dir,
            bzip2_dir,
            "--destination",
            "SFO",
            "--output",
            output_dir,
        ]
    )
    sql = flight_sql.TRAIN_AND_TEST_FLIGHTS.replace("'ORD'", "'SFO'")
    delays = spark.read.parquet(output_dir).select("arr_delay")
    assert_matches_sql(
        delays, f"SELECT arr_delay FROM ({sql}) WHERE split = 'test'", data_dir
    )


def test_cli_lists_and_previews_queries(spark, odd_dir, capsys):
    cli.main(["--list"])
    assert "route_counts" in capsys.readouterr().out
    cli.main(["query", "route_counts", odd_dir])
    assert MARKET in capsys.readouterr().out
