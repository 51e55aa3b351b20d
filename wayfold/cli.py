"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from wayfold.jobs import (
    clean_graph,
    csv_import,
    delay_experiments,
    flight_delays,
    flight_table,
    monthly_merge,
    station_graph,
    streams,
)
from wayfold.plans.catalog import get_all_queries
from wayfold.session import build_session

_PREVIEW_ROWS = 100


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query on a directory of input tables. Use `--list` to see query names."""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(f"no query is called {name!r}; see --list")
    return queries[name](spark, data_dir)


_JOBS = (
    query,
    flight_delays.prepare_flights,
    flight_delays.predict_delays,
    flight_delays.quarantine_lines,
    flight_delays.train_models,
    flight_delays.score_flights,
    delay_experiments.run_experiments,
    flight_table.load_flights,
    csv_import.import_graph,
    clean_graph.publish_clean_graph,
    station_graph.build_graph,
    station_graph.graph_report,
    station_graph.sampled_components,
    station_graph.find_round_trips,
    station_graph.assess_closure,
    station_graph.publish_profile,
    monthly_merge.store_trips,
    monthly_merge.merge_trip_files,
    monthly_merge.label_components,
    monthly_merge.update_components,
    streams.follow_trips,
    streams.follow_flights,
    streams.follow_predictions,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    if options.pop("list"):
        for name, query_func in get_all_queries().items():
            print(f"{name:30} {_get_doc_summary(query_func)}")
        return
    if "job" not in options:
        parser.error("name a job, or give --list")

    job = options.pop("job")
    output_path = options.pop("output", None)
    result = job(build_session(options.pop("local")), **options)
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(_PREVIEW_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wayfold")
    parser.add_argument(
        "--list", action="store_true", help="list the ready-made queries"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_doc_summary(job),
            description=inspect.getdoc(job),
        )
        subparser.set_defaults(job=job)
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter, type_hints[parameter.name])
        if type_hints["return"] is DataFrame:
            subparser.add_argument(
                "--output", help="new Parquet folder; without it, show a preview"
            )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint
) -> None:
    """Add a job parameter: required scalars as positional arguments, all others as options."""
    flag = "--" + parameter.name.replace("_", "-")
    if get_origin(type_hint) is Literal:
        parser.add_argument(parameter.name, choices=get_args(type_hint))
    elif get_origin(type_hint) is Sequence:
        required = parameter.default is parameter.empty
        item_parser = _get_value_parser(*get_args(type_hint))
        parser.add_argument(
            flag,
            type=item_parser,
            nargs="+",
            required=required,
            default=parameter.default,
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=type_hint)
    elif type_hint is bool:
        parser.add_argument(flag, action="store_true")
    else:
        value_type = (get_args(type_hint) or [type_hint])[0]
        default = parameter.default
        parser.add_argument(
            flag, type=value_type, default=default, help="default: %(default)s"
        )


def _get_value_parser(value_type: type) -> Callable[[str], object]:
    """Return a parser that passes strings through and builds config types from JSON objects."""
    return str if value_type is str else lambda text: value_type(**json.loads(text))


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
