"""Read monthly trip CSV files whose columns, column order and quoting vary between files.

Spark's CSV reader applies one file's header to all files, so this module parses each file using
its own header.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.csv_fields import csv_fields, is_well_quoted
from wayfold.operators.skew import lookup
from wayfold.scratch import store
from wayfold.sources.tables import SCHEMAS, write_table
from wayfold.sources.text_files import base_name, is_parquet_path, read_lines

START_STATION = "start_station_name"
END_STATION = "end_station_name"
COLUMNS = (
    "duration_sec",
    "start_time",
    "end_time",
    "start_station_id",
    START_STATION,
    "end_station_id",
    END_STATION,
    "bike_id",
    "user_type",
    "member_birth_year",
    "access_method",
)
REQUIRED_COLUMNS = (START_STATION, END_STATION, "start_time", "end_time", "bike_id")

_FILE_MONTH_PATTERN = r"\A([0-9]{4})-?([0-9]{2}).*"
_RESERVED_COLUMN_NAMES = ("line_id", "file_name", "src", "dst")
_MAX_COLUMNS = 1000
# Make empty or duplicate column names unique by appending their position, then appending
# underscores until the result no longer collides with another name in the header.
_UNIQUE_COLUMN_NAMES_SQL = """transform(column_names, (name, i) -> if(
    name != '' AND array_position(column_names, name) = i + 1,
    name,
    aggregate(
        filter(column_names, other -> startswith(other, concat(name, '_', i + 1))),
        concat(name, '_', i + 1),
        (free, other) -> if(array_contains(column_names, free), concat(free, '_'), free))))"""

_log = logging.getLogger(__name__)


class TripFiles:
    """Parser for CSV files given as `line_id, file_name, line`. Each file starts with a header."""

    def __init__(self, lines_df: DataFrame):
        self._lines = lines_df
        header = F.col("header")
        header_names = F.when(is_well_quoted(header), csv_fields(header)).otherwise(
            F.array()
        )
        headers_df = lines_df.groupBy("file_name").agg(
            F.min_by("line", "line_id").alias("header")
        )
        parsed_df = headers_df.withColumn("column_names", header_names)
        self._headers = store(
            parsed_df.withColumn("names", F.expr(_UNIQUE_COLUMN_NAMES_SQL)), "headers"
        )

    def columns(self) -> list[str]:
        """Return the standard `COLUMNS`, followed by any extra columns found in the headers."""
        extra_columns = (
            self._headers.frame.select(F.explode("names").alias("name"))
            .where(~F.col("name").isin(*COLUMNS))
            .distinct()
            .take(_MAX_COLUMNS + 1)
        )
        if len(extra_columns) > _MAX_COLUMNS:
            raise ValueError(
                f"the headers name over {_MAX_COLUMNS} columns; are some missing?"
            )
        return [*COLUMNS, *sorted(row.name for row in extra_columns)]

    def records(self, columns: Sequence[str] = COLUMNS) -> DataFrame:
        """Parse each data line into a row of string columns. Empty and missing fields are null.

        Reserved names and case-insensitive duplicates get an underscore suffix.
        """
        positions = F.transform(
            F.lit(list(columns)),
            lambda name: F.array_position("names", name).cast("int") - 1,
        )
        layouts = self._headers.select(
            "file_name", "header", positions.alias("positions")
        )
        fields = (
            F.expr(f"nullif(get(fields, positions[{i}]), '')").alias(name)
            for i, name in enumerate(_rename_reserved_columns(columns))
        )
        line = F.col("line")
        return (
            lookup(
                self._lines.where((line != "") & is_well_quoted(line)),
                layouts,
                ["file_name"],
            )
            .where(line != F.col("header"))
            # Explode a single-element array so that downstream filters do not re-parse the line.
            .withColumn("fields", F.explode(F.array(csv_fields(line))))
            .select("line_id", "file_name", *fields)
        )

    def layouts(self, columns: Sequence[str]) -> DataFrame:
        """Return each file's column mapping as `file_name, column_names, record_columns`.

        `column_names` holds the header names and `record_columns` their output names in `records`.
        """
        rename_map = F.map_from_arrays(
            F.lit(list(columns)), F.lit(_rename_reserved_columns(columns))
        )
        record_columns = F.transform("names", lambda name: rename_map[name]).alias(
            "record_columns"
        )
        return self._headers.frame.select("file_name", "column_names", record_columns)

    def line_counts(self) -> DataFrame:
        """Count total (`n_lines`) and skipped (`n_empty, n_broken, n_headers`) lines per file."""
        line = F.col("line")
        headers = self._headers.select("file_name", "header")
        is_header = (line == F.col("header")) & (line != "") & is_well_quoted(line)
        return (
            lookup(self._lines, headers, ["file_name"])
            .groupBy("file_name")
            .agg(
                F.count("*").alias("n_lines"),
                F.count_if(line == "").alias("n_empty"),
                F.count_if(~is_well_quoted(line)).alias("n_broken"),
                F.count_if(is_header).alias("n_headers"),
            )
        )

    def broken_lines(self) -> DataFrame:
        """Return the raw lines with malformed quoting."""
        return self._lines.where(~is_well_quoted(F.col("line")))

    def incomplete_files(self) -> DataFrame:
        """Return `file_name, missing_columns` for files missing any of the `REQUIRED_COLUMNS`."""
        missing = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "names").alias(
            "missing_columns"
        )
        return self._headers.frame.select("file_name", missing).where(
            "size(missing_columns) > 0"
        )

    def set_aside(self, quarantine_dir: str | None) -> None:
        """Log malformed lines and incomplete files, and record them in `quarantine_dir` if set."""
        error_tables = {
            "broken_lines": self.broken_lines(),
            "incomplete_files": self.incomplete_files(),
        }
        for name, errors_df in error_tables.items():
            errors_df = (
                write_table(errors_df, f"{quarantine_dir}/{name}")
                if quarantine_dir
                else errors_df
            )
            error_count, example_file = errors_df.agg(
                F.count("*"), F.min("file_name")
            ).head()
            if error_count:
                status = (
                    f"set aside under {quarantine_dir}"
                    if quarantine_dir
                    else "no quarantine was named"
                )
                _log.warning(
                    "%s: %d, the first in %s; %s",
                    name,
                    error_count,
                    example_file,
                    status,
                )


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from CSV files or from a Parquet table of their lines."""
    if is_parquet_path(spark, path):
        return spark.read.schema(SCHEMAS["trip_lines"]).parquet(path)
    return read_lines(spark, path)


def read_trips(
    spark: SparkSession, path: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Read trips from a Parquet table, or from CSV files with headers, parsing fields as strings.

    A missing `trip_id` defaults to a hash of the fields, so that sampling does not depend on how
    the files are split. A missing `file_month` is derived from the file name's yyyyMM prefix,
    falling back to the name itself. Counts of malformed lines and of files missing required columns
    are logged as warnings, and the details are written to the new folder `quarantine_dir` if given.
    """
    if is_parquet_path(spark, path):
        return spark.read.parquet(path)
    files = TripFiles(read_lines(spark, path))
    files.set_aside(quarantine_dir)
    columns = list(dict.fromkeys(["trip_id", "file_month", *files.columns()]))
    month_from_file_name = F.regexp_replace(
        base_name("file_name"), _FILE_MONTH_PATTERN, "$1-$2"
    )
    filled_columns = {
        "trip_id": F.coalesce(F.col("trip_id").try_cast("long"), F.xxhash64(*COLUMNS)),
        "file_month": F.coalesce("file_month", month_from_file_name),
    }
    return (
        files.records(columns).withColumns(filled_columns).drop("line_id", "file_name")
    )


def _rename_reserved_columns(columns: Sequence[str]) -> list[str]:
    used_names = set(_RESERVED_COLUMN_NAMES)
    unique_names = []
    for name in columns:
        while name.upper().casefold() in used_names:
            name += "_"
        used_names.add(name.upper().casefold())
        unique_names.append(name)
    return unique_names
