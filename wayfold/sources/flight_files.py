"""Read yearly flight on-time files: 29 unquoted, comma-separated fields, with `NA` for nulls."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.sources.tables import SCHEMAS
from wayfold.sources.text_files import (
    base_name,
    is_parquet_path,
    list_files,
    read_lines,
)

# Maps source header names to column names, in file order.
FIELDS = {
    "Year": "year",
    "Month": "month",
    "DayofMonth": "day_of_month",
    "DayOfWeek": "day_of_week",
    "DepTime": "dep_time",
    "CRSDepTime": "crs_dep_time",
    "ArrTime": "arr_time",
    "CRSArrTime": "crs_arr_time",
    "UniqueCarrier": "unique_carrier",
    "FlightNum": "flight_num",
    "TailNum": "tail_num",
    "ActualElapsedTime": "actual_elapsed_time",
    "CRSElapsedTime": "crs_elapsed_time",
    "AirTime": "air_time",
    "ArrDelay": "arr_delay",
    "DepDelay": "dep_delay",
    "Origin": "origin",
    "Dest": "dest",
    "Distance": "distance",
    "TaxiIn": "taxi_in",
    "TaxiOut": "taxi_out",
    "Cancelled": "cancelled",
    "CancellationCode": "cancellation_code",
    "Diverted": "diverted",
    "CarrierDelay": "carrier_delay",
    "WeatherDelay": "weather_delay",
    "NASDelay": "nas_delay",
    "SecurityDelay": "security_delay",
    "LateAircraftDelay": "late_aircraft_delay",
}
HEADER = ",".join(FIELDS)
MISSING = "NA"

_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_log = logging.getLogger(__name__)


def read_flight_lines(
    spark: SparkSession, path: str, year: int | None = None
) -> DataFrame:
    """Read `line_id, file_name, file_year, line` from plain text, bzip2 or a Parquet table.

    If `year` is set, Parquet input is filtered to that year, while all text files are read and
    assigned that year regardless of name. Otherwise, a text file's year is parsed from its name,
    if present.
    """
    if is_parquet_path(spark, path):
        lines = spark.read.schema(SCHEMAS["flight_lines"]).parquet(path)
        return lines if year is None else lines.where(F.col("file_year") == year)
    file_year = (
        _extract_file_year("file_name", [_YEAR_PATTERN])
        if year is None
        else F.lit(year)
    )
    return _with_file_year(read_lines(spark, path), file_year)


def read_lines_for_years(
    spark: SparkSession, path: str, years: Collection[int]
) -> DataFrame:
    """Read the lines for `years` from a multi-year input.

    Each text file is assigned the first requested year found in its name. Files with no match are
    skipped with a warning. Raise `ValueError` if text input has no file for a requested year.
    """
    if is_parquet_path(spark, path):
        return read_flight_lines(spark, path).where(F.col("file_year").isin(*years))
    file_year = _extract_file_year("file_name", years)
    files = list_files(spark, path).withColumn("year", file_year)
    if missing_years := set(years) - set(files.agg(F.collect_set("year")).head()[0]):
        raise ValueError(f"no file name in {path} shows the year {min(missing_years)}")
    for file in files.where("year IS NULL").toLocalIterator():
        _log.warning(
            "left out %s: its name shows none of %s", file.file_name, sorted(years)
        )
    lines = read_lines(
        spark, path, lambda name: _extract_file_year(name, years).isNotNull()
    )
    return _with_file_year(lines, file_year)


def read_yearly_lines(
    spark: SparkSession, paths_by_year: Mapping[int, str]
) -> DataFrame:
    """Read multiple years of lines from separate paths or from one shared path.

    Separate text inputs are renumbered so that `line_id` is unique across them.
    """
    if len(paths := set(paths_by_year.values())) == 1 < len(paths_by_year):
        return read_lines_for_years(spark, paths.pop(), list(paths_by_year))
    yearly_dfs = []
    for index, (year, path) in enumerate(paths_by_year.items()):
        lines = read_flight_lines(spark, path, year)
        if not is_parquet_path(spark, path):
            lines = lines.withColumn(
                "line_id", F.col("line_id") * len(paths_by_year) + index
            )
        yearly_dfs.append(lines)
    return reduce(DataFrame.union, yearly_dfs)


def drop_header_lines(lines: DataFrame, header_year: int) -> DataFrame:
    """Drop lines that match the first line of `header_year`, across all years."""
    header = lines.where(F.col("file_year") == header_year).agg(
        F.min_by("line", "line_id")
    )
    return lines.where(~F.col("line").eqNullSafe(header.scalar()))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add `n_fields` and the 29 fields as string columns. Missing trailing fields are null."""
    # The single-row explode blocks predicate pushdown. Without it, Catalyst would inline the split
    # into every field predicate and re-evaluate it many times per line.
    fields = F.explode(F.array(F.split("line", ",")))
    return lines.withColumn("_fields", fields).selectExpr(
        *(f"`{column}`" for column in lines.columns),
        "size(_fields) AS n_fields",
        *(f"get(_fields, {i}) AS {column}" for i, column in enumerate(FIELDS.values())),
    )


def _extract_file_year(file_name: Column | str, years: Collection) -> Column:
    pattern = f"(?<![0-9])(?:{'|'.join(map(str, years))})(?![0-9])"
    return F.regexp_substr(F.url_decode(base_name(file_name)), F.lit(pattern)).cast(
        "int"
    )


def _with_file_year(lines: DataFrame, file_year: Column) -> DataFrame:
    return lines.select("line_id", "file_name", file_year.alias("file_year"), "line")
