"""Parse raw flight lines into typed records. Cleaning is stateless and supports streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.numbers import is_decimal, is_integer, to_double
from wayfold.functions.times import minute_of_day
from wayfold.sources.flight_files import FIELDS, HEADER, MISSING, split_fields

# Default destination airport to model, and default file years for the train/test split.
DESTINATION = "ORD"
TRAIN_YEAR, TEST_YEAR = 2007, 2008

# Flight columns in schema order, and how each is parsed from its raw field.
_COLUMN_KINDS = {
    "month": "text",
    "day_of_month": "text",
    "day_of_week": "text",
    "dep_time": "clock",
    "crs_dep_time": "clock",
    "arr_time": "clock",
    "crs_arr_time": "clock",
    "unique_carrier": "text",
    "actual_elapsed_time": "integer",
    "crs_elapsed_time": "integer",
    "air_time": "integer",
    "arr_delay": "decimal",
    "dep_delay": "integer",
    "origin": "text",
    "distance": "integer",
}
_SQL_TYPES = {"text": "string", "clock": "int", "integer": "int", "decimal": "double"}
FLIGHT_COLUMNS = tuple(_COLUMN_KINDS)
FLIGHT_SCHEMA = ", ".join(
    f"{column} {_SQL_TYPES[kind]}" for column, kind in _COLUMN_KINDS.items()
)

# Cancelled is the last field that cleaning reads.
_MIN_FIELD_COUNT = list(FIELDS).index("Cancelled") + 1
_MALFORMED_VERDICTS = ("short", "bad_number")


def with_split(
    lines: DataFrame, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR
) -> DataFrame:
    """Filter lines to the two file years and add a `split` column: "train" or "test"."""
    year = F.col("file_year")
    split = F.when(year == train_year, "train").otherwise("test")
    return lines.where(year.isin(train_year, test_year)).withColumn("split", split)


def with_verdict(lines: DataFrame, destination: str | None = DESTINATION) -> DataFrame:
    """Add the raw string fields and a `verdict`: the first cleaning rule that rejects the line.

    The verdicts are "header", "short", "cancelled", "other_destination", "unknown_delay",
    "bad_number" and, if no rule applies, "kept". `fault` holds the name and raw value of the first
    invalid numeric field. If `destination` is None, flights to all airports are kept.
    """
    field_errors = [
        F.when(
            ~(is_decimal if _COLUMN_KINDS[column] == "decimal" else is_integer)(
                F.col(column)
            ),
            F.expr(f"struct('{name}' AS field_name, {column} AS field_text)"),
        )
        for name, column in FIELDS.items()
        if _COLUMN_KINDS.get(column, "text") != "text"
    ]
    is_other_destination = (
        F.lit(False) if destination is None else F.col("dest") != destination
    )
    verdict = (
        F.when(F.col("line") == HEADER, "header")
        .when(F.col("n_fields") < _MIN_FIELD_COUNT, "short")
        .when(F.col("cancelled") != "0", "cancelled")
        .when(is_other_destination, "other_destination")
        .when(F.col("arr_delay") == MISSING, "unknown_delay")
        .when(F.col("fault").isNotNull(), "bad_number")
        .otherwise("kept")
    )
    parsed = split_fields(lines).withColumn("fault", F.coalesce(*field_errors))
    return parsed.withColumn("verdict", verdict)


def clean_flights(
    lines: DataFrame,
    destination: str | None = DESTINATION,
    strict: bool = False,
    text_fields: Sequence[str] = (),
) -> DataFrame:
    """Return valid lines with the typed flight columns, `dest` and any `text_fields` added.

    Clock times are converted to minutes after midnight. Lines with too few fields or invalid
    numbers are dropped (see `get_malformed_lines`); with `strict`, they fail the job instead.
    """
    verdict = F.col("verdict")
    is_valid = verdict == "kept"
    if strict:
        error_message = F.format_string(
            "flight line %s is %s: %s", "line_id", "verdict", "line"
        )
        is_valid = F.when(
            verdict.isin(*_MALFORMED_VERDICTS), F.raise_error(error_message)
        ).otherwise(is_valid)
    elif destination is not None:
        # This filter is pushed down to the scan, which avoids splitting most lines.
        lines = lines.where(F.col("line").contains(f",{destination},"))
    typed_columns = (
        _cast_field(F.col(column), kind).alias(column)
        for column, kind in _COLUMN_KINDS.items()
    )
    valid_lines = with_verdict(lines, destination).where(is_valid)
    return valid_lines.select(*lines.columns, *typed_columns, "dest", *text_fields)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate on `line`, keeping the smallest `line_id`."""
    return lines.groupBy("line").agg(F.min("line_id").alias("line_id"))


def get_malformed_lines(
    lines: DataFrame, destination: str | None = DESTINATION
) -> DataFrame:
    """Return the raw lines that would fail strict cleaning, with `reason` and the invalid field."""
    field_error = F.when(F.col("verdict") == "bad_number", F.col("fault"))
    return (
        with_verdict(lines, destination)
        .where(F.col("verdict").isin(*_MALFORMED_VERDICTS))
        .withColumn("fault", field_error)
        .select(*lines.columns, F.col("verdict").alias("reason"), "fault.*")
    )


def filter_valid_or_malformed_lines(
    lines: DataFrame, destination: str | None = DESTINATION
) -> DataFrame:
    """Return the raw lines that `clean_flights` or `get_malformed_lines` would select."""
    is_valid_or_malformed = F.col("verdict").isin("kept", *_MALFORMED_VERDICTS)
    return (
        with_verdict(lines, destination)
        .where(is_valid_or_malformed)
        .select(*lines.columns)
    )


def is_present(column: str) -> Column:
    """Check that a string column is neither empty nor the missing-value marker."""
    return ~F.col(column).isin("", MISSING)


def get_operated_flights(lines: DataFrame) -> DataFrame:
    """Return the raw string fields of non-cancelled flights with a known origin and destination."""
    is_operated = (
        (F.col("cancelled") == "0") & is_present("origin") & is_present("dest")
    )
    return split_fields(lines).where(is_operated)


def _cast_field(raw_value: Column, kind: str) -> Column:
    if kind == "text":
        return raw_value
    if kind == "decimal":
        return to_double(raw_value)
    int_value = raw_value.try_cast("int")
    return minute_of_day(int_value) if kind == "clock" else int_value
