"""Schemas and I/O helpers for input tables, stored as `<name>.parquet` in a data folder."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "trips": (
        "trip_id bigint, file_month string, duration_sec string, start_time string, "
        "end_time string, start_station_id string, start_station_name string, "
        "end_station_id string, end_station_name string, bike_id string, user_type string, "
        "member_birth_year string"
    ),
    "trip_lines": "line_id bigint, file_name string, line string",
    "path_requests": "request_id bigint, from_station string, to_station string, max_hops int",
    "flight_lines": "line_id bigint, file_name string, file_year int, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as Parquet and read it back. Fail if `folder` already exists."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def create_literal_table(
    spark: SparkSession, schema: str, rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame from local rows, such as model weights.

    Using Arrow embeds the rows in the query plan, so reading them does not start a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
