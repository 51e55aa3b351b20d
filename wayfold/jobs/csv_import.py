"""Import the station graph from CSV files, preserving all columns and reconciling line counts.

The output directory contains these tables:

    vertices, edges   the graph in `read_graph` format; edges keep their line ID, file and fields
    layouts           each file's `column_names` and the edge `record_columns` they map to
    files             line counts per file, broken down by outcome
    quarantine/       malformed `broken_lines`, and `incomplete_files` missing a required column
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.graph.core import HAS_BOTH_ENDS, explode_endpoints
from wayfold.operators.skew import lookup
from wayfold.scratch import wrap_materialised_table, store, temporary_results
from wayfold.sources.tables import write_table
from wayfold.sources.trip_files import (
    END_STATION,
    START_STATION,
    TripFiles,
    read_trip_lines,
)

_EDGE_KEYS = ("src", "dst", "line_id", "file_name")
_TOTAL_LINES_EXPR = "n_edges + n_without_station + n_empty + n_broken + n_headers"


def import_graph(spark: SparkSession, lines_input: str, folder: str) -> DataFrame:
    """Import CSV files or a table of raw lines into a new directory and return its `files` table.

    Each line with both station names becomes an edge. The job fails if, for any file, the written
    edges and excluded lines do not add up to the input line count.
    """
    with temporary_results(spark):
        files = TripFiles(read_trip_lines(spark, lines_input))
        files.set_aside(f"{folder}/quarantine")
        columns = files.columns()
        endpoint_exprs = f"{START_STATION} AS src", f"{END_STATION} AS dst"
        records = files.records(columns).selectExpr(*endpoint_exprs, "*")
        edges = write_table(records.where(HAS_BOTH_ENDS), f"{folder}/edges")
        incomplete_df = store(
            records.where(f"NOT ({HAS_BOTH_ENDS})").select(*_EDGE_KEYS), "others"
        ).frame
        parsed_df = edges.select(*_EDGE_KEYS).union(incomplete_df)
        write_table(explode_endpoints(parsed_df).distinct(), f"{folder}/vertices")
        write_table(files.layouts(columns), f"{folder}/layouts")
        parsed_counts = parsed_df.groupBy("file_name").agg(
            F.expr(f"count_if({HAS_BOTH_ENDS}) AS n_edges"),
            F.expr(f"count_if(NOT ({HAS_BOTH_ENDS})) AS n_without_station"),
        )
        line_counts = (
            files.line_counts().join(parsed_counts, "file_name", "left").fillna(0)
        )
        audit_df = write_table(line_counts, f"{folder}/files")
    if mismatch := audit_df.where(f"n_lines != {_TOTAL_LINES_EXPR}").head():
        raise RuntimeError(f"the lines of a file do not add up: {mismatch}")
    return audit_df


def imported_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the edges to one row per field, using the source file's column names and positions.

    Output columns: `line_id, position, src, dst, column_name, field_text`.
    """
    edges = spark.read.parquet(f"{folder}/edges")
    columns = edges.columns[len(_EDGE_KEYS) :]
    field_aliases = [f"field_{index}" for index in range(len(columns))]
    packed_df = edges.toDF(*_EDGE_KEYS, *field_aliases).select(
        *_EDGE_KEYS, F.array(*field_aliases).alias("fields")
    )
    field_positions = F.transform(
        "record_columns", lambda name: F.array_position(F.lit(columns), name)
    )
    layouts = wrap_materialised_table(
        spark.read.parquet(f"{folder}/layouts"), f"{folder}/layouts"
    )
    headers = layouts.select(
        "file_name", "column_names", field_positions.alias("slots")
    )
    return (
        lookup(packed_df, headers, ["file_name"])
        .selectExpr("*", "posexplode(column_names) AS (index, column_name)")
        .selectExpr(
            "line_id",
            "index + 1 AS position",
            *("src", "dst", "column_name"),
            "element_at(fields, int(slots[index])) AS field_text",
        )
    )
