"""Read and write plain or compressed text files as DataFrames of numbered lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold import settings
from wayfold.operators.skew import lookup
from wayfold.scratch import wrap_materialised_table
from wayfold.sources import filesystem
from wayfold.sources.tables import create_literal_table

# Carriage returns, line feeds and byte order marks do not round-trip through the text reader.
_UNSUPPORTED_CHARS_PATTERN = r"[\r\n\x{FEFF}]"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List full data file paths (`file_name`) for a file, folder or glob without opening them."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS file_name")
    )


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Return whether a file, folder or glob refers to Parquet data rather than text."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    return (
        not list_files(spark, path)
        .where(F.col("file_name").endswith(".parquet"))
        .isEmpty()
    )


def read_lines(
    spark: SparkSession,
    path: str,
    file_filter: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read `line_id, file_name, line` from a file, folder or glob.

    The codec is inferred from the file extension. `file_name` is the full path, which distinguishes
    files with the same name in different folders. Spark assigns a file's splits in order, so
    `line_id` increases monotonically within a file but may have gaps. Files rejected by
    `file_filter` are never opened.
    """
    lines = spark.read.text(path)
    file_name = F.col("_metadata.file_path")
    return (lines.where(file_filter(file_name)) if file_filter else lines).select(
        F.monotonically_increasing_id().alias("line_id"),
        file_name.alias("file_name"),
        F.col("value").alias("line"),
    )


def base_name(file_name: Column | str) -> Column:
    """Return the last component of a path."""
    return F.substring_index(file_name, "/", -1)


def write_archive(lines: DataFrame, folder: str, codec: str = "bzip2") -> None:
    """Write lines in order as compressed text under `text`, partitioned by source file.

    File names are not always valid folder names, so the partition key is a hash of `file_name`, and
    the `names` table maps hashes back to names. Large files are range-partitioned and compressed in
    parallel. Lines that cannot round-trip through a text file are dropped.
    """
    digest = F.coalesce(F.sha2("file_name", 256), F.lit("unnamed")).alias("file")
    lines.select("file_name").distinct().select(digest, "*").write.parquet(
        f"{folder}/names"
    )
    (
        lines.where(~F.col("line").rlike(_UNSUPPORTED_CHARS_PATTERN))
        .select(digest, "line_id", "line")
        .repartitionByRange(
            settings.get_shuffle_partitions(lines.sparkSession), "file", "line_id"
        )
        .sortWithinPartitions("file", "line_id")
        .select("file", "line")
        .write.partitionBy("file")
        .text(f"{folder}/text", compression=codec)
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read `line_id, file_name, line` from a folder written by `write_archive`."""
    name_lookup = spark.read.schema("file string, file_name string").parquet(
        f"{folder}/names"
    )
    if not filesystem.glob_exists(spark, f"{folder}/text/file=*"):
        return create_literal_table(
            spark, "line_id bigint, file_name string, line string"
        )
    lines = spark.read.schema("value string, file string").text(f"{folder}/text")
    lines_with_id = lines.withColumn("line_id", F.monotonically_increasing_id())
    joined_df = lookup(
        lines_with_id, wrap_materialised_table(name_lookup, f"{folder}/names"), ["file"]
    )
    return joined_df.selectExpr("line_id", "file_name", "value AS line")


def describe_files(lines: DataFrame) -> DataFrame:
    """Compute line, empty line and character counts and the maximum line length per file."""
    length = F.length("line")
    return lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(length == 0).alias("n_empty"),
        F.sum(length).alias("n_chars"),
        F.max(length).alias("max_chars"),
    )
