"""Helpers for reading tables as streams and running queries with the `availableNow` trigger."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wayfold import settings
from wayfold.scratch import scratch_path, temporary_results
from wayfold.sources.tables import SCHEMAS, read_table, table_path
from wayfold.sources.text_files import list_files


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `folder` using the input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] = ("*",),
    batches: int = 3,
) -> DataFrame:
    """Stream `columns` of a stored table in roughly `batches` micro-batches, as in a backfill.

    Micro-batches consist of whole files, so a table with too few is first copied to smaller files.
    """
    df = read_table(spark, data_dir, table_name).select(*columns)
    folder = table_path(data_dir, table_name)
    num_files = list_files(spark, folder).count()
    if num_files < batches:
        folder = scratch_path(spark, "arrivals")
        rows_per_file = math.ceil(
            df.count() / max(batches, settings.get_shuffle_partitions(spark))
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        num_files = list_files(spark, folder).count()
    return read_parquet_stream(
        spark, folder, table_name, round(num_files / batches)
    ).select(*columns)


def run_available_now(folder: str, **writers: DataStreamWriter) -> None:
    """Run the named queries concurrently on all available data, with checkpoints in `folder`."""
    queries = []
    try:
        for name, writer in writers.items():
            writer = writer.option("checkpointLocation", f"{folder}/checkpoints/{name}")
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def create_foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a writer that calls `process_batch` on each batch, then cleans up its scratch data."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_with_cleanup)


def create_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a Parquet append writer. Spark's file sink log ensures exactly-once output."""
    return df.writeStream.format("parquet").option("path", path)
