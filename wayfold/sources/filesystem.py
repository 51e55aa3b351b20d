"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, file_or_folder: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, file_or_folder)
    return file_system.exists(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file. Fail if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, file)
    file_system.create(path, False).close()


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted at process exit. Fail if it already exists."""
    create_folder_with_cleanup(spark, folder)
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.deleteOnExit(path)


def create_folder_with_cleanup(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Create a folder and return a callback that deletes it. Fail if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    file_system.mkdirs(path)
    return lambda: file_system.delete(path, True)
