"""Materialise intermediate results as Parquet in the cluster's shared checkpoint folder.

Materialising truncates lineage, protects against executor loss and provides size statistics that
downstream joins use to choose between broadcast and shuffle. Results are deleted when the innermost
`temporary_results` block exits, or at process exit if created outside any block.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from wayfold import settings
from wayfold.sources import filesystem
from wayfold.sources.tables import write_table

_checkpoint_folder: ContextVar[str | None] = ContextVar(
    "checkpoint_folder", default=None
)
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)
_run_folders: dict[str, str] = {}


@contextmanager
def checkpoint_folder(folder: str | None) -> Iterator[None]:
    """Write this block's intermediate results to `folder` instead of `spark.checkpoint.dir`."""
    token = _checkpoint_folder.set(folder or _checkpoint_folder.get())
    try:
        yield
    finally:
        _checkpoint_folder.reset(token)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        _checkpoint_folder.get()
        or spark.conf.get(settings.CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        f"set {settings.CHECKPOINT_DIR} to a folder that all executors share"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the current block's folder, falling back to the run folder."""
    shared_folder = _get_shared_folder(spark).rstrip("/")
    if shared_folder not in _run_folders:
        folder = f"{shared_folder}/wayfold-{uuid.uuid4().hex}"
        filesystem.create_temp_folder(spark, folder)
        _run_folders.setdefault(shared_folder, folder)
    folder = _run_folders[shared_folder]
    block_folder = _block_folder.get()
    if block_folder and block_folder.startswith(folder):
        folder = block_folder
    return f"{folder}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Write this block's intermediate results to a new subfolder that is deleted on exit."""
    folder = scratch_path(spark, "block")
    cleanup = filesystem.create_folder_with_cleanup(spark, folder)
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        cleanup()


@dataclass(frozen=True)
class MaterialisedFrame:
    """A materialised DataFrame whose metrics are computed by one small job on first access.

    `select` and `where` are meant for renaming, projection and filtering. They retain the original
    DataFrame's metrics, which then serve as upper bounds.
    """

    frame: DataFrame
    _measure: Callable[[], Mapping[str, Any]]

    @property
    def metrics(self) -> Mapping[str, Any]:
        return self._measure()

    @property
    def rows(self) -> int:
        return self.metrics["_rows"]

    @property
    def bytes(self) -> int:
        """Estimated uncompressed size, or the on-disk size if that is too large to broadcast."""
        return self.metrics["_bytes"]

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= settings.broadcast_bytes(self.frame.sparkSession)

    @property
    def unshuffled(self) -> DataFrame:
        """The DataFrame, coalesced to one partition if broadcastable to group without a shuffle."""
        return self.frame.coalesce(1) if self.fits_broadcast else self.frame

    def select(self, *columns: Column | str) -> MaterialisedFrame:
        return replace(self, frame=self.frame.select(*columns))

    def select_expr(self, *expressions: str) -> MaterialisedFrame:
        return replace(self, frame=self.frame.selectExpr(*expressions))

    def where(self, condition: Column | str) -> MaterialisedFrame:
        return replace(self, frame=self.frame.where(condition))


def store(frame: DataFrame, label: str, **metrics: Column) -> MaterialisedFrame:
    """Materialise `frame`. `metrics` are extra aggregates computed along with its size."""
    path = scratch_path(frame.sparkSession, label)
    return wrap_materialised_table(write_table(frame, path), path, **metrics)


def wrap_materialised_table(
    df: DataFrame, path: str, **metrics: Column
) -> MaterialisedFrame:
    """Wrap a DataFrame read from `path` as a `MaterialisedFrame` without rewriting it."""
    return MaterialisedFrame(df, cache(lambda: _measure(df, path, metrics)))


def store_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> MaterialisedFrame:
    """Materialise the result of `compute` and delete its intermediate results."""
    path = scratch_path(spark, label)
    with temporary_results(spark):
        return wrap_materialised_table(write_table(compute(), path), path)


class IterationCheckpointer:
    """Checkpoints each iteration's state, deleting the previous checkpoint after each write."""

    def __init__(self, label: str):
        self._label = label
        self._remove_latest: Callable[[], None] = lambda: None

    def store(self, frame: DataFrame, **metrics: Column) -> MaterialisedFrame:
        folder = scratch_path(frame.sparkSession, self._label)
        cleanup = filesystem.create_folder_with_cleanup(frame.sparkSession, folder)
        checkpoint_df = write_table(frame, f"{folder}/rows")
        self._remove_latest()
        self._remove_latest = cleanup
        return wrap_materialised_table(checkpoint_df, f"{folder}/rows", **metrics)


def store_if_large(
    frame: DataFrame, label: str, upper_bound: MaterialisedFrame
) -> MaterialisedFrame:
    """Materialise `frame` unless `upper_bound` shows that it is small enough to broadcast."""
    if upper_bound.fits_broadcast:
        return replace(upper_bound, frame=frame)
    return store(frame, label)


def _measure(
    df: DataFrame, path: str, metrics: Mapping[str, Column]
) -> Mapping[str, Any]:
    spark = df.sparkSession
    disk_bytes = filesystem.size(spark, path)
    size = F.lit(disk_bytes)
    if disk_bytes <= settings.broadcast_bytes(spark):
        # On-disk size can understate in-memory size: long repeated strings can compress 100x.
        field_sizes = [
            _size_sql(f"`{field.name}`", field.dataType) for field in df.schema
        ]
        size = F.expr(f"coalesce(sum(8L + {' + '.join(field_sizes)}), 0)")
        df = df.coalesce(1)
    aggregates = {"_rows": F.expr("count(*)"), "_bytes": size, **metrics}
    return (
        df.agg(*(expr.alias(name) for name, expr in aggregates.items())).head().asDict()
    )


def _size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL to estimate a value's size in a row: an 8-byte slot plus variable-length data."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            ["16", *(_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type)]
        )
    if isinstance(data_type, ArrayType):
        item_size = _size_sql("item", data_type.elementType)
        return f"16 + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0)"
    if isinstance(data_type, (MapType, UserDefinedType)):
        return _size_sql(f"cast({expr} AS string)", StringType())
    return "8"
