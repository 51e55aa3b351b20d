"""Crash-safe, versioned Parquet tables for incremental batch and streaming updates.

Plain Parquet has no upsert, and a failed overwrite loses the table. Each change is therefore
written to a new subfolder and becomes visible only once its commit marker exists. Nothing is ever
overwritten or deleted: an interrupted write leaves an uncommitted subfolder that readers ignore.
Concurrent writers are not supported.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.sources import filesystem
from wayfold.sources.tables import column_names, create_literal_table

_COMMIT_MARKER = "_COMMITTED"
_MAX_PARTITIONS = 1024
# Versions are grouped into folders of this size, so an operation lists only the groups it needs.
_SHELF_VERSIONS = 256


class _Version(NamedTuple):
    """A commit covering versions `first` through `number`, at compaction level `merges`."""

    number: int
    merges: int
    first: int
    path: str


class VersionedTable:
    """A table in `folder`, versioned from 0. With `keys`, reads return the latest row per key.

    Writers may specify the version number, such as a streaming batch ID. Writing an existing
    version is a no-op, which makes retries idempotent.

    `part` is an integer SQL expression, such as a month, used to partition the rows. When more than
    `compact_after` versions share a compaction level, they are compacted into one. This tiered
    compaction limits both the versions that readers must open and how often a row is rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str] = (),
        part: str | None = None,
        compact_after: int = 16,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._columns = column_names(schema)
        self._keys = list(keys)
        self._part = part and f"coalesce(pmod({part}, {_MAX_PARTITIONS}), 0) AS part"
        self._compact_after = compact_after

    def version(self) -> int:
        """Return the latest version number, or -1 if nothing has been committed."""
        return next((version.number for version in self._newest_first()), -1)

    def read(
        self,
        as_of: int | None = None,
        matching: DataFrame | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the snapshot at version `as_of`, which defaults to the latest.

        `near` prunes the scan to the partitions that its rows belong to. `matching` holds a subset
        of the key columns; it prunes the same way and also applies a semi join before deduplication.
        """
        versions = self._live_versions(as_of)
        df = self._scan(versions, near if matching is None else matching)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        return self._latest(df, versions)

    def changes_after(self, version: int) -> DataFrame:
        """Return the rows written after `version`, excluding compaction rewrites."""
        newer_versions = takewhile(lambda v: v.number > version, self._newest_first())
        return self._scan([v for v in newer_versions if not v.merges]).select(
            *self._columns
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the contents of the table with `rows`."""
        if (new_version := self._unwritten(version)) is not None:
            self._write(rows, new_version, merges=0, first=0)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append `rows` to a table without keys, compacting versions as needed."""
        if (new_version := self._unwritten(version)) is None:
            return
        self._write(rows, new_version, merges=0, first=new_version)
        for level in count():
            candidates = list(
                takewhile(lambda v: v.merges == level, self._live_versions())
            )
            if len(candidates) <= self._compact_after:
                return
            self._write(
                self._latest(self._scan(candidates), candidates),
                new_version,
                level + 1,
                candidates[-1].first,
            )

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or replace `rows`, which must contain one row per key."""
        self.append(rows, version)

    def accumulate(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, Callable[[str], Column]],
        version: int | None = None,
    ) -> None:
        """Aggregate `rows` with the stored rows by key (e.g. `F.sum`, `F.max`), then upsert."""
        combined_df = self.read(matching=rows.select(*self._keys)).unionByName(rows)
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in aggregates.items()
        )
        self.upsert(combined_df.groupBy(*self._keys).agg(*agg_exprs), version)

    def _unwritten(self, version: int | None) -> int | None:
        """Return the version to write (default: next), or None if not newer than the latest."""
        latest_version = self.version()
        if version is None:
            return latest_version + 1
        return version if version > latest_version else None

    def _write(self, rows: DataFrame, version: int, merges: int, first: int) -> None:
        group_dir = self._shelf_folder(version - version % _SHELF_VERSIONS)
        path = f"{group_dir}/{version:010d}-{merges:02d}-{first}-{uuid.uuid4().hex}"
        rows = rows.select(
            *self._columns, F.lit(version).cast("long").alias("_version")
        )
        if self._part:
            rows = rows.selectExpr("*", self._part).hint("rebalance", "part")
        rows.write.parquet(path, partitionBy=self._part and "part")
        filesystem.touch(self._spark, f"{path}/{_COMMIT_MARKER}")

    def _shelf_folder(self, group_start: int) -> str:
        return (
            f"{self._folder}/from-{group_start:010d}" if group_start else self._folder
        )

    def _shelves(self) -> list[int]:
        """Return the starting version number of each version group, newest first."""
        folders = filesystem.glob(self._spark, f"{self._folder}/from-*")
        return [*(int(folder.rsplit("-", 1)[1]) for folder in reversed(folders)), 0]

    def _versions(self, group_start: int) -> list[_Version]:
        markers = filesystem.glob(
            self._spark, f"{self._shelf_folder(group_start)}/[0-9]*/{_COMMIT_MARKER}"
        )
        paths = (
            marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in reversed(markers)
        )
        return [
            _Version(*map(int, path.rsplit("/", 1)[1].split("-")[:3]), path)
            for path in paths
        ]

    def _newest_first(self) -> Iterator[_Version]:
        return (
            version
            for group_start in self._shelves()
            for version in self._versions(group_start)
        )

    def _live_versions(self, as_of: int | None = None) -> list[_Version]:
        """Return the versions not yet superseded at version `as_of`, newest first."""
        live_versions = []
        max_version = math.inf if as_of is None else as_of
        for group_start in self._shelves():
            if group_start > max_version:
                continue
            for version in self._versions(group_start):
                if version.number <= max_version:
                    live_versions.append(version)
                    max_version = version.first - 1
        return live_versions

    def _scan(
        self, versions: Sequence[_Version], near: DataFrame | None = None
    ) -> DataFrame:
        paths, schema = [
            version.path for version in versions
        ], f"{self._schema}, _version bigint"
        if paths and self._part and near is not None:
            partitions = ",".join(
                str(r.part) for r in near.selectExpr(self._part).distinct().collect()
            )
            patterns = (f"{path}/part={{{partitions}}}" for path in paths)
            paths = [
                path
                for pattern in patterns
                for path in filesystem.glob(self._spark, pattern)
            ]
        if not paths:
            return create_literal_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _latest(self, rows: DataFrame, versions: Sequence[_Version]) -> DataFrame:
        if self._keys and len(versions) > 1:
            values = F.struct(
                *(name for name in self._columns if name not in self._keys)
            )
            rows = rows.groupBy(*self._keys).agg(
                F.max_by(values, "_version").alias("latest")
            )
            rows = rows.select(*self._keys, "latest.*")
        return rows.select(*self._columns)
