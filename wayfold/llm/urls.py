"""Match URLs against allow/block rule lists, which may have many millions of entries.

Spark sorts the rules by the 64-bit xxhash of `host + path` and writes them as Arrow files. These
are distributed once per executor, where all tasks memory-map the same copy. Each URL is expanded
into a few candidate rule keys. Their digests are looked up by binary search, and hits are verified
against the stored key to rule out hash collisions. URLs are not shuffled unless the rules are too
large to distribute, in which case the same candidate keys are joined to the rules.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm import arrays
from wayfold.llm.rows import unique_column_name
from wayfold.operators.skew import lookup
from wayfold.scratch import scratch_path, store
from wayfold.sources import filesystem

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MATCH_TYPE = "struct<key: string, blocks: boolean>"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if absent."""
    return _ascii_lower(
        F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, 1), F.lit(""))
    )


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if the URL has no `://`."""
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, 2), F.lit(""))


class UrlFilter:
    """A lookup index over `rules`, a DataFrame of `host, path, verdict`.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties broken by the longer host. If rules with the same host
    and path conflict, `block` wins. A null path is treated as empty, and a missing leading slash is
    added. Rules with no host, or with a verdict other than `allow` or `block`, are ignored.

    Index files are about `file_bytes` each and are used only if they total at most `most_bytes`.
    Neither these settings nor `digest_bits` affect the results.
    """

    def __init__(
        self,
        rules: DataFrame,
        default: str = ALLOW,
        file_bytes: int = 2**25,
        most_bytes: int = 2**31,
        digest_bits: int = 64,
    ):
        self._default = default
        self._digest_shift = 64 - digest_bits
        path = F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/")
        valid_rules = rules.where(
            (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
        )
        merged = valid_rules.groupBy(
            _ascii_lower(F.col("host")).alias("host"), path.alias("path")
        )
        merged = merged.agg(F.max(F.col("verdict") == BLOCK).alias("blocks"))
        stored_rules = store(
            merged.withColumn("key", F.concat("host", "path")),
            "rules",
            labels=F.expr("coalesce(max(size(split(host, '[.]'))), 1)"),
            path_lengths=F.expr("collect_set(length(path))"),
            size=F.expr("coalesce(sum(13 + octet_length(key)), 0)"),
        )
        self._rules = stored_rules.select("key", "blocks")
        self._n_files = math.ceil(stored_rules.metrics["size"] / file_bytes)
        self._files = (
            self._publish() if stored_rules.metrics["size"] <= most_bytes else None
        )

    def judge(self, df: DataFrame, url_column: str = "url") -> DataFrame:
        """Add `host`, `path`, the best matching `rule` (or null) and its `verdict` (or the default).

        Existing columns with these names are overwritten. A null URL has an empty host and path and
        matches no rule. Duplicate rows get the same verdict. The input and the rules may be empty.
        """
        match_column = unique_column_name(df, "match")
        url_parts = F.struct(
            url_host(url_column).alias("host"), url_path(url_column).alias("path")
        )
        if self._files is None:
            matched_df = self._join(df, url_parts, match_column)
        else:
            keyed_df = df.withColumn(match_column, self._keys(url_parts))
            matched_df = keyed_df.withColumn(
                match_column, self._probe(F.col(match_column))
            )
        is_blocked = F.col(match_column)["blocks"]
        verdict = (
            F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(self._default)
        )
        columns = {
            "host": url_parts["host"],
            "path": url_parts["path"],
            "rule": F.col(match_column)["key"],
        }
        return matched_df.withColumns(columns | {"verdict": verdict}).drop(match_column)

    def _keys(self, url_parts: Column) -> Column:
        """Return a URL's candidate rule keys and their digests, highest precedence first."""
        depths = F.sequence(F.lit(1), F.lit(self._rules.metrics["labels"]))
        lengths = F.lit(sorted(self._rules.metrics["path_lengths"])).cast("array<int>")

        def build_key(host: Column, path: Column) -> Column:
            key = F.concat(host, path)
            digest = self._digest(key).alias("digest")
            return F.struct(F.length(key), F.length(host), key.alias("key"), digest)

        def build_candidates(url_parts: Column) -> Column:
            def host_suffix(depth: Column) -> Column:
                return F.call_function(
                    "substring_index", url_parts["host"], F.lit("."), -depth
                )

            hosts = F.array_distinct(F.transform(depths, host_suffix))
            paths = F.array_distinct(
                F.transform(lengths, lambda n: F.left(url_parts["path"], n))
            )
            pairs = F.transform(
                hosts, lambda h: F.transform(paths, lambda p: build_key(h, p))
            )
            return F.sort_array(F.flatten(pairs), asc=False)

        # Wrap the struct in an array so the URL is parsed once instead of once per key.
        return F.explode(F.transform(F.array(url_parts), build_candidates))

    def _digest(self, key: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(key), self._digest_shift)

    def _publish(self) -> list[str]:
        """Write the index files from tasks, distribute them to executors, and return their names."""
        if not self._n_files:
            return []
        spark = self._rules.frame.sparkSession
        hashed_df = self._rules.frame.withColumn("digest", self._digest(F.col("key")))
        shards = hashed_df.withColumn(
            "file", F.pmod("digest", F.lit(self._n_files))
        ).groupBy("file")
        serialized_df = shards.applyInArrow(_serialize_rules, "content binary")
        index_dir = scratch_path(spark, "url-index")
        # The text writer copies each value's bytes verbatim, and Arrow ignores the trailing newline.
        serialized_df.selectExpr("string(content)").write.option(
            "maxRecordsPerFile", 1
        ).text(index_dir)
        files = filesystem.glob(spark, f"{index_dir}/part-*")
        files = [file for file in files if filesystem.size(spark, file)]
        for file in files:
            spark.sparkContext.addFile(file)
        return [file.rsplit("/", 1)[1] for file in files]

    def _probe(self, keys: Column) -> Column:
        files = self._files
        n_files = max(self._n_files, 1)

        def probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            mapped_files = (pa.memory_map(SparkFiles.get(name)) for name in files)
            shards = [
                pa.ipc.open_stream(file).read_next_batch() for file in mapped_files
            ]
            return (
                _find_first_matches(key_lists, shards, n_files) for key_lists in batches
            )

        return F.arrow_udf(probe, _MATCH_TYPE).asNondeterministic()(keys)

    def _join(self, df: DataFrame, url_parts: Column, match_column: str) -> DataFrame:
        join_key = unique_column_name(df, "place")
        keyed_df = df.withColumn(join_key, url_parts)
        urls_df = (
            keyed_df.select(join_key)
            .distinct()
            .withColumn("options", self._keys(F.col(join_key)))
        )
        candidates_df = urls_df.select(
            join_key, F.posexplode("options.key").alias("precedence", "key")
        )
        matches_df = lookup(candidates_df, self._rules, ["key"])
        best_match = F.min_by(F.struct("key", "blocks"), "precedence").alias(
            match_column
        )
        best_matches = store(matches_df.groupBy(join_key).agg(best_match), "winners")
        return lookup(keyed_df, best_matches, [join_key], "left").drop(join_key)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _serialize_rules(rules: pa.Table) -> pa.Table:
    sorted_rules = (
        rules.select(["digest", "key", "blocks"]).sort_by("digest").combine_chunks()
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, sorted_rules.schema) as writer:
        writer.write_table(sorted_rules)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def _find_first_matches(
    key_lists: pa.ListArray, shards: Sequence[pa.RecordBatch], n_files: int
) -> pa.Array:
    """Return the first key of each list that is in the index, and whether it is a block rule."""
    candidates = key_lists.flatten()
    keys = candidates.field("key")
    digests = candidates.field("digest").to_numpy()
    found = np.zeros(len(keys), bool)
    is_blocked = np.zeros(len(keys), bool)
    file_ids = digests % n_files
    for shard in shards:
        shard_digests = shard["digest"].to_numpy()
        key_idx = np.flatnonzero(file_ids == shard_digests[0] % n_files)
        starts = np.searchsorted(shard_digests, digests[key_idx], "left")
        counts = np.searchsorted(shard_digests, digests[key_idx], "right") - starts
        key_idx = np.repeat(key_idx, counts)
        entries = shard.take(arrays.concat_ranges(starts, counts))
        is_match = np.asarray(pc.equal(entries["key"], keys.take(key_idx)))
        found[key_idx[is_match]], is_blocked[key_idx[is_match]] = (
            True,
            np.asarray(entries["blocks"])[is_match],
        )

    offsets = arrays.lengths_to_offsets(pc.list_value_length(key_lists).to_numpy())
    hits = np.append(np.flatnonzero(found), len(keys))
    first_hits = hits[np.searchsorted(hits, offsets[:-1])]
    match_idx = pa.array(first_hits, mask=first_hits >= offsets[1:])
    return arrays.to_struct(
        key=keys.take(match_idx), blocks=pa.array(is_blocked).take(match_idx)
    )
