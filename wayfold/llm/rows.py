"""Helpers for joining per-document results back to documents and cleaning up shuffle files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.skew import lookup
from wayfold.scratch import MaterialisedFrame, store

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maximum number of 64-bit words in a Bloom filter. Caps its broadcast size at 32 MB.
_FILTER_WORDS = 2**21


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key that tolerates null or duplicate ids. Only duplicate rows share a key."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def join_by_row_key(
    docs: DataFrame,
    results: MaterialisedFrame,
    how: str,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Join documents to `results` (one row per `row_key`) using inner, left_semi or left_anti.

    If `results` is too large to broadcast, a bounded Bloom filter keeps documents that cannot match
    out of the shuffle. Its false positive rate rises as it fills, but this never changes the output.
    """
    key = unique_column_name(docs, "row_key")
    value_columns = [name for name in results.frame.columns if name != "row_key"]
    results = results.select(F.col("row_key").alias(key), *value_columns)
    keyed_df = docs.withColumn(key, row_key(id_column, text_column))
    if results.fits_broadcast:
        return lookup(keyed_df, results, [key], how).drop(key)
    candidates_df, unmatched_df = _split_by_bloom_filter(keyed_df, results.frame, key)
    joined_df = lookup(store(candidates_df, "possible").frame, results, [key], how)
    return (
        joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df
    ).drop(key)


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `lookup_df` and rows whose key definitely is not."""
    word = unique_column_name(df, "word")
    bits = unique_column_name(df, "bits")
    word_index = F.pmod(F.xxhash64(key), F.lit(_FILTER_WORDS))
    bit_positions = (
        f"int(shiftrightunsigned(xxhash64({key}), {shift}) & 63)" for shift in (52, 58)
    )
    bit_mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = lookup_df.groupBy(word_index.alias(word)).agg(
        F.bit_or(bit_mask).alias(bits)
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col(word), "left")
    may_match = F.col(bits).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed_df.where(may_match).drop(word, bits), probed_df.where(
        ~may_match
    ).drop(word, bits)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a step's shuffle files as soon as its result is stored."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
