"""Bloom filter pre-filtering, to avoid shuffling rows that a join or aggregation would not change.

A size-bounded Bloom filter separates rows that may need the shuffle from those that definitely do
not. The false positive rate rises as the filter fills, but this never affects the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.scratch import store

# Maximum number of 64-bit words per filter. Caps its table at 8 MB regardless of the key count.
_FILTER_WORDS = 2**19


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, *keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows where any of `keys` may match `lookup_df` and rows where none does.

    Each key lists columns with the same types as those of `lookup_df`. Matching is null-safe.
    """
    return _split_by_hash_filter(
        df, lookup_df.select(F.xxhash64("*").alias("hash")), keys
    )


def split_duplicate_candidates(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates on `key_cols` and rows that are definitely unique."""
    duplicate_hashes = (
        df.groupBy(F.xxhash64(*key_cols).alias("hash")).count().where("count > 1")
    )
    return _split_by_hash_filter(df, duplicate_hashes, [key_cols])


def _split_by_hash_filter(
    df: DataFrame, hashes: DataFrame, keys: Sequence[Sequence[str]]
) -> tuple[DataFrame, DataFrame]:
    bloom = hashes.groupBy(_word_index("hash").alias("word")).agg(
        F.bit_or(_bits("hash")).alias("bits")
    )
    bloom = store(bloom, "filter").frame
    probed, may_match = df, F.lit(False)
    for i, key_cols in enumerate(keys):
        hash_col, word_col, bits_col = (
            f"_{name}_{i}" for name in ("hash", "word", "bits")
        )
        probed = probed.withColumn(hash_col, F.xxhash64(*key_cols))
        probed = probed.join(
            F.broadcast(bloom.toDF(word_col, bits_col)),
            _word_index(hash_col) == F.col(word_col),
            "left",
        )
        may_match |= (
            F.col(bits_col).bitwiseAND(_bits(hash_col)).eqNullSafe(_bits(hash_col))
        )
    return probed.where(may_match).select(*df.columns), probed.where(~may_match).select(
        *df.columns
    )


def _word_index(hash_col: str) -> Column:
    return F.pmod(hash_col, F.lit(_FILTER_WORDS))


def _bits(hash_col: str) -> Column:
    bit_positions = (
        f"int(shiftrightunsigned({hash_col}, {shift}) & 63)"
        for shift in (40, 46, 52, 58)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
