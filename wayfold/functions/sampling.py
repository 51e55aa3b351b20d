"""Deterministic hash-based sampling by key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FRACTION = 0.2
DEFAULT_SEED = "s"


def in_sample(
    key: Column, fraction: float = DEFAULT_FRACTION, seed: str = DEFAULT_SEED
) -> Column:
    """Return whether a key falls in a pseudorandom `fraction` of all keys.

    Sampling hashes the seed and key, so unlike `DataFrame.sample` it is independent of row order,
    partitioning and retries, and rows with the same key are kept or dropped together. The first 32
    bits of the MD5 of `<seed>:<key>` map to a percentile: the value modulo 100 is the integer part,
    and the value divided by 2**32 is the fractional part, needed for precision finer than 1%.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must be between 0 and 1, not {fraction}")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    hash_value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    whole_percent, fractional_percent = divmod(round(fraction * 100, 9), 1)
    if not fractional_percent:
        return hash_value % 100 < whole_percent
    return hash_value % 100 + hash_value / 2**32 < whole_percent + fractional_percent
