"""Skew-resistant joins for data in which one key holds a large share of the rows.

A side is broadcast only if its measured size allows it. Otherwise, hot keys are counted and salted.
The salt is a hash of the row's content and its source partition ID, so identical rows are also
spread out and a retried task assigns every row the same salt as before.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold import settings
from wayfold.scratch import MaterialisedFrame, store

# Number of hash buckets for hot keys. Caps their table at 8 MB regardless of the key count.
_KEY_BUCKETS = 2**20


@dataclass(frozen=True)
class SaltCounts:
    """The number of salt values for each key.

    `expression` is the count itself or, if `table` is set, the key used to look the count up.
    """

    expression: Column
    table: DataFrame | None = None

    def scatter(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row one of its key's salt values, in `salt_col`."""
        salt = F.pmod(F.xxhash64("*", F.spark_partition_id()), F.col(salt_col))
        return self._counted(rows, salt_col).withColumn(salt_col, salt.cast("int"))

    def replicate(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value of its key, with the value in `salt_col`."""
        all_salts = F.sequence(F.lit(0), (F.col(salt_col) - 1).cast("int"))
        return self._counted(rows, salt_col).withColumn(salt_col, F.explode(all_salts))

    def _counted(self, rows: DataFrame, count_col: str) -> DataFrame:
        if self.table is None:
            return rows.withColumn(count_col, self.expression)
        table = F.broadcast(self.table.toDF("_bucket", count_col))
        joined = rows.join(table, self.expression == F.col("_bucket"), "left")
        return joined.drop("_bucket").fillna({count_col: 1})


def compute_salt_counts(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int | None = None
) -> SaltCounts | None:
    """Compute salt counts for keys with more than `rows_per_salt` rows. Other keys default to one.

    Return None if there are no hot keys, or if `rows` is a stream and cannot be counted.
    """
    if rows.isStreaming:
        return None
    spark = rows.sparkSession
    rows_per_salt = rows_per_salt or settings.hot_key_rows(spark)
    key_hash = F.expr(f"xxhash64({', '.join(f'`{name}`' for name in keys)})")
    hot_keys = (
        rows.groupBy(key_hash.alias("key"))
        .count()
        .where(F.col("count") > rows_per_salt)
    )
    required_salts = F.ceil(F.max("count") / rows_per_salt)
    num_salts = F.least(
        required_salts, F.lit(4 * settings.get_shuffle_partitions(spark))
    ).cast("int")
    buckets = hot_keys.groupBy(_hash_bucket(F.col("key")).alias("bucket"))
    table = store(buckets.agg(num_salts.alias("parts")), "hot-keys")
    return SaltCounts(_hash_bucket(key_hash), table.frame) if table.rows else None


def _hash_bucket(key_hash: Column) -> Column:
    return F.pmod(key_hash, F.lit(_KEY_BUCKETS)).cast("int")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    left_parts: SaltCounts | None = None,
    right_parts: SaltCounts | None = None,
) -> DataFrame:
    """Join on `keys`, salting each side with the given salt counts.

    A key must resolve to the same count on both sides. Only an inner join may salt the right side.
    """
    keys = list(keys)
    if left_parts is not None:
        left = left_parts.scatter(left, "_left_salt")
        right = left_parts.replicate(right, "_left_salt")
        keys.append("_left_salt")
    if right_parts is not None:
        right = right_parts.scatter(right, "_right_salt")
        left = right_parts.replicate(left, "_right_salt")
        keys.append("_right_salt")
    return left.join(right, keys, how).drop("_left_salt", "_right_salt")


def lookup(
    rows: DataFrame,
    table: MaterialisedFrame,
    keys: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table that has one row per key, or at most a few.

    When chaining lookups, pass the input of the first as `origin`. Hot keys are then counted on
    `origin`, which avoids recomputing the earlier joins.
    """
    if table.fits_broadcast:
        return rows.join(F.broadcast(table.frame), list(keys), how)
    salt_counts = compute_salt_counts(rows if origin is None else origin, keys)
    return salted_join(rows, table.frame, keys, how, left_parts=salt_counts)


def lookup_endpoints(
    edges: DataFrame, table: MaterialisedFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `src` and `dst` to the table's `key`, adding each other column `x` as `src_x, dst_x`.

    Columns present on both sides, such as an edge's bike, are included in the join key.
    """
    shared_cols = [
        name for name in table.frame.columns if name in edges.columns and name != key
    ]
    value_cols = [
        name for name in table.frame.columns if name not in (key, *shared_cols)
    ]
    result = edges
    for endpoint in ("src", "dst"):
        endpoint_table = table.select_expr(
            *shared_cols,
            f"{key} AS {endpoint}",
            *(f"{name} AS {endpoint}_{name}" for name in value_cols),
        )
        result = lookup(
            result, endpoint_table, [*shared_cols, endpoint], how, origin=edges
        )
    return result


def join_many_to_many(
    rows: DataFrame | MaterialisedFrame, table: MaterialisedFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join, where the output size dominates the cost.

    A small table is broadcast after `rows` is evenly repartitioned. Otherwise, both sides are
    salted, which splits each hot key's output into a grid of blocks.
    """
    df = rows.frame if isinstance(rows, MaterialisedFrame) else rows
    spark = df.sparkSession
    if table.fits_broadcast:
        repartitioned = df.repartition(
            settings.get_shuffle_partitions(spark), *df.columns
        )
        return repartitioned.join(F.broadcast(table.frame), list(keys))
    if not isinstance(rows, MaterialisedFrame):
        df = store(df, "rows").frame
    rows_per_salt = settings.get_small_group_max_rows(spark)
    return salted_join(
        df,
        table.frame,
        keys,
        left_parts=compute_salt_counts(df, keys, rows_per_salt),
        right_parts=compute_salt_counts(table.frame, keys, rows_per_salt),
    )


def split_large_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into groups of at most `max_rows` rows and larger groups (None if absent)."""
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("_size"))
    large_groups = store(
        group_sizes.where(F.col("_size") > max_rows).select(*keys), "large-groups"
    )
    if not large_groups.rows:
        return rows, None
    flagged = lookup(
        rows, large_groups.select("*", F.lit(True).alias("_large")), keys, "left"
    )
    is_large = F.col("_large").isNotNull()
    columns = rows.columns
    return flagged.where(~is_large).select(*columns), flagged.where(is_large).select(
        *columns
    )
