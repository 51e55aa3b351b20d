"""Session settings for tuning partitioning and execution strategy. None of them affects results."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
BROADCAST_BYTES = "spark.sql.autoBroadcastJoinThreshold"
HOT_KEY_ROWS = "spark.wayfold.hotKeyRows"
SMALL_GROUP_ROWS = "spark.wayfold.smallGroupRows"
TASK_ROWS = "spark.wayfold.taskRows"
MODEL_CATEGORIES = "spark.wayfold.modelCategories"

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes; negative when broadcasting is disabled."""
    threshold = spark.conf.get(BROADCAST_BYTES).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)


def hot_key_rows(spark: SparkSession) -> int:
    """Return the maximum rows per join key in one task. Keys above this limit are salted."""
    return int(spark.conf.get(HOT_KEY_ROWS, "20000"))


def get_small_group_max_rows(spark: SparkSession) -> int:
    """Return the row limit for matching a group, such as one bike's trips, in a single task."""
    return int(spark.conf.get(SMALL_GROUP_ROWS, "512"))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the limit on average trips sorted per task. Larger inputs use more tasks."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def get_max_model_categories(spark: SparkSession) -> int:
    """Return a model's category limit. Above it, category codes are joined from a lookup table."""
    return int(spark.conf.get(MODEL_CATEGORIES, "50000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
