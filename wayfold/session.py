"""SparkSession setup for the CLI and local runs. Operators accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows down building plans in loops.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse generated code but exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}
_LOCAL_DEFAULTS = {
    # Every sort, aggregate and broadcast allocates a memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Without `local_cores`, `spark-submit` sets the master."""
    builder = SparkSession.builder.appName("wayfold")
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_DEFAULTS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()
