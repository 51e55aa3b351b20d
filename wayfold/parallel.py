"""Concurrent execution of independent iterative algorithms."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run the tasks concurrently and return their results in order.

    An iterative algorithm underuses the cluster between jobs and during its small final jobs, so
    running several together takes little longer than the slowest alone. The tasks inherit the
    caller's job group and checkpoint directory.
    """
    targets = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
