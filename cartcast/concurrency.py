"""Concurrent submission of independent Spark actions, so that they share cluster resources."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_ACTIONS
) -> list[Any]:
    """Run the actions concurrently in the caller's job group and scratch scope, and return their results in order.

    If an action fails, the others finish before its exception is raised, so that a restart can reuse their output.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
