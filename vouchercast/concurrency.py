"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Limit concurrency because each action may hold a cached copy of its input.
MAX_CONCURRENT_ACTIONS = 4


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to every item in a thread pool and return the results in input order.

    Running short jobs sequentially would leave executors idle between them.
    The actions inherit the caller's job group, so cancelling the group cancels them all.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables with ``map_concurrently`` and return the results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
