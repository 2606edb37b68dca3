"""Run independent Spark actions concurrently, so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 12

T = TypeVar("T")
R = TypeVar("R")


def task_count(spark: SparkSession) -> int:
    """Return the task count for compute-heavy stages with small inputs, whose cost Spark cannot infer from size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_in_parallel(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``action`` to each item in threads that inherit the caller's job group and tags."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Each thread needs its own copy of the job properties, so create one wrapper per item.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def in_parallel(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run the actions concurrently and return their results in order."""
    return map_in_parallel(spark, lambda action: action(), actions)
