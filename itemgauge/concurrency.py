"""Submit independent Spark actions concurrently so that short jobs do not leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 12


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run ``actions`` concurrently in the caller's job group and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [submit(spark, pool, action) for action in actions]
        return [future.result() for future in futures]


def submit(spark: SparkSession, pool: Executor, action: Callable[[], T]) -> Future[T]:
    """Submit ``action`` to ``pool``, inheriting the caller's job group."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
