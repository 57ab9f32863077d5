"""State that is initialized once per Python worker and reused across tasks."""

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that lazily builds ``factory(*args)`` once per worker.

    The object is stored in the broadcast value, which a worker retains for as long as it runs
    tasks that use it. It may hold caches but must not hold results, because each new worker builds
    its own instance. ``args`` must be bounded in size and deserializable on executors that do not
    have this package installed.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = factory(
                *broadcast_state.value["arguments"]
            )
            del broadcast_state.value["arguments"]
        return broadcast_state.value["built"]

    return get_or_create
