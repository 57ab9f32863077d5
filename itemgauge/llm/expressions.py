"""Array column expressions that remain efficient on very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate ``value`` on every iteration of a lambda that references it.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the prefix sums of an array, starting with zero.

    The input is processed in blocks because every append copies the accumulator array.
    """

    def append_sum(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(F.element_at(acc, -1) + x))

    def compute_prefix_sums(values: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            block = F.aggregate(
                F.slice(values, start, _BLOCK_SIZE), F.slice(acc, -1, 1), append_sum
            )
            return F.concat(acc, F.slice(block, 2, _BLOCK_SIZE))

        block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK_SIZE))
        return F.aggregate(
            block_starts, F.array(F.lit(0)).cast("array<long>"), append_block
        )

    return evaluate_once(numbers, compute_prefix_sums)
