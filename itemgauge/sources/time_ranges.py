"""Cluster submissions by timestamp so that each batch scans only the time ranges it affects."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemgauge.functions.numbers import clip, floor_div
from itemgauge.operators.joins import HOT_KEY_ROWS, find_skewed_keys
from itemgauge.schemas import SUBMISSION_KEY

# Limit the ranges per filter to keep it cheap to evaluate on Parquet statistics and on each row.
MAX_RANGES = 32

_MS_PER_DAY = 86_400_000
# Clamp days outside 1970-2099 to one bucket on each side to bound the rows collected to the driver.
_EPOCH_DAY_BOUNDS = (-1, 47_482)


def sort_by_time(submissions: DataFrame) -> DataFrame:
    """Sort so each file and page covers a narrow time range. A hot timestamp spans several files."""
    return submissions.repartitionByRange(*SUBMISSION_KEY).sortWithinPartitions(
        "timestamp_ms"
    )


def reduce_and_sort_by_time(
    df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``sort_by_time(reduce_fn(df))``, where ``reduce_fn`` groups by submission key.

    Both steps share one shuffle, unless a skewed key requires aggregating its duplicates first.
    """
    if not find_skewed_keys(df, SUBMISSION_KEY, HOT_KEY_ROWS).isEmpty():
        return sort_by_time(reduce_fn(df))
    return reduce_fn(df.repartitionByRange(*SUBMISSION_KEY)).sortWithinPartitions(
        "timestamp_ms"
    )


def build_time_range_filter(batch: DataFrame) -> Column:
    """Build a pushdown predicate on ``timestamp_ms`` that covers every timestamp in ``batch``.

    The predicate excludes the largest gaps between the batch's submissions.
    """
    epoch_day = clip(floor_div(F.col("timestamp_ms"), _MS_PER_DAY), *_EPOCH_DAY_BOUNDS)
    daily_ranges = (
        batch.groupBy(epoch_day)
        .agg(F.min("timestamp_ms"), F.max("timestamp_ms"))
        .collect()
    )
    if not daily_ranges:
        return F.lit(False)
    _, min_times, max_times = zip(*sorted(daily_ranges))
    indices_by_gap = sorted(
        range(1, len(daily_ranges)), key=lambda i: max_times[i - 1] - min_times[i]
    )
    boundaries = sorted(indices_by_gap[: MAX_RANGES - 1])
    ends = [*boundaries, len(daily_ranges)]
    return _build_range_predicate(
        [
            (min_times[start], max_times[end - 1])
            for start, end in zip([0, *boundaries], ends)
        ]
    )


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> Column:
    if len(ranges) == 1:
        return F.col("timestamp_ms").between(*ranges[0])
    return _build_range_predicate(ranges[: len(ranges) // 2]) | _build_range_predicate(
        ranges[len(ranges) // 2 :]
    )
