"""User segmentation by activity level and response speed."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment labels in ascending order, and the thresholds at which the next segment starts.
ATTEMPT_SEGMENTS = ("Casual", "Normal", "Heavy", "Extreme")
ATTEMPT_LIMITS = (30, 100, 500)
SPEED_SEGMENTS = ("Fast", "Normal", "Slow")
SPEED_LIMITS = (20, 30)


def attempt_segment(
    attempts: Column, limits: Sequence[float] = ATTEMPT_LIMITS
) -> Column:
    """Label a user Casual, Normal, Heavy or Extreme by number of attempts."""
    return _bucketize(attempts, limits, ATTEMPT_SEGMENTS)


def speed_segment(avg_time: Column, limits: Sequence[float] = SPEED_LIMITS) -> Column:
    """Label a user Fast, Normal or Slow by mean response time in seconds."""
    return _bucketize(avg_time, limits, SPEED_SEGMENTS)


def _bucketize(value: Column, limits: Sequence[float], labels: Sequence[str]) -> Column:
    cases = [
        F.when(value < limit, label)
        for limit, label in zip(limits, labels[:-1], strict=True)
    ]
    return F.coalesce(*cases, F.when(value.isNotNull(), labels[-1]))
