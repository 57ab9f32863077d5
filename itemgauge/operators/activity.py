"""User activity metrics: time-of-day patterns, answer volume and response times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemgauge.functions import segments, times
from itemgauge.functions.columns import double_or_null
from itemgauge.functions.numbers import power_of_two_floor, stable_mean
from itemgauge.operators.filters import keep_range
from itemgauge.operators.quantiles import median, summarize
from itemgauge.schemas import SECONDS, require_numeric

# Longer durations mostly come from idle users and would skew the behavioural metrics.
MAX_ANSWER_SECONDS = 120
MIN_TIMED_ANSWERS = 5

_HOURS = 24


def filter_by_max_duration(
    answers: DataFrame, max_seconds: float = MAX_ANSWER_SECONDS
) -> DataFrame:
    """Keep answers with a finite duration of at most ``max_seconds``."""
    return keep_range(answers, SECONDS, high=max_seconds)


def time_summary(answers: DataFrame) -> DataFrame:
    """Return one row with the answer count and the mean, minimum and maximum duration."""
    require_numeric(answers, [SECONDS])
    seconds = double_or_null(answers, SECONDS)
    return answers.agg(
        F.count("*").alias("row_count"),
        stable_mean(seconds).alias("avg_time"),
        F.min(seconds).alias("min_time"),
        F.max(seconds).alias("max_time"),
    )


def answers_by_hour(answers: DataFrame) -> DataFrame:
    """Count answers per UTC hour of day, across all dates."""
    hours = answers.select(times.hour_of_day(F.col("answered_at")).alias("hour_of_day"))
    # Filter on the count rather than the hour so that Spark does not parse each timestamp twice.
    counts = hours.groupBy("hour_of_day").agg(F.count("hour_of_day").alias("answers"))
    return counts.filter("answers > 0")


def answers_by_day(answers: DataFrame) -> DataFrame:
    """Count answers and distinct users per UTC date."""
    return (
        answers.groupBy(times.utc_date(F.col("answered_at")).alias("answer_date"))
        .agg(
            F.count("*").alias("answers"),
            F.count_distinct("user_id").alias("active_users"),
        )
        .dropna(subset=["answer_date"])
    )


def weekday_hour_grid(answers: DataFrame) -> DataFrame:
    """Return the count and mean of durations for all 168 hours of the week, null where empty."""
    timestamp = F.col("answered_at")
    seconds = F.col(SECONDS)
    durations = answers.select(
        times.day_number(timestamp),
        times.hour_of_day(timestamp),
        double_or_null(answers, SECONDS),
    ).toDF("day_no", "hour_of_day", SECONDS)
    week_hours = answers.sparkSession.range(
        0, len(times.DAY_NAMES) * _HOURS, numPartitions=1
    )
    time_spine = week_hours.selectExpr(
        f"int(id / {_HOURS}) + 1", f"int(id % {_HOURS})", "NULL", "true"
    )
    return (
        durations.withColumn("in_week", F.lit(False))
        .union(time_spine)
        .groupBy("day_no", "hour_of_day")
        .agg(
            times.day_name(F.col("day_no")).alias("day_name"),
            F.nullif(F.count(seconds), F.lit(0)).alias("answers"),
            stable_mean(seconds).alias("avg_time"),
            F.bool_or("in_week").alias("in_week"),
        )
        .filter("in_week")
        .drop("in_week")
    )


def weekday_pivot(grid: DataFrame, measure: str) -> DataFrame:
    """Pivot a ``weekday_hour_grid`` measure into 7 day rows (Monday first) by 24 hour columns."""
    pivoted = grid.groupBy("day_no", "day_name").pivot(
        "hour_of_day", list(range(_HOURS))
    )
    return pivoted.max(measure).orderBy("day_no")


def user_profiles(answers: DataFrame) -> DataFrame:
    """Compute each user's ``attempts``, mean duration, and activity and speed segments."""
    measures = {
        "attempts": F.count("*"),
        "avg_time": stable_mean(double_or_null(answers, SECONDS)),
    }
    return add_segments(summarize(answers, ["user_id"], measures))


def add_segments(
    users: DataFrame,
    attempt_limits: Sequence[float] = segments.ATTEMPT_LIMITS,
    speed_limits: Sequence[float] = segments.SPEED_LIMITS,
) -> DataFrame:
    """Assign users to segments based on ``attempts`` and ``avg_time``."""
    return users.withColumns(
        {
            "attempt_segment": segments.attempt_segment(
                F.col("attempts"), attempt_limits
            ),
            "speed_segment": segments.speed_segment(F.col("avg_time"), speed_limits),
        }
    )


def segment_sizes(profiles: DataFrame) -> DataFrame:
    """Count ``users`` per segment type (``kind``) and ``segment``."""
    memberships = profiles.unpivot(
        [], ["attempt_segment", "speed_segment"], "kind", "segment"
    )
    return memberships.groupBy("kind", "segment").agg(F.count("*").alias("users"))


def segment_grid(profiles: DataFrame) -> DataFrame:
    """Aggregate users by power-of-two attempt bucket and segment for the activity/speed plot."""
    bucket = power_of_two_floor(F.col("attempts")).alias("attempts_from")
    return profiles.groupBy(bucket, "attempt_segment", "speed_segment").agg(
        F.count("*").alias("users"), F.avg("avg_time").alias("mean_user_time")
    )


def question_times(
    answers: DataFrame, min_answers: int = MIN_TIMED_ANSWERS, with_median: bool = True
) -> DataFrame:
    """Return duration count, mean and median per question with at least ``min_answers`` values."""
    seconds = double_or_null(answers, SECONDS)
    measures = {"answers": F.count(seconds), "avg_time": stable_mean(seconds)}
    if with_median:
        measures["median_time"] = median(SECONDS)
    return summarize(answers, ["question_id"], measures).filter(
        F.col("answers") >= min_answers
    )
