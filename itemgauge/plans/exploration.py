"""Exploratory analysis jobs: profile any uploaded table and report on cleaned answers."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.concurrency import run_concurrently
from itemgauge.functions.columns import explode_records
from itemgauge.operators import activity, profiling
from itemgauge.operators.conversions import add_calendar_parts
from itemgauge.operators.correlation import correlation_matrix
from itemgauge.operators.distributions import histogram, kernel_density
from itemgauge.operators.ordering import get_top_n_rows
from itemgauge.plans.results import JobResult, publish, record
from itemgauge.schemas import CLEAN_ANSWERS, ROW_ID, SECONDS, require_columns
from itemgauge.scratch import materialize
from itemgauge.sources.tables import Source, load, load_answers

TOP_N = 10

# Map each item in a summary section to its source column in ``profiling.describe``.
_SUMMARY_STATS = {
    "count": "value_count",
    "mean": "mean",
    "std": "std",
    "min": "min_value",
    "p25": "p25",
    "p50": "p50",
    "p75": "p75",
    "max": "max_value",
}
_TAIL_STATS = {"p90": "p90", "p95": "p95", "p99": "p99"}
_PERCENTILES = (25, 50, 75, 90, 95, 99)


def run_upload_profile(
    spark: SparkSession, source: Source, output: str, order_by: str = ROW_ID
) -> JobResult:
    """Profile the columns of any table and preview its first rows; report its totals.

    ``order_by`` names the column that defines the file order. It is excluded from the profile.
    """
    upload_df = load(spark, source, order_column=order_by)
    profile_df = materialize(profiling.profile_columns(upload_df.drop(order_by)))
    totals_df = profile_df.agg(
        F.max("row_count").alias("rows"),
        F.count("*").alias("columns"),
        F.sum("missing").alias("missing_cells"),
    )
    exports = {
        "profile": profile_df,
        "preview": profiling.preview(upload_df, order_by=order_by),
    }
    return publish(profile_df, output, exports, {"totals": partial(record, totals_df)})


def run_time_summary(spark: SparkSession, source: Source) -> JobResult:
    """Report the number of answers and their mean, minimum and maximum duration."""
    summary_df = materialize(activity.time_summary(load(spark, source, CLEAN_ANSWERS)))
    return JobResult(summary_df, record(summary_df))


def run_exploration(
    spark: SparkSession,
    source: Source,
    output: str,
    max_seconds: float = activity.MAX_ANSWER_SECONDS,
) -> JobResult:
    """Write summary metrics for cleaned answers and the source table for each chart.

    Durations, answer shares and hourly activity use all rows. User, question and weekly metrics
    use only answers that took at most ``max_seconds``.
    """
    answers_df = load_answers(spark, source)
    require_columns(
        answers_df, ["answered_at", "question_id", "user_answer", "user_id", SECONDS]
    )
    filtered_answers_df = activity.filter_by_max_duration(answers_df, max_seconds)
    timings_df, users_df, questions_df = run_concurrently(
        spark,
        [
            lambda: materialize(answers_df.select("answered_at", SECONDS)),
            lambda: materialize(activity.user_profiles(filtered_answers_df)),
            lambda: materialize(activity.question_times(filtered_answers_df)),
        ],
    )
    filtered_timings_df = activity.filter_by_max_duration(timings_df, max_seconds)

    tables = _build_tables_concurrently(
        spark,
        {
            "headline": lambda: _build_summary_metrics(
                answers_df, timings_df, filtered_timings_df, users_df, questions_df
            ),
            "answers_by_hour": lambda: activity.answers_by_hour(timings_df),
            "duration_histogram": lambda: histogram(timings_df, SECONDS, 200),
            "attentive_duration_histogram": lambda: histogram(
                filtered_timings_df, SECONDS, 100
            ),
            "user_activity_histogram": lambda: histogram(users_df, "attempts", 100),
            "user_speed_histogram": lambda: histogram(users_df, "avg_time", 50),
            "question_time_histogram": lambda: histogram(questions_df, "avg_time", 50),
            "question_time_density": lambda: kernel_density(questions_df, "avg_time"),
            "top_users": lambda: get_top_n_rows(users_df, "attempts", "user_id", TOP_N),
            "slowest_questions": lambda: get_top_n_rows(
                questions_df, "avg_time", "question_id", TOP_N
            ),
            "user_profiles": lambda: users_df,
            "segment_sizes": lambda: activity.segment_sizes(users_df),
            "segment_grid": lambda: activity.segment_grid(users_df),
            "weekday_hour": lambda: materialize(
                activity.weekday_hour_grid(filtered_timings_df)
            ),
        },
    )
    tables |= _build_weekday_pivots(tables["weekday_hour"])
    return publish(tables["headline"], output, tables, {"tables": list(tables)})


def run_user_profiles(spark: SparkSession, source: Source, output: str) -> JobResult:
    """Write each user's activity, speed and segments; report the size of every segment."""
    users_df = materialize(
        activity.user_profiles(
            activity.filter_by_max_duration(load_answers(spark, source))
        )
    )
    segment_sizes = {"attempt_segment": {}, "speed_segment": {}}
    for row in activity.segment_sizes(users_df).collect():
        segment_sizes[row.kind][row.segment] = row.users
    return publish(users_df, output, {"user_profiles": users_df}, segment_sizes)


def run_weekly_pattern(spark: SparkSession, source: Source, output: str) -> JobResult:
    """Write weekday-by-hour heatmap tables for mean duration and answer count."""
    grid_df = materialize(
        activity.weekday_hour_grid(
            activity.filter_by_max_duration(load_answers(spark, source))
        )
    )
    pivots = _build_weekday_pivots(grid_df)
    return publish(grid_df, output, pivots, {"tables": list(pivots)})


def _build_tables_concurrently(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    return dict(zip(builders, run_concurrently(spark, builders.values())))


def _build_weekday_pivots(grid_df: DataFrame) -> dict[str, DataFrame]:
    return {
        f"weekday_hour_{measure}": activity.weekday_pivot(grid_df, measure)
        for measure in ("avg_time", "answers")
    }


def _build_summary_metrics(
    answers_df: DataFrame,
    timings_df: DataFrame,
    filtered_timings_df: DataFrame,
    users_df: DataFrame,
    questions_df: DataFrame,
) -> DataFrame:
    """Return summary metrics in long format, with one ``figure`` per ``section`` and ``item``."""
    section_dfs = run_concurrently(
        answers_df.sparkSession,
        [
            lambda: _describe_as_rows(
                timings_df, SECONDS, seconds=_SUMMARY_STATS, tail=_TAIL_STATS
            ),
            lambda: _describe_as_rows(
                users_df, "attempts", user_attempts=_SUMMARY_STATS
            ),
            lambda: _describe_as_rows(users_df, "avg_time", user_speed=_SUMMARY_STATS),
            lambda: _describe_as_rows(
                questions_df, "avg_time", question_time=_SUMMARY_STATS
            ),
            lambda: _compute_answer_shares(answers_df),
            lambda: _compute_hour_correlation(filtered_timings_df),
        ],
    )
    return materialize(reduce(DataFrame.union, section_dfs))


def _describe_as_rows(
    df: DataFrame, column: str, **sections: Mapping[str, str]
) -> DataFrame:
    percentiles = [
        p for p in _PERCENTILES if any(f"p{p}" in items for items in sections.values())
    ]
    return profiling.describe(df, [column], percentiles).select(
        explode_records(
            {
                "section": section,
                "item": item,
                "figure": F.col(source_column).cast("double"),
            }
            for section, items in sections.items()
            for item, source_column in items.items()
        )
    )


def _compute_answer_shares(answers_df: DataFrame) -> DataFrame:
    shares_df = profiling.value_counts(answers_df, ["user_answer"])
    return shares_df.select(F.lit("answer_share"), "category", "share")


def _compute_hour_correlation(timings_df: DataFrame) -> DataFrame:
    matrix_df = correlation_matrix(
        add_calendar_parts(timings_df), [SECONDS, "hour_of_day"]
    )
    pair_df = matrix_df.filter(
        (F.col("column_x") == SECONDS) & (F.col("column_y") == "hour_of_day")
    )
    return pair_df.select(F.lit("correlation"), F.lit("hour"), "coefficient")
