"""Batch merge and streaming queries over the answer feed; streams run until caught up."""

from pyspark.sql import DataFrame, SparkSession

from itemgauge.plans.merge import run_merge
from itemgauge.plans.refresh import run_refresh
from itemgauge.queries import sql
from itemgauge.queries.questions import question_difficulty_sql
from itemgauge.scratch import scratch_path
from itemgauge.sources.tables import read_table, table_location
from itemgauge.streaming.answers import CleanAnswersJob, MarkedAnswersJob
from itemgauge.streaming.feed import read_feed
from itemgauge.streaming.summaries import (
    HourlyActivityJob,
    QuestionStatsJob,
    UserSegmentsJob,
)

_DISTINCT_FEED = "(SELECT DISTINCT *, elapsed_time / 1000 AS seconds FROM answer_feed)"


def merge_feed_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new, late and corrected answers and return the stored log."""
    log_df, feed_df = (
        read_table(spark, data_dir, name) for name in ("answer_log", "answer_feed")
    )
    return run_merge(spark, log_df, scratch_path(spark, "merge"), feed_df).table


MERGE_FEED_INTO_LOG_SQL = f"""
SELECT {sql.SUBMISSION}, solving_id, user_answer, elapsed_time,
    CASE WHEN feed_id IS NULL THEN 'kept' WHEN count(row_id) OVER submission > 0 THEN 'updated'
        ELSE 'inserted' END AS origin
FROM (SELECT * FROM answer_log UNION ALL BY NAME SELECT * FROM answer_feed)
WHERE user_id IS NOT NULL AND question_id IS NOT NULL AND timestamp_ms IS NOT NULL
WINDOW submission AS (PARTITION BY {sql.SUBMISSION})
QUALIFY row_number() OVER (submission ORDER BY received_at DESC NULLS LAST, feed_id DESC, row_id)
    = 1"""


def refresh_question_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored difficulty scores after processing the log and then each feed batch."""
    log_df, feed_df = (
        read_table(spark, data_dir, name) for name in ("answer_log", "answer_feed")
    )
    return run_refresh(spark, log_df, scratch_path(spark, "scores"), feed_df).table


REFRESH_QUESTION_DIFFICULTY_SQL = question_difficulty_sql(
    sql.standard_cleaning(
        "(SELECT * FROM answer_log UNION ALL BY NAME SELECT * FROM answer_feed)",
        "row_id NULLS LAST, received_at, feed_id",
    )
)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_location(data_dir, "answer_feed"))


def stream_clean_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's complete, valid answers, deduplicated by submission key."""
    return CleanAnswersJob(spark, scratch_path(spark, "stream")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_CLEAN_ANSWERS_SQL = f"""
SELECT feed_id, {sql.ANSWERED_AT} AS answered_at, solving_id, question_id,
    {sql.NORMALIZED_ANSWER} AS user_answer, user_id, elapsed_time / 1000 AS elapsed_time_seconds
FROM answer_feed WHERE {sql.IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY {sql.SUBMISSION} ORDER BY received_at, feed_id) = 1
    AND elapsed_time >= 1000 AND starts_with(question_id, 'q') AND starts_with(user_id, 'u')"""


def stream_mark_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each feed record as correct or incorrect using the log's majority-vote answer key."""
    log_df = read_table(spark, data_dir, "answer_log")
    job = MarkedAnswersJob(spark, scratch_path(spark, "stream"), log_df)
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_MARK_CORRECT_SQL = f"""
SELECT feed_id, question_id, user_answer, assumed_correct_answer,
    CASE WHEN assumed_correct_answer IS NOT NULL
        THEN if(user_answer = assumed_correct_answer, 1, 0) END AS is_correct
FROM {_DISTINCT_FEED}
LEFT JOIN (SELECT * FROM {sql.votes("answer_log")} WHERE answers >= 10) USING (question_id)"""


def stream_question_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each question's majority-vote answer, success rate and timing from the feed."""
    return QuestionStatsJob(spark, scratch_path(spark, "stream")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_QUESTION_STATS_SQL = f"""
SELECT question_id, count(user_id) AS attempts, assumed_correct_answer,
    top_votes / answers AS success_rate, avg(seconds) AS avg_time,
    coalesce(stddev_samp(seconds), 0) AS time_std
FROM {_DISTINCT_FEED} JOIN {sql.votes(_DISTINCT_FEED)} USING (question_id) GROUP BY ALL"""


def stream_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user in the feed to an activity segment and a speed segment."""
    return UserSegmentsJob(spark, scratch_path(spark, "stream")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_USER_SEGMENTS_SQL = sql.with_user_segments(
    f"""
    SELECT user_id, count(*) AS attempts, avg(elapsed_time) / 1000 AS avg_time
    FROM {_DISTINCT_FEED} WHERE user_id IS NOT NULL AND elapsed_time <= 120000 GROUP BY user_id"""
)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly answer counts, active users and mean duration, including late feed rows."""
    return HourlyActivityJob(spark, scratch_path(spark, "stream")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_HOURLY_ACTIVITY_SQL = f"""
SELECT date_trunc('hour', {sql.ANSWERED_AT}) AS hour_start, count(*) AS answers,
    count(DISTINCT user_id) AS active_users, avg(seconds) AS avg_time
FROM {_DISTINCT_FEED} WHERE hour_start IS NOT NULL GROUP BY 1"""
