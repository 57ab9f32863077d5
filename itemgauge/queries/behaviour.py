"""Queries for activity over time, user profiles and speed, and the full EDA report."""

from pyspark.sql import DataFrame, SparkSession

from itemgauge.operators import activity
from itemgauge.operators.cleaning import to_answer_layout
from itemgauge.operators.ordering import get_top_n_rows
from itemgauge.plans import exploration
from itemgauge.queries import sql
from itemgauge.scratch import scratch_path
from itemgauge.sources.tables import load_answers, read_table


def _load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_answers(spark, read_table(spark, data_dir, "answer_archive"))


def time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and the mean, minimum and maximum duration of archived answers."""
    return exploration.run_time_summary(
        spark, read_table(spark, data_dir, "answer_archive")
    ).table


TIME_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, avg(seconds) AS avg_time, min(seconds) AS min_time,
    max(seconds) AS max_time
FROM {sql.ARCHIVE}"""


def activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived answers per UTC hour of day."""
    return activity.answers_by_hour(_load_archive(spark, data_dir))


ACTIVITY_BY_HOUR_SQL = f"""
SELECT hour(answered_at)::INT AS hour_of_day, count(*) AS answers
FROM {sql.ARCHIVE} WHERE answered_at IS NOT NULL GROUP BY 1"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers and active users per UTC date in the answer log."""
    return activity.answers_by_day(
        to_answer_layout(read_table(spark, data_dir, "answer_log"))
    )


DAILY_ACTIVITY_SQL = f"""
SELECT ({sql.ANSWERED_AT})::DATE AS answer_date, count(*) AS answers,
    count(DISTINCT user_id) AS active_users
FROM answer_log WHERE answer_date IS NOT NULL GROUP BY 1"""


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean duration of answers within the duration limit per weekday and hour."""
    output_path = scratch_path(spark, "week")
    return exploration.run_weekly_pattern(
        spark, _load_archive(spark, data_dir), output_path
    ).table


WEEKDAY_HOUR_GRID_SQL = f"""
SELECT isodow(moment)::INT AS day_no, hour(moment)::INT AS hour_of_day,
    dayname(moment) AS day_name, nullif(count(seconds), 0) AS answers, avg(seconds) AS avg_time
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS one_week(moment)
LEFT JOIN {sql.ATTENTIVE_ANSWERS}
    ON isodow(answered_at) = isodow(moment) AND hour(answered_at) = hour(moment)
GROUP BY moment"""


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user attempts, mean duration and segments for answers within the duration limit."""
    output_path = scratch_path(spark, "users")
    return exploration.run_user_profiles(
        spark, _load_archive(spark, data_dir), output_path
    ).table


USER_PROFILE_SQL = sql.with_user_segments(f"""
    SELECT user_id, count(*) AS attempts, {sql.MEAN_SECONDS} AS avg_time
    FROM {sql.ATTENTIVE_ANSWERS} WHERE user_id IS NOT NULL GROUP BY user_id""")


def _load_attentive_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.filter_by_max_duration(
        read_table(spark, data_dir, "answer_archive")
    )


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most answers within the duration limit."""
    users_df = activity.user_profiles(_load_attentive_answers(spark, data_dir)).select(
        "user_id", "attempts"
    )
    return get_top_n_rows(users_df, "attempts", "user_id", exploration.TOP_N)


TOP_USERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY attempts DESC, user_id))::INT AS place, user_id, attempts
FROM ({USER_PROFILE_SQL}) QUALIFY place <= 10"""


def user_segment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users by log-scale attempt bucket and by segment."""
    return activity.segment_grid(
        activity.user_profiles(_load_attentive_answers(spark, data_dir))
    )


USER_SEGMENT_GRID_SQL = f"""
SELECT pow(2, floor(log2(attempts)))::BIGINT AS attempts_from, attempt_segment, speed_segment,
    count(*) AS users, avg(avg_time) AS mean_user_time
FROM ({USER_PROFILE_SQL}) GROUP BY ALL"""


def question_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer count and the mean and median duration per question.

    Only answers within the duration limit are counted, and questions need at least five of them.
    """
    return activity.question_times(_load_attentive_answers(spark, data_dir))


QUESTION_TIME_STATS_SQL = f"""
SELECT question_id, count(*) AS answers, {sql.MEAN_SECONDS} AS avg_time,
    median(seconds) AS median_time
FROM {sql.ATTENTIVE_ANSWERS} WHERE question_id IS NOT NULL GROUP BY question_id HAVING count(*) >= 5"""


def slowest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten questions in ``question_time_stats`` with the highest mean duration."""
    question_stats_df = question_time_stats(spark, data_dir)
    return get_top_n_rows(
        question_stats_df, "avg_time", "question_id", exploration.TOP_N
    )


SLOWEST_QUESTIONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_time DESC, question_id))::INT AS place, *
FROM ({QUESTION_TIME_STATS_SQL}) QUALIFY place <= 10"""


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for durations, answers, users, questions and time of day."""
    output_path = scratch_path(spark, "exploration")
    return exploration.run_exploration(
        spark, _load_archive(spark, data_dir), output_path
    ).table


def _section_sql(section: str, column: str, table: str) -> str:
    return f"""
    SELECT '{section}' AS section,
        unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']) AS item,
        unnest([count(v), avg(v), stddev_samp(v), min(v), quantile_cont(v, 0.25), median(v),
            quantile_cont(v, 0.75), max(v)]) AS figure
    FROM (SELECT {column}::DOUBLE AS v FROM {table})"""


EDA_REPORT_SQL = f"""
{_section_sql("seconds", "seconds", sql.ARCHIVE)}
UNION ALL {_section_sql("user_attempts", "attempts", f"({USER_PROFILE_SQL})")}
UNION ALL {_section_sql("user_speed", "avg_time", f"({USER_PROFILE_SQL})")}
UNION ALL {_section_sql("question_time", "avg_time", f"({QUESTION_TIME_STATS_SQL})")}
UNION ALL SELECT 'tail', unnest(['p90', 'p95', 'p99']), unnest([quantile_cont(seconds, 0.9),
    quantile_cont(seconds, 0.95), quantile_cont(seconds, 0.99)]) FROM {sql.ARCHIVE}
UNION ALL SELECT 'answer_share', user_answer, count(*) / sum(count(*)) OVER ()
    FROM answer_archive WHERE user_answer IS NOT NULL GROUP BY user_answer
UNION ALL SELECT 'correlation', 'hour', {sql.finite_or_null("corr(seconds, hour(answered_at))")}
    FROM {sql.ATTENTIVE_ANSWERS}"""
