"""Queries for table profiling and summary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.operators import distributions, profiling
from itemgauge.operators.activity import MIN_TIMED_ANSWERS
from itemgauge.operators.conversions import elapsed_to_seconds
from itemgauge.plans.exploration import run_upload_profile
from itemgauge.queries import sql
from itemgauge.schemas import ANSWER_COLUMNS, SECONDS
from itemgauge.scratch import scratch_path
from itemgauge.sources.tables import read_table

REPORTED_PERCENTILES = (25, 50, 75, 90, 95, 99)

_TEXT_COLUMNS = ("question_id", "user_answer", "user_id")


def upload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, missing count and distinct count of each uploaded sittings column."""
    upload_df = read_table(spark, data_dir, "exam_sittings")
    return run_upload_profile(
        spark, upload_df, scratch_path(spark, "profile"), "sitting_id"
    ).table


UPLOAD_PROFILE_SQL = f"""
WITH layout AS (
    SELECT name AS column_name, cid::INT AS column_no,
        CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END
            AS data_type
    FROM pragma_table_info('exam_sittings') WHERE cid > 0),
cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {sql.SITTINGS})
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
SELECT layout.*, (SELECT count(*) FROM exam_sittings) AS row_count,
    (SELECT count(*) FROM exam_sittings) - count(cell) AS missing,
    count(DISTINCT if(data_type = 'double' AND cell = '-0.0', '0.0', cell)) AS distinct_values
FROM layout LEFT JOIN cells USING (column_name)
GROUP BY layout.column_name, column_no, data_type"""


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, data columns and missing values in the uploaded sittings."""
    return profiling.summarize_table(
        read_table(spark, data_dir, "exam_sittings").drop("sitting_id")
    )


TABLE_OVERVIEW_SQL = f"""
SELECT max(row_count) AS row_count, count(*)::INT AS column_count,
    sum(missing)::BIGINT AS missing_cells
FROM ({UPLOAD_PROFILE_SQL})"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten sittings in file order."""
    return profiling.preview(
        read_table(spark, data_dir, "exam_sittings"), 10, "sitting_id"
    )


PREVIEW_ROWS_SQL = "SELECT * FROM exam_sittings ORDER BY sitting_id LIMIT 10"


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of missing values for each sittings column that has any."""
    return profiling.summarize_missing_values(
        read_table(spark, data_dir, "exam_sittings")
    )


MISSING_REPORT_SQL = f"""
SELECT column_name, missing, round_even(missing * 10000 / row_count, 0) / 100 AS missing_pct
FROM ({UPLOAD_PROFILE_SQL}) WHERE missing > 0"""


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which sittings columns can be treated as numeric, time-like or categorical."""
    return profiling.infer_column_roles(
        read_table(spark, data_dir, "exam_sittings").drop("sitting_id")
    )


COLUMN_ROLES_SQL = f"""
SELECT column_name, data_type != 'string' AS is_numeric,
    regexp_matches(column_name, 'time|date', 'i') AS is_time_like,
    data_type = 'string' OR distinct_values <= 20 AS is_categorical
FROM ({UPLOAD_PROFILE_SQL})"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, quartiles, min, max and skewness per measurement column."""
    return profiling.describe(
        read_table(spark, data_dir, "exam_sittings"), sql.MEASUREMENTS
    )


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT '{c}' AS column_name, count({c}) AS value_count, avg({c}) AS mean,
        stddev_samp({c}) AS std, min({c}) AS min_value, quantile_cont({c}, 0.25) AS p25,
        median({c}) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max_value,
        CASE WHEN count({c}) >= 3 THEN if(min({c}) = max({c}), 0, skewness({c})) END AS skew
    FROM {sql.SITTINGS}""" for c in sql.MEASUREMENTS)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's ten most frequent questions, answers and users, with their shares."""
    return profiling.top_categories(
        read_table(spark, data_dir, "answer_log"), _TEXT_COLUMNS
    )


_VALUE_COUNTS = f"""(
    SELECT column_name, category, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM (UNPIVOT answer_log ON {", ".join(_TEXT_COLUMNS)} INTO NAME column_name VALUE category)
    GROUP BY column_name, category)"""

TOP_CATEGORIES_SQL = f"""
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category))::INT AS place,
    category, row_count, share
FROM {_VALUE_COUNTS} QUALIFY place <= 10"""


def answer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each distinct answer in the log."""
    return profiling.value_counts(
        read_table(spark, data_dir, "answer_log"), ["user_answer"]
    )


ANSWER_SHARES_SQL = f"SELECT * FROM {_VALUE_COUNTS} WHERE column_name = 'user_answer'"


def grouped_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean and exact median of elapsed time (ms) per question."""
    log_df = read_table(spark, data_dir, "answer_log")
    return profiling.aggregate_by(log_df, "question_id", "elapsed_time")


GROUPED_AGGREGATE_SQL = """
SELECT question_id, count(elapsed_time) AS value_count,
    coalesce(sum(elapsed_time), 0)::DOUBLE AS total, avg(elapsed_time) AS mean,
    median(elapsed_time::DOUBLE) AS median
FROM answer_log WHERE question_id IS NOT NULL GROUP BY question_id"""


def exact_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles and tail percentiles of elapsed time (ms) as a single row."""
    log_df = read_table(spark, data_dir, "answer_log")
    stats_df = profiling.describe(log_df, ["elapsed_time"], REPORTED_PERCENTILES)
    return stats_df.select(
        "value_count", *[f"p{percentile}" for percentile in REPORTED_PERCENTILES]
    )


EXACT_DURATION_QUANTILES_SQL = f"""
SELECT count(ms) AS value_count,
    {", ".join(f"quantile_cont(ms, {p / 100}) AS p{p}" for p in REPORTED_PERCENTILES)}
FROM (SELECT elapsed_time::DOUBLE AS ms FROM answer_log)"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of elapsed time (ms) within 0.1% rank error."""
    log_df = read_table(spark, data_dir, "answer_log")
    return distributions.approx_quantiles(log_df, "elapsed_time", REPORTED_PERCENTILES)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value, null and approximate distinct counts per log column in a single scan."""
    log_df = read_table(spark, data_dir, "answer_log")
    return profiling.profile_columns_approx(log_df.select(*ANSWER_COLUMNS))


def approx_question_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and approximate median seconds per question with five or more timed answers."""
    answers_df = elapsed_to_seconds(read_table(spark, data_dir, "answer_log"))
    return (
        distributions.approx_medians(answers_df, "question_id", SECONDS)
        .withColumnsRenamed({"value_count": "answers", "mean": "avg_time"})
        .filter(F.col("answers") >= MIN_TIMED_ANSWERS)
    )
