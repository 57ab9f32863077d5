"""Queries that clean the raw answer log."""

from pyspark.sql import DataFrame, SparkSession

from itemgauge.operators import conversions, filters
from itemgauge.operators.cleaning import audit_strict_cleaning
from itemgauge.operators.duplicates import count_duplicates, deduplicate
from itemgauge.plans import cleaning
from itemgauge.plans.recipe import run_recipe
from itemgauge.queries import sql
from itemgauge.schemas import ANSWER_COLUMNS, SECONDS, SUBMISSION_KEY
from itemgauge.scratch import scratch_path
from itemgauge.sources.tables import read_table


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "answer_log")


def clean_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated answers with durations from one second to the 99th percentile."""
    output_path = scratch_path(spark, "clean")
    return cleaning.run_standard_cleaning(
        spark, _read_log(spark, data_dir), output_path
    ).table


CLEAN_CORE_SQL = f"""
SELECT row_id, {sql.ANSWERED_AT} AS answered_at, solving_id, question_id, user_answer, user_id,
    seconds AS elapsed_time_seconds
FROM {sql.standard_cleaning()}"""


def clean_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard cleaning, then validate ID prefixes and normalise answers."""
    output_path = scratch_path(spark, "clean")
    return cleaning.run_strict_cleaning(
        spark, _read_log(spark, data_dir), output_path
    ).table


CLEAN_VALIDATED_SQL = f"""
SELECT * REPLACE ({sql.NORMALIZED_ANSWER} AS user_answer) FROM ({CLEAN_CORE_SQL})
WHERE starts_with(question_id, 'q') AND starts_with(user_id, 'u')"""


def clean_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answered submissions with valid IDs, capping long durations instead of dropping them."""
    output_path = scratch_path(spark, "clean")
    return cleaning.run_lenient_cleaning(
        spark, _read_log(spark, data_dir), output_path
    ).table


CLEAN_CAPPED_SQL = f"""
SELECT row_id, {sql.ANSWERED_AT} AS answered_at, solving_id, question_id,
    {sql.NORMALIZED_ANSWER} AS user_answer, user_id,
    if(elapsed_time > 700000, 700, elapsed_time / 1000) AS elapsed_time_seconds
FROM answer_log
WHERE user_answer IS NOT NULL AND regexp_full_match(question_id, 'q[0-9]+')
    AND regexp_matches(user_id, '[^{sql.WHITESPACE_CHARS}]')
QUALIFY row_number() OVER (PARTITION BY {sql.SUBMISSION} ORDER BY row_id) = 1"""

# Impute nulls and cap outliers instead of dropping those rows, then filter by duration.
REPAIR_RECIPE = (
    {"step": "fill_mode", "columns": ["user_answer"]},
    {"step": "fill_median", "columns": ["elapsed_time"]},
    {"step": "deduplicate", "columns": SUBMISSION_KEY, "keep": "first"},
    {
        "step": "treat_outliers",
        "column": "elapsed_time",
        "method": "iqr",
        "action": "cap",
    },
    {
        "step": "epoch_to_timestamp",
        "column": "timestamp_ms",
        "unit": "ms",
        "into": "answered_at",
    },
    {"step": "elapsed_to_seconds", "divisor": 1000},
    {"step": "keep_range", "column": SECONDS, "low": 1, "high": 120},
)


def cleaning_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the steps of ``REPAIR_RECIPE`` to the answer log."""
    output_path = scratch_path(spark, "recipe")
    return run_recipe(
        spark, _read_log(spark, data_dir), output_path, REPAIR_RECIPE
    ).table


CLEANING_RECIPE_SQL = f"""
WITH repaired AS (
    SELECT * REPLACE (
        coalesce(user_answer, (SELECT user_answer FROM answer_log WHERE user_answer IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS user_answer,
        coalesce(elapsed_time, (SELECT median(elapsed_time::DOUBLE) FROM answer_log))
            AS elapsed_time)
    FROM answer_log
    QUALIFY row_number() OVER (PARTITION BY {sql.SUBMISSION} ORDER BY row_id) = 1),
boxed AS (
    SELECT *, quantile_cont(elapsed_time, 0.25) OVER () AS q1,
        quantile_cont(elapsed_time, 0.75) OVER () AS q3
    FROM repaired)
SELECT row_id, {sql.ANSWERED_AT} AS answered_at, solving_id, question_id, user_answer, user_id,
    least(greatest(elapsed_time, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) / 1000
        AS elapsed_time_seconds
FROM boxed WHERE elapsed_time_seconds BETWEEN 1 AND 120"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each strict cleaning rule."""
    return audit_strict_cleaning(_read_log(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
WITH complete AS (SELECT * FROM answer_log WHERE {sql.IS_COMPLETE}),
firsts AS (SELECT arg_min(elapsed_time, row_id) AS ms FROM complete GROUP BY {sql.SUBMISSION}),
cleaned AS {sql.standard_cleaning()},
steps(step_no, rule_name, rows_out) AS (
    SELECT 0, 'raw', count(*) FROM answer_log
    UNION ALL SELECT 1, 'missing', count(*) FROM complete
    UNION ALL SELECT 2, 'duplicate', count(*) FROM firsts
    UNION ALL SELECT 3, 'too_fast', count(*) FROM firsts WHERE ms >= 1000
    UNION ALL SELECT 4, 'too_slow', count(*) FROM cleaned
    UNION ALL SELECT 5, 'bad_question_id', count(*) FROM cleaned WHERE question_id LIKE 'q%'
    UNION ALL SELECT 6, 'bad_user_id', count(*) FROM cleaned
        WHERE question_id LIKE 'q%' AND user_id LIKE 'u%')
SELECT step.step_no, step.rule_name, earlier.rows_out AS rows_in,
    earlier.rows_out - step.rows_out AS rows_removed, step.rows_out
FROM steps step JOIN steps earlier ON earlier.step_no = step.step_no - 1"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by submission key, keeping the first row in file order."""
    return deduplicate(_read_log(spark, data_dir), SUBMISSION_KEY, keep="first")


DEDUP_KEEP_FIRST_SQL = f"""
SELECT * FROM answer_log QUALIFY row_id = min(row_id) OVER (PARTITION BY {sql.SUBMISSION})"""


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by submission key, keeping the last row in file order."""
    return deduplicate(_read_log(spark, data_dir), SUBMISSION_KEY, keep="last")


DEDUP_KEEP_LAST_SQL = f"""
SELECT * FROM answer_log QUALIFY row_id = max(row_id) OVER (PARTITION BY {sql.SUBMISSION})"""


def dedup_drop_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the submissions that occur exactly once."""
    return deduplicate(_read_log(spark, data_dir), SUBMISSION_KEY, keep="none")


DEDUP_DROP_ALL_SQL = f"""
SELECT * FROM answer_log QUALIFY count(*) OVER (PARTITION BY {sql.SUBMISSION}) = 1"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the answer log on all data columns, keeping the first occurrence."""
    return deduplicate(_read_log(spark, data_dir))


DISTINCT_ROWS_SQL = (
    "SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM answer_log GROUP BY ALL"
)


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates by full row and by submission key, to help choose a deduplication strategy."""
    dedup_keys = {"all_columns": ANSWER_COLUMNS, "submission": SUBMISSION_KEY}
    return count_duplicates(_read_log(spark, data_dir), dedup_keys)


DUPLICATE_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{key_name}' AS basis, coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows,
        count(*) FILTER (n > 1) AS repeated_groups
    FROM (SELECT count(*) AS n FROM answer_log GROUP BY {", ".join(columns)})"""
    for key_name, columns in (
        ("all_columns", ANSWER_COLUMNS),
        ("submission", SUBMISSION_KEY),
    )
)


def drop_incomplete_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop answer log rows with a missing value in any column."""
    return filters.drop_missing(_read_log(spark, data_dir))


DROP_INCOMPLETE_ANSWERS_SQL = f"SELECT * FROM answer_log WHERE {sql.IS_COMPLETE}"


def trim_slowest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop answer log rows whose elapsed time is null or above the 99th percentile."""
    return filters.trim_upper_tail(_read_log(spark, data_dir), "elapsed_time", 0.99)


TRIM_SLOWEST_ANSWERS_SQL = """
SELECT * FROM answer_log
WHERE elapsed_time <= (SELECT quantile_cont(elapsed_time, 0.99) + 1e-6 FROM answer_log)"""


def normalize_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full answer log with answers lowercased and stripped of whitespace."""
    return conversions.normalize_answers(_read_log(spark, data_dir))


NORMALIZE_ANSWERS_SQL = (
    f"SELECT * REPLACE ({sql.NORMALIZED_ANSWER} AS user_answer) FROM answer_log"
)


def filter_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep exam sittings with a score from 0 to 100, which excludes sentinel values and nulls."""
    return filters.keep_range(
        read_table(spark, data_dir, "exam_sittings"), "score_pct", 0, 100
    )


FILTER_SCORE_RANGE_SQL = "SELECT * FROM exam_sittings WHERE score_pct BETWEEN 0 AND 100"
