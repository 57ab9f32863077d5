"""Queries for imputation, outlier handling, and timestamp and schema conversion."""

from pyspark.sql import DataFrame, SparkSession

from itemgauge.operators import conversions, imputation, outliers
from itemgauge.plans.recipe import run_conform_schema
from itemgauge.queries import sql
from itemgauge.queries.sql import MEASUREMENTS
from itemgauge.schemas import ANSWER_COLUMNS
from itemgauge.scratch import scratch_path
from itemgauge.sources.tables import load_answers, read_table

_DEVICE_AND_MEASUREMENTS = ("device", *MEASUREMENTS)
_MIXED_TYPE_COLUMNS = (
    "user_id",
    "device",
    "grade_level",
    "score_pct",
    "minutes_spent",
    "bonus_points",
    "end_time_us",
)
_FLOAT_COLUMNS = ("score_pct", "minutes_spent", "bonus_points")

# (source column, unit, output timestamp column) for each epoch column in the sittings table.
_EPOCH_COLUMNS = (
    ("booked_date_s", "s", "booked_at"),
    ("start_time_ms", "ms", "started_at"),
    ("end_time_us", "us", "ended_at"),
    ("sync_time_ns", "ns", "synced_at"),
)

_SITTINGS_WITH_NULLS = f"""(
    SELECT * REPLACE ({", ".join(f"{sql.finite_or_null(c)} AS {c}" for c in _FLOAT_COLUMNS)})
    FROM exam_sittings)"""


def _read_sittings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    sittings_df = read_table(spark, data_dir, "exam_sittings")
    return sittings_df.select("sitting_id", *columns) if columns else sittings_df


def _impute_sql(statistic: str) -> str:
    fill_exprs = [
        f"coalesce({c}, {statistic}({c}) OVER ()) AS {c}" for c in MEASUREMENTS
    ]
    return f"SELECT sitting_id, device, {', '.join(fill_exprs)} FROM {sql.SITTINGS}"


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sitting measurements with the median, skipping the string column."""
    sittings_df = _read_sittings(spark, data_dir, *_DEVICE_AND_MEASUREMENTS)
    return imputation.fill_median(sittings_df, _DEVICE_AND_MEASUREMENTS)


IMPUTE_MEDIAN_SQL = _impute_sql("median")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sitting measurements with the mean, skipping the string column."""
    sittings_df = _read_sittings(spark, data_dir, *_DEVICE_AND_MEASUREMENTS)
    return imputation.fill_mean(sittings_df, _DEVICE_AND_MEASUREMENTS)


IMPUTE_MEAN_SQL = _impute_sql("avg")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with each column's mode, regardless of data type."""
    return imputation.fill_mode(
        _read_sittings(spark, data_dir, *_MIXED_TYPE_COLUMNS), _MIXED_TYPE_COLUMNS
    )


IMPUTE_MODE_SQL = "WITH sittings AS {} SELECT sitting_id, {} FROM sittings".format(
    _SITTINGS_WITH_NULLS,
    ", ".join(
        f"""coalesce({c}, (SELECT {c} FROM sittings WHERE {c} IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {c}"""
        for c in _MIXED_TYPE_COLUMNS
    ),
)


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill all missing values in the sittings table with 0."""
    sittings_df = _read_sittings(spark, data_dir)
    return imputation.fill_constant(sittings_df, sittings_df.columns, 0)


IMPUTE_CONSTANT_SQL = f"SELECT coalesce(COLUMNS(*), '0') FROM {_SITTINGS_WITH_NULLS}"


def _directional_fill_sql(direction: str) -> str:
    window = f"OVER (ORDER BY row_id {direction} ROWS UNBOUNDED PRECEDING)"
    fill_exprs = [
        f"last_value({c} IGNORE NULLS) {window} AS {c}" for c in ANSWER_COLUMNS
    ]
    return f"SELECT row_id, {', '.join(fill_exprs)} FROM answer_log"


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each null in the log with the previous non-null value in file order."""
    return imputation.fill_forward(
        read_table(spark, data_dir, "answer_log"), ANSWER_COLUMNS
    )


FORWARD_FILL_SQL = _directional_fill_sql("ASC")


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each null in the log with the next non-null value in file order."""
    return imputation.fill_backward(
        read_table(spark, data_dir, "answer_log"), ANSWER_COLUMNS
    )


BACKWARD_FILL_SQL = _directional_fill_sql("DESC")


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bounds and outlier counts per measurement under IQR, percentile and z-score rules."""
    rules = [
        outliers.OutlierRule(column, method)
        for column in MEASUREMENTS
        for method in outliers.DEFAULT_THRESHOLDS
    ]
    return outliers.outlier_report(_read_sittings(spark, data_dir), rules)


OUTLIER_REPORT_SQL = f"""
WITH numbers AS (SELECT * FROM {sql.SITTING_VALUES} WHERE value IS NOT NULL),
figures AS (
    SELECT column_name, quantile_cont(value, [0.01, 0.25, 0.75, 0.99]) AS q, avg(value) AS mean,
        stddev_samp(value) AS std, min(value) AS low, max(value) AS high
    FROM numbers GROUP BY column_name),
bounds(column_name, method, lower_bound, upper_bound) AS (
    SELECT column_name, 'iqr', q[2] - 1.5 * (q[3] - q[2]), q[3] + 1.5 * (q[3] - q[2]) FROM figures
    UNION ALL SELECT column_name, 'percentile', q[1], q[4] FROM figures
    UNION ALL SELECT column_name, 'zscore', if(low < high, mean - 3 * std, low),
        if(low < high, mean + 3 * std, high) FROM figures)
SELECT *, 100 * outliers / value_count AS outlier_pct FROM (
    SELECT bounds.*, count(*) AS value_count,
        count(*) FILTER (value < lower_bound - 1e-10 OR value > upper_bound + 1e-10) AS outliers
    FROM bounds JOIN numbers USING (column_name) GROUP BY ALL)"""


def outlier_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only answers whose duration is within the IQR bounds."""
    log_df = read_table(spark, data_dir, "answer_log")
    return outliers.treat_outliers(log_df, "elapsed_time", "iqr", "remove")


OUTLIER_REMOVE_SQL = """
SELECT answer_log.* FROM answer_log
JOIN (SELECT quantile_cont(elapsed_time::DOUBLE, [0.25, 0.75]) AS q FROM answer_log)
    ON elapsed_time BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])"""


def outlier_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip sitting durations to the 1st and 99th percentiles."""
    durations_df = _read_sittings(spark, data_dir, "minutes_spent")
    return outliers.treat_outliers(
        durations_df, "minutes_spent", "percentile", "cap", flag="was_outlier"
    )


OUTLIER_CAP_SQL = f"""
SELECT sitting_id, CASE WHEN v < q[1] THEN q[1] WHEN v > q[2] THEN q[2] ELSE v END AS minutes_spent,
    coalesce(v < q[1] - 1e-10 OR v > q[2] + 1e-10, false) AS was_outlier
FROM (SELECT sitting_id, minutes_spent AS v, quantile_cont(minutes_spent, [0.01, 0.99]) OVER () AS q
    FROM {sql.SITTINGS})"""


def outlier_replace_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace durations more than three standard deviations from the mean with the median."""
    log_df = read_table(spark, data_dir, "answer_log").select("row_id", "elapsed_time")
    return outliers.treat_outliers(
        log_df, "elapsed_time", "zscore", "median", flag="was_outlier"
    )


OUTLIER_REPLACE_MEDIAN_SQL = """
SELECT row_id, if(was_outlier, middle, v) AS elapsed_time, was_outlier FROM (
    SELECT row_id, v, median(v) OVER () AS middle,
        coalesce(abs(v - avg(v) OVER ()) > 3 * stddev_samp(v) OVER (), false) AS was_outlier
    FROM (SELECT row_id, elapsed_time::DOUBLE AS v FROM answer_log))"""


def outlier_replace_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace exam scores outside the IQR bounds with the mean."""
    scores_df = _read_sittings(spark, data_dir, "score_pct")
    return outliers.treat_outliers(
        scores_df, "score_pct", "iqr", "mean", flag="was_outlier"
    )


OUTLIER_REPLACE_MEAN_SQL = f"""
SELECT sitting_id, if(was_outlier, mean, v) AS score_pct, was_outlier FROM (
    SELECT *, coalesce(v NOT BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1]),
        false) AS was_outlier
    FROM (SELECT sitting_id, score_pct AS v, avg(score_pct) OVER () AS mean,
        quantile_cont(score_pct, [0.25, 0.75]) OVER () AS q FROM {sql.SITTINGS}))"""


def convert_epoch_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the sittings table's four epoch columns (s, ms, us and ns) to timestamps."""
    sittings_df = _read_sittings(
        spark, data_dir, *[column for column, _, _ in _EPOCH_COLUMNS]
    )
    for column, unit, output_column in _EPOCH_COLUMNS:
        sittings_df = conversions.epoch_to_timestamp(
            sittings_df, column, unit, output_column
        )
    return sittings_df


CONVERT_EPOCH_UNITS_SQL = """
SELECT sitting_id,
    CASE WHEN COLUMNS('_at$') BETWEEN -62135596800000000 AND 253402300799999999
        THEN make_timestamp(COLUMNS('_at$')::BIGINT) END
FROM (SELECT sitting_id, booked_date_s::HUGEINT * 1000000 AS booked_at,
    start_time_ms::HUGEINT * 1000 AS started_at, end_time_us AS ended_at,
    sync_time_ns // 1000 - (sync_time_ns % 1000 < 0)::INT AS synced_at FROM exam_sittings)"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive's mixed-format timestamps and extract the UTC hour, weekday and date."""
    answers_df = load_answers(spark, read_table(spark, data_dir, "answer_archive"))
    return conversions.add_calendar_parts(answers_df.select("row_id", "answered_at"))


CALENDAR_PARTS_SQL = f"""
SELECT row_id, answered_at, hour(answered_at)::INT AS hour_of_day,
    dayname(answered_at) AS day_name, answered_at::DATE AS answer_date
FROM {sql.ARCHIVE}"""


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform sittings to a gradebook schema: cast IDs and codes to string, drop and rename columns."""
    return run_conform_schema(
        spark,
        read_table(spark, data_dir, "exam_sittings"),
        scratch_path(spark, "conforming"),
        to_text=["user_id", "exam_code", "grade_level", "form_version", "sync_time_ns"],
        drop=["bonus_points", "remark"],
        rename={
            "user_id": "student_id",
            "score_pct": "mark",
            "elapsed_time": "duration",
        },
        keep=[
            "sitting_id",
            "exam_code",
            "form_version",
            "student_id",
            "grade_level",
            "questions_seen",
            "mark",
            "sync_time_ns",
        ],
    ).table


CONFORM_COLUMNS_SQL = f"""
SELECT sitting_id, exam_code, form_version::VARCHAR AS form_version, user_id AS student_id,
    grade_level::VARCHAR AS grade_level, questions_seen, {sql.finite_or_null("score_pct")} AS mark,
    sync_time_ns::VARCHAR AS sync_time_ns
FROM exam_sittings"""
