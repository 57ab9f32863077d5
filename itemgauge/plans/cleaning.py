"""Cleaning jobs. Each reads a raw log and writes ``output/cleaned`` as CSV with a header.

A malformed record in a CSV log fails the job. With ``quarantine``, malformed records are written
to ``output/rejected`` instead, and the report counts them by reason under ``rejected_records``.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.operators import cleaning, profiling
from itemgauge.plans.results import JobResult, publish, record, records
from itemgauge.schemas import ROW_ID
from itemgauge.scratch import materialize
from itemgauge.sources.tables import Source, is_csv, load_raw_log


def run_standard_cleaning(
    spark: SparkSession, source: Source, output: str, quarantine: bool = False
) -> JobResult:
    """Write complete, deduplicated answers with valid durations; report row count and columns."""
    log_df, read_metrics = _read_log(spark, source, output, quarantine)
    cleaned_df, counts_df = cleaning.clean_and_count(log_df)
    row_count_df = counts_df.agg(F.coalesce(F.sum("count"), F.lit(0)))
    report = {
        "rows_kept": lambda: row_count_df.first()[0],
        "columns": cleaned_df.columns,
        **read_metrics,
    }
    return publish(
        cleaned_df, output, {"cleaned": sort_by_user_and_time(cleaned_df)}, report
    )


def run_strict_cleaning(
    spark: SparkSession, source: Source, output: str, quarantine: bool = False
) -> JobResult:
    """Run standard cleaning plus answer normalization and ID validation; profile the result."""
    log_df, read_metrics = _read_log(spark, source, output, quarantine)
    return publish_strict_cleaning(
        cleaning.clean_strict(log_df), output, **read_metrics
    )


def publish_strict_cleaning(
    cleaned: DataFrame,
    output: str,
    order_by: Sequence[str] = (ROW_ID,),
    **extra_metrics: Any,
) -> JobResult:
    """Write strictly cleaned answers; report statistics, distinct counts and ``extra_metrics``."""
    data_df = cleaned.drop(*order_by)
    column_profiles = records(profiling.profile_columns(data_df))
    report = {
        "statistics": lambda: records(
            profiling.describe(data_df, row_count=column_profiles[0]["row_count"])
        ),
        "columns": column_profiles,
        **extra_metrics,
    }
    return publish(
        cleaned, output, {"cleaned": sort_by_user_and_time(cleaned, order_by)}, report
    )


def run_lenient_cleaning(
    spark: SparkSession,
    source: Source,
    output: str,
    cap_seconds: float = cleaning.CAP_SECONDS,
    quarantine: bool = False,
) -> JobResult:
    """Write answers with capped durations; report the raw log's null and duplicate counts."""
    log_df, read_metrics = _read_log(spark, source, output, quarantine)
    deduplicated_df = materialize(cleaning.first_answered_submissions(log_df))
    cleaned_df = cleaning.tidy_leniently(deduplicated_df, cap_seconds)
    answered_df = log_df.dropna(subset=["user_answer"])
    null_counts_df = log_df.agg(
        *[F.count_if(F.isnull(name)).alias(name) for name in log_df.columns]
    )
    report = {
        "nulls": lambda: record(null_counts_df),
        "duplicates": lambda: answered_df.count() - deduplicated_df.count(),
        "rows_kept": cleaned_df.count,
        **read_metrics,
    }
    return publish(cleaned_df, output, {"cleaned": cleaned_df}, report)


def sort_by_user_and_time(
    answers_df: DataFrame, order_by: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Sort by user ID as a string, then by time. A very active user may span several files."""
    return answers_df.orderBy("user_id", F.asc_nulls_last("answered_at"), *order_by)


def _read_log(
    spark: SparkSession, source: Source, output: str, quarantine: bool
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the raw log and, when quarantining a CSV, the rejected record counts by reason."""
    if not (quarantine and is_csv(spark, source)):
        return load_raw_log(spark, source), {}
    log_df = load_raw_log(spark, source, f"{output}/rejected")
    reason_counts_df = (
        spark.read.parquet(f"{output}/rejected").groupBy("reason").count()
    )
    return log_df, {"rejected_records": dict(reason_counts_df.collect())}
