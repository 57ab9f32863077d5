"""Path-based entry point for running any feed job."""

from pyspark.sql import SparkSession

from itemgauge.choices import require_choice
from itemgauge.plans.results import JobResult
from itemgauge.sources.tables import Source, load_raw_log
from itemgauge.streaming.answers import CleanAnswersJob, MarkedAnswersJob
from itemgauge.streaming.feed import read_feed
from itemgauge.streaming.summaries import (
    HourlyActivityJob,
    QuestionStatsJob,
    UserSegmentsJob,
)

JOBS_BY_TABLE = {
    "clean": CleanAnswersJob,
    "marked": MarkedAnswersJob,
    "questions": QuestionStatsJob,
    "users": UserSegmentsJob,
    "hours": HourlyActivityJob,
}


def run_stream(
    spark: SparkSession,
    source: str,
    output: str,
    table: str,
    log: Source | None = None,
    every: str | None = None,
) -> JobResult:
    """Update a table in ``JOBS_BY_TABLE`` from the feed, until caught up or at interval ``every``.

    The ``marked`` table requires the raw ``log`` to build its answer key; other tables reject it.
    """
    require_choice("stream table", table, JOBS_BY_TABLE)
    if (table == "marked") == (log is None):
        raise ValueError("give a log for the table 'marked', and for no other")
    extra_args = [] if log is None else [load_raw_log(spark, log)]
    job = JOBS_BY_TABLE[table](spark, output, *extra_args)
    job.start(read_feed(spark, source), every).awaitTermination()
    result_df = job.read()
    return JobResult(result_df, {"rows": result_df.count()})
