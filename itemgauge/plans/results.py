"""The job result type and helpers for writing exports and reports."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial
from operator import call
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from itemgauge.concurrency import MAX_CONCURRENT_ACTIONS, run_concurrently, submit
from itemgauge.sources import filesystem
from itemgauge.sources.csv import write_csv

REPORT_FILE = "report.json"

_write_launcher: ContextVar[Callable] = ContextVar("start_writing", default=call)


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and its summary metrics."""

    table: DataFrame
    report: dict[str, Any]


def publish(
    table: DataFrame,
    output: str,
    exports: Mapping[str, DataFrame],
    report: Mapping[str, Any],
) -> JobResult:
    """Write each export to ``output/<name>`` as CSV with a header, then write the report.

    Callable report entries are evaluated concurrently with the exports.
    """
    spark = table.sparkSession
    lazy_metrics = {name: metric for name, metric in report.items() if callable(metric)}
    writes = [
        partial(write_csv, df, f"{output}/{name}") for name, df in exports.items()
    ]
    metrics = dict(report)

    def write_outputs() -> None:
        metrics.update(
            zip(
                lazy_metrics, run_concurrently(spark, [*lazy_metrics.values(), *writes])
            )
        )
        filesystem.write_json(spark, f"{output}/{REPORT_FILE}", metrics)

    _write_launcher.get()(write_outputs)
    return JobResult(table, metrics)


@contextmanager
def background_publishing(spark: SparkSession) -> Iterator[None]:
    """Write exports and reports asynchronously, so jobs return their tables without blocking.

    Writes are only guaranteed to be complete on exiting the context, which also raises any failure.
    """
    futures = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        token = _write_launcher.set(
            lambda write: futures.append(submit(spark, pool, write))
        )
        try:
            yield
        finally:
            _write_launcher.reset(token)
    for future in futures:
        future.result()


def record(summary: DataFrame) -> dict[str, Any]:
    """Collect a single-row summary as a dict for the report."""
    return summary.first().asDict()


def records(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect a small summary (one row per column, model or class) as dicts for the report."""
    return [row.asDict() for row in summary.collect()]
