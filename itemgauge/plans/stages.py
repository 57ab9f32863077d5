"""Resumable pipelines in which each stage reads the stored output of an upstream stage."""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from itemgauge.choices import require_choice
from itemgauge.scratch import temporary_tables
from itemgauge.sources import filesystem

Report = dict[str, Any]


class UpstreamIncompleteError(RuntimeError):
    """Raised when a stage is run before its upstream stage has completed."""


@dataclass(frozen=True)
class Stage:
    """A single job in a pipeline.

    Attributes:
        name: The stage name, also used for its output directory.
        run: Takes the input path and the output directory, and returns the stage's report. Any
            temporary tables it writes are released when it finishes.
        reads: The upstream stage whose output is the input; ``None`` for the pipeline's source.
        settings: Any other configuration that affects the result. Changing it triggers a rerun.
    """

    name: str
    run: Callable[[str, str], Report]
    reads: str | None = None
    settings: object = None


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    source: str,
    output: str,
    only: str | None = None,
    resume: bool = True,
) -> dict[str, Report]:
    """Run the stages in order, or ``only`` the named one, and return their reports.

    A stage's completion marker is cleared before it starts and written on success, with a
    fingerprint of its input. With ``resume``, completed stages with unchanged inputs are skipped.
    """
    if only is not None:
        require_choice("stage", only, [stage.name for stage in stages])
    reports = {}
    for stage in stages:
        if only not in (None, stage.name):
            continue
        input_path = f"{output}/{stage.reads}" if stage.reads else str(source)
        fingerprint = (
            _get_completed_run_id(spark, input_path)
            if stage.reads
            else _fingerprint_files(spark, input_path)
        )
        inputs = {"stamp": fingerprint, "settings": repr(stage.settings)}
        stage_dir = f"{output}/{stage.name}"
        marker = filesystem.read_json(spark, _marker_file(stage_dir)) or {}
        if only or not resume or marker.get("inputs") != inputs:
            filesystem.write_json(spark, _marker_file(stage_dir), {})
            with temporary_tables():
                report = stage.run(input_path, stage_dir)
            marker = {"run": uuid.uuid4().hex, "inputs": inputs, "report": report}
            filesystem.write_json(spark, _marker_file(stage_dir), marker)
        reports[stage.name] = marker["report"]
    return reports


def _marker_file(stage_dir: str) -> str:
    return f"{stage_dir}/_stage.json"


def _get_completed_run_id(spark: SparkSession, stage_dir: str) -> str:
    marker = filesystem.read_json(spark, _marker_file(stage_dir))
    if not marker:
        raise UpstreamIncompleteError(
            f"{stage_dir} is missing or half written; run that stage first"
        )
    return marker["run"]


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of files at ``path`` without opening them."""
    listing = sorted(filesystem.list_files_recursive(spark, path))
    return hashlib.sha256(repr(listing).encode()).hexdigest()
