"""Command-line interface: ``itemgauge JOB SOURCE [OUTPUT] [--settings JSON]``."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from itemgauge.choices import require_choice
from itemgauge.plans import (
    chains,
    cleaning,
    evaluation,
    explanation,
    exploration,
    features,
    ingestion,
    insights,
    merge,
    recipe,
    refresh,
    regression,
    scoring,
    training,
)
from itemgauge.plans.results import JobResult
from itemgauge.queries import discover_analyses
from itemgauge.session import build_session
from itemgauge.sources.tables import write_parquet
from itemgauge.streaming.jobs import run_stream


def run_analysis(spark: SparkSession, source: str, output: str, name: str) -> JobResult:
    """Run the built-in analysis ``name`` on the question bank in ``source`` and write Parquet."""
    analyses = discover_analyses()
    require_choice("analysis", name, analyses)
    result_df = write_parquet(analyses[name](spark, source), f"{output}/{name}")
    return JobResult(
        result_df, {"rows": result_df.count(), "columns": result_df.columns}
    )


JOBS: dict[str, Callable[..., JobResult]] = {
    "ingest": ingestion.run_ingestion,
    "profile": exploration.run_upload_profile,
    "clean": cleaning.run_standard_cleaning,
    "clean-strict": cleaning.run_strict_cleaning,
    "clean-lenient": cleaning.run_lenient_cleaning,
    "clean-recipe": recipe.run_recipe,
    "conform": recipe.run_conform_schema,
    "summary": exploration.run_time_summary,
    "explore": exploration.run_exploration,
    "users": exploration.run_user_profiles,
    "week": exploration.run_weekly_pattern,
    **{
        f"features-{name}": partial(features.run_question_features, settings=preset)
        for name, preset in features.PRESETS.items()
    },
    "features-per-answer": features.run_interaction_features,
    "insights": insights.run_insights,
    "train-tertiles": training.run_tertile_forest,
    "select-model": training.run_model_selection,
    "compare-models": training.run_model_comparison,
    "auc-report": training.run_auc_report,
    "cross-validate": training.run_cross_validation,
    "explain": explanation.run_feature_importance,
    "regress": regression.run_regression,
    "save-model": scoring.run_final_training,
    "score": scoring.run_scoring,
    "compare-predictions": evaluation.run_prediction_comparison,
    "merge": merge.run_merge,
    "refresh": refresh.run_refresh,
    "stream": run_stream,
    "all-stages": chains.run_standard_pipeline,
    "files-to-model": chains.run_delivery_pipeline,
    "session": chains.run_session,
    "analysis": run_analysis,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report as JSON."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    paths = [args.source, *([args.output] if "output" in args else [])]
    try:
        job_kwargs = _build_job_kwargs(job, _read_settings(args.settings))
        inspect.signature(job).bind(None, *paths, **job_kwargs)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"bad settings for {args.job}: {error}")
    result = job(build_session(args.master), *paths, **job_kwargs)
    print(json.dumps(result.report, indent=2, default=str))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="itemgauge", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(getattr(job, "func", job))
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.add_argument("source", help="location of the input")
        if "output" in inspect.signature(job).parameters:
            command.add_argument("output", help="folder for the results")
        command.add_argument(
            "--settings", default="{}", help="a JSON object, or a file with one"
        )
        command.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
    return parser


def _read_settings(text: str) -> dict[str, Any]:
    return json.loads(text if text.lstrip().startswith("{") else Path(text).read_text())


def _build_job_kwargs(
    job: Callable[..., JobResult], config: dict[str, Any]
) -> dict[str, Any]:
    """Build the job's kwargs. Keys matching its ``settings`` fields override those defaults."""
    settings_param = inspect.signature(job).parameters.get("settings")
    if settings_param is None:
        return config
    field_names = {field.name for field in dataclasses.fields(settings_param.default)}
    overrides = {name: value for name, value in config.items() if name in field_names}
    other_kwargs = {
        name: value for name, value in config.items() if name not in field_names
    }
    return {
        **other_kwargs,
        "settings": dataclasses.replace(settings_param.default, **overrides),
    }
