"""End-to-end pipelines from raw answers or delivered files to an evaluated model."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.ml.evaluation import METRICS, MODEL
from itemgauge.ml.preparation import class_sizes
from itemgauge.operators.cleaning import clean_strict
from itemgauge.operators.difficulty import CLASS_COLUMN
from itemgauge.plans import cleaning, exploration, features, ingestion, recipe, training
from itemgauge.plans.results import JobResult, publish, background_publishing
from itemgauge.plans.stages import Report, Stage, UpstreamIncompleteError, run_stages
from itemgauge.sources import filesystem
from itemgauge.sources.store import BatchStore
from itemgauge.sources.tables import Source, load_raw_log, write_parquet

MIN_CLASS_SIZE = 10

_SUMMARY_SCHEMA = {
    "raw_rows": "bigint",
    "clean_rows": "bigint",
    "avg_time": "double",
    "min_time": "double",
    "max_time": "double",
    "questions": "bigint",
    "test_questions": "bigint",
    "accuracy": "double",
}


def run_standard_pipeline(
    spark: SparkSession,
    source: str,
    output: str,
    only: str | None = None,
    resume: bool = True,
    trees: int = 200,
) -> JobResult:
    """Run ``clean``, ``summary``, ``features`` and ``train`` on a raw log, or ``only`` one of them.

    The result table is one row of summary metrics. Metrics of stages not requested are null.
    """

    def clean(log_path: str, stage_dir: str) -> Report:
        log_df = load_raw_log(spark, log_path)
        report = _write_stage_table(
            cleaning.run_standard_cleaning(spark, log_df, stage_dir), stage_dir
        )
        return {"raw_rows": log_df.count(), "clean_rows": report["rows_kept"], **report}

    def summarize(clean_dir: str, _stage_dir: str) -> Report:
        return exploration.run_time_summary(
            spark, _read_stage_table(spark, clean_dir)
        ).report

    def build_features(clean_dir: str, stage_dir: str) -> Report:
        answers_df = _read_stage_table(spark, clean_dir)
        result = features.run_question_features(
            spark, answers_df, stage_dir, features.CORE
        )
        return _write_stage_table(result, stage_dir)

    def train(features_dir: str, stage_dir: str) -> Report:
        result = training.run_tertile_forest(
            spark, _read_stage_table(spark, features_dir), trees
        )
        return _write_stage_table(result, stage_dir)

    stages = [
        Stage("clean", clean),
        Stage("summary", summarize, reads="clean"),
        Stage("features", build_features, reads="clean"),
        Stage("train", train, reads="features", settings=trees),
    ]
    reports = run_stages(spark, stages, source, output, only, resume)
    metrics = {
        name: value for report in reports.values() for name, value in report.items()
    }
    summary_cols = [
        F.lit(metrics.get(n)).cast(dtype).alias(n)
        for n, dtype in _SUMMARY_SCHEMA.items()
    ]
    return JobResult(spark.range(0, 1, numPartitions=1).select(summary_cols), reports)


def run_delivery_pipeline(
    spark: SparkSession,
    source: str,
    output: str,
    resume: bool = True,
    settings: training.TrainingSettings = training.EASY_OR_HARD,
) -> JobResult:
    """Run ``ingest``, ``clean``, ``explore``, ``features`` and ``train`` on delivered files.

    The best classifier is saved to ``output/train/model``. The result table has the Easy and Hard
    questions with its predictions, which are null if either class was too small to train on.
    """

    def ingest(landing_dir: str, stage_dir: str) -> Report:
        return ingestion.run_ingestion(spark, landing_dir, stage_dir).report

    def clean(ingest_dir: str, stage_dir: str) -> Report:
        cleaned_df = clean_strict(
            BatchStore(spark, ingest_dir).read("log"), ingestion.LINE_ORDER
        )
        return _write_stage_table(
            cleaning.publish_strict_cleaning(
                cleaned_df, stage_dir, ingestion.LINE_ORDER
            ),
            stage_dir,
        )

    def explore(clean_dir: str, stage_dir: str) -> Report:
        return exploration.run_exploration(
            spark, _read_stage_table(spark, clean_dir), stage_dir
        ).report

    def build_features(clean_dir: str, stage_dir: str) -> Report:
        answers_df = _read_stage_table(spark, clean_dir)
        result = features.run_question_features(
            spark, answers_df, stage_dir, features.EXTREMES
        )
        return _write_stage_table(result, stage_dir)

    def train(features_dir: str, stage_dir: str) -> Report:
        return _write_stage_table(
            _train_and_predict(
                _read_stage_table(spark, features_dir), stage_dir, settings
            ),
            stage_dir,
        )

    stages = [
        Stage("ingest", ingest),
        Stage("clean", clean, reads="ingest"),
        Stage("explore", explore, reads="clean"),
        Stage("features", build_features, reads="clean"),
        Stage("train", train, reads="features", settings=settings),
    ]
    reports = run_stages(spark, stages, source, output, resume=resume)
    return JobResult(_read_stage_table(spark, f"{output}/train"), reports)


def run_session(
    spark: SparkSession,
    source: Source,
    output: str,
    steps: Sequence[recipe.Step],
    feature_settings: Mapping[str, Any] | None = None,
    training_settings: Mapping[str, Any] | None = None,
) -> JobResult:
    """Run a user-configured session (cleaning steps, features, target, models) on an uploaded log.

    The settings map to the fields of ``FeatureSettings`` and ``TrainingSettings``, so a session
    can be defined in one JSON document. Features and model results are exported as CSV. The result
    table has one row per model, with its test and cross-validation metrics.
    """
    feature_config = features.FeatureSettings(**(feature_settings or {}))
    training_config = training.TrainingSettings(**(training_settings or {}))
    with background_publishing(spark):
        cleaning_result = recipe.run_recipe(spark, source, f"{output}/clean", steps)
        feature_result = features.run_question_features(
            spark, cleaning_result.table, f"{output}/features", feature_config
        )
        training_result = training.run_model_comparison(
            spark, feature_result.table, f"{output}/train", training_config
        )

    metric_fields = [(name, pa.float64()) for name in (*METRICS, "cv_mean", "cv_std")]
    schema = pa.schema([(MODEL, pa.string()), *metric_fields])
    metrics_df = spark.createDataFrame(
        pa.Table.from_pylist(training_result.report["models"], schema)
    )
    metrics_df = metrics_df.withColumns(
        {
            "is_best": F.col(MODEL) == training_result.report["best_model"],
            "questions": F.lit(feature_result.report["questions"]).cast("long"),
        }
    )
    reports = {
        "clean": cleaning_result.report,
        "features": feature_result.report,
        "train": training_result.report,
    }
    return publish(metrics_df, output, {}, reports)


def _train_and_predict(
    questions_df: DataFrame, stage_dir: str, settings: training.TrainingSettings
) -> JobResult:
    """Return the questions with the best model's predictions, or nulls if too few to train on."""
    base_df = questions_df.select(
        "question_id",
        "attempts",
        "success_rate",
        "avg_time",
        "difficulty",
        CLASS_COLUMN,
    )
    class_counts = class_sizes(questions_df, CLASS_COLUMN)
    if len(class_counts) < 2 or min(class_counts.values()) < MIN_CLASS_SIZE:
        null_cols = dict.fromkeys(
            ("split", "best_model", "predicted"), F.lit(None).cast("string")
        )
        report = {"best_model": None, "class_sizes": class_counts}
        return publish(base_df.withColumns(null_cols), stage_dir, {}, report)
    selection_result = training.run_model_selection(
        questions_df.sparkSession, questions_df, stage_dir, settings
    )
    predictions_df = selection_result.table.filter("is_best").select(
        "question_id", "split", F.col(MODEL).alias("best_model"), "predicted"
    )
    return JobResult(
        base_df.join(predictions_df, "question_id"), selection_result.report
    )


def _write_stage_table(result: JobResult, stage_dir: str) -> Report:
    """Write a stage's table as Parquet, since CSV cannot distinguish empty strings from nulls."""
    write_parquet(result.table, f"{stage_dir}/table")
    return result.report


def _read_stage_table(spark: SparkSession, stage_dir: str) -> DataFrame:
    if not filesystem.exists(spark, f"{stage_dir}/table/_SUCCESS"):
        raise UpstreamIncompleteError(f"{stage_dir}/table is missing or half written")
    return spark.read.parquet(f"{stage_dir}/table")
