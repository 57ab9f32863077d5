"""Test training jobs and full pipelines with small ensembles on data with a known signal."""

import json
import random
import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from itemgauge.plans import chains, features, training
from itemgauge.plans.results import publish, background_publishing
from itemgauge.plans.stages import Stage, UpstreamIncompleteError, run_stages
from itemgauge.queries.cleaning import REPAIR_RECIPE
from itemgauge.sources.tables import load
from tests.banks import CSV_HEADER
from tests.comparison import assert_same_rows

FAST_TREE_MODELS = {
    "random_forest": {"trees": 5, "depth": 3},
    "decision_tree": {"depth": 3},
}
FAST_SELECTION_CONFIG = replace(training.EASY_OR_HARD, models=FAST_TREE_MODELS, folds=2)
FAST_BOOSTING_CONFIG = replace(
    FAST_SELECTION_CONFIG, models={"gradient_boosting": {"stages": 3}}, folds=3
)


@pytest.fixture(scope="module")
def log_file(tmp_path_factory):
    """Write a synthetic CSV log of 90 questions whose elapsed time and error rate rise with ID."""
    rng, lines = random.Random(6), [CSV_HEADER]
    for question in range(90):
        for user in range(rng.randrange(14, 20)):
            answer = "b" if user < question // 15 else "a"
            elapsed = 5000 + 400 * question + rng.randrange(6000)
            lines.append(f"{len(lines)},1,q{question},{answer},{elapsed},u{user}")
    path = tmp_path_factory.mktemp("deliveries") / "log.csv"
    path.write_text("\n".join(lines))
    return path


@pytest.mark.parametrize(
    "feature", ["question_id", "success_rate", "avg_time", "difficulty"]
)
def test_rejects_features_with_target_leakage(feature):
    with pytest.raises(ValueError, match=feature):
        training.TrainingSettings(features=["attempts", feature])


def test_stages_resume_and_rerun_when_input_changes(spark, tmp_path):
    source = tmp_path / "input.csv"
    calls = []
    failing_stages = {"second"}
    source.write_text("a")

    def make_stage(name, upstream=None):
        def run(_input, _output_dir):
            calls.append(name)
            if name in failing_stages:
                raise InterruptedError
            return {"ran": name}

        return Stage(name, run, upstream)

    def run_pipeline(**options):
        calls.clear()
        stages = [
            make_stage("first"),
            make_stage("second", "first"),
            make_stage("third", "second"),
        ]
        run_stages(spark, stages, source, tmp_path / "out", **options)
        return calls

    with pytest.raises(InterruptedError):
        run_pipeline()
    with pytest.raises(UpstreamIncompleteError):
        run_pipeline(only="third")
    failing_stages.clear()
    assert run_pipeline() == ["second", "third"]
    assert run_pipeline() == []
    assert run_pipeline(only="second") == ["second"]
    assert run_pipeline() == ["third"]
    assert run_pipeline(resume=False) == ["first", "second", "third"]
    source.write_text("changed")
    assert run_pipeline() == ["first", "second", "third"]


def test_standard_pipeline_is_reproducible(spark, log_file, tmp_path):
    first_df = chains.run_standard_pipeline(spark, log_file, tmp_path, trees=5).table
    metrics = first_df.first()
    assert (metrics.questions, metrics.test_questions) == (
        90,
        18,
    ) and metrics.accuracy > 0.7
    assert (
        metrics.clean_rows
        == load(spark, tmp_path / "clean/cleaned").count()
        < metrics.raw_rows
    )
    chains.run_standard_pipeline(spark, log_file, tmp_path, only="features", trees=5)
    assert_same_rows(
        chains.run_standard_pipeline(spark, log_file, tmp_path, trees=5).table, first_df
    )


def test_session_runs_from_dict_settings(spark, log_file, tmp_path):
    steps = [
        {"step": "project", "rename": {"timestamp": "timestamp_ms"}},
        *REPAIR_RECIPE,
    ]
    result = chains.run_session(
        spark,
        log_file,
        tmp_path,
        steps,
        feature_settings={"target": "time", "classes": 2, "derived": ["time_range"]},
        training_settings={
            "features": ["median_time"],
            "models": FAST_TREE_MODELS,
            "folds": 2,
        },
    )
    models_pdf = result.table.toPandas()
    assert (
        set(models_pdf.model_name) == set(FAST_TREE_MODELS)
        and models_pdf.is_best.sum() == 1
    )
    assert models_pdf.accuracy.min() > 0.8
    assert (
        load(spark, tmp_path / "features/features").count()
        == models_pdf.questions[0]
        == 90
    )


def test_session_trains_concurrently_with_feature_report(
    spark, log_file, tmp_path, monkeypatch
):
    training_started = threading.Event()
    original_describe = features.describe_features
    original_compare = training.run_model_comparison

    def wait_and_describe(*args):
        assert training_started.wait(30), "training waits for the report"
        return original_describe(*args)

    def signal_and_compare(*args):
        training_started.set()
        return original_compare(*args)

    monkeypatch.setattr(features, "describe_features", wait_and_describe)
    monkeypatch.setattr(training, "run_model_comparison", signal_and_compare)
    result = chains.run_session(
        spark,
        log_file,
        tmp_path,
        [{"step": "elapsed_to_seconds", "divisor": 1000}],
        feature_settings={"statistics": ["attempts", "avg_time"], "derived": []},
        training_settings={"models": {"decision_tree": {"depth": 1}}, "folds": 2},
    )
    assert (
        result.report["features"]["questions"] == result.table.first().questions == 90
    )
    assert result.report["clean"]["steps"][0]["after"]["missing_cells"] == 0
    for stage, report in result.report.items():
        assert json.loads((tmp_path / stage / "report.json").read_text()) == report


def test_background_report_error_fails_job(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), background_publishing(spark):
        publish(spark.range(1), tmp_path, {}, {"share": lambda: 1 / 0})
    assert not (tmp_path / "report.json").exists()
    assert publish(spark.range(1), tmp_path, {}, {"share": lambda: 1}).report == {
        "share": 1
    }


def test_pipeline_does_not_fit_forest_on_driver_for_large_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        RandomForestClassifier, "_fit", lambda *_: pytest.fail("on the driver")
    )
    # Synthetic log of 5,400 questions with one answer each; elapsed time rises with question ID.
    log_df = spark.range(5400).selectExpr(
        *[f"id AS {name}" for name in ("row_id", "timestamp_ms", "solving_id")],
        "concat('q', id) AS question_id",
        "'a' AS user_answer",
        "1000 + id AS elapsed_time",
        "'u1' AS user_id",
    )
    log_df.write.parquet(source := str(tmp_path / "log.parquet"))
    metrics = chains.run_standard_pipeline(
        spark, source, tmp_path / "out", trees=5
    ).table.first()
    assert (metrics.questions, metrics.test_questions) == (
        5346,
        1070,
    ) and metrics.accuracy > 0.6
