"""Jobs to train and save the final classifier and run batch inference on a new log."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from itemgauge.ml.models import FittedModel
from itemgauge.ml.preparation import class_sizes
from itemgauge.operators.voting import MIN_ANSWERS
from itemgauge.plans.features import summarize_raw_log
from itemgauge.plans.results import JobResult, publish
from itemgauge.plans.training import BOOSTED_EASY_OR_HARD, TrainingSettings
from itemgauge.schemas import QUESTION_FEATURES
from itemgauge.scratch import temporary_tables
from itemgauge.sources.tables import Source, load, load_raw_log, write_parquet


def run_final_training(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: TrainingSettings = BOOSTED_EASY_OR_HARD,
) -> JobResult:
    """Fit one classifier on the full dataset and save it, overwriting ``output/model``."""
    features_df = load(spark, source, QUESTION_FEATURES)
    model = settings.fit_only_model(features_df)
    model.save(spark, f"{output}/model")
    report = {
        "features": model.features,
        "labels": model.labels,
        "importances": model.importances,
    }
    return publish(model.predict(features_df), output, {}, report)


@temporary_tables()
def run_scoring(
    spark: SparkSession,
    source: Source,
    output: str,
    model: str,
    min_answers: int = MIN_ANSWERS,
) -> JobResult:
    """Clean a raw log and apply the saved ``model`` to questions with at least ``min_answers``.

    Predictions are written to ``output/predictions`` as Parquet. No training data is needed.
    """
    classifier = FittedModel.load(spark, model)
    questions_df = summarize_raw_log(load_raw_log(spark, source))
    questions_df = questions_df.filter(F.col("answers") >= min_answers)
    features_df = questions_df.select("question_id", *classifier.features)
    predictions_df = classifier.predict(features_df, chances={"p_hard": "Hard"})
    saved_df = write_parquet(predictions_df, f"{output}/predictions")
    report = {"predicted_class_sizes": class_sizes(saved_df, "predicted")}
    return publish(saved_df, output, {}, report)
