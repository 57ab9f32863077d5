"""Model explainability jobs: feature importances, class probabilities and boosting rounds."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from itemgauge.ml.adaboost import Stump
from itemgauge.ml.splits import split_holdout
from itemgauge.operators.difficulty import CLASS_COLUMN
from itemgauge.operators.filters import drop_missing
from itemgauge.plans.results import JobResult
from itemgauge.plans.training import BOOSTED_EASY_OR_HARD, TrainingSettings
from itemgauge.schemas import QUESTION_FEATURES
from itemgauge.sources.tables import Source, load

BASELINE_FEATURES = ("log_attempts", "median_time", "time_std", "time_skew")

_STUMP_SCHEMA = (
    "round_no int, feature string, threshold double, low_class string, high_class string, "
    "error double, alpha double"
)


def run_feature_importance(
    spark: SparkSession,
    source: Source,
    settings: TrainingSettings = BOOSTED_EASY_OR_HARD,
) -> JobResult:
    """Fit one tree model on the training split and rank the features by impurity reduction."""
    features_df = load(spark, source, QUESTION_FEATURES)
    problem = settings.problem(features_df)
    features_df = split_holdout(
        features_df, problem.key, problem.target, settings.test_share
    )
    importances = settings.fit_only_model(
        features_df.filter(F.col("split") == "train")
    ).importances()
    if importances is None:
        raise ValueError("only tree models have feature importances")
    ranked_rows = [
        (*entry, rank) for rank, entry in enumerate(importances.items(), start=1)
    ]
    importances_df = spark.createDataFrame(
        ranked_rows, "feature string, importance double, place int"
    )
    return JobResult(importances_df, {"importances": importances})


def run_logistic_baseline(spark: SparkSession, source: Source) -> JobResult:
    """Predict the probability of Hard for each Easy or Hard question with no missing features.

    The result is empty unless both classes are present.
    """
    settings = TrainingSettings(BASELINE_FEATURES, {"logistic_regression": {}})
    features_df = drop_missing(
        load(spark, source, QUESTION_FEATURES), BASELINE_FEATURES
    )
    model = settings.fit_only_model(features_df)
    predictions_df = model.predict(
        features_df.filter(F.lit(len(model.labels) > 1)), chances={"p_hard": "Hard"}
    )
    result_df = predictions_df.select(
        "question_id", F.col(CLASS_COLUMN).alias("actual"), "p_hard"
    )
    return JobResult(result_df, {"features": model.features, "labels": model.labels})


def run_stump_boosting(
    spark: SparkSession, source: Source, num_stumps: int = 100
) -> JobResult:
    """Fit AdaBoost on unscaled features and list each decision stump with its error and weight.

    Single-class input yields one zero-error stump that predicts that class on both branches.
    """
    settings = TrainingSettings(
        models={"adaboost": {"stumps": num_stumps}}, scale=False
    )
    model = settings.fit_only_model(load(spark, source, QUESTION_FEATURES))
    features, labels = model.features, model.labels
    constant_stump = Stump(
        feature=0, threshold=0.0, low_class=0, high_class=0, error=0.0, alpha=1.0
    )
    fitted_stumps = (
        model.core.stumps if len(labels) > 1 else [constant_stump] * len(labels)
    )
    rows = [
        (
            round_no,
            features[s.feature],
            s.threshold,
            labels[s.low_class],
            labels[s.high_class],
        )
        + (s.error, s.alpha)
        for round_no, s in enumerate(fitted_stumps, start=1)
    ]
    return JobResult(spark.createDataFrame(rows, _STUMP_SCHEMA), {"stumps": len(rows)})
