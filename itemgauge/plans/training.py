"""Classifier training and evaluation jobs. Features are read from Parquet or CSV with a header."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.concurrency import run_concurrently
from itemgauge.ml import evaluation, learners, preparation, splits, trials
from itemgauge.ml.evaluation import MODEL
from itemgauge.ml.learners import Models
from itemgauge.ml.models import FittedModel, Problem, fit_classifiers
from itemgauge.ml.trials import Holdout, Trial
from itemgauge.operators.difficulty import (
    CLASS_COLUMN,
    CLASS_NAMES,
    SCORE_COLUMN,
    add_quantile_classes,
)
from itemgauge.operators.filters import drop_missing
from itemgauge.operators.profiling import describe
from itemgauge.plans.results import JobResult, publish, records
from itemgauge.schemas import QUESTION_FEATURES
from itemgauge.scratch import materialize
from itemgauge.sources.tables import Source, load

# Both feature sets leak the target: mean time is half of the difficulty score, and median plus skew
# equals the mean. They measure how well timing alone recovers the class, not how well a model
# generalises to unseen questions.
TERTILE_FEATURES = ("attempts", "avg_time", "time_std")
SHAPE_FEATURES = (
    "attempts",
    "log_attempts",
    "median_time",
    "time_std",
    "time_skew",
    "relative_time_variance",
)

DEFAULT_FEATURE_COUNT = 5


@dataclass(frozen=True)
class TrainingSettings:
    """Model and feature configuration for training difficulty classifiers.

    Attributes:
        features: Feature columns. Defaults to the first five numeric columns without target leakage.
        models: Hyperparameters keyed by name from ``learners.CLASSIFIERS``. Ties go to the first.
        scale: Whether to standardise the features using training set statistics.
        test_share: The fraction of rows held out for testing.
        folds: The number of cross-validation folds.
    """

    features: Sequence[str] | None = None
    models: Models = field(
        default_factory=lambda: {"random_forest": {}, "logistic_regression": {}}
    )
    scale: bool = True
    test_share: float = splits.TEST_SHARE
    folds: int = splits.FOLDS

    def __post_init__(self) -> None:
        learners.configure(self.models)
        if self.features is not None:
            preparation.validate_features(self.features)

    def problem(self, df: DataFrame) -> Problem:
        """Resolve and validate the feature columns for ``df`` and return the ``Problem``."""
        features = (
            self.features
            or preparation.get_leakage_free_features(df)[:DEFAULT_FEATURE_COUNT]
        )
        preparation.validate_features(features)
        return Problem(features, scale=self.scale)

    def holdout(self, df: DataFrame) -> Holdout:
        """Split ``df`` into training and test sets."""
        return Holdout.of(df, self.problem(df), self.test_share)

    def fit_only_model(self, df: DataFrame) -> FittedModel:
        """Fit the single configured model on all of ``df``."""
        if len(self.models) != 1:
            raise ValueError(
                f"this job takes exactly one model, not {list(self.models)}"
            )
        fitted_models = fit_classifiers(
            df, self.problem(df), learners.configure(self.models)
        )
        return next(iter(fitted_models.values()))


ALL_CLASSIFIERS = TrainingSettings(models={name: {} for name in learners.CLASSIFIERS})
PROBABILISTIC = TrainingSettings(
    models={"logistic_regression": {}, "random_forest": {}, "gradient_boosting": {}}
)

_SLOW_BOOSTING = {"stages": 200, "rate": 0.05, "depth": 3}
EASY_OR_HARD = TrainingSettings(
    features=SHAPE_FEATURES,
    models={
        "logistic_regression": {},
        "random_forest": {"trees": 300, "depth": 8, "min_leaf": 10},
        "gradient_boosting": _SLOW_BOOSTING,
    },
    scale=False,
)
BOOSTED_EASY_OR_HARD = replace(
    EASY_OR_HARD, models={"gradient_boosting": _SLOW_BOOSTING}
)


def run_matrix_preparation(
    spark: SparkSession, source: Source, settings: TrainingSettings = ALL_CLASSIFIERS
) -> JobResult:
    """Build the classifier input: encoded labels, train/test split and preprocessed features."""
    holdout = settings.holdout(load(spark, source, QUESTION_FEATURES))
    problem = holdout.problem
    labels = list(holdout.sizes)
    preprocessor = preparation.fit_preprocessing(
        holdout.train, problem.features, problem.scale
    )
    preprocessed_df = preprocessor.transform(holdout.cases)
    matrix_df = preprocessed_df.select(
        problem.key,
        CLASS_COLUMN,
        preparation.label_code(F.col(CLASS_COLUMN), labels).alias("label_code"),
        "split",
        *[
            F.col(preparation.preprocessed_column_name(name)).alias(name)
            for name in problem.features
        ],
    )
    report = {
        "label_codes": {label: code for code, label in enumerate(labels)},
        "train_class_sizes": holdout.train_sizes,
    }
    return JobResult(matrix_df, report)


def run_tertile_forest(
    spark: SparkSession, source: Source, trees: int = 200
) -> JobResult:
    """Predict question difficulty tertiles (0 to 2) with a random forest; report test accuracy."""
    scored_df = drop_missing(load(spark, source, QUESTION_FEATURES), [SCORE_COLUMN])
    problem = Problem(TERTILE_FEATURES, target="tertile")
    labelled_df = add_quantile_classes(scored_df, [0, 1, 2], into=problem.target)
    classifiers = learners.configure({"random_forest": {"trees": trees}})
    trial = trials.run_trial(Holdout.of(labelled_df, problem), classifiers)

    is_correct = (F.col("actual") == F.col("predicted")).cast("double")
    accuracy, test_count = trial.test_predictions.agg(
        F.avg(is_correct), F.count("*")
    ).first()
    output_df = trial.predictions.select(
        problem.key,
        "split",
        F.col("actual").cast("int"),
        F.col("predicted").cast("int"),
        F.lit(accuracy).cast("double").alias("accuracy"),
    )
    report = {
        "accuracy": accuracy,
        "features": list(TERTILE_FEATURES),
        "test_questions": test_count,
    }
    return JobResult(output_df, report)


def run_model_selection(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: TrainingSettings = EASY_OR_HARD,
) -> JobResult:
    """Fit several classifiers, and save the one with the best test F1 in ``output/model``.

    The best model is also cross-validated on the full dataset, and its feature importances are
    reported. The output table has every model's prediction for every sample.
    """
    holdout = settings.holdout(load(spark, source, QUESTION_FEATURES))
    features_df = holdout.cases
    problem = holdout.problem
    candidates = learners.configure(settings.models)
    trial = trials.run_trial(holdout, candidates)
    best_name = trial.best("f1")
    best_candidate = {best_name: candidates[best_name]}
    out_of_fold_df, _ = run_concurrently(
        spark,
        [
            partial(
                trials.predict_out_of_fold,
                features_df,
                problem,
                best_candidate,
                settings.folds,
            ),
            partial(trial.models[best_name].save, spark, f"{output}/model"),
        ],
    )

    fold_f1_df = trials.fold_scores(out_of_fold_df, "f1")
    test_predictions_df = trial.test_predictions
    report = {
        "best_model": best_name,
        "labels": trial.models[best_name].labels,
        "importances": trial.models[best_name].importances(),
        "models": partial(records, trial.comparison),
        "classes": partial(
            records, evaluation.classification_report(test_predictions_df)
        ),
        "fold_f1": partial(records, fold_f1_df),
        "cross_validated_f1": partial(records, trials.summarize_folds(fold_f1_df)),
        "confusion_matrix": partial(
            records,
            evaluation.confusion_matrix(
                test_predictions_df.filter(F.col(MODEL) == best_name)
            ),
        ),
        **_build_common_report_metrics(holdout, trial),
    }
    output_df = _with_model_metrics(
        trial, trial.comparison.select(MODEL, "f1"), best_name
    )
    return publish(output_df, output, {"comparison": trial.comparison}, report)


def run_model_comparison(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: TrainingSettings = ALL_CLASSIFIERS,
) -> JobResult:
    """Evaluate each classifier, cross-validate it on the training set, and export the results.

    ``output/results`` has one row per model; the best is the one with the highest test accuracy.
    The output table has every model's prediction for every sample.
    """
    holdout = settings.holdout(load(spark, source, QUESTION_FEATURES))
    train_df, problem = holdout.train, holdout.problem
    candidates = learners.configure(settings.models)
    trial, out_of_fold_df = run_concurrently(
        spark,
        [
            partial(trials.run_trial, holdout, candidates),
            partial(
                trials.predict_out_of_fold,
                train_df,
                problem,
                candidates,
                settings.folds,
            ),
        ],
    )
    cv_metrics_df = trials.summarize_folds(
        trials.fold_scores(out_of_fold_df, "accuracy")
    )
    test_metrics_df = trial.comparison.select(MODEL, *evaluation.METRICS)
    results_df = materialize(test_metrics_df.join(cv_metrics_df, MODEL, "left"))

    best_name = trial.best("accuracy")
    importances = {name: model.importances() for name, model in trial.models.items()}
    report = {
        "best_model": best_name,
        "features": list(problem.features),
        "models": partial(records, results_df),
        "confusion_matrices": partial(
            records, evaluation.confusion_matrix(trial.test_predictions)
        ),
        "importances": {name: scores for name, scores in importances.items() if scores},
        **_build_common_report_metrics(holdout, trial),
    }
    metrics_df = results_df.select(MODEL, "accuracy", "cv_mean", "cv_std")
    output_df = _with_model_metrics(trial, metrics_df, best_name)
    return publish(output_df, output, {"results": results_df}, report)


def run_auc_report(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: TrainingSettings = PROBABILISTIC,
    classes: Sequence[str] = CLASS_NAMES[:3],
) -> JobResult:
    """Predict class probabilities with each classifier, and report test accuracy, F1 and ROC-AUC.

    The output table has one row per model and sample. For each of ``classes`` it has the predicted
    probability (e.g. ``p_easy``) and the model's ROC-AUC on the test set (e.g. ``auc_easy``).
    """
    holdout = settings.holdout(load(spark, source, QUESTION_FEATURES))
    all_classes_holdout = replace(
        holdout, sizes=dict.fromkeys(classes, 0) | holdout.sizes
    )
    trial = trials.run_trial(all_classes_holdout, learners.configure(settings.models))
    suffixes = {label: label.lower().replace(" ", "_") for label in classes}
    auc_exprs = {
        f"auc_{suffix}": F.max(F.when(F.col("label") == label, F.col("auc")))
        for label, suffix in suffixes.items()
    }
    auc_df = (
        trial.test_auc()
        .groupBy(MODEL)
        .agg(*[expr.alias(name) for name, expr in auc_exprs.items()])
    )
    metrics_df = evaluation.weighted_metrics(trial.test_predictions)
    results_df = materialize(auc_df.join(metrics_df, MODEL, "left"))

    prob_cols = [
        F.col(trial.chances[label]).alias(f"p_{suffix}")
        for label, suffix in suffixes.items()
    ]
    output_df = trial.predictions.join(F.broadcast(results_df), MODEL, "left")
    output_df = output_df.select(
        MODEL, holdout.problem.key, "split", "actual", *prob_cols, *auc_exprs
    )
    return publish(
        output_df,
        output,
        {"results": results_df},
        {"models": partial(records, results_df)},
    )


def run_cross_validation(
    spark: SparkSession,
    source: Source,
    settings: TrainingSettings = BOOSTED_EASY_OR_HARD,
) -> JobResult:
    """Return out-of-fold predictions with per-fold weighted F1 and its mean and std per model."""
    features_df = load(spark, source, QUESTION_FEATURES)
    out_of_fold_df = trials.predict_out_of_fold(
        features_df,
        settings.problem(features_df),
        learners.configure(settings.models),
        settings.folds,
    )
    f1_df = trials.fold_scores(out_of_fold_df, "f1")
    folds_df = f1_df.join(trials.summarize_folds(f1_df), MODEL).withColumnRenamed(
        "score", "fold_f1"
    )
    folds_df = materialize(folds_df)
    output_df = out_of_fold_df.join(F.broadcast(folds_df), [MODEL, "fold"], "left")
    output_df = output_df.select(
        *out_of_fold_df.columns, "fold_f1", "cv_mean", "cv_std"
    )
    return JobResult(output_df, {"folds": records(folds_df)})


def _build_common_report_metrics(holdout: Holdout, trial: Trial) -> dict[str, Any]:
    """Build lazy report entries for feature statistics and each model's test AUC per class."""
    return {
        "feature_statistics": lambda: records(
            describe(holdout.cases, holdout.problem.features)
        ),
        "auc": lambda: records(trial.test_auc()) if trial.chances else [],
    }


def _with_model_metrics(
    trial: Trial, metrics_df: DataFrame, best_name: str
) -> DataFrame:
    predictions_df = trial.predictions.drop(*trial.chances.values())
    joined_df = predictions_df.join(F.broadcast(metrics_df), MODEL, "left")
    return joined_df.withColumn("is_best", F.col(MODEL) == best_name)
