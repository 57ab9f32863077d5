"""Out-of-sample classifier evaluation: holdout validation and k-fold cross-validation."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemgauge.concurrency import run_concurrently
from itemgauge.functions.columns import col_by_name
from itemgauge.ml.evaluation import MODEL, compare_models, roc_auc, weighted_metrics
from itemgauge.ml.learners import Learner
from itemgauge.ml.models import FittedModel, Problem, fit_classifiers
from itemgauge.ml.preparation import class_sizes
from itemgauge.ml.splits import (
    FOLDS,
    TEST_SHARE,
    assign_folds,
    split_holdout,
    training_sizes,
)
from itemgauge.scratch import materialize


@dataclass(frozen=True)
class Holdout:
    """A dataset with a stratified ``split`` column, plus overall and training class counts."""

    problem: Problem
    cases: DataFrame
    sizes: dict[str, int]
    train_sizes: dict[str, int]

    @classmethod
    def of(
        cls, cases: DataFrame, problem: Problem, test_share: float = TEST_SHARE
    ) -> "Holdout":
        """Create a stratified split that holds out ``test_share`` of the labelled rows."""
        class_counts = class_sizes(cases, problem.target)
        split_df = split_holdout(
            cases, problem.key, problem.target, test_share, sizes=class_counts
        )
        return cls(
            problem, split_df, class_counts, training_sizes(class_counts, test_share)
        )

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.cases.filter(F.col("split") == "train")


@dataclass(frozen=True)
class Trial:
    """Models fitted on the training set, with their predictions for the full dataset.

    ``chances`` maps each class label to its probability column in ``predictions``.
    """

    models: dict[str, FittedModel]
    predictions: DataFrame
    chances: dict[str, str]

    @property
    def test_predictions(self) -> DataFrame:
        """The predictions for the test set."""
        return self.predictions.filter(F.col("split") == "test")

    @cached_property
    def comparison(self) -> DataFrame:
        """Each model's weighted metrics on the test set."""
        model_order = F.array_position(F.lit(list(self.models)), F.col(MODEL))
        return compare_models(
            self.test_predictions.withColumn("listed", model_order), order_by="listed"
        )

    def test_auc(self) -> DataFrame:
        """Compute the test-set ROC AUC for each model and class."""
        return roc_auc(self.test_predictions, self.chances)

    def best(self, metric: str) -> str:
        """Return the name of the best model by test ``f1`` or ``accuracy``; ties go to the first."""
        best_row = self.comparison.filter(f"best_by_{metric}").first()
        return best_row[MODEL] if best_row else next(iter(self.models))


def run_trial(holdout: Holdout, learners: Mapping[str, Learner]) -> Trial:
    """Fit on the training set, then predict labels and class probabilities for all rows."""
    models = fit_classifiers(
        holdout.train, holdout.problem, learners, holdout.train_sizes
    )
    column_by_label = {
        label: f"chance_{index}" for index, label in enumerate(holdout.sizes)
    }
    label_by_column = {column: label for label, column in column_by_label.items()}
    predictions = _predict(
        holdout.cases, holdout.problem, models, "split", label_by_column
    )
    return Trial(models, predictions, column_by_label)


def predict_out_of_fold(
    cases: DataFrame,
    problem: Problem,
    learners: Mapping[str, Learner],
    folds: int = FOLDS,
) -> DataFrame:
    """Predict each fold with preprocessing and models fitted on the other folds only."""
    folds_df = materialize(assign_folds(cases, problem.target, problem.key, folds))

    def predict_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        models = fit_classifiers(folds_df.filter(~is_held_out), problem, learners)
        return _predict(folds_df.filter(is_held_out), problem, models, "fold", {})

    actions = [partial(predict_fold, fold) for fold in range(1, folds + 1)]
    return reduce(DataFrame.union, run_concurrently(cases.sparkSession, actions))


def fold_scores(predictions: DataFrame, metric: str) -> DataFrame:
    """Compute the weighted ``metric`` as ``score`` for each model and fold."""
    metrics = weighted_metrics(predictions, [MODEL, "fold"])
    return metrics.select(MODEL, "fold", F.col(metric).alias("score"))


def summarize_folds(scores: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of each model's ``fold_scores``."""
    agg_exprs = [F.avg("score").alias("cv_mean"), F.stddev_pop("score").alias("cv_std")]
    return scores.groupBy(MODEL).agg(*agg_exprs)


def _predict(
    cases: DataFrame,
    problem: Problem,
    models: Mapping[str, FittedModel],
    passthrough_column: str,
    label_by_column: Mapping[str, str],
) -> DataFrame:
    def materialize_predictions(name: str) -> DataFrame:
        actual = col_by_name(problem.target).cast("string").alias("actual")
        columns = [
            F.lit(name).alias(MODEL),
            col_by_name(problem.key),
            passthrough_column,
            actual,
            "predicted",
        ]
        return materialize(
            models[name]
            .predict(cases, chances=label_by_column)
            .select(*columns, *label_by_column)
        )

    # Run one job per model: a single union job would ship every model to every task.
    prediction_dfs = run_concurrently(
        cases.sparkSession, [partial(materialize_predictions, name) for name in models]
    )
    return reduce(DataFrame.union, prediction_dfs)
