"""Queries that evaluate predictions from external models."""

from pyspark.sql import DataFrame, SparkSession

from itemgauge.ml import evaluation
from itemgauge.ml.splits import assign_folds
from itemgauge.plans.evaluation import run_prediction_comparison
from itemgauge.queries import sql
from itemgauge.scratch import scratch_path
from itemgauge.sources.tables import read_table

_CLASS_COLUMN_MAP = {"actual_class": "actual", "predicted_class": "predicted"}
_REGRESSION_COLUMN_MAP = {"actual_score": "actual", "predicted_score": "predicted"}
_CLASS_PROBABILITY_COLUMNS = {"Easy": "p_easy", "Medium": "p_medium", "Hard": "p_hard"}

_PREDICTIONS = """(SELECT * FROM outside_predictions
    WHERE model_name IS NOT NULL AND actual_class IS NOT NULL AND predicted_class IS NOT NULL)"""
_LABELS = f"""(SELECT DISTINCT model_name, unnest([actual_class, predicted_class]) AS label
    FROM {_PREDICTIONS})"""
_CLASS_METRICS = f"""(
    SELECT *, if(hits = 0, 0, 2 * precision * recall / (precision + recall)) AS f1 FROM (
        SELECT model_name, label, min(prediction_id) AS first_id,
            count(*) FILTER (actual_class = label AND predicted_class = label) AS hits,
            count(*) FILTER (actual_class = label) AS support,
            hits / greatest(count(*) FILTER (predicted_class = label), 1) AS precision,
            hits / greatest(support, 1) AS recall
        FROM {_LABELS} JOIN {_PREDICTIONS} USING (model_name) GROUP BY model_name, label))"""


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outside_predictions").withColumnsRenamed(
        _CLASS_COLUMN_MAP
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including zero counts."""
    matrix_df = evaluation.confusion_matrix(_read_predictions(spark, data_dir))
    return matrix_df.withColumnsRenamed(
        {alias: original for original, alias in _CLASS_COLUMN_MAP.items()}
    )


CONFUSION_MATRIX_SQL = f"""
SELECT model_name, actual_class, predicted_class, count(prediction_id) AS cases
FROM {_LABELS} AS a(model_name, actual_class)
JOIN {_LABELS} AS p(model_name, predicted_class) USING (model_name)
LEFT JOIN {_PREDICTIONS} USING (model_name, actual_class, predicted_class)
GROUP BY ALL"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and its per-class, macro and weighted precision, recall and F1."""
    return evaluation.classification_report(_read_predictions(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS {_CLASS_METRICS}
SELECT model_name, 'class' AS kind, label, precision, recall, f1, support FROM classes
UNION ALL SELECT model_name, 'macro', '', avg(precision), avg(recall), avg(f1),
    sum(support)::BIGINT FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted', '', weighted_avg(precision, support),
    weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
    FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'accuracy', '', sum(hits) / sum(support) AS accuracy, accuracy,
    accuracy, sum(support)::BIGINT FROM classes GROUP BY model_name"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on weighted metrics, and flag the best by F1 and by accuracy."""
    predictions_df = read_table(spark, data_dir, "outside_predictions")
    return run_prediction_comparison(
        spark, predictions_df, scratch_path(spark, "comparison")
    ).table


MODEL_COMPARISON_SQL = f"""
SELECT * EXCLUDE (first_id),
    row_number() OVER (ORDER BY round(f1, 12) DESC, first_id) = 1 AS best_by_f1,
    row_number() OVER (ORDER BY accuracy DESC, first_id) = 1 AS best_by_accuracy
FROM (SELECT model_name, sum(support)::BIGINT AS cases, sum(hits) / sum(support) AS accuracy,
    weighted_avg(precision, support) AS precision, weighted_avg(recall, support) AS recall,
    weighted_avg(f1, support) AS f1, first_id
    FROM {_CLASS_METRICS} GROUP BY model_name, first_id)"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R-squared for each model's predicted scores."""
    predictions_df = read_table(spark, data_dir, "outside_predictions")
    return evaluation.regression_metrics(
        predictions_df.withColumnsRenamed(_REGRESSION_COLUMN_MAP)
    )


REGRESSION_METRICS_SQL = """
SELECT model_name, count(*) AS cases, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN min(actual_score) < max(actual_score)
        THEN 1 - avg(miss * miss) / var_pop(actual_score)
        WHEN count(*) > 1 THEN (mae = 0)::DOUBLE END AS r_squared
FROM (SELECT *, predicted_score - actual_score AS miss FROM outside_predictions)
WHERE model_name IS NOT NULL AND isfinite(actual_score) AND isfinite(predicted_score)
GROUP BY model_name"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC-AUC for each model and class."""
    return evaluation.roc_auc(
        _read_predictions(spark, data_dir), _CLASS_PROBABILITY_COLUMNS
    )


ROC_AUC_SQL = f"""
WITH scored AS (
    SELECT model_name, actual_class, unnest({list(_CLASS_PROBABILITY_COLUMNS)}) AS label,
        unnest([{", ".join(map(sql.finite_or_null, _CLASS_PROBABILITY_COLUMNS.values()))}]) AS score
    FROM outside_predictions WHERE model_name IS NOT NULL),
ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM (SELECT *, if(score IS NULL, NULL, actual_class = label) AS positive FROM scored)
    WINDOW w AS (PARTITION BY model_name, label, positive IS NULL ORDER BY score))
SELECT model_name, label, count(*) FILTER (positive) AS positives,
    count(*) FILTER (NOT positive) AS negatives,
    (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY model_name, label"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled rows to five stratified folds, without shuffling."""
    predictions_df = read_table(spark, data_dir, "outside_predictions")
    labels_df = predictions_df.select("prediction_id", "actual_class")
    return assign_folds(labels_df, "actual_class", "prediction_id")


STRATIFIED_FOLDS_SQL = """
WITH listed AS (
    SELECT prediction_id, actual_class, min(prediction_id) OVER (PARTITION BY actual_class) AS seen
    FROM outside_predictions WHERE actual_class IS NOT NULL),
dealt AS (
    SELECT *, (row_number() OVER (ORDER BY seen, prediction_id) - 1) % 5 + 1 AS card FROM listed)
SELECT unnest(list(prediction_id ORDER BY prediction_id)) AS prediction_id, actual_class,
    unnest(list(card ORDER BY card))::INT AS fold
FROM dealt GROUP BY actual_class"""
