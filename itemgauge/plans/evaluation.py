"""Compare classifiers using a table of their predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from itemgauge.ml.evaluation import MODEL, compare_models, metrics_long
from itemgauge.operators.conversions import project
from itemgauge.plans.results import JobResult, publish
from itemgauge.sources.tables import Source, load


def run_prediction_comparison(
    spark: SparkSession,
    source: Source,
    output: str,
    order_by: str = "prediction_id",
    model: str = MODEL,
    actual: str = "actual_class",
    predicted: str = "predicted_class",
) -> JobResult:
    """Export weighted metrics per model in wide and long format; report the best models.

    ``model``, ``actual`` and ``predicted`` are column names in ``source``. If either of the last
    two is missing, a column literally named ``actual`` or ``predicted`` is used as a fallback.
    """
    aliases = {"actual": actual, "predicted": predicted}
    predictions_df = load(spark, source, aliases=aliases, order_column=order_by)
    column_mapping = {model: MODEL, actual: "actual", predicted: "predicted"}
    comparison = compare_models(
        project(predictions_df, [order_by, *column_mapping], rename=column_mapping),
        order_by,
    )
    exports = {"comparison": comparison, "metrics": metrics_long(comparison)}
    flags = ("best_by_f1", "best_by_accuracy")
    return publish(
        comparison,
        output,
        exports,
        {f: partial(_get_best_model_name, comparison, f) for f in flags},
    )


def _get_best_model_name(comparison: DataFrame, flag: str) -> str | None:
    row = comparison.filter(flag).first()
    return row[MODEL] if row else None
