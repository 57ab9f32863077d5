"""Preprocessing for model training: feature selection, label encoding, imputation and scaling."""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemgauge.functions.columns import double_or_null, col_by_name, quote_identifier
from itemgauge.operators.difficulty import is_constant
from itemgauge.operators.quantiles import median, summarize
from itemgauge.schemas import numeric_columns, require_columns, require_numeric
from itemgauge.scratch import checkpoint

# Ids and the columns that define difficulty. Using them as features would leak the target.
ID_COLUMNS = ("question_id", "user_id", "row_id")
TARGET_COLUMNS = (
    "success_rate",
    "avg_time",
    "success_z",
    "time_z",
    "difficulty",
    "difficulty_class",
)

MAX_CLASSES = 100

_SCALING_DIGITS = 11

# Training makes hundreds of short passes, so small matrices use a few partitions sized by
# _SMALL_PARTITION_ROWS. Only very large ones grow their partitions to _LARGE_PARTITION_ROWS.
_SMALL_PARTITION_ROWS = 32_768
_LARGE_PARTITION_ROWS = 2_000_000
_MAX_SMALL_PARTITIONS = 64


def get_leakage_free_features(df: DataFrame) -> list[str]:
    """Return the numeric columns that are neither id nor target columns, in schema order."""
    return [
        name for name in numeric_columns(df) if name not in ID_COLUMNS + TARGET_COLUMNS
    ]


def validate_features(features: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``features`` is empty or contains an id or target column."""
    leaky_features = [name for name in features if name in ID_COLUMNS + TARGET_COLUMNS]
    if leaky_features:
        raise ValueError(
            f"ids and columns that define the target cannot be features: {leaky_features}"
        )
    if not features:
        raise ValueError("choose at least one feature")


def class_sizes(cases: DataFrame, label: str) -> dict[str, int]:
    """Return the row count per class, keyed by the label as a string, in alphabetical order."""
    require_columns(cases, [label])
    counts_df = (
        cases.groupBy(col_by_name(label).cast("string").alias("label")).count().dropna()
    )
    sizes = dict(counts_df.orderBy("label").limit(MAX_CLASSES + 1).collect())
    if len(sizes) > MAX_CLASSES:
        raise ValueError(
            f"{label} has more than {MAX_CLASSES} classes; is it really a label?"
        )
    return sizes


def label_code(label: Column, labels: Sequence[str]) -> Column:
    """Encode ``label`` as its zero-based index in ``labels``, or null if it is not found."""
    position = F.array_position(_label_array(labels), label.cast("string"))
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def decode_label(code: Column, labels: Sequence[str]) -> Column:
    """Map an index back to its label; the inverse of ``label_code``."""
    return F.get(_label_array(labels), code.cast("int"))


def preprocessed_column_name(feature: str) -> str:
    """Return the name of the ``fit_preprocessing`` output column for ``feature``."""
    return f"{feature}_prepared"


def fit_preprocessing(
    train_df: DataFrame, features: Sequence[str], scale: bool
) -> PipelineModel:
    """Fit a pipeline that imputes, optionally standardizes, and assembles ``features``.

    All statistics come from ``train_df`` only. Missing values are imputed with the median. Scaling
    subtracts the mean of the imputed values and divides by their population standard deviation, or
    by 1 if they are constant. Spark's ``Imputer`` and ``StandardScaler`` are avoided because they
    use an approximate median and the sample standard deviation.
    """
    require_numeric(train_df, features)
    medians = summarize(train_df, [], {name: median(name) for name in features}).first()
    fill_values = [0.0 if value is None else value for value in medians]
    moments = [(0.0, 1.0)] * len(features)
    if scale:
        imputed_cols = [
            F.coalesce(double_or_null(train_df, n), F.lit(fill_value))
            for n, fill_value in zip(features, fill_values)
        ]
        moments = train_df.agg(
            *[F.array(F.avg(v), F.stddev_pop(v)) for v in imputed_cols]
        ).first()

    select_exprs = []
    for name, fill_value, (mean, stddev) in zip(features, fill_values, moments):
        value = f"double({quote_identifier(name)})"
        imputed_expr = f"if(abs({value}) < double('inf'), {value}, {fill_value!r}D)"
        centre, divisor = _round_scaling_params(mean, stddev)
        scaled_expr = f"({imputed_expr} - {centre!r}D) / {divisor!r}D"
        select_exprs.append(
            f"{scaled_expr} AS {quote_identifier(preprocessed_column_name(name))}"
        )
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
            ),
            VectorAssembler(
                inputCols=list(map(preprocessed_column_name, features)),
                outputCol="features",
            ),
        ]
    )


def build_training_matrix(
    preprocessed_df: DataFrame, key: str, label: Column, n_rows: int
) -> DataFrame:
    """Return ``features`` and ``label``, checkpointed with deterministic partitioning and order.

    Tree learners draw random numbers per partition and row, so training is reproducible only if
    every row has the same partition and position on each run.
    """
    n_small_partitions = 2 ** math.ceil(
        math.log2(max(2, n_rows / _SMALL_PARTITION_ROWS))
    )
    n_partitions = max(
        min(n_small_partitions, _MAX_SMALL_PARTITIONS),
        math.ceil(n_rows / _LARGE_PARTITION_ROWS),
    )
    partitioned_df = preprocessed_df.repartition(
        n_partitions, col_by_name(key)
    ).sortWithinPartitions(col_by_name(key))
    return checkpoint(
        partitioned_df.select("features", label.cast("double").alias("label"))
    )


def _round_scaling_params(
    mean: float | None, stddev: float | None
) -> tuple[float, float]:
    if is_constant(mean, stddev):
        return mean or 0.0, 1.0
    # The last digits depend on floating-point summation order. Round them off so that a value
    # exactly on a tree's split threshold falls on the same side in every run.
    decimals = _SCALING_DIGITS - math.ceil(math.log10(stddev))
    return round(mean, decimals), round(stddev, decimals)


def _label_array(labels: Sequence[str]) -> Column:
    return F.lit(list(labels)).cast("array<string>")
