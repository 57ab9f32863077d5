"""Question difficulty scoring and binning into difficulty classes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemgauge.functions.columns import double_or_null, col_by_name
from itemgauge.functions.numbers import count_edges_below
from itemgauge.operators.imputation import fill_median
from itemgauge.operators.ordering import add_row_number
from itemgauge.operators.quantiles import Quantile, compute_exact_quantiles, summarize
from itemgauge.schemas import require_numeric

SCORE_COLUMN = "difficulty"
CLASS_COLUMN = "difficulty_class"

# Class names in ascending order of difficulty; binning into k classes uses the first k.
CLASS_NAMES = ("Easy", "Medium", "Hard", "Very Hard", "Expert")

# Differences beyond this many digits are floating-point noise. They must not give a constant
# column nonzero variance or put equal scores in different classes.
_SIGNIFICANT_DIGITS = 13


def standardize(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add z-score columns, where ``columns`` maps each output name to its source column.

    Uses the population standard deviation. Constant columns score 0 and missing values stay null.
    """
    require_numeric(df, columns.values())
    values = {name: double_or_null(df, source) for name, source in columns.items()}
    moments = df.agg(
        *[F.array(F.avg(v), F.stddev_pop(v)) for v in values.values()]
    ).first()
    z_scores = {}
    for (name, value), (mean, stddev) in zip(values.items(), moments):
        if is_constant(mean, stddev):
            z_scores[name] = F.when(value.isNotNull(), 0.0)
        else:
            z_scores[name] = (value - mean) / stddev
    return df.withColumns(z_scores)


def is_constant(mean: float | None, stddev: float | None) -> bool:
    """Return whether a column with these moments is constant within floating-point tolerance."""
    return mean is None or stddev <= abs(mean) * 10**-_SIGNIFICANT_DIGITS


def score_composite(
    questions: DataFrame,
    success_weight: float = 1.0,
    time_weight: float = 1.0,
    fill_missing_time: bool = False,
) -> DataFrame:
    """Add ``success_z``, ``time_z`` and their weighted difference as the difficulty score.

    Longer times and lower success rates score higher. Questions without a time get a null score,
    unless ``fill_missing_time`` is set to impute the median time.
    """
    time_df = _with_time(questions, fill_missing_time)
    standardized_df = standardize(
        time_df, {"success_z": "success_rate", "time_z": "_time"}
    )
    score = time_weight * F.col("time_z") - success_weight * F.col("success_z")
    return standardized_df.withColumn(
        SCORE_COLUMN, F.round(score, _SIGNIFICANT_DIGITS)
    ).drop("_time")


def score_by_failures(questions: DataFrame) -> DataFrame:
    """Score by failure rate alone, for logs with unreliable durations."""
    require_numeric(questions, ["success_rate"])
    return questions.withColumn(SCORE_COLUMN, 1 - F.col("success_rate"))


def score_by_time(questions: DataFrame, fill_missing_time: bool = False) -> DataFrame:
    """Score by standardised mean time alone, which needs no answer key."""
    return standardize(
        _with_time(questions, fill_missing_time), {SCORE_COLUMN: "_time"}
    ).drop("_time")


def _with_time(questions: DataFrame, fill_missing: bool) -> DataFrame:
    require_numeric(questions, ["avg_time"])
    time_df = questions.withColumn("_time", F.col("avg_time"))
    return fill_median(time_df, ["_time"]) if fill_missing else time_df


def add_quantile_classes(
    df: DataFrame,
    classes: int | Sequence[str] | Sequence[int] = 3,
    column: str = SCORE_COLUMN,
    into: str = CLASS_COLUMN,
) -> DataFrame:
    """Bin ``column`` by exact quantiles, given either a class count or a list of labels.

    Values on a bin edge go to the lower class. Ties share a class, so some classes may be empty.
    """
    if isinstance(classes, int):
        if not 2 <= classes <= len(CLASS_NAMES):
            raise ValueError(
                f"give 2 to {len(CLASS_NAMES)} classes, or a list of labels"
            )
        classes = CLASS_NAMES[:classes]
    edges = compute_exact_quantiles(
        df, column, [i / len(classes) for i in range(1, len(classes))]
    )
    class_index = count_edges_below(double_or_null(df, column), edges)
    return df.withColumn(into, F.get(F.lit(list(classes)), class_index))


def add_threshold_classes(
    df: DataFrame, threshold: float = 1.0, column: str = SCORE_COLUMN
) -> DataFrame:
    """Label scores at or below ``threshold`` as Easy and all others, including nulls, as Hard."""
    require_numeric(df, [column])
    return df.withColumn(
        CLASS_COLUMN, F.when(col_by_name(column) <= threshold, "Easy").otherwise("Hard")
    )


def filter_extreme_classes(questions: DataFrame, num_classes: int = 3) -> DataFrame:
    """Keep the easiest and hardest of ``num_classes`` classes, without recomputing scores."""
    return questions.filter(
        F.col(CLASS_COLUMN).isin(CLASS_NAMES[0], CLASS_NAMES[num_classes - 1])
    )


def add_difficulty_rank(scored_df: DataFrame, key: str = "question_id") -> DataFrame:
    """Add ``place``, the 1-based rank by descending score, breaking ties by ``key``."""
    return add_row_number(scored_df, [F.desc(SCORE_COLUMN), key], "place")


def filter_very_hard(questions: DataFrame, quantile: float = 0.75) -> DataFrame:
    """Keep timed questions at or above ``quantile`` in both mean time and wrong answer count."""
    timed_df = questions.dropna(subset=["avg_time"])
    timed_df = timed_df.withColumn(
        "wrong_answers", F.col("answers") - F.col("top_votes")
    )
    criteria = ("avg_time", "wrong_answers")
    thresholds = summarize(
        timed_df, [], {name: Quantile(name, quantile) for name in criteria}
    ).first()
    for name in criteria:
        timed_df = timed_df.filter(F.col(name) >= F.lit(thresholds[name]))
    return timed_df
