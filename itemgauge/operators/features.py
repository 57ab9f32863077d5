"""Model features per question, per exam and per answer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemgauge.choices import require_choice
from itemgauge.functions.columns import double_or_null
from itemgauge.functions.numbers import stable_mean, stable_std
from itemgauge.operators.filters import drop_missing, keep_range
from itemgauge.operators.ordering import add_group_row_number
from itemgauge.operators.quantiles import Quantile, median, summarize
from itemgauge.operators.voting import (
    ANSWER_KEY_COLUMN,
    mark_correct,
    compute_majority_vote,
)
from itemgauge.schemas import (
    INTERACTION_FEATURES,
    ROW_ID,
    SECONDS,
    require_columns,
    require_numeric,
)

STATISTICS = ("attempts", "avg_time", "median_time", "time_std", "min_time", "max_time")

_TIME_AGGREGATES = {
    "avg_time": stable_mean,
    "time_std": stable_std,
    "min_time": F.min,
    "max_time": F.max,
}

# Maps each derived feature to its input statistics and formula.
DERIVED_FEATURES = {
    "time_range": (
        ("max_time", "min_time"),
        lambda max_time, min_time: max_time - min_time,
    ),
    "log_attempts": (("attempts",), F.log1p),
    "time_skew": (
        ("avg_time", "median_time"),
        lambda avg_time, median_time: avg_time - median_time,
    ),
    "relative_time_variance": (("time_std", "avg_time"), F.try_divide),
}


def question_statistics(
    answers: DataFrame, statistics: Sequence[str] = STATISTICS, ties: str = "smallest"
) -> DataFrame:
    """Return the ``compute_majority_vote`` columns and the requested ``statistics`` per question.

    ``attempts`` counts rows with a non-null user. The other statistics cover finite response times
    in seconds and use the sample standard deviation. The success rate comes directly from the
    majority vote, which avoids joining the answers to the answer key.
    """
    votes = compute_majority_vote(answers, ties)
    aggregates = {name: _build_aggregate(answers, name) for name in statistics}
    if not aggregates:
        return votes
    # Both sides are already partitioned by question, so a sort-merge join needs no extra shuffle.
    return votes.join(
        summarize(answers, ["question_id"], aggregates).hint("merge"), "question_id"
    )


def _build_aggregate(answers: DataFrame, name: str) -> Column | Quantile:
    require_choice("statistic", name, STATISTICS)
    if name == "attempts":
        require_columns(answers, ["user_id"])
        return F.count("user_id")
    require_numeric(answers, [SECONDS])
    if name == "median_time":
        return median(SECONDS)
    return _TIME_AGGREGATES[name](double_or_null(answers, SECONDS))


def exam_statistics(sittings: DataFrame) -> DataFrame:
    """Return the scored sitting count, mean score (``success_rate``) and mean minutes per exam.

    Scores outside 0 to 100 are sentinel values, so those sittings are excluded as unscored.
    """
    require_numeric(sittings, ["score_pct", "minutes_spent"])
    aggregates = {
        "sittings": F.count("*"),
        "success_rate": stable_mean(F.col("score_pct")) / 100,
        "avg_time": stable_mean(double_or_null(sittings, "minutes_spent")),
    }
    return summarize(
        keep_range(sittings, "score_pct", 0, 100), ["exam_code"], aggregates
    )


def add_derived_features(
    questions: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Add the named ``DERIVED_FEATURES``, by default all whose input columns are present.

    Division by a zero mean yields null.
    """
    if names is None:
        available = set(questions.columns)
        names = [
            name
            for name, (required, _) in DERIVED_FEATURES.items()
            if available >= set(required)
        ]
    derived = {}
    for name in names:
        require_choice("derived feature", name, DERIVED_FEATURES)
        inputs, formula = DERIVED_FEATURES[name]
        require_columns(questions, inputs)
        derived[name] = formula(*map(F.col, inputs))
    return questions.withColumns(derived)


def interaction_features(answers: DataFrame) -> DataFrame:
    """Build regression features for every answer with a non-null question and user.

    Question statistics use all rows for the question, and tied votes go to the answer seen first.
    ``attempt_order`` is the answer's position in the user's history, with null timestamps last.
    ``difficulty_proxy`` is the question's failure rate times its mean response time in seconds.
    """
    columns = [ROW_ID, "answered_at", "question_id", "user_answer", "user_id"]
    require_columns(answers, [*columns, SECONDS])
    answers = answers.select(*columns, double_or_null(answers, SECONDS).alias(SECONDS))
    question_stats = question_statistics(
        answers, ["avg_time"], ties="first_seen"
    ).select(
        "question_id",
        ANSWER_KEY_COLUMN,
        F.col("success_rate").alias("question_success_rate"),
        F.col("avg_time").alias("avg_time_per_question"),
    )
    graded_df = mark_correct(drop_missing(answers, ["user_id"]), question_stats)
    history_df = add_group_row_number(
        graded_df.drop("question_id", "user_answer", ANSWER_KEY_COLUMN),
        group_by=["user_id"],
        order_by=[F.asc_nulls_last("answered_at"), ROW_ID],
        name="attempt_order",
        group_measures={
            "user_accuracy": F.avg("is_correct"),
            "avg_user_time": stable_mean(F.col(SECONDS)),
        },
    )
    difficulty = (1 - F.col("question_success_rate")) * F.col("avg_time_per_question")
    return history_df.withColumn("difficulty_proxy", difficulty).select(
        INTERACTION_FEATURES.names
    )
