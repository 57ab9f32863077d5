"""Feature jobs. Each reads cleaned answers and writes CSV with a header to its output directory."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.choices import require_choice
from itemgauge.ml.preparation import class_sizes
from itemgauge.operators import difficulty, features, voting
from itemgauge.operators.cleaning import clean_standard
from itemgauge.operators.profiling import describe
from itemgauge.plans.results import JobResult, publish, record, records
from itemgauge.schemas import QUESTION_FEATURES, ROW_ID
from itemgauge.scratch import materialize, materialize_result
from itemgauge.sources.tables import Source, load_answers

TARGETS = ("composite", "success", "time")

_NOISE = 1e-9


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for aggregating, scoring and classifying questions.

    Attributes:
        min_answers: Questions with fewer rows are dropped before standardization.
        statistics: Which of ``features.STATISTICS`` to compute.
        derived: Which of ``features.DERIVED_FEATURES`` to add; defaults to all computable ones.
        zero_lone_std: Use a standard deviation of 0 instead of null for fewer than two durations.
        target: Score by ``success`` rate, by mean ``time``, or by their ``composite``.
        success_weight, time_weight: The weights of the composite score.
        fill_missing_time: Impute missing question times with the median, for scoring only.
        classes: The number of quantile classes, or ``None`` for no classes.
        threshold: If set, overrides ``classes``: Easy up to this score and Hard otherwise.
        extremes_only: Keep only the easiest and the hardest quantile class.
    """

    min_answers: int = voting.MIN_ANSWERS
    statistics: Sequence[str] = features.STATISTICS
    derived: Sequence[str] | None = None
    zero_lone_std: bool = False
    target: str = "composite"
    success_weight: float = 1.0
    time_weight: float = 1.0
    fill_missing_time: bool = True
    classes: int | None = 3
    threshold: float | None = None
    extremes_only: bool = False

    def __post_init__(self) -> None:
        require_choice("target", self.target, TARGETS)
        if self.extremes_only and (self.classes is None or self.threshold is not None):
            raise ValueError("only quantile classes have extremes")


# All statistics and three quantile classes.
GRADED = FeatureSettings()
# Score every question regardless of its answer count, without assigning classes.
CORE = FeatureSettings(
    min_answers=1,
    statistics=("attempts", "avg_time", "median_time", "time_std"),
    derived=(),
    zero_lone_std=True,
    fill_missing_time=False,
    classes=None,
)
# A training set with well-separated classes: the easiest and hardest tertiles.
EXTREMES = FeatureSettings(
    statistics=CORE.statistics,
    derived=("log_attempts", "time_skew", "relative_time_variance"),
    fill_missing_time=False,
    extremes_only=True,
)
# Label scores above 1 as Hard, regardless of the resulting class balance.
THRESHOLD = replace(EXTREMES, extremes_only=False, threshold=1.0)

PRESETS = {"graded": GRADED, "core": CORE, "extremes": EXTREMES, "threshold": THRESHOLD}


def summarize_questions(
    answers: DataFrame, settings: FeatureSettings = GRADED
) -> DataFrame:
    """Materialize each question's vote results and features. Only this step scans the answers."""
    return materialize_result(lambda: _build_question_summaries(answers, settings))


def summarize_raw_log(log: DataFrame, settings: FeatureSettings = GRADED) -> DataFrame:
    """Apply standard cleaning, summarize the questions, then release the intermediate log copy."""
    return materialize_result(
        lambda: _build_question_summaries(clean_standard(log), settings)
    )


def score_and_classify_questions(
    summaries_df: DataFrame, settings: FeatureSettings = GRADED
) -> DataFrame:
    """Score and classify the questions from ``summarize_questions`` that meet ``min_answers``."""
    questions_df = summaries_df.filter(F.col("answers") >= settings.min_answers)
    if settings.target == "success":
        questions_df = difficulty.score_by_failures(questions_df)
    elif settings.target == "time":
        questions_df = difficulty.score_by_time(
            questions_df, settings.fill_missing_time
        )
    else:
        questions_df = difficulty.score_composite(
            questions_df,
            settings.success_weight,
            settings.time_weight,
            settings.fill_missing_time,
        )
    if settings.threshold is not None:
        questions_df = difficulty.add_threshold_classes(
            questions_df, settings.threshold
        )
    elif settings.classes is not None:
        questions_df = difficulty.add_quantile_classes(questions_df, settings.classes)
    return questions_df.select(
        [name for name in QUESTION_FEATURES.names if name in questions_df.columns]
    )


def build_question_features(
    answers: DataFrame, settings: FeatureSettings = GRADED
) -> DataFrame:
    """Build the question feature table from ``answers`` without exporting it."""
    return _filter_extreme_classes(
        score_and_classify_questions(summarize_questions(answers, settings), settings),
        settings,
    )


def describe_features(
    graded: DataFrame, settings: FeatureSettings = GRADED
) -> DataFrame:
    """Compute summary statistics per ``stage`` and ``feature``, weighting questions equally.

    The ``scored`` stage covers all questions from ``score_and_classify_questions``. With
    ``extremes_only``, the ``training`` stage covers the retained questions and also includes the
    two z-scores used to select them.
    """
    stages = {"scored": graded.drop("success_z", "time_z")}
    if settings.extremes_only:
        stages["training"] = _filter_extreme_classes(graded, settings)
    stage_stats = (
        describe(df).select(F.lit(n).alias("stage"), "*") for n, df in stages.items()
    )
    stats_df = reduce(DataFrame.union, stage_stats).withColumnRenamed(
        "column_name", "feature"
    )
    # A z-score has mean 0, but summation leaves floating-point error that depends on row order.
    double_columns = [name for name, dtype in stats_df.dtypes if dtype == "double"]
    denoised_cols = {
        name: F.when(F.abs(name) <= _NOISE, 0.0).otherwise(F.col(name))
        for name in double_columns
    }
    return stats_df.withColumns(denoised_cols).drop("skew")


def run_question_features(
    spark: SparkSession, source: Source, output: str, settings: FeatureSettings = GRADED
) -> JobResult:
    """Write one row per question to ``output/features``.

    The report includes counts before and after the ``min_answers`` filter, the overall success
    rate, the class sizes before any class is dropped, the result's row count and columns, and the
    output of ``describe_features``.
    """
    summaries_df = materialize_result(
        lambda: _build_question_summaries(load_answers(spark, source), settings)
    )
    graded = score_and_classify_questions(summaries_df, settings)
    features_df = _filter_extreme_classes(graded, settings)
    report = {
        "questions": features_df.count,
        "features": features_df.columns,
        "votes": partial(
            record, voting.summarize_correctness(summaries_df, settings.min_answers)
        ),
        "statistics": lambda: records(describe_features(graded, settings)),
    }
    if difficulty.CLASS_COLUMN in graded.columns:
        report["class_sizes"] = partial(class_sizes, graded, difficulty.CLASS_COLUMN)
    return publish(features_df, output, {"features": features_df}, report)


def run_interaction_features(
    spark: SparkSession, source: Source, output: str
) -> JobResult:
    """Write one row of regression features per answer to ``output/features``."""
    features_df = features.interaction_features(
        load_answers(spark, source, order_column=ROW_ID)
    )
    return publish(
        features_df,
        output,
        {"features": features_df},
        {"features": features_df.columns},
    )


def run_answer_marking(
    spark: SparkSession, source: Source, min_answers: int = voting.MIN_ANSWERS
) -> JobResult:
    """Mark answers against the majority-vote answer key; report the retained counts.

    Answers to questions with fewer than ``min_answers`` rows are dropped.
    """
    answers = load_answers(spark, source)
    votes_df = materialize(voting.compute_majority_vote(answers))
    marked_df = voting.mark_correct(
        answers, voting.build_answer_key(votes_df, min_answers)
    )
    return JobResult(
        marked_df, record(voting.summarize_correctness(votes_df, min_answers))
    )


def _build_question_summaries(
    answers: DataFrame, settings: FeatureSettings
) -> DataFrame:
    questions_df = features.question_statistics(answers, settings.statistics)
    if settings.zero_lone_std and "time_std" in settings.statistics:
        questions_df = questions_df.fillna(0.0, ["time_std"])
    return features.add_derived_features(questions_df, settings.derived).drop(
        voting.ANSWER_KEY_COLUMN
    )


def _filter_extreme_classes(graded: DataFrame, settings: FeatureSettings) -> DataFrame:
    return (
        difficulty.filter_extreme_classes(graded, settings.classes)
        if settings.extremes_only
        else graded
    )
