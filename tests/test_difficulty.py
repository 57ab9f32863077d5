"""Tests for majority voting, features, difficulty scores and classes on hand-checkable inputs."""

import json

import pytest
from pyspark.sql import functions as F

from itemgauge.operators import difficulty, voting
from itemgauge.plans import features
from itemgauge.schemas import QUESTION_FEATURES, SchemaError
from itemgauge.sources.tables import load
from tests.comparison import assert_same_rows, collect_column, collect_rows


@pytest.fixture
def answers(table):
    def build_answers(rows):
        archive_rows = [(i, None, 1, q, a, "u1", s) for i, (q, a, s) in enumerate(rows)]
        return table("answer_archive", archive_rows)

    return build_answers


@pytest.fixture
def three_questions(answers):
    rows = [("easy", "a", 5.0)] * 10 + [("rare", "a", 1.0)]
    rows += [("medium", a, 10.0) for a in "aaaaaaaabb"] + [
        ("hard", a, 15.0) for a in "aaaaaabbcc"
    ]
    return answers(rows)


@pytest.mark.parametrize(("ties", "winner"), [("smallest", "a"), ("first_seen", "b")])
def test_majority_vote_handles_ties_and_null_answers(answers, ties, winner):
    votes_df = voting.compute_majority_vote(
        answers([("q", a, 1.0) for a in [None, None, None, *"baab"]]), ties
    )
    assert collect_rows(votes_df) == [("q", 7, winner, 2, 2 / 7)]


def test_mark_correct_is_idempotent(answers):
    df = answers([("q", a, 1.0) for a in ["a", "a", "b", None]])
    answer_key_df = voting.build_answer_key(
        voting.compute_majority_vote(df), min_answers=1
    )
    marked_df = voting.mark_correct(df, answer_key_df)
    assert collect_column(marked_df, "is_correct") == [1, 1, 0, 0]
    assert_same_rows(voting.mark_correct(marked_df, answer_key_df), marked_df)


def test_marking_reports_counts_before_and_after_min_answers_filter(
    spark, three_questions
):
    assert features.run_answer_marking(spark, three_questions).report == {
        "questions_before": 4,
        "questions_after": 3,
        "rows_before": 31,
        "rows_after": 30,
        "success_rate": 0.8,
    }


@pytest.mark.parametrize("scores", [[1, 2, 2, 2, 3, 4], [1, 1, 1, 1, 2, 3]])
def test_tied_scores_share_quantile_class_even_if_another_is_empty(values, scores):
    classified_df = difficulty.add_quantile_classes(
        values([*scores, None]), [0, 1, 2], "v", "class"
    )
    assert collect_column(classified_df, "class") == [0, 0, 0, 0, 2, 2, None]


def test_standardize_ignores_floating_point_noise_in_constant_column(values):
    standardized_df = difficulty.standardize(values([0.3, 0.1 + 0.2, None]), {"z": "v"})
    assert collect_column(standardized_df, "z") == [0, 0, None]


def test_single_answer_has_zero_stddev_and_untimed_question_has_null_score(answers):
    df = answers([("lone", "a", 4.0), ("untimed", "a", None)])
    features_df = features.build_question_features(df, features.CORE)
    assert collect_column(features_df, "time_std", "question_id") == [0, 0]
    assert collect_column(features_df, "difficulty", "question_id") == [0, None]


@pytest.mark.parametrize("target", features.TARGETS)
def test_all_targets_classify_unambiguous_questions_consistently(
    three_questions, target
):
    features_df = features.build_question_features(
        three_questions, features.FeatureSettings(target=target)
    )
    classes_df = features_df.select("question_id", F.lower("difficulty_class"))
    assert_same_rows(classes_df, [(name, name) for name in ("easy", "medium", "hard")])


def test_feature_job_writes_features_and_report(spark, three_questions, tmp_path):
    for _ in range(2):
        result = features.run_question_features(
            spark, three_questions, tmp_path, features.EXTREMES
        )
    assert_same_rows(
        load(spark, tmp_path / "features", QUESTION_FEATURES), result.table
    )
    assert result.report["questions"] == 2
    assert result.report["class_sizes"] == {"Easy": 1, "Hard": 1, "Medium": 1}
    assert json.loads((tmp_path / "report.json").read_text()) == result.report


def test_schema_error_names_missing_columns(three_questions):
    with pytest.raises(SchemaError, match="user_answer"):
        features.build_question_features(three_questions.drop("user_answer"))
    settings = features.FeatureSettings(statistics=["avg_time"], derived=["time_skew"])
    with pytest.raises(SchemaError, match="median_time"):
        features.build_question_features(three_questions, settings)
