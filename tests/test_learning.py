"""Tests for ML preprocessing and label validation on synthetic data."""

import math

import numpy as np
import pytest

from itemgauge.ml import preparation
from tests.comparison import assert_same_rows

FEATURE_SCHEMA = (
    "question_id string, signal double, noise double, difficulty_class string"
)
SMALL_MODELS = {
    "random_forest": {"trees": 51, "depth": 4},
    "gradient_boosting": {"stages": 4},
    "logistic_regression": {},
    "decision_tree": {},
    "adaboost": {"stumps": 8},
}


def make_separable_questions(count, stddev, seed=0):
    """Generate question rows with a normally distributed signal of mean 10, 20 or 30 by class."""
    rng = np.random.default_rng(seed)
    return [
        (f"q{i}", rng.normal(10 * (i % 3 + 1), stddev), rng.random(), label)
        for i, label in enumerate(["Easy", "Medium", "Hard"] * (count // 3))
    ]


def test_preprocessing_uses_only_training_statistics(table):
    train_df = table(
        "x double, flat double", [(-1, 0.1), (-2, 0.1), (-6, 0.1), (None, 0.1)]
    )
    test_df = table("x double, flat double", [(math.nan, 0.1), (1000, 2.1)])
    prepared_df = preparation.fit_preprocessing(
        train_df, ["x", "flat"], scale=True
    ).transform(test_df)
    mean = np.mean([-1, -2, -6, -2])
    stddev = np.std([-1, -2, -6, -2])
    expected = [((-2 - mean) / stddev, 0), ((1000 - mean) / stddev, 2)]
    assert_same_rows(prepared_df.select("x_prepared", "flat_prepared"), expected)


def test_high_cardinality_label_is_rejected(values):
    with pytest.raises(ValueError, match="more than 100 classes"):
        preparation.class_sizes(values(range(101)), "v")
