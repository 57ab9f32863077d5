"""Tests that exact quantiles match NumPy regardless of how many bracketing passes are needed."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from itemgauge.operators.quantiles import (
    Quantile,
    median,
    compute_quantile_from_counts,
    compute_exact_quantiles,
    summarize,
)
from tests.comparison import assert_same_rows

QUANTILE_LEVELS = [0.0, 0.01, 0.25, 1 / 3, 0.5, 0.99, 1.0]
QUANTILE_MEASURES = {
    f"q{i}": Quantile("v", level) for i, level in enumerate(QUANTILE_LEVELS)
}

_rng = np.random.default_rng(7)
DISTRIBUTIONS = {
    "long_tail": _rng.lognormal(3, 2, 20_000),
    "few_values": _rng.integers(0, 4, 20_000).astype(float),
    "spike_and_spread": np.concatenate([np.zeros(10_000), _rng.normal(0, 1, 10_001)]),
    "median_in_a_gap": np.concatenate([_rng.random(10_000), 1e9 + _rng.random(10_000)]),
    "constant": np.full(20_000, 0.1),
}


def test_interpolation_ignores_null_and_non_finite_values(values):
    df = values([1, 2, 4, 10, None, math.nan, math.inf])
    assert compute_exact_quantiles(df, "v", [0.5, 0.99]) == pytest.approx([3, 9.82])


def test_quantile_of_all_null_column_is_null(values):
    assert compute_exact_quantiles(values([None]), "v", [0.5]) == [None]
    assert (
        summarize(values([None] * 9), [], {"m": median("v")}, group_limit=2).first().m
        is None
    )


def test_out_of_range_quantile_level_is_rejected():
    with pytest.raises(ValueError, match="between 0 and 1"):
        Quantile("v", 99)


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_global_quantiles_with_two_bracketing_passes(values, shape):
    df = values(DISTRIBUTIONS[shape].tolist()).repartition(13)
    result = summarize(df, [], QUANTILE_MEASURES, group_limit=20)
    assert_same_rows(
        result, [np.quantile(DISTRIBUTIONS[shape], QUANTILE_LEVELS).tolist()]
    )


def test_skewed_and_small_groups_in_one_aggregation(table):
    groups = {**DISTRIBUTIONS, "pair": np.array([1.0, 2.0]), "single": np.array([5.0])}
    rows = [
        (key, value) for key, samples in groups.items() for value in samples.tolist()
    ]
    df = table("k string, v double", [*rows, ("untimed", None), (None, 1.0)])
    result = summarize(
        df, ["k"], {"n": F.count("*"), **QUANTILE_MEASURES}, group_limit=100
    )
    expected = [
        (k, len(v), *np.quantile(v, QUANTILE_LEVELS).tolist())
        for k, v in groups.items()
    ]
    assert_same_rows(
        result, [*expected, ("untimed", 1, *[None] * len(QUANTILE_LEVELS))]
    )


def test_sorted_input_across_many_partitions(spark):
    row_count = 3_000_001
    df = spark.range(0, row_count, numPartitions=300).selectExpr("id * id AS v")
    expected = np.quantile(np.arange(row_count, dtype=float) ** 2, QUANTILE_LEVELS)
    assert_same_rows(summarize(df, [], QUANTILE_MEASURES), [expected.tolist()])


def test_raises_if_input_changes_between_passes(spark, tmp_path):
    path = tmp_path / "values.csv"
    path.write_text("\n".join(map(str, range(1000, 2000))))
    df = spark.read.schema("v long").csv(str(path))
    median_df = summarize(df, [], {"m": median("v")}, group_limit=100)
    path.write_text("\n".join(map(str, range(5000, 6000))))
    with pytest.raises(PySparkException, match="changed between two passes"):
        median_df.first()


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    cells=st.lists(st.integers(-5, 5), min_size=1, max_size=40), level=st.floats(0, 1)
)
def test_tied_values_match_numpy_at_any_level(values, cells, level):
    result = summarize(
        values(cells, "long"), [], {"q": Quantile("v", level)}, group_limit=1
    )
    assert result.first().q == pytest.approx(np.quantile(cells, level), abs=1e-9)


@pytest.mark.parametrize("limit", [10, 1000])
@pytest.mark.parametrize("level", [0.0, 0.5, 0.99, 1.0])
def test_quantile_from_frequency_table(table, many_partitions, level, limit):
    counts = [(value * value, 1 + value % 5) for value in range(60)]
    expanded = [value for value, count in counts for _ in range(count)]
    result = compute_quantile_from_counts(
        table("v long, n long", counts), "v", "n", level, group_limit=limit
    )
    assert result == pytest.approx(np.quantile(expanded, level))
