"""Test correlations, plot statistics and approximations against brute-force results."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from itemgauge.operators import distributions, profiling
from itemgauge.operators.correlation import correlation_matrix, trendline
from itemgauge.queries import profiles
from tests.comparison import assert_same_rows, collect_column, collect_rows, run_sql


@pytest.fixture(scope="module")
def measurements():
    rng = np.random.default_rng(11)
    signal = rng.normal(size=700)
    pdf = pd.DataFrame(
        {
            "smooth": signal,
            "noisy": signal + rng.normal(size=700),
            "coarse": -(signal * 2).round(),
        }
    )
    return pdf.mask(rng.random(pdf.shape) < 0.1)


def kendall_tau_b(x, y):
    dx = np.sign(x[:, None] - x)
    dy = np.sign(y[:, None] - y)
    return (dx * dy).sum() / math.sqrt(np.abs(dx).sum() * np.abs(dy).sum())


@pytest.mark.parametrize(
    ("method", "slab_points"),
    [("pearson", 1), ("spearman", 1), ("kendall", 10**5), ("kendall", 1)],
)
def test_correlations_match_brute_force(
    table, many_partitions, measurements, method, slab_points
):
    df = table(
        "smooth double, noisy double, coarse double", measurements.values.tolist()
    )
    matrix = measurements.corr(kendall_tau_b if method == "kendall" else method)
    expected = [
        (x, y, len(measurements[[x, y]].dropna()), matrix[x][y])
        for x, y in product(measurements, repeat=2)
    ]
    assert_same_rows(
        correlation_matrix(df, method=method, slab_points=slab_points), expected
    )


@pytest.mark.parametrize(
    ("points", "line"),
    [
        ([(1, 3), (2, 5), (3, 7), (4, math.nan)], (3, 2, 1, 1)),
        ([(1, 0.1), (2, 0.1), (7, 0.1)], (3, 0, 0.1, None)),
        ([(0.1, 1), (0.1, 2), (0.1, 3)], (3, None, None, None)),
    ],
)
def test_trendline(table, points, line):
    assert_same_rows(trendline(table("a double, b double", points), "a", "b"), [line])


def test_histogram_widens_range_for_constant_column(values):
    bins_df = distributions.histogram(values([5, 5, None]), "v", 2)
    assert_same_rows(bins_df, [(0, 4.5, 5, 0, 0), (1, 5, 5.5, 2, 2)])


def test_box_plot_stats_without_grouping(values):
    stats_df = distributions.box_plot_stats(values([1, 2, 3, 4, 100, None]), "v")
    assert collect_rows(stats_df) == [(5, 2, 3, 4, 1, 4, 1)]


def test_kernel_density_is_empty_for_constant_column(values):
    assert distributions.kernel_density(values([3, 3]), "v").count() == 0


def test_pair_density_by_group(table):
    points = [("a", 0, 7), ("a", 1, 7), ("b", 10, 7), ("b", 3, None)]
    df = table("g string, x double, y double", points)
    density_df = distributions.pair_density(df, ["x", "y"], bins=2, by="g")
    assert_same_rows(density_df, [("a", "x", "y", 0, 0, 2), ("b", "x", "y", 1, 0, 1)])


def test_categorical_cardinality_threshold_is_twenty(table):
    df = table(
        "few long, more long, UpDated long", [(i % 20, i % 21, i) for i in range(500)]
    )
    expected = [
        ("few", True, False, True),
        ("more", True, False, False),
        ("UpDated", True, True, False),
    ]
    assert_same_rows(profiling.infer_column_roles(df), expected)


def test_infer_column_roles_on_string_only_table(table):
    roles_df = profiling.infer_column_roles(table("note string", [("a",), ("b",)]))
    assert collect_rows(roles_df) == [("note", False, False, True)]


def test_percentages_round_half_to_even(values):
    summary_df = profiling.summarize_missing_values(values([None] + [1] * 799))
    assert collect_rows(summary_df) == [("v", 1, 0.12)]


def test_preview_preserves_file_order(values):
    assert collect_column(
        profiling.preview(values(range(50)).repartition(5), 3), "v"
    ) == [0, 1, 2]


@pytest.fixture(params=["awkward_bank", "sample_bank"])
def bank(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, bank):
    durations = (
        run_sql("SELECT elapsed_time FROM answer_log", bank)[0].drop_null().to_numpy()
    )
    estimates = collect_rows(profiles.approx_duration_quantiles(spark, bank))
    assert [row[0] for row in estimates] == [25, 50, 75, 90, 95, 99]
    for percentile, count, estimate in estimates:
        assert count == len(durations)
        assert (durations < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (durations <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_approx_medians_are_within_rank_error(spark, bank):
    durations = run_sql(
        "SELECT question_id, elapsed_time / 1000 AS s FROM answer_log", bank
    )
    by_question = durations.drop_null().to_pandas().groupby("question_id").s
    groups = {
        question: seconds for question, seconds in by_question if len(seconds) >= 5
    }
    estimates = collect_rows(profiles.approx_question_medians(spark, bank))
    assert {row[0] for row in estimates} == set(groups)
    for question, count, mean, estimate in estimates:
        seconds = groups[question]
        assert (count, mean) == (len(seconds), pytest.approx(seconds.mean()))
        assert (
            max((seconds < estimate).sum(), (seconds > estimate).sum())
            <= 0.51 * count + 0.5
        )


def test_approx_distinct_counts_are_within_tolerance(spark, bank):
    log = run_sql("SELECT * FROM answer_log", bank)
    for name, count, null_count, estimate in collect_rows(
        profiles.approx_distinct_profile(spark, bank)
    ):
        non_null_values = log[name].drop_null()
        assert (count, null_count) == (len(non_null_values), log[name].null_count)
        assert estimate == pytest.approx(len(non_null_values.unique()), rel=0.03)


def test_correlations_include_all_numeric_columns_except_ids(table):
    columns = [f"m{i}" for i in range(7)]
    df = table(
        ", ".join(f"{name} long" for name in ["sitting_id", *columns]),
        [[1] * 8, [2] * 8],
    )
    assert {row.column_x for row in correlation_matrix(df).collect()} == set(columns)
