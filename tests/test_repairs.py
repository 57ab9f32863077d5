"""Tests for deduplication, imputation, outlier treatment and conversions on arbitrary schemas."""

import math
from datetime import date, datetime
import random

import pandas as pd
import pytest

from itemgauge.operators import conversions, filters, imputation, profiling
from itemgauge.operators.duplicates import deduplicate
from itemgauge.operators.outliers import (
    OutlierBounds,
    OutlierRule,
    compute_outlier_bounds,
    treat_outliers,
)
from itemgauge.schemas import SchemaError
from tests.comparison import assert_same_rows, collect_column, collect_rows

VALUES_WITH_OUTLIER = [1, 2, 3, 4, 100, None]


@pytest.mark.parametrize(
    ("keep", "ids"), [("first", [0, 2, 4]), ("last", [1, 3, 4]), ("none", [4])]
)
def test_deduplicate_treats_null_keys_as_equal(values, keep, ids):
    df = values(["a", "a", None, None, ""], "string")
    assert collect_column(deduplicate(df, keep=keep), "row_id") == ids


def test_deduplicate_does_not_merge_values_across_rows(table):
    df = table(
        "row_id long, k long, a string, b long", [(1, 7, "x", 1), (2, 7, None, None)]
    )
    assert collect_rows(deduplicate(df, ["k"], "last")) == [(2, 7, None, None)]


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        (imputation.fill_median, 3),
        (imputation.fill_mean, 4.25),
        (imputation.fill_mode, 1),
        (imputation.fill_constant, 0),
        (imputation.fill_forward, 10),
        (imputation.fill_backward, None),
    ],
)
def test_imputation_treats_null_nan_and_infinity_as_missing(values, fill, expected):
    filled_df = fill(values([2, 1, 4, 10, None, math.nan, -math.inf]))
    assert collect_column(filled_df, "v") == [2, 1, 4, 10, expected, expected, expected]


def test_imputation_defaults_to_columns_with_missing_values(table):
    df = table(
        "whole int, holed int, note string", [(1, 1, None), (2, None, "x"), (3, 2, "x")]
    )
    filled_df = imputation.fill_mean(df)
    assert filled_df.dtypes == [
        ("whole", "int"),
        ("holed", "double"),
        ("note", "string"),
    ]
    assert_same_rows(filled_df, [(1, 1, None), (2, 1.5, "x"), (3, 2, "x")])


def test_fill_constant_does_not_truncate_fractional_value(table):
    filled_df = imputation.fill_constant(
        table("n int, note string", [(None, None)]), value=2.5
    )
    assert collect_rows(filled_df) == [(2.5, "2.5")]


@pytest.mark.parametrize("direction", ["ffill", "bfill"])
def test_forward_and_backward_fill_span_long_null_runs(
    table, many_partitions, direction
):
    rng = random.Random(5)
    rows = [
        (i**3 - 500, rng.choice([None, float(i)]), f"t{i}" if i in (90, 400) else None)
        for i in range(500)
    ]
    fill = imputation.fill_forward if direction == "ffill" else imputation.fill_backward
    expected = getattr(pd.DataFrame(rows), direction)().astype(object)
    filled_df = fill(
        table("row_id long, dense double, sparse string", rng.sample(rows, len(rows)))
    )
    assert_same_rows(filled_df, expected.where(expected.notna(), None).values.tolist())


def test_iqr_zscore_and_percentile_bounds(values):
    rules = [
        OutlierRule("v", "iqr"),
        OutlierRule("v", "zscore", 1),
        OutlierRule("v", "percentile", 0.75),
    ]
    iqr, zscore, percentile = compute_outlier_bounds(values(VALUES_WITH_OUTLIER), rules)
    assert (iqr, percentile) == (OutlierBounds(-1, 7), OutlierBounds(2, 4))
    assert (zscore.lower, zscore.upper) == pytest.approx((22 - 43.61766, 22 + 43.61766))


def test_constant_column_bounds_equal_its_value(values):
    assert compute_outlier_bounds(values([0.1] * 3), [OutlierRule("v", "zscore")]) == [
        OutlierBounds(0.1, 0.1)
    ]


def test_percentile_bounds_include_boundary_values(values):
    assert compute_outlier_bounds(
        values(range(101)), [OutlierRule("v", "percentile")]
    ) == [OutlierBounds(1, 99)]


@pytest.mark.parametrize(
    ("action", "tail"),
    [("remove", []), ("cap", [7, None]), ("median", [3, None]), ("mean", [22, None])],
)
def test_outlier_actions(values, action, tail):
    treated_df = treat_outliers(values(VALUES_WITH_OUTLIER, "long"), "v", "iqr", action)
    assert collect_column(treated_df, "v") == [1, 2, 3, 4, *tail]


def test_unbounded_range_filter_drops_only_missing_values(values):
    assert collect_column(
        filters.keep_range(values([1, math.nan, None, -2]), "v"), "v"
    ) == [1, -2]


def test_prefixed_and_well_formed_id_filters_differ(table):
    rows = [
        (0, "q1", "u1"),
        (1, "q1z", "u1"),
        (2, "q1", "guest"),
        (3, "q1", "\t"),
        (4, "Q1", "u1"),
    ]
    df = table("row_id long, question_id string, user_id string", rows)
    assert collect_column(filters.keep_prefixed_ids(df), "row_id") == [0, 1]
    assert collect_column(filters.keep_well_formed_ids(df), "row_id") == [0, 2]


def test_projection_cast_and_cap(table):
    df = table("a long, b double, c double", [(1, math.nan, 900.0)])
    df = conversions.cap_values(
        conversions.cast_to_text(df, ["a", "b"]), "c", 700, into="capped"
    )
    projected_df = conversions.project(
        df, drop=["c"], rename={"a": "id", "absent": "ignored"}
    )
    assert projected_df.first().asDict() == {"id": "1", "b": None, "capped": 700}


def test_supports_column_names_with_dots_spaces_and_backticks(table):
    column = "mark (%). `x`"
    df = table(
        f"row_id long, {column} double", [(0, 1.0), (1, None), (2, 3.0), (3, 3.0)]
    )
    for fill in (
        imputation.fill_median,
        imputation.fill_mode,
        imputation.fill_backward,
    ):
        assert_same_rows(deduplicate(fill(df)), [(0, 1), (1, 3)])
    assert treat_outliers(df, column, "zscore", "cap").count() == 4
    assert profiling.describe(df, [column]).first().p50 == 3
    assert profiling.summarize_missing_values(df).first().column_name == column


@pytest.mark.parametrize(
    ("attempt", "error", "message"),
    [
        (lambda df: treat_outliers(df, "v"), SchemaError, "must be numeric"),
        (lambda df: deduplicate(df, ["w"]), SchemaError, r"absent: \['w'\]"),
        (
            lambda df: profiling.describe(df.drop("row_id")),
            SchemaError,
            "no numeric column",
        ),
        (lambda df: deduplicate(df, keep="any"), ValueError, "keep option"),
        (
            lambda df: treat_outliers(df, "row_id", "percentile", threshold=0.1),
            ValueError,
            "cross",
        ),
        (
            lambda df: conversions.elapsed_to_seconds(df, "row_id", 0),
            ValueError,
            "divisor",
        ),
    ],
)
def test_invalid_arguments_raise_descriptive_errors(values, attempt, error, message):
    with pytest.raises(error, match=message):
        attempt(values(["text"], "string"))


def test_fill_constant_supports_any_column_type(spark):
    dtypes = (
        "date timestamp timestamp_ntz boolean binary array<int> struct<d:date>".split()
    )
    nulls_df = spark.range(1).selectExpr(
        [f"NULL::{dtype} AS c{i}" for i, dtype in enumerate(dtypes)]
    )
    fill_date = date(1970, 1, 2)
    fill_ts = datetime(1970, 1, 1, 0, 0, 1)
    filled_df = imputation.fill_constant(nulls_df, value=1)
    assert collect_rows(filled_df) == [
        (fill_date, fill_ts, fill_ts, True, b"1", [1], {"d": fill_date})
    ]
