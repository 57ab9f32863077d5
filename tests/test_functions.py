"""Edge case tests for column expressions."""

import math
import statistics
from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from itemgauge.functions import delimited, numbers, segments, times
from itemgauge.functions.columns import finite_or_null
from tests.comparison import collect_column, collect_rows


@pytest.fixture
def check(values):
    """Return a helper asserting that a column function maps each ``expected`` key to its value."""

    def assert_mapping(column_fn, data_type, expected):
        result_df = values(list(expected), data_type).withColumn(
            "result", column_fn(F.col("v"))
        )
        assert dict(zip(expected, collect_column(result_df, "result"))) == expected

    return assert_mapping


def test_non_finite_values_become_null(check):
    check(
        finite_or_null,
        "double",
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None},
    )


def test_clip_preserves_nulls(check):
    check(
        lambda v: numbers.clip(v, 0, 700), "double", {None: None, -1: 0, 5: 5, 701: 700}
    )
    check(lambda v: numbers.clip(v, upper=700), "double", {-1: -1, 701: 700})


def test_bins_are_left_closed_and_last_bin_includes_max(check):
    expected = {0: 0, 2.4: 0, 2.5: 1, 10: 3, None: None}
    check(lambda v: numbers.equal_width_bin(v, 0.0, 10.0, 4), "double", expected)


def test_power_of_two_floor_is_exact(check):
    check(numbers.power_of_two_floor, "long", {1: 1, 7: 4, 8: 8, 2**60 - 1: 2**59})


def test_stable_mean_returns_identical_doubles_for_equal_means(table):
    rows = [("a", 0.1)] * 3 + [("b", 0.1)] * 10 + [("c", 0.3), ("c", -0.1), ("c", None)]
    means_df = (
        table("k string, v double", rows)
        .groupBy("k")
        .agg(numbers.stable_mean(F.col("v")))
    )
    assert {mean for _, mean in collect_rows(means_df)} == {0.1}


def test_stable_std_is_invariant_to_order_and_offset(table):
    orderings = permutations([100, 7300, 21_900, 22_001])
    rows = [
        (k, (ms + 137 * k) / 1000)
        for k, ordering in enumerate(orderings)
        for ms in ordering
    ]
    stddev_df = (
        table("k long, v double", rows).groupBy("k").agg(numbers.stable_std(F.col("v")))
    )
    assert len({stddev for _, stddev in collect_rows(stddev_df)}) == 1


@pytest.mark.parametrize(
    "cells", [[1.5, 2, 9], [1e9, 1e9 + 1, 1e9 + 3], [1e-7, 3e-7], [0.1] * 3]
)
def test_stable_std_preserves_precision_across_magnitudes(values, cells):
    stddev = values([*cells, None]).agg(numbers.stable_std(F.col("v"))).first()[0]
    assert stddev == pytest.approx(statistics.stdev(cells), rel=1e-7, abs=0)


@pytest.mark.parametrize("cells", [[1e300, 3e300], [1e-12, 3e-12], [0.12345, 7.00004]])
def test_stable_mean_preserves_precision_across_magnitudes(values, cells):
    mean = values(cells).agg(numbers.stable_mean(F.col("v"))).first()[0]
    assert mean == pytest.approx(sum(cells) / 2, rel=1e-12, abs=0)


@pytest.mark.parametrize(
    ("cells", "skew"), [([1, 2, 4, 10], 1.4693345), ([5, 5, 5], 0.0), ([1, 2], None)]
)
def test_skewness_is_bias_corrected(values, cells, skew):
    assert values(cells).agg(numbers.sample_skewness(F.col("v"))).first()[
        0
    ] == pytest.approx(skew)


def test_epochs_outside_years_1_to_9999_are_null(check):
    expected = {
        -62_135_596_800: datetime(1, 1, 1),
        -62_135_596_801: None,
        253_402_300_799: datetime(9999, 12, 31, 23, 59, 59),
        253_402_300_800: None,
        2**63 - 1: None,
    }
    check(lambda v: times.from_epoch(v, "s"), "long", expected)


def test_from_epoch_floors_nanoseconds_to_microseconds(check):
    expected = {
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_999),
        999: datetime(1970, 1, 1),
    }
    check(lambda v: times.from_epoch(v, "ns"), "long", expected)


def test_from_epoch_accepts_int_and_double_columns(check):
    check(
        lambda v: times.from_epoch(v, "s"),
        "int",
        {2**31 - 1: datetime(2038, 1, 19, 3, 14, 7)},
    )
    check(
        times.from_epoch,
        "double",
        {1.5: datetime(1970, 1, 1, 0, 0, 0, 1500), math.nan: None},
    )


def test_from_epoch_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="epoch unit"):
        times.from_epoch(F.lit(1), "days")


def test_equivalent_timestamp_strings_parse_to_same_value(check):
    inputs = [
        "2023-03-12 02:30:00",
        "2023-03-12T02:30:00Z",
        "2023-03-12 02:30:00.0000009",
        "2023-03-12T08:00:00+05:30",
        "2023-03-11 03:30:00-23:00",
    ]
    check(
        times.parse_timestamp,
        "string",
        dict.fromkeys(inputs, datetime(2023, 3, 12, 2, 30)),
    )


def test_invalid_timestamps_parse_to_null(check):
    invalid = [
        "2023-02-29 00:00:00",
        "2023-03-12",
        "0000-12-31 23:00:00-05:00",
        "now",
        "+ab:cd",
    ]
    check(times.parse_timestamp, "string", dict.fromkeys(invalid))


def test_custom_timestamp_formats_are_parsed_as_utc(check):
    expected = {"12/03/2023 02:30": datetime(2023, 3, 12, 2, 30), "never": None}
    check(lambda v: times.parse_timestamp(v, ["dd/MM/yyyy HH:mm"]), "string", expected)


def test_date_parts_before_unix_epoch(values):
    timestamp = times.from_epoch(F.col("v"))
    parts_df = values([-1], "long").select(
        times.hour_of_day(timestamp),
        times.hour_start(timestamp),
        times.utc_date(timestamp),
        times.day_name(times.day_number(timestamp)),
    )
    assert collect_rows(parts_df) == [
        (23, datetime(1969, 12, 31, 23), date(1969, 12, 31), "Wednesday")
    ]


def test_segment_lower_bounds_are_inclusive(check):
    expected = {29: "Casual", 30: "Normal", 100: "Heavy", 500: "Extreme", None: None}
    check(segments.attempt_segment, "long", expected)
    check(segments.speed_segment, "double", {19.9: "Fast", 20: "Normal", 30: "Slow"})


def test_fields_are_split_and_unquoted(check):
    long_field = 'x"' * 50_000
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'b\\,"c\\"': ["b\\", "c\\"],
        'a"b,"open,c': ['a"b', '"open', "c"],
        '"' + long_field.replace('"', '""') + '",z': [long_field, "z"],
    }
    check(lambda v: delimited.split_fields(v, F.lit(False)), "string", expected)


def test_parse_long_accepts_only_exact_integers(check):
    expected = {
        "+007": 7,
        "7.0": 7,
        "1.71507E+12": 1_715_070_000_000,
        "1200e-2": 12,
        "0.00005e5": 5,
        "0e99999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "-9.223372036854775808e18": -(2**63),
        "9.223372036854775808e18": None,
        "7." + "0" * 60 + "1": None,
        "1e2000000000": None,
        "9000ms": None,
        " 7": None,
        "": None,
        None: None,
    }
    check(delimited.parse_long, "string", expected)
