"""Tests for row numbering, prefix sums, top-N and lookup joins across many partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from itemgauge.operators.joins import join_lookup, find_skewed_keys
from itemgauge.operators.ordering import (
    add_row_number,
    add_group_row_number,
    get_top_n_rows,
    add_exclusive_prefix_sum,
)
from tests.comparison import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

_rng = random.Random(3)
ROWS = [
    (i, _rng.choice(["hot", "hot", f"k{_rng.randrange(40)}", None])) for i in range(800)
]


@pytest.fixture
def facts(table):
    return table("row_id long, k string", _rng.sample(ROWS, len(ROWS)))


def test_row_numbers_are_consecutive(facts):
    numbered_df = add_row_number(facts, [F.desc("row_id")], "n")
    assert collect_column(numbered_df, "n") == list(range(len(ROWS), 0, -1))


def test_skewed_group_is_numbered_across_partitions(facts):
    numbered_df = add_group_row_number(
        facts, ["k"], ["row_id"], "n", {"size": F.count("*")}
    )
    ids_by_key = {key: [i for i, k in ROWS if k == key] for _, key in ROWS if key}
    expected = [
        (i, n, len(ids))
        for ids in ids_by_key.values()
        for n, i in enumerate(ids, start=1)
    ]
    assert_same_rows(numbered_df.select("row_id", "n", "size"), expected)
    assert len(numbered_df.inputFiles()) > 4


def test_prefix_sum_accumulates_across_partitions(facts):
    sums_df = add_exclusive_prefix_sum(facts, ["row_id"], "row_id", "before")
    assert collect_column(sums_df, "before") == list(
        accumulate(range(len(ROWS) - 1), initial=0)
    )


def test_top_n_breaks_ties_lexicographically(table):
    scores_df = table(
        "user string, score long", [("u2", 5), ("u10", 5), ("u1", 9), ("u3", 5)]
    )
    top_df = get_top_n_rows(scores_df, "score", "user", 3)
    assert collect_rows(top_df) == [(1, "u1", 9), (2, "u10", 5), (3, "u2", 5)]


def test_detects_skewed_keys(facts):
    assert {row.k for row in find_skewed_keys(facts, ["k"], 100).collect()} == {
        "hot",
        None,
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_matches_plain_join(facts, table, how):
    lookup_df = table(
        "k string, note long", [("hot", -1), *[(f"k{i}", i) for i in range(20)]]
    )
    joined_df = join_lookup(
        facts, lookup_df, ["k"], how, broadcast_bytes=0, hot_key_rows=100
    )
    assert_same_rows(joined_df, facts.join(lookup_df, "k", how))


@pytest.mark.parametrize(
    ("limits", "broadcast", "shuffled"),
    [
        ({}, True, False),
        ({"broadcast_bytes": 1000}, False, True),
        ({"broadcast_bytes": 1000, "hot_key_rows": 100}, True, True),
    ],
)
def test_join_strategy_depends_on_measured_size(
    facts, table, limits, broadcast, shuffled
):
    lookup_df = table("k string, note string", [("hot", "x" * 2000)])
    plan = get_physical_plan(join_lookup(facts, lookup_df, ["k"], **limits))
    assert ("BroadcastHashJoin" in plan, "SortMergeJoin" in plan) == (
        broadcast,
        shuffled,
    )
