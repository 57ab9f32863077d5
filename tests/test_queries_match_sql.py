"""Tests that each analysis with a reference SQL query returns the same result as that query."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from itemgauge.queries import discover_analyses
from itemgauge.scratch import materialize
from tests import banks
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in discover_analyses().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Analyses whose global statistics (quantiles, min/max, totals) are undefined on empty input.
QUERIES_REQUIRING_STATS = [
    "backward_fill",
    "cleaning_audit",
    "corr_kendall",
    "corr_spearman",
    "eda_report",
    "feature_statistics",
    "ingest_answer_files",
    "outlier_report",
    "pair_density",
    "question_features_graded",
    "refresh_question_difficulty",
    "stratified_folds",
]

# Unpartitioned windows are allowed only in forward/backward fill, where they run over one row
# per range (`_stretch`).
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython"
    r"|windowspecdefinition\((?!_stretch)[^,]* (ASC|DESC)|\bpercentile\(|\bmode\("
)

CASES = [
    *[(name, bank) for name in QUERIES_WITH_SQL for bank in ("awkward", "sample")],
    *[(name, "empty") for name in QUERIES_REQUIRING_STATS],
]


def assert_query_matches_sql(spark, name, data_dir):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.fixture(scope="module")
def guarded_plans(spark):
    """Fail on an unscalable plan at any write, checkpoint or collect, even an intermediate one."""

    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            match = UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))
            assert not match, f"{match[0]} in the plan of {df}"
            return action(df, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(with_plan_check(df_class.write.fget)))
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(df_class, name, with_plan_check(getattr(df_class, name)))
        with pytest.raises(AssertionError, match="NestedLoop"):
            materialize(spark.range(2).join(spark.range(2).toDF("other")))
        yield


@pytest.fixture(scope="module")
def outcomes(
    spark, request, guarded_plans, awkward_bank, sample_bank, tmp_path_factory
):
    """Yield a future per selected case, run concurrently as each mostly waits on small jobs."""
    empty_bank = banks.write_bank(tmp_path_factory.mktemp("empty"))
    data_dirs = {"awkward": awkward_bank, "sample": sample_bank, "empty": empty_bank}
    items = [item for item in request.session.items if item.module is request.module]
    selected = [
        (item.callspec.params["name"], item.callspec.params["bank"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, bank): pool.submit(
            assert_query_matches_sql, spark, name, data_dirs[bank]
        )
        for name, bank in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "bank"), CASES)
def test_query_matches_reference_sql(outcomes, name, bank):
    outcomes[name, bank].result()
