"""Tests that stored tables are unaffected by batch boundaries, batch order, replays and restarts."""

import random
import re

import pyarrow.parquet as pq
import pytest

from itemgauge.operators import joins
from itemgauge.operators.joins import likely_matches
from itemgauge.plans import refresh
from itemgauge.plans.merge import MergedLog, run_merge
from itemgauge.plans.refresh import DifficultyScores, run_refresh
from itemgauge.queries import feed as stated
from itemgauge.sources.receipts import split_by_receipt_time
from itemgauge.sources.store import BatchStore
from itemgauge.sources.tables import read_table
from itemgauge.sources.time_ranges import build_time_range_filter
from itemgauge.streaming.answers import CleanAnswersJob
from itemgauge.streaming.feed import read_feed
from itemgauge.streaming.jobs import JOBS_BY_TABLE, run_stream
from tests import banks
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)

EXPECTED_SQL_BY_TABLE = {
    "clean": stated.STREAM_CLEAN_ANSWERS_SQL,
    "marked": stated.STREAM_MARK_CORRECT_SQL,
    "questions": stated.STREAM_QUESTION_STATS_SQL,
    "users": stated.STREAM_USER_SEGMENTS_SQL,
    "hours": stated.STREAM_HOURLY_ACTIVITY_SQL,
}


@pytest.fixture
def log(spark, awkward_bank):
    return read_table(spark, awkward_bank, "answer_log")


@pytest.fixture
def feed(spark, awkward_bank):
    return read_table(spark, awkward_bank, "answer_feed")


@pytest.fixture(params=["few", "many"])
def changes_are(request, monkeypatch):
    """Run a test twice: with real size estimates, then with every lookup too large to broadcast."""
    if request.param == "many":
        original_size_in_bytes = joins._size_in_bytes
        monkeypatch.setattr(
            joins, "_size_in_bytes", lambda df: original_size_in_bytes(df) + 2**40
        )
    return request.param


@pytest.fixture
def shuffled_files(awkward_bank, tmp_path):
    """Split the feed randomly across three Parquet files so that batches arrive out of order."""
    feed_table = pq.read_table(f"{awkward_bank}/answer_feed.parquet")
    shuffled_indices = random.Random(4).sample(range(len(feed_table)), len(feed_table))
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for i in range(3):
        pq.write_table(
            feed_table.take(shuffled_indices[i::3]), feed_dir / f"{i}.parquet"
        )
    return feed_dir


@pytest.mark.parametrize("name", JOBS_BY_TABLE)
def test_stream_resumes_after_interruption(
    spark, log, awkward_bank, shuffled_files, tmp_path, stop_at_commit, name
):
    def run_job():
        job = JOBS_BY_TABLE[name](
            spark, tmp_path / "out", *([log] if name == "marked" else [])
        )
        job.catch_up(read_feed(spark, shuffled_files, files_per_batch=1))
        return job

    with stop_at_commit(3):
        run_job()
    job = run_job()
    assert_matches_sql(job.read(), EXPECTED_SQL_BY_TABLE[name], awkward_bank)
    job.store.compact(fold_size=2)
    assert_matches_sql(job.read(), EXPECTED_SQL_BY_TABLE[name], awkward_bank)


def test_replaying_committed_batch_is_idempotent(
    spark, log, awkward_bank, shuffled_files, tmp_path
):
    class FailAfterCommitJob(JOBS_BY_TABLE["marked"]):
        def apply(self, batch, changes):
            super().apply(batch, changes)
            raise InterruptedError("stopped by the test")

    output_dir = tmp_path / "out"
    with pytest.raises(Exception, match="stopped by the test"):
        FailAfterCommitJob(spark, output_dir, log).catch_up(
            read_feed(spark, shuffled_files, 1)
        )
    result = run_stream(spark, shuffled_files, output_dir, "marked", log)
    assert_matches_sql(result.table, EXPECTED_SQL_BY_TABLE["marked"], awkward_bank)


def test_invalid_records_are_quarantined_once_with_reason(spark, table, tmp_path):
    rows = [
        (1, 0, 1, 1, "q1", None, 2000, "u1"),
        (2, 0, 2, 1, "q1", "a", 999, "u1"),
        (3, 0, 3, 1, "x1", "a", 2000, "u1"),
        (4, 0, 4, 1, "q1", "a", 2000, "guest"),
        (5, 0, 5, 1, "q1", "A ", 2000, "u1"),
        (6, 0, 2, 1, "q1", "a", 2000, "u1"),
    ]
    table("answer_feed", rows * 2).write.parquet(str(tmp_path / "feed"))
    job = CleanAnswersJob(spark, tmp_path / "out")
    cleaned_df = job.catch_up(read_feed(spark, tmp_path / "feed"))
    assert_same_rows(cleaned_df.select("feed_id", "user_answer"), [(5, "a")])
    reasons = enumerate(
        ["missing_value", "too_fast", "bad_question_id", "bad_user_id"], start=1
    )
    assert_same_rows(job.quarantine().select("feed_id", "reason"), reasons)


def test_split_by_receipt_time_covers_feed_in_order(feed):
    batches = list(split_by_receipt_time(feed, 4).values())
    time_ranges = [
        batch.selectExpr("min(received_at)", "max(received_at)").first()
        for batch in batches
    ]
    assert len(batches) == 4 and sum(batch.count() for batch in batches) == feed.count()
    assert all(
        earlier[1] < later[0] for earlier, later in zip(time_ranges, time_ranges[1:])
    )


def test_merge_is_order_independent_and_idempotent(
    spark, log, feed, awkward_bank, tmp_path
):
    merged_log = MergedLog(spark, tmp_path)
    merged_log.start(log)
    for batch_name, batch_df in reversed(split_by_receipt_time(feed).items()):
        merged_log.merge(batch_name, batch_df)
    merged_log.merge("everything again", feed)
    assert_matches_sql(merged_log.read(), stated.MERGE_FEED_INTO_LOG_SQL, awkward_bank)

    null_key_sql = """SELECT DISTINCT * FROM (FROM answer_log UNION ALL BY NAME FROM answer_feed)
        WHERE user_id IS NULL OR question_id IS NULL OR timestamp_ms IS NULL"""
    assert merged_log.quarantine().count() == len(run_sql(null_key_sql, awkward_bank))


def test_interrupted_merge_leaves_no_partial_batch(
    spark, log, feed, awkward_bank, tmp_path, stop_at_commit
):
    with stop_at_commit(2):
        run_merge(spark, log, tmp_path, feed)
    origins_df = MergedLog(spark, tmp_path).read().select("origin").distinct()
    assert_same_rows(origins_df, [("kept",)])
    resumed = run_merge(spark, log, tmp_path, feed)
    assert_matches_sql(resumed.table, stated.MERGE_FEED_INTO_LOG_SQL, awkward_bank)


def test_refresh_resumes_with_different_batch_boundaries(
    spark, log, feed, awkward_bank, tmp_path, stop_at_commit
):
    with stop_at_commit(5):
        run_refresh(spark, log, tmp_path, feed, batches=5)
    resumed = run_refresh(spark, log, tmp_path, feed, batches=2)
    assert_matches_sql(
        resumed.table, stated.REFRESH_QUESTION_DIFFICULTY_SQL, awkward_bank
    )

    parts_before_rerun = BatchStore(spark, tmp_path).parts("scores")
    run_refresh(spark, log, tmp_path, feed, batches=2)
    assert BatchStore(spark, tmp_path).parts("scores") == parts_before_rerun


@pytest.mark.parametrize("order", ["log 9 3", "3 log 9"])
def test_tie_breaking_is_independent_of_batch_order(spark, table, tmp_path, order):
    def make_answer(timestamp_ms, question_id, user_answer, elapsed_time):
        return timestamp_ms, 1, question_id, user_answer, elapsed_time, "u1"

    log_rows = [
        (i, *make_answer(i, "q1" if i < 1 else "q2", "ab"[i % 2], 4000))
        for i in range(4)
    ]
    # Both records have the same received_at, so the lower feed_id wins. The other record is the
    # slowest answer overall, so it shifts the cutoff until it is superseded.
    answers_by_batch = {
        "9": make_answer(7, "q1", "b", 9000),
        "3": make_answer(7, "q1", "a", 2000),
    }
    scores = DifficultyScores(spark, tmp_path)
    for batch in order.split():
        if batch == "log":
            scores.start(table("answer_log", log_rows))
        else:
            resent_row = (int(batch) + 1, 0, *make_answer(0, "q1", "c", 1000))
            scores.take(
                batch,
                table(
                    "answer_feed",
                    [(int(batch), 0, *answers_by_batch[batch]), resent_row],
                ),
            )
    assert_same_rows(
        scores.read(), [("q1", 2, 1, 3, -2, "Easy"), ("q2", 3, 2 / 3, 4, 2, "Hard")]
    )


def test_time_range_filter_selects_only_batch_ranges(table):
    day_ms = 86_400_000
    batch_times = [
        -(2**63),
        5,
        400 * day_ms,
        400 * day_ms + 9,
        *range(900 * day_ms, 999 * day_ms, day_ms),
        2**63 - 1,
    ]
    other_times = [4, 6, 200 * day_ms, 400 * day_ms + 10, 1200 * day_ms]
    range_filter = build_time_range_filter(
        table("timestamp_ms long", [(ts,) for ts in batch_times])
    )
    stored_df = table("timestamp_ms long", [(ts,) for ts in batch_times + other_times])
    assert_same_rows(stored_df.filter(range_filter), [(ts,) for ts in batch_times])


def test_merged_log_read_does_not_shuffle_unchanged_rows(spark, log, feed, tmp_path):
    unchanged_df = run_merge(spark, log, tmp_path, feed, batches=2).table.filter(
        "origin = 'kept'"
    )
    initial_log_plan = get_physical_plan(unchanged_df).partition("LeftOuter")[0]
    assert "LeftAnti" in initial_log_plan and "hashpartitioning" not in initial_log_plan


def test_merged_log_read_avoids_redundant_scans(
    spark, log, feed, tmp_path, changes_are, computed
):
    merged_log = MergedLog(spark, tmp_path)
    merged_log.start(log)
    merged_log.merge("all", feed)
    computed.clear()
    plan = get_physical_plan(merged_log.read())
    assert not any("/start/" in file for df in computed for file in df.inputFiles())
    assert sum("octet_length" in get_physical_plan(df) for df in computed) == 1
    if changes_are == "many":
        assert (plan.count("Join"), plan.count("Exchange"), plan.count("FileScan")) == (
            1,
            2,
            3,
        )


def test_merge_handles_edge_case_rows(spark, table, tmp_path, changes_are):
    log_rows = [
        (1, 1, 1, "q1", "a", 1000, "u1"),
        (2, 2, None, "q1", None, None, "u1"),
        (3, 2, 3, "q1", "b", 3000, "u1"),
        (4, 3, 4, "", "a", 4000, ""),
        (5, 9, 5, "q1", "a", 5000, "u1"),
        (6, 2, 6, "q1", "a", 6000, None),
    ]
    null_key_rows = [
        (1, 0, 2, 6, "q1", "b", 6000, None),
        (2, 0, None, 1, "q1", "b", 1000, "u1"),
    ]
    feed_rows = [
        (3, 0, 1, 1, "q1", "b", 1000, "u1"),
        (4, 0, 1, None, "q1", None, None, "u1"),
        (5, 0, 3, 4, "", "a", 4000, ""),
        (6, 0, 2, None, "Q1", None, None, "u1"),
    ]
    merged_log = MergedLog(spark, tmp_path)
    merged_log.start(table("answer_log", log_rows * 2))
    merged_log.merge("keyless", table("answer_feed", null_key_rows))
    assert_same_rows(merged_log.read().select("origin"), [("kept",)] * 4)
    merged_log.merge("keyed", table("answer_feed", feed_rows * 2))
    expected = [
        ("u1", "q1", 1, None, None, None, "updated"),
        ("u1", "q1", 2, None, None, None, "kept"),
        ("u1", "Q1", 2, None, None, None, "inserted"),
        ("", "", 3, 4, "a", 4000, "updated"),
        ("u1", "q1", 9, 5, "a", 5000, "kept"),
    ]
    assert_same_rows(merged_log.read(), expected)
    assert merged_log.quarantine().count() == 3


def test_initial_log_is_shuffled_once(spark, log, tmp_path, monkeypatch):
    plans, original_write = [], type(log).write.fget

    def spy_write(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(type(log), "write", property(spy_write))
    DifficultyScores(spark, tmp_path).start(log)
    answer_shuffle_pattern = (
        r"Exchange \w+partitioning\((?:timestamp_ms|elapsed_time#\w+, question_id)"
    )
    assert len(re.findall(answer_shuffle_pattern, "".join(plans))) == 1


def test_scoring_writes_log_once_and_reads_batch_once(
    spark, log, feed, tmp_path, computed
):
    scores = DifficultyScores(spark, tmp_path)
    scores.start(log)
    assert sum("version" in df.columns for df in computed) == 1
    scores.take("all", feed)
    assert sum(feed.inputFiles()[0] in df.inputFiles() for df in computed) == 1


def test_batches_share_one_scan_for_late_arriving_answers(
    spark, table, tmp_path, monkeypatch
):
    scanned_row_counts = []

    def spy_likely_matches(stored_df, *args):
        scanned_row_counts.append(stored_df.count())
        return likely_matches(stored_df, *args)

    monkeypatch.setattr(refresh, "likely_matches", spy_likely_matches)
    log_rows = [(i, i, 1, "q1", "a", 2000, "u1") for i in range(900)]
    feed_rows = [
        (batch * 10 + i, batch * 1_000_000, ts, 1, "q1", "b", 2000, "u1")
        for batch in (1, 2)
        for i, ts in enumerate([0, 899, *range(batch * 1000, batch * 1000 + 5)])
    ]
    result = run_refresh(
        spark,
        table("answer_log", log_rows),
        tmp_path,
        table("answer_feed", feed_rows),
        2,
    )
    assert_same_rows(result.table, [("q1", 910, 900 / 910, 2, 0, "Easy")])
    assert sum(scanned_row_counts) < 1.1 * len(log_rows)


@pytest.mark.parametrize(
    ("first_receipt", "logged"),
    [(0, True), (5, True), (5, False), (99, True)],
    ids=["none late", "some late", "empty log", "all late"],
)
def test_refresh_handles_edge_case_rows_around_first_receipt_time(
    spark, tmp_path, first_receipt, logged
):
    rows_with_nulls = [
        (None, 1, "q1", "a", 3000, "u1"),
        (4, 1, None, "a", 3000, "u1"),
        (7, 1, "q1", None, 3000, "u1"),
        (8, 1, "q1", "a", 3000, None),
    ]
    answers = [
        *rows_with_nulls,
        *[(ts, 1, "q1", "a", 3000, "u1") for ts in (2, 4, 5, 6)],
    ]
    log_rows = [(i, *answer) for i, answer in enumerate(answers)] * 2
    feed_rows = [
        (batch * 100 + i, (first_receipt + batch) * 1000, *answer)
        for batch, user_answer in enumerate(["", "b"])
        for i, answer in enumerate(
            rows_with_nulls
            + [
                (ts, 1, "q1", user_answer, 2000 + batch, "u1")
                for ts in range(3, 9 + batch)
            ]
        )
    ]
    bank_dir = banks.write_bank(
        tmp_path, answer_log=log_rows if logged else [], answer_feed=feed_rows * 2
    )
    scores_df = stated.refresh_question_difficulty(spark, bank_dir)
    assert_matches_sql(scores_df, stated.REFRESH_QUESTION_DIFFICULTY_SQL, bank_dir)


@pytest.mark.parametrize(
    ("size", "strangers"), [(1 << 20, 1000), (2000, 20_000), (0, 99_000)]
)
def test_size_bounded_key_filter_has_no_false_negatives(spark, size, strangers):
    keys_df = spark.range(0, 100_000, 100).selectExpr("int(id) AS id")
    candidates_df = likely_matches(
        spark.range(100_000), keys_df, ["id"], broadcast_bytes=size
    )
    assert (
        candidates_df.filter("id % 100 = 0").count() == 1000
        and candidates_df.count() <= 1000 + strangers
    )
    assert "BroadcastHashJoin" in get_physical_plan(candidates_df)
