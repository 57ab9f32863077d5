"""Tests for CSV I/O, input detection, scratch space and the batch store. All data is synthetic."""

import json
import random
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from itemgauge import scratch
from itemgauge.concurrency import run_concurrently
from itemgauge.operators.duplicates import deduplicate
from itemgauge.schemas import SchemaError
from itemgauge.sources import filesystem
from itemgauge.sources.csv import read_csv, write_csv
from itemgauge.sources.store import BatchStore
from itemgauge.sources.tables import load, load_answers, load_raw_log, write_parquet
from tests.banks import CSV_HEADER
from tests.comparison import assert_same_rows, collect_column, collect_rows


def test_csv_round_trip_preserves_arbitrary_strings(spark, table, tmp_path):
    rng = random.Random(2)
    tokens = [
        *'ab ,"\\\n\r\t#\0é\ufeff\u2028\x85',
        "\r\n",
        '""',
        "NA",
        "null",
        "\U0001f600",
    ]

    def random_string():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    rows = [
        (random_string(), i, random_string(), random_string()) for i in range(20_000)
    ]
    df = table(
        "first string, id long, middle string, last string", [*rows, (None,) * 4]
    )
    write_csv(df, tmp_path / "out")
    expected = [
        [None if value == "" else value for value in row]
        for row in [*rows, (None,) * 4]
    ]
    assert_same_rows(read_csv(spark, tmp_path / "out", df.schema), expected)


def test_csv_round_trip_preserves_numbers_and_timestamps(spark, table, tmp_path):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(2023, 11, 5, 9, 30, 0, 123_456),
    ]
    rows = [(2**63 - 1, 0.1 + 0.2, ts.replace(tzinfo=UTC)) for ts in timestamps]
    df = table("n long, x double, at timestamp", rows)
    write_csv(df, tmp_path)
    assert collect_rows(
        read_csv(spark, tmp_path, df.schema).orderBy("at")
    ) == collect_rows(df)


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_write_overwrites_only_previous_table_output(spark, values, tmp_path, write):
    write(values([1, 2]), tmp_path)
    write(values([3]), tmp_path)
    assert collect_column(load(spark, tmp_path), "v") == [3]
    (tmp_path / "thesis.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError):
            write(values([4]), target)
    assert (tmp_path / "thesis.txt").read_text() == "keep me"


def test_external_raw_log_gets_row_ids_in_file_order(spark, tmp_path, many_partitions):
    header = "\ufeff" + CSV_HEADER.replace(",", "\t")
    for file_name, solving_ids in (("a.txt", range(3)), ("b.txt", range(3, 300))):
        lines = [
            f"1.5E+12\t{solving_id}\tq1\tNA\t2000.0\tu1" for solving_id in solving_ids
        ]
        (tmp_path / file_name).write_text("\r\n".join([header, *lines]))
    log_df = load_raw_log(spark, tmp_path)
    assert_same_rows(
        log_df, [(i + 1, 15 * 10**11, i, "q1", None, 2000, "u1") for i in range(300)]
    )


def test_parquet_without_order_column_gets_row_ids(spark, values, tmp_path):
    write_parquet(values(range(40)).drop("row_id"), tmp_path)
    assert_same_rows(
        load(spark, tmp_path, order_column="row_id"), [(i + 1, i) for i in range(40)]
    )


def test_csv_schema_inference_ignores_null_tokens(spark, tmp_path):
    (tmp_path / "upload.csv").write_text("n,x,note,unused\n1,2.5,7,\nNA,3,seven,N/A\n")
    df = load(spark, tmp_path / "upload.csv", order_column="row_id")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert_same_rows(df, [(1, 1, 2.5, "7", None), (2, None, 3, "seven", None)])


def test_load_answers_returns_same_rows_for_parquet_and_csv(
    spark, sample_bank, tmp_path
):
    path = f"{sample_bank}/answer_archive.parquet"
    write_csv(spark.read.parquet(path), tmp_path)
    columns = ["row_id", "answered_at", "solving_id", "elapsed_time_seconds"]
    csv_df, parquet_df = (
        load_answers(spark, source).select(columns) for source in (tmp_path, path)
    )
    assert_same_rows(csv_df, parquet_df)


def test_missing_path_or_column_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load(spark, tmp_path / "nowhere")
    (tmp_path / "log.csv").write_text("timestamp,user_id\n1,u1\n")
    with pytest.raises(SchemaError, match="question_id"):
        load_raw_log(spark, tmp_path)


def test_materialize_writes_to_checkpoint_dir(spark, values):
    materialized_df = scratch.materialize(values([1]))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert scratch.materialize(materialized_df) is materialized_df


def test_materialize_result_releases_intermediates_and_keeps_result(spark, values):
    def files_exist(df):
        return all(filesystem.exists(spark, file) for file in df.inputFiles())

    def build_result():
        (intermediate_df,) = run_concurrently(
            spark, [partial(scratch.materialize, values([1]))]
        )
        intermediates.append(intermediate_df)
        return intermediate_df.union(scratch.materialize(existing_df))

    existing_df = scratch.materialize(values([2]))
    intermediates = []
    result_df = scratch.materialize_result(build_result)
    assert (
        not files_exist(intermediates[0])
        and files_exist(existing_df)
        and result_df.count() == 2
    )
    scratch.release(result_df)
    assert not files_exist(result_df)


def test_cleanup_does_not_delete_unmanaged_directories(spark, values, tmp_path):
    written_df = write_parquet(values([1]), tmp_path)
    scratch.release(written_df)
    with pytest.raises(PermissionError):
        filesystem.remove_temp_subdir(spark, str(tmp_path))
    assert written_df.count() == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_commit_is_atomic_and_idempotent(spark, values, tmp_path):
    reader = BatchStore(spark, tmp_path)
    BatchStore(spark, tmp_path).commit("one", {"a": values([1]), "b": values([1])})
    failing_df = values([2]).withColumn("v", F.raise_error("stopped").cast("double"))
    with pytest.raises(PySparkException):
        BatchStore(spark, tmp_path).commit("two", {"a": values([2]), "b": failing_df})
    assert reader.read("a").count() == 1 and not reader.has("two")

    for _ in range(2):
        BatchStore(spark, tmp_path).commit(
            "two", {"a": values([2])}, replace={"b": values([2])}
        )
    assert [collect_column(reader.read(name), "v", "v") for name in "ab"] == [
        [1, 2],
        [2],
    ]


def test_staged_part_is_written_once_and_invisible_until_commit(
    spark, values, tmp_path
):
    store = BatchStore(spark, tmp_path)
    store.stage("a", values([0]))
    staged_df = store.stage("a", values([1]))
    assert collect_column(staged_df, "v") == [1] and not store.parts("a")
    store.commit("one", {"a": staged_df})
    assert set(BatchStore(spark, tmp_path).read("a").inputFiles()) == set(
        staged_df.inputFiles()
    )


def test_commit_stays_idempotent_with_long_commit_log(spark, values, tmp_path):
    store = BatchStore(spark, tmp_path)
    for batch_id in ("start", "one"):
        store.commit(batch_id, {"a": values([1])})
    latest_commit = json.loads(Path(tmp_path, "_commits", f"{2:012d}.json").read_text())
    for version in range(3, 1100):
        commit = {**latest_commit, "version": version, "batch": f"idle-{version}"}
        Path(tmp_path, "_commits", f"{version:012d}.json").write_text(
            json.dumps(commit)
        )
    store = BatchStore(spark, tmp_path)
    for batch_id in ("two", "one", "start"):
        store.commit(batch_id, {"a": values([1])})
    assert store.read("a").count() == 3


def test_interrupted_batch_stays_uncommitted_after_next_commit(
    spark, values, tmp_path, stop_at_commit
):
    with stop_at_commit(1):
        BatchStore(spark, tmp_path).commit("stopped", {"a": values([1])})
    store = BatchStore(spark, tmp_path)
    store.commit("next", {"a": values([2])})
    assert store.has("next") and not store.has("stopped")


def test_truncated_commit_file_is_ignored(spark, values, tmp_path):
    BatchStore(spark, tmp_path).commit("one", {"a": values([1])})
    Path(tmp_path, "_commits", f"{2:012d}.json").write_text('{"version": 2, "batc')
    store = BatchStore(spark, tmp_path)
    assert store.read("a").count() == 1
    store.commit("two", {"a": values([2])})
    assert BatchStore(spark, tmp_path).read("a").count() == 2


def test_compaction_merges_recent_parts_and_preserves_rows(spark, values, tmp_path):
    keep_max_value = partial(
        deduplicate, columns=["row_id"], keep="last", order_by=["v"]
    )
    store = BatchStore(spark, tmp_path, keyed={"keyed": keep_max_value})
    part_counts = []
    for i, batch_values in enumerate([[1, 9], [5, 2, 3], [4], [2], [6]]):
        store.commit(
            f"batch-{i}", {"keyed": values(batch_values), "plain": values(batch_values)}
        )
        store.compact(fold_size=2)
        part_counts.append(len(store.parts("keyed")))
    assert part_counts == [1, 2, 2, 3, 2] and f"/{1:08d}-" in store.parts("keyed")[0]
    assert collect_column(store.read("keyed"), "v") == [6, 9, 3]
    assert store.read("plain").count() == 8
