"""Tests for file ingestion. All input files, including the malformed ones, are synthetic."""

import os

import pyarrow.parquet as pq

from itemgauge.plans import ingestion
from itemgauge.sources.store import BatchStore
from tests.banks import CSV_HEADER
from tests.comparison import assert_same_rows, collect_column


def delivery(*lines):
    return "\n".join([CSV_HEADER, *lines])


def test_malformed_files_and_lines_are_rejected_with_reason(spark, table, tmp_path):
    contents = [
        delivery("1,1,q1,a,1000,u1", "", "1,1,q1", "1,1,q1,a,9s,u1"),
        "timestamp,user_id,question_id,user_answer\n1,u,q,a",
        f"{CSV_HEADER},user_id",
        None,
    ]
    files_df = table(
        "answer_files", [(i, "export.csv", text) for i, text in enumerate(contents)]
    )
    result = ingestion.run_ingestion(spark, files_df, tmp_path)

    store = BatchStore(spark, tmp_path)
    assert result.report == {
        "files": 4,
        "rejected_files": 3,
        "log": 1,
        "rejected_lines": 2,
    }
    assert collect_column(store.read("rejected_files"), "reason", "file_id") == [
        "missing_columns:solving_id,elapsed_time",
        "repeated_columns",
        "empty_file",
    ]
    assert_same_rows(
        store.read("rejected_lines"),
        [
            (0, 4, "wrong_field_count", "1,1,q1"),
            (0, 5, "bad_number:elapsed_time", "1,1,q1,a,9s,u1"),
        ],
    )


def test_directory_ingestion_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "deliveries"
    output_dir = tmp_path / "store"
    input_dir.mkdir()
    (input_dir / "z week 1.csv").write_text(delivery("1,1,q1,a,1000,u1"))
    ingestion.run_ingestion(spark, input_dir, output_dir)
    (input_dir / "a.csv").write_text(delivery("2,2,q2,é,2000,u2"), encoding="utf-8")
    for _ in range(2):
        log_df = ingestion.run_ingestion(spark, input_dir, output_dir).table
    expected = [
        (1, 2, 1, 1, "q1", "a", 1000, "u1"),
        (2, 2, 2, 2, "q2", "é", 2000, "u2"),
    ]
    assert_same_rows(log_df, expected)


def test_restart_loads_only_uncommitted_batches(spark, table, tmp_path, stop_at_commit):
    rows = [(i * i, "export.csv", delivery(f"{i},1,q1,a,1000,u1")) for i in range(7)]
    files_df = table("answer_files", rows)
    with stop_at_commit(2):
        ingestion.run_ingestion(spark, files_df, tmp_path, files_per_batch=3)
    assert 0 < BatchStore(spark, tmp_path).read("log").count() < 7
    log_df = ingestion.run_ingestion(spark, files_df, tmp_path, files_per_batch=3).table
    assert collect_column(log_df, "timestamp_ms", "file_id") == list(range(7))


def test_every_file_in_directory_is_ingested_or_rejected(spark, tmp_path):
    input_dir = tmp_path / "deliveries"
    output_dir = tmp_path / "store"
    (input_dir / "_late").mkdir(parents=True)
    (input_dir / "empty.csv").touch()
    assert (
        ingestion.run_ingestion(spark, input_dir, output_dir).report["rejected_files"]
        == 1
    )

    file_names = ["a.csv", "_b.csv", ".c.csv", "_late/d.csv", "e [1]+é%20*.csv"]
    for i, file_name in enumerate(file_names):
        (input_dir / file_name).write_text(delivery(f"{i},1,q1,a,1000,u1"))
    ingestion.run_ingestion(spark, input_dir, output_dir)
    (input_dir / "a.csv").write_text(delivery("50,1,q1,a,1000,u1"))
    result = ingestion.run_ingestion(spark, input_dir, output_dir)
    assert result.report == {
        "files": 7,
        "rejected_files": 1,
        "log": 6,
        "rejected_lines": 0,
    }
    assert collect_column(result.table, "timestamp_ms", "timestamp_ms") == [
        0,
        1,
        2,
        3,
        4,
        50,
    ]


def test_directory_and_table_sources_produce_same_rows(
    spark, table, awkward_bank, tmp_path, split_bytes
):
    contents = (
        pq.read_table(f"{awkward_bank}/answer_files.parquet")["file_text"]
        .unique()
        .to_pylist()
    )
    contents.append(delivery(*[f"{i},1,q1,a,1000,u1\r" for i in range(60)]))
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    for file_id, text in enumerate(contents, start=1):
        (input_dir / f"{file_id}.csv").write_bytes((text or "").encode())
        os.utime(input_dir / f"{file_id}.csv", (file_id, file_id))
    files_df = table(
        "answer_files", [(i, "", text) for i, text in enumerate(contents, start=1)]
    )

    split_bytes(500)
    stores = [
        BatchStore(spark, tmp_path / name) for name in ("from_table", "from_folder")
    ]
    for source, store in zip((files_df, input_dir), stores):
        ingestion.run_ingestion(spark, source, store.folder)
    for name in ("log", "rejected_lines", "rejected_files"):
        assert_same_rows(
            *[store.read(name).drop("file_name", "file_text") for store in stores]
        )
