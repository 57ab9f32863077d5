"""Tests for the outputs and reports of the cleaning, exploration and evaluation jobs."""

import csv
import json

import pytest

from itemgauge import cli
from itemgauge.operators import profiling
from itemgauge.plans import cleaning, exploration, features
from itemgauge.plans.evaluation import run_prediction_comparison
from itemgauge.plans.recipe import apply_recipe, run_conform_schema, run_recipe
from itemgauge.plans.results import records
from itemgauge.schemas import SchemaError
from itemgauge.sources.tables import load_answers
from tests.comparison import assert_same_rows, collect_column, get_physical_plan

RAW_LOG_ROWS = [
    (1, 3000, 1, "q1", "a", 500, "u2"),
    (2, 3000, 1, "q1", "a", 5000, "u2"),
    (3, 2000, 1, "q1", " B", 2000, "u2"),
    (4, 2000, 1, "q2", "c", 2000, "u2"),
    (5, 1000, 1, "q1", "a", 2000, "u2"),
    (6, 9000, 1, "x1", "a", 2000, "u10"),
    (7, 1000, 1, "q1", None, 2000, "u3"),
    (8, 1000, 1, "q3", "a", 900_000, "u3"),
]


def read_csv_output(output_dir):
    """Read a directory's CSV part files in file order, without Spark, as an external tool would."""
    files = sorted(output_dir.glob("part-*"))
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(True))
    ]


@pytest.fixture
def log(table):
    return table("answer_log", RAW_LOG_ROWS)


def test_standard_cleaning_sorts_output_by_user_and_time(
    spark, log, tmp_path, many_partitions
):
    result = cleaning.run_standard_cleaning(spark, log, tmp_path)
    assert [row["row_id"] for row in read_csv_output(tmp_path / "cleaned")] == [
        "6",
        "5",
        "3",
        "4",
    ]
    assert result.report == {"rows_kept": 4, "columns": result.table.columns}
    assert_same_rows(load_answers(spark, tmp_path / "cleaned"), result.table)


def test_strict_cleaning_profiles_output(spark, log, tmp_path):
    result = cleaning.run_strict_cleaning(spark, log, tmp_path)
    assert collect_column(result.table, "user_answer") == ["b", "c", "a"]
    distinct_counts = {
        row["column_name"]: row["distinct_values"] for row in result.report["columns"]
    }
    means = {row["column_name"]: row["mean"] for row in result.report["statistics"]}
    assert (distinct_counts["question_id"], means["elapsed_time_seconds"]) == (2, 2)


def test_strict_cleaning_avoids_recomputation(spark, log, tmp_path, computed):
    result = cleaning.run_strict_cleaning(spark, log, tmp_path)
    materialized_file = result.table.inputFiles()[0]
    # One scan each for the cutoff, the profile, the statistics and the export.
    assert sum(materialized_file in df.inputFiles() for df in computed) == 4
    assert (
        sum(
            "regexp_replace" in get_physical_plan(df)
            for df in [*computed, result.table]
        )
        == 1
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_strict_cleaning_handles_edge_case_rows(spark, table, tmp_path, copies):
    rows = [
        (1, 1000, 1, "q1", None, 2000, "u1"),
        (2, 1000, 2, "q1", "\u3000 ", 2000, "u1"),
        (3, 1000, 3, "q1", "a", 2000, "u1"),
        (4, None, 4, "q1", "a", 2000, "u1"),
        (5, 2000, 5, "q1", "a", 2000, None),
        (6, 2**62, 6, "q1", " É\t", 2000, "u1"),
        (7, 3000, 7, "Q1", "a", 2000, "u1"),
    ]
    result = cleaning.run_strict_cleaning(
        spark, table("answer_log", rows * copies), tmp_path
    )
    expected = [(2, ""), (6, "é")] if copies else []
    assert_same_rows(result.table.select("row_id", "user_answer"), expected)
    assert result.report == {
        "statistics": records(profiling.describe(result.table.drop("row_id"))),
        "columns": records(profiling.profile_columns(result.table.drop("row_id"))),
    }


def test_recipe_reports_each_step_and_writes_output(spark, log, tmp_path):
    steps = [
        {"step": "project", "drop": ["solving_id"]},
        {"step": "fill_forward"},
        {"step": "deduplicate", "columns": ["user_id"], "keep": "last"},
    ]
    result = run_recipe(spark, log, tmp_path, steps)
    step_counts = [tuple(step["after"].values()) for step in result.report["steps"]]
    assert step_counts == [(8, 5, 1), (8, 5, 0), (3, 5, 0)]
    assert collect_column(spark.read.parquet(str(tmp_path / "cleaned")), "row_id") == [
        5,
        6,
        8,
    ]


@pytest.mark.parametrize(
    ("setting", "first_rows"), [({}, [1, 3]), ({"columns": []}, [1, 2])]
)
def test_recipe_deduplicates_on_submission_key_by_default(log, setting, first_rows):
    (deduplicated_df,) = apply_recipe(log, [{"step": "deduplicate", **setting}])
    assert collect_column(deduplicated_df, "row_id")[:2] == first_rows


def test_conform_schema_formats_integral_doubles_as_integers(spark, values, tmp_path):
    df = values([7.0, -0.0, 2.5, 1e15, -(2.0**62), float("nan")])
    settings = {"rename": {"v": "code", "absent": "x"}, "keep": ["code", "row_id"]}
    conformed_df = run_conform_schema(
        spark, df, tmp_path, to_text=["v"], **settings
    ).table
    assert conformed_df.columns == ["code", "row_id"]
    assert collect_column(conformed_df, "code") == [
        "7",
        "0",
        "2.5",
        str(10**15),
        str(-(2**62)),
        None,
    ]
    with pytest.raises(SchemaError, match="absent"):
        run_conform_schema(spark, df, tmp_path, drop=["w"])


def test_feature_report_includes_summary_statistics(spark, table, tmp_path):
    rows = [(i, None, 1, f"q{i % 3}", "a", "u1", 10.0 * (i % 3 + 1)) for i in range(30)]
    answers_df = table("answer_archive", rows)
    report = features.run_question_features(
        spark, answers_df, tmp_path, features.EXTREMES
    ).report
    time_stats = [
        list(row.values())
        for row in report["statistics"]
        if row["feature"] == "avg_time"
    ]
    assert time_stats == [
        ["scored", "avg_time", 3, 20, 10, 10, 15, 20, 25, 30],
        ["training", "avg_time", 2, 20, pytest.approx(200**0.5), 10, 15, 20, 25, 30],
    ]


def test_prediction_comparison_accepts_custom_column_names(
    spark, sample_bank, tmp_path
):
    path = f"{sample_bank}/outside_predictions.parquet"
    column_mapping = {
        "model_name": "m",
        "actual_class": "truth",
        "predicted_class": "guess",
    }
    renamed_df = spark.read.parquet(path).withColumnsRenamed(column_mapping)
    settings = dict(zip(("model", "actual", "predicted"), column_mapping.values()))
    assert_same_rows(
        run_prediction_comparison(spark, path, tmp_path).table,
        run_prediction_comparison(spark, renamed_df, tmp_path, **settings).table,
    )


def test_recipe_can_overwrite_its_input(spark, log, tmp_path):
    run_recipe(spark, log, tmp_path, [{"step": "drop_missing"}])
    result = run_recipe(
        spark, tmp_path / "cleaned", tmp_path, [{"step": "keep_prefixed_ids"}]
    )
    assert collect_column(result.table, "row_id") == [1, 2, 3, 4, 5, 8]


@pytest.mark.parametrize(
    ("step", "error", "message"),
    [
        ({"step": "polish"}, ValueError, "unknown cleaning step"),
        ({"step": "keep_range", "colum": "user_id"}, ValueError, "step 2"),
        (
            {"step": "keep_range", "column": "elapsed_time"},
            SchemaError,
            "step 2.*absent",
        ),
        (
            {"step": "fill_median", "columns": ["user_answer"]},
            SchemaError,
            "step 2.*numeric",
        ),
    ],
)
def test_recipe_rejects_invalid_step(log, step, error, message):
    with pytest.raises(error, match=message):
        apply_recipe(log, [{"step": "elapsed_to_seconds"}, step])


def test_upload_profile_reports_totals_and_writes_preview(spark, tmp_path):
    upload_path = tmp_path / "marks.csv"
    upload_path.write_text(
        "pupil,mark\n" + "".join(f"p{i},{i or 'NA'}\n" for i in range(15))
    )
    result = exploration.run_upload_profile(spark, upload_path, tmp_path / "out")
    assert result.report == {"totals": {"rows": 15, "columns": 2, "missing_cells": 1}}
    preview = read_csv_output(tmp_path / "out/preview")
    assert [row["pupil"] for row in preview] == [f"p{i}" for i in range(10)]


def test_exploration_writes_consistent_detail_tables(spark, sample_bank, tmp_path):
    result = exploration.run_exploration(
        spark, f"{sample_bank}/answer_archive.parquet", tmp_path
    )
    tables = {
        name: read_csv_output(tmp_path / name) for name in result.report["tables"]
    }
    stats = {(row.section, row.item): row.figure for row in result.table.collect()}

    def sum_column(table_name, column):
        return sum(int(row[column]) for row in tables[table_name])

    user_count = stats["user_attempts", "count"]
    assert all(tables.values())
    assert sum_column("duration_histogram", "row_count") == stats["seconds", "count"]
    assert (
        sum_column("question_time_histogram", "row_count")
        == stats["question_time", "count"]
    )
    assert (
        sum_column("user_speed_histogram", "row_count")
        == len(tables["user_profiles"])
        == user_count
    )
    assert sum_column("segment_sizes", "users") == 2 * user_count
    assert int(tables["top_users"][0]["attempts"]) == stats["user_attempts", "max"]
    weekday_rows = tables["weekday_hour_answers"]
    assert [row["day_name"] for row in weekday_rows][::6] == ["Monday", "Sunday"]
    assert list(weekday_rows[0])[2:] == [str(hour) for hour in range(24)]


def test_user_profiles_report_segment_sizes(spark, table, tmp_path):
    rows = [
        (i, None, 1, "q", "a", f"u{min(i, 2)}", 25.0 * min(i, 2)) for i in range(40)
    ]
    result = exploration.run_user_profiles(
        spark, table("answer_archive", rows), tmp_path
    )
    assert result.report == {
        "attempt_segment": {"Casual": 2, "Normal": 1},
        "speed_segment": {"Fast": 1, "Normal": 1, "Slow": 1},
    }


def test_prediction_comparison_selects_first_model_on_tie(spark, table, tmp_path):
    schema = "prediction_id long, model_name string, actual string, predicted string"
    rows = [(i, "zebra" if i < 3 else "ant", "aab"[i % 3], "a") for i in range(6)]
    result = run_prediction_comparison(spark, table(schema, rows), tmp_path)
    assert result.report == {"best_by_f1": "zebra", "best_by_accuracy": "zebra"}
    metrics = {
        r["metric"]: float(r["value"]) for r in read_csv_output(tmp_path / "metrics")
    }
    expected = {"accuracy": 2 / 3, "precision": 4 / 9, "recall": 2 / 3, "f1": 8 / 15}
    assert metrics == pytest.approx(expected)


def test_cli_forwards_settings_to_job(
    spark, sample_bank, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    source = f"{sample_bank}/answer_archive.parquet"
    cli.main(["features-graded", source, str(tmp_path), "--settings", '{"classes": 2}'])
    assert list(json.loads(capsys.readouterr().out)["class_sizes"]) == [
        "Easy",
        "Medium",
    ]


def test_cli_runs_analysis_by_name(spark, sample_bank, tmp_path):
    report = cli.run_analysis(spark, sample_bank, tmp_path, "top_users").report
    assert report == {"rows": 10, "columns": ["place", "user_id", "attempts"]}
    assert spark.read.parquet(str(tmp_path / "top_users")).count() == 10


def test_cli_rejects_unknown_setting(capsys):
    with pytest.raises(SystemExit):
        cli.main(["clean", "in", "out", "--settings", '{"colour": "red"}'])
    assert "colour" in capsys.readouterr().err
