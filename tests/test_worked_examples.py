"""Test tie-breaking and null handling in the analyses against hand-computed results."""

import math
from datetime import date

import pytest

from itemgauge.queries import discover_analyses
from tests import banks
from tests.banks import CSV_HEADER
from tests.comparison import assert_same_rows, collect_rows

MS_PER_DAY = 86_400_000


@pytest.fixture
def analyse(spark, tmp_path):
    """Return a function that prepends a 1-based ID to each input row and runs the named analysis."""

    def run(name, **tables):
        tables_with_ids = {
            t: [(i, *row) for i, row in enumerate(rows, 1)]
            for t, rows in tables.items()
        }
        return discover_analyses()[name](
            spark, banks.write_bank(tmp_path, **tables_with_ids)
        )

    return run


def logged(timestamp_ms=0, question="q1", answer="a", elapsed=2000, user="u1"):
    return timestamp_ms, 1, question, answer, elapsed, user


def make_archive_row(
    timestamp=None, question="q1", answer="a", user="u1", seconds=10.0
):
    return timestamp, 1, question, answer, user, seconds


def test_check_answer_files(analyse):
    tsv_text = 'user_id\tTimestamp\r\n"a\tb"\t1\r\n\r\nalone\r\n'
    file_contents = [None, "", tsv_text, tsv_text, f"\ufeff{CSV_HEADER}"]
    missing_columns = CSV_HEADER.removesuffix(",user_id")
    assert_same_rows(
        analyse(
            "check_answer_files", answer_files=[("f", text) for text in file_contents]
        ),
        [
            (1, "comma", CSV_HEADER, 0, 0, None),
            (2, "comma", CSV_HEADER, 0, 0, None),
            (3, "tab", missing_columns, 2, 1, None),
            (4, "tab", missing_columns, 2, 1, 3),
            (5, "comma", "", 0, 0, None),
        ],
    )


def test_infer_file_schemas(analyse):
    csv_text = f'n,big,padded,gaps\n+7,{2**63}, 1,"NA"\nnull,1,2,\nragged,line\n'
    assert_same_rows(
        analyse("infer_file_schemas", answer_files=[("f", csv_text), ("f", None)]).drop(
            "file_id"
        ),
        [(1, "n", "bigint", 1), (2, "big", "double", 0), (3, "padded", "string", 0)]
        + [(4, "gaps", "unknown", 2)],
    )


def test_cleaning_audit(analyse):
    # Deduplication keeps the first complete row at timestamp 0 and drops its valid duplicate.
    # The retained row is then filtered out because its elapsed time is too short.
    rows = [logged(answer=None), logged(elapsed=999), logged(), logged(1, elapsed=9000)]
    rows += [
        logged(2, question="Q1", user="x"),
        logged(3, user=" u1"),
        logged(4, elapsed=1000),
    ]
    assert_same_rows(
        analyse("cleaning_audit", answer_log=rows).drop("rule_name"),
        [(step, 8 - step, 1, 7 - step) for step in range(1, 7)],
    )


def test_duplicate_counts(analyse):
    rows = [
        logged(None),
        logged(None),
        logged(None, answer="A"),
        logged(user="U1"),
        logged(),
    ]
    assert_same_rows(
        analyse("duplicate_counts", answer_log=rows),
        [("all_columns", 5, 1, 1), ("submission", 5, 2, 1)],
    )


def test_top_categories(analyse):
    answers = [None, "z", "z", "", "é", "B", *"abcdefgh"]
    top_df = analyse(
        "top_categories", answer_log=[logged(answer=answer) for answer in answers]
    )
    assert_same_rows(
        top_df.filter("column_name = 'user_answer'").drop("column_name"),
        [
            (1, "z", 2, 2 / 13),
            *[(rank, a, 1, 1 / 13) for rank, a in enumerate(["", *"Babcdefg"], 2)],
        ],
    )


def test_answer_shares(analyse):
    rows = [logged(answer=answer) for answer in ("a", "a", "a ", "", None)]
    shares_df = analyse("answer_shares", answer_log=rows).drop("column_name")
    assert_same_rows(shares_df, [("a", 2, 0.5), ("a ", 1, 0.25), ("", 1, 0.25)])


def test_daily_activity(analyse):
    rows = [
        logged(0),
        logged(MS_PER_DAY - 1),
        logged(5, user="U1"),
        logged(-1, user=None),
    ]
    assert_same_rows(
        analyse("daily_activity", answer_log=[*rows, logged(None), logged(2**62)]),
        [(date(1970, 1, 1), 3, 2), (date(1969, 12, 31), 1, 0)],
    )


def test_activity_by_hour(analyse):
    timestamps = [
        "2023-03-12 02:30:00",
        "2023-06-01T08:00:00.5+05:30",
        "2023-12-31 23:30:00-01:00",
    ]
    rows = [
        make_archive_row(ts, seconds=None)
        for ts in [*timestamps, "2023-02-30 02:00:00", None]
    ]
    assert_same_rows(analyse("activity_by_hour", answer_archive=rows), [(2, 2), (0, 1)])


def test_hard_questions(analyse):
    # q1 and q2 tie exactly at both thresholds. q5 has no valid duration and is excluded;
    # including it would raise the error threshold.
    responses = {
        "q1": (9.0, "ab"),
        "q2": (9.0, ["a", None]),
        "q3": (9.0, "aa"),
        "q4": (1.0, "ab"),
    }
    rows = [
        make_archive_row(question=question, answer=answer, seconds=seconds)
        for question, (seconds, answers) in {
            **responses,
            "q5": (math.nan, "abcd"),
        }.items()
        for answer in answers
    ]
    assert_same_rows(
        analyse("hard_questions", answer_archive=rows),
        [("q1", 2, 1, 9), ("q2", 2, 1, 9)],
    )


def test_question_features_threshold(analyse):
    durations = {"q1": 10.0, "q2": 30.0, "untimed": None}
    rows = [
        make_archive_row(question=name, seconds=seconds)
        for name, seconds in durations.items()
    ] * 10
    rows += [make_archive_row(question="rare")] * 9
    scored_df = analyse("question_features_threshold", answer_archive=rows)
    assert_same_rows(
        scored_df.select("question_id", "success_z", "difficulty", "difficulty_class"),
        [("q1", 0, -1, "Easy"), ("q2", 0, 1, "Easy"), ("untimed", 0, None, "Hard")],
    )


def test_well_attempted_answers(analyse):
    rows = (
        [logged(answer=None)] * 10
        + [logged(question="q2")] * 9
        + [logged(question=None)] * 10
    )
    filtered_df = analyse("well_attempted_answers", answer_log=rows)
    assert_same_rows(
        filtered_df.select("row_id"), [(row_id,) for row_id in range(1, 11)]
    )


def test_rank_exam_difficulty(analyse):
    sittings = [
        ("b", 40, 30),
        ("a", 40, 30),
        ("c", 80, 10),
        ("d", 80, 10),
        ("d", 999, 99),
    ]
    sittings += [("untimed", 60, math.nan), (None, 0, 99)]
    rows = [
        ("u1", exam, None, 1, 1, mark, minutes, *[None] * 7)
        for exam, mark, minutes in sittings
    ]
    score = 1 + math.sqrt(1.25)
    assert_same_rows(
        analyse("rank_exam_difficulty", exam_sittings=rows).drop(
            "success_rate", "avg_minutes"
        ),
        [
            ("a", 1, score, "Medium", 1),
            ("b", 1, score, "Medium", 2),
            ("c", 1, -score, "Easy", 3),
        ]
        + [("d", 1, -score, "Easy", 4), ("untimed", 1, None, None, 5)],
    )


def test_user_segment_grid(analyse):
    rows = [make_archive_row(user="a", seconds=20.0)] * 30 + [
        make_archive_row(user="b", seconds=30.0)
    ] * 29
    rows += [make_archive_row(user="c", seconds=120.0)] * 16 + [
        make_archive_row(user="b", seconds=120.5)
    ]
    assert_same_rows(
        analyse(
            "user_segment_grid", answer_archive=[*rows, make_archive_row(user=None)]
        ),
        [(16, "Normal", "Normal", 1, 20), (16, "Casual", "Slow", 2, 75)],
    )


def test_interaction_features(analyse):
    # "b" and "a" tie for the mode. "b" wins by first occurrence, even though that row's user is null.
    rows = [
        make_archive_row(answer="b", user=None, seconds=2.0),
        make_archive_row("unreadable", answer="a", seconds=math.nan),
        make_archive_row("2023-01-01 10:00:00", answer="b", seconds=4.0),
        make_archive_row("2023-01-01 12:00:00+05:00", answer="a", seconds=6.0),
        make_archive_row(None, answer=None, seconds=None),
    ]
    assert_same_rows(
        analyse("interaction_features", answer_archive=rows),
        [
            (row_id, seconds, int(row_id == 3), 0.4, 4, 0.25, 5, order, 2.4)
            for row_id, seconds, order in [
                (2, None, 3),
                (3, 4, 2),
                (4, 6, 1),
                (5, None, 4),
            ]
        ],
    )


def test_kernel_density(analyse):
    rows = [make_archive_row(), make_archive_row(question="q2", seconds=20.0)] * 5
    rows += [
        make_archive_row(question="rare", seconds=seconds)
        for seconds in (1.0, 1.0, 1.0, 1.0, 121.0)
    ]
    points = sorted(collect_rows(analyse("kernel_density", answer_archive=rows)))
    bandwidth = math.sqrt(50) * 2**-0.2
    endpoint_density = (1 + math.exp(-50 / bandwidth**2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    assert len(points) == 200
    assert (*points[0], *points[-1]) == pytest.approx(
        (0, 10, endpoint_density, 199, 20, endpoint_density)
    )


def test_classification_report(analyse):
    label_pairs = [("A", "A"), ("A", "A"), ("A", "a"), ("B", "A"), ("B", None)]
    rows = [("m", *label_pair, *[None] * 5) for label_pair in label_pairs]
    assert_same_rows(
        analyse("classification_report", outside_predictions=rows).drop("model_name"),
        [
            ("class", "A", 2 / 3, 2 / 3, 2 / 3, 3),
            ("class", "B", 0, 0, 0, 1),
            ("class", "a", 0, 0, 0, 0),
            ("macro", "", 2 / 9, 2 / 9, 2 / 9, 4),
            ("weighted", "", 0.5, 0.5, 0.5, 4),
            ("accuracy", "", 0.5, 0.5, 0.5, 4),
        ],
    )
