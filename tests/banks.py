"""Small question banks with edge-case rows. All data is synthetic."""

import math
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ANSWER_FIELDS_DDL = (
    "timestamp_ms long, solving_id long, question_id string, user_answer string, "
    "elapsed_time long, user_id string"
)
TABLE_SCHEMAS = {
    "answer_log": f"row_id long, {_ANSWER_FIELDS_DDL}",
    "answer_feed": f"feed_id long, received_at timestamp, {_ANSWER_FIELDS_DDL}",
    "answer_archive": (
        "row_id long, timestamp_text string, solving_id long, question_id string, "
        "user_answer string, user_id string, elapsed_time_seconds double"
    ),
    "answer_files": "file_id long, file_name string, file_text string",
    "exam_sittings": (
        "sitting_id long, user_id string, exam_code string, device string, grade_level int, "
        "questions_seen int, score_pct double, minutes_spent double, form_version int, "
        "bonus_points double, booked_date_s long, start_time_ms long, end_time_us long, "
        "sync_time_ns long, remark string"
    ),
    "exam_questions": "listing_id long, exam_code string, question_no int, question_id string",
    "outside_predictions": (
        "prediction_id long, model_name string, actual_class string, predicted_class string, "
        "p_easy double, p_medium double, p_hard double, actual_score double, predicted_score double"
    ),
}

CSV_HEADER = "timestamp,solving_id,question_id,user_answer,elapsed_time,user_id"

_EDGE_CASE_LONGS = [
    None,
    0,
    -1,
    -1001,
    2**63 - 1,
    -(2**63),
    253_402_300_799_999,
    -62_135_596_800_000,
]
_EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.5,
    120.0,
    999.0,
]
_NON_ASCII = ["\u3000", "q\u0661", "é", "\U0001f600", "Ｚ"]
_EDGE_CASE_IDS = [None, "", " ", "Q1", "q1z", "q1\n", "q", "u", "NA", *_NON_ASCII]
_EDGE_CASE_ANSWERS = [
    *_EDGE_CASE_IDS,
    "A",
    " b\t",
    "b\xa0",
    'a,"b"',
    "a\r\nb",
    "a\rb",
    "b\\",
    '\\"',
    "null",
    "É",
    "#",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2023-02-30 10:00:00",
    "2023-03-05",
    "2023-03-05 24:00:00",
    "2023-03-05 23:59:60",
    " 2023-03-05 10:00:00",
    "2023-03-05 10:00:00\n",
    "2023-3-5 10:00:00",
    "2023-03-05 10:00:00.",
    "2023-03-05 10:00:00+0530",
    "2023-03-12T02:30:00",
    "2023-03-05T23:59:59.9999999999Z",
    "2023-12-31 23:30:00-01:00",
    "1969-12-31 23:59:59.5",
    "1500-06-01 00:00:00+14:00",
]
_EDGE_CASE_CSV_CONTENTS = [
    None,
    "",
    "\ufeff",
    "\n",
    CSV_HEADER,
    f"{CSV_HEADER}\n1,1,q1,a,1000,u1",
    f"\ufeff{CSV_HEADER}\r\n1,1,q1,a,1000,u1\r\n\r\n2,2,q2, b ,NA,u2\r\n3,3,q3,c,5,u3\r",
    f"{CSV_HEADER}\n{CSV_HEADER}\n1,1,q1\n1,1,q1,a,1000,u1,extra\n \n,,,,,\n",
    f'{CSV_HEADER}\n"1","7.0","q1","a, ""b""","1.7E+3","N/A"\n1,1,"",b\\,1e-1,u\n',
    f'{CSV_HEADER}\n1,10e-1,q,"""",-0.0,u\n',
    f"{CSV_HEADER}\n9223372036854775807,-9223372036854775808,q,a,+5,u\n9223372036854775808,1,q,a,1,u\n",
    f"{CSV_HEADER}\n1,1,q,a,9000ms,u\n1,1,q,a, 7,u\n1,1,q,a,7.5,u\n1,1,q,a,1e19,u\n1,1,q,a,007,u\n",
    CSV_HEADER.replace(",", "\t")
    + '\n1\t1\tq1\ta,b\t1000\tu1\n1\t1\tq1\t"a\tb"\t1000\tu1\n',
    f"{CSV_HEADER},user_id\n1,1,q1,a,1000,u1,u2\n",
    f"note,note,{CSV_HEADER}\nx,y,1,1,q1,a,1000,u1\n",
    CSV_HEADER.upper() + "\n1,1,q1,a,1000,u1\n",
    "\n" + CSV_HEADER + "\n1\n",
]


def make_arrow_table(ddl: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows`` and a DDL schema such as ``"id long, name string"``."""
    fields = [column.rsplit(" ", 1) for column in ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_bank(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write a question bank as Parquet files. Tables that are not given are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(
    seed: int = 1, num_rows: int = 600
) -> dict[str, list[tuple]]:
    """Generate rows with many ties, skew toward one question and user, and some edge-case values."""
    rng = random.Random(seed)

    def maybe_edge_case(value: object, edge_cases: Sequence) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.1 else value

    def make_question_id() -> object:
        return maybe_edge_case(
            f"q{rng.choice([1, rng.randrange(2, 30), rng.randrange(2, 12)])}",
            _EDGE_CASE_IDS,
        )

    def make_user_id() -> object:
        return maybe_edge_case(
            f"u{rng.choice([1, rng.randrange(2, 15), rng.randrange(2, 15)])}",
            _EDGE_CASE_IDS,
        )

    def make_user_answer() -> object:
        return maybe_edge_case(rng.choice("aabc"), _EDGE_CASE_ANSWERS)

    def make_answer_row() -> tuple:
        timestamp_ms = maybe_edge_case(
            1_700_000_000_000 + 9_000_000 * rng.randrange(30), _EDGE_CASE_LONGS
        )
        elapsed_ms = maybe_edge_case(
            500 * rng.randrange(80),
            [*_EDGE_CASE_LONGS[:4], 999, 120_000, 700_001, 10**12],
        )
        return (
            timestamp_ms,
            maybe_edge_case(rng.randrange(3), _EDGE_CASE_LONGS),
            make_question_id(),
            make_user_answer(),
            elapsed_ms,
            make_user_id(),
        )

    def make_archive_row() -> tuple:
        base_timestamp = (
            f"2023-03-{rng.randrange(1, 9):02d} {rng.randrange(24):02d}:00:00"
        )
        timestamp_text = maybe_edge_case(
            base_timestamp + rng.choice(["", "Z", ".250", "+05:30"]),
            _EDGE_CASE_TIMESTAMPS,
        )
        return (
            timestamp_text,
            1,
            make_question_id(),
            make_user_answer(),
            make_user_id(),
            maybe_edge_case(rng.randrange(400) / 10, _EDGE_CASE_DOUBLES),
        )

    def make_sitting_row() -> tuple:
        questions_seen = rng.randrange(5, 40)
        int_values = maybe_edge_case(
            rng.randrange(1, 13), [None, -(2**31)]
        ), maybe_edge_case(questions_seen, [None])
        double_values = [
            maybe_edge_case(value, _EDGE_CASE_DOUBLES)
            for value in (rng.randrange(40) * 2.5, questions_seen + rng.random())
        ]
        epochs = [
            maybe_edge_case(
                1_700_000_000 * 1000**i + rng.randrange(5), _EDGE_CASE_LONGS
            )
            for i in range(4)
        ]
        string_values = make_user_id(), make_question_id(), make_user_answer()
        return (
            *string_values,
            *int_values,
            *double_values,
            maybe_edge_case(2, [None]),
            None,
            *epochs,
            None,
        )

    def make_prediction_row() -> tuple:
        classes = [
            maybe_edge_case(rng.choice(["Easy", "Medium", "Hard"]), [None, "easy", ""])
            for _ in "ap"
        ]
        scores = [
            maybe_edge_case(rng.randrange(11) / 10, _EDGE_CASE_DOUBLES)
            for _ in range(5)
        ]
        return (
            maybe_edge_case(rng.choice(["first", "second"]), _EDGE_CASE_IDS),
            *classes,
            *scores,
        )

    def make_rows_with_ids(make_row: object, count: int) -> list[tuple]:
        ids = [-(2**63), 2**63 - 1, *rng.sample(range(-count, 10 * count), count - 2)]
        return [(row_id, *make_row()) for row_id in ids]

    start_time = datetime(2025, 1, 1, tzinfo=UTC)
    feed_rows = make_rows_with_ids(
        lambda: (start_time + timedelta(hours=rng.randrange(40)), *make_answer_row()),
        num_rows // 2,
    )
    return {
        "answer_log": make_rows_with_ids(make_answer_row, num_rows),
        "answer_feed": feed_rows + rng.choices(feed_rows, k=num_rows // 10),
        "answer_archive": make_rows_with_ids(make_archive_row, num_rows),
        "answer_files": [
            (99 - i, "export.csv", text)
            for i, text in enumerate(_EDGE_CASE_CSV_CONTENTS * 2)
        ],
        "exam_sittings": make_rows_with_ids(make_sitting_row, num_rows // 3),
        "outside_predictions": make_rows_with_ids(make_prediction_row, num_rows // 2),
        "exam_questions": make_rows_with_ids(
            lambda: (make_user_id(), maybe_edge_case(1, [None]), make_question_id()),
            num_rows // 4,
        ),
    }
