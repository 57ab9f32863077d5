"""Tests that CSV ingestion loses no records at any file size, on synthetic valid and malformed files."""

import csv
import io
import random

import pytest

from itemgauge.plans.cleaning import run_standard_cleaning
from itemgauge.sources.csv import read_csv
from itemgauge.sources.lines import MalformedCsvError
from itemgauge.sources.tables import load, load_raw_log
from tests.banks import CSV_HEADER
from tests.comparison import assert_same_rows

VALID_LINES = [f"{i},1,q1,a,2000,u1" for i in range(100)]
MALFORMED_LINES = {
    "1,1,q1,a,b,3000,u1": "wrong_field_count",
    "1,1,q1": "wrong_field_count",
    "1,1,q1,a,9000ms,u1": "bad_value:elapsed_time",
    '1,1,q1,"a"b,2000,u1': "misplaced_quote_or_cr",
    "1,1,q1,a\rb,2000,u1": "misplaced_quote_or_cr",
}


def write_log(directory, lines):
    (directory / "log.csv").write_bytes("\n".join([CSV_HEADER, *lines]).encode())
    return directory / "log.csv"


@pytest.mark.parametrize("size", [10**8, 150])
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, split_bytes, size
):
    rng, expected = random.Random(8), []
    fragments = ["a", "é", ",", '"', "\n", "\r\n", "\n\n", '",\n"', "long " * 9 + "\n"]
    for filename in ("a.csv", "b.csv"):
        buffer = io.StringIO(newline="")
        buffer.write('\ufeffv,"two\nlines",last\r\n')
        for _ in range(25):
            fields = [
                "".join(rng.choices(fragments, k=rng.choice([0, 1, 1, 12])))
                for _ in range(2)
            ]
            line_ending = rng.choice(["\n", "\r\n", "\n\r\n"])
            csv.writer(buffer, lineterminator=line_ending).writerow(
                [len(expected), *fields]
            )
            expected.append(
                [len(expected) + 1, len(expected), *(field or None for field in fields)]
            )
        expected.append([len(expected) + 1, -1, '5" disk', "unended"])
        (tmp_path / filename).write_bytes(
            f'{buffer.getvalue()}-1,5" disk,unended'.encode()
        )

    split_bytes(size)
    assert (spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10) == (size == 150)
    loaded_df = load(spark, tmp_path, order_column="row_id")
    assert loaded_df.columns == ["row_id", "v", "two\nlines", "last"]
    assert_same_rows(loaded_df, expected)


def test_malformed_records_raise_error_with_counts(spark, tmp_path):
    log_path = write_log(tmp_path, [*VALID_LINES, *MALFORMED_LINES])
    message = "1 with bad_value:elapsed_time, the first in line 104 .*2 with wrong_field_count"
    with pytest.raises(MalformedCsvError, match=message):
        load_raw_log(spark, log_path)


def test_malformed_records_can_be_quarantined(spark, tmp_path):
    log_path = write_log(tmp_path, [*MALFORMED_LINES, *VALID_LINES])
    report = run_standard_cleaning(
        spark, log_path, tmp_path / "out", quarantine=True
    ).report
    assert report["rows_kept"] == 100 and sum(report["rejected_records"].values()) == 5
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected")).drop("file")
    assert_same_rows(
        rejected_df,
        [(line_no, *entry) for line_no, entry in enumerate(MALFORMED_LINES.items(), 2)],
    )


def test_unclosed_quote_raises_even_with_quarantine(spark, tmp_path):
    log_path = write_log(
        tmp_path, [*VALID_LINES[:2], '1,1,q1,"a,2000,u1', *VALID_LINES]
    )
    with pytest.raises(MalformedCsvError, match="line 4 .* never closed"):
        load_raw_log(spark, log_path, quarantine=tmp_path / "rejected")


def test_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(MalformedCsvError, match="different headers"):
        read_csv(spark, tmp_path)
