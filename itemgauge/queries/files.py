"""Queries for validating and ingesting answer files and exporting the log to CSV."""

from pyspark.sql import DataFrame, SparkSession

from itemgauge.functions.delimited import MISSING_TOKENS
from itemgauge.operators import deliveries
from itemgauge.plans.ingestion import run_ingestion
from itemgauge.schemas import RAW_LOG_SCHEMA
from itemgauge.scratch import scratch_path
from itemgauge.sources.csv import read_csv, write_csv
from itemgauge.sources.tables import read_table

_REQUIRED_FIELDS = list(deliveries.REQUIRED_FIELDS)
_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

# ``headers`` has one row per file; ``data_lines`` has one row per non-empty line after the header.
_LINES_CTE = rf"""
WITH bodies AS (
    SELECT *, regexp_replace(coalesce(file_text, ''), '^\x{{FEFF}}', '') AS body FROM answer_files),
raw_lines AS (
    SELECT file_id, body = '' AS empty, if(contains(lines[1], chr(9)), chr(9), ',') AS sep,
        unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM bodies)),
split_lines AS (
    SELECT *, [if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f) FOR f IN
        regexp_extract_all(line || sep, '("(?:[^"]|"")*"|[^' || sep || ']*)' || sep, 1)] AS fields
    FROM raw_lines),
headers AS (SELECT file_id, empty, sep, fields AS header FROM split_lines WHERE line_no = 1),
data_lines AS (
    SELECT file_id, line_no, header, len(fields) != len(header) AS ragged,
        [if(f IN {MISSING_TOKENS}, NULL, f) FOR f IN fields] AS cells
    FROM split_lines JOIN headers USING (file_id) WHERE line_no > 1 AND line != '')"""


def check_answer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's delimiter, missing columns, ragged lines and any earlier duplicate."""
    return deliveries.check_files(read_table(spark, data_dir, "answer_files"))


CHECK_ANSWER_FILES_SQL = f"""{_LINES_CTE}
SELECT file_id, if(sep = ',', 'comma', 'tab') AS separator,
    coalesce(array_to_string([c FOR c IN {_REQUIRED_FIELDS} IF NOT list_contains(header, c)], ','), '')
        AS missing_columns,
    coalesce(lines, 0) AS data_lines, coalesce(ragged_lines, 0) AS ragged_lines,
    if(empty, NULL, nullif(min(file_id) OVER (PARTITION BY file_text), file_id)) AS copy_of
FROM answer_files JOIN headers USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS lines, count(*) FILTER (ragged) AS ragged_lines
    FROM data_lines GROUP BY file_id) USING (file_id)"""


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type and count the missing values of each column in each answer file."""
    return deliveries.infer_schemas(read_table(spark, data_dir, "answer_files"))


INFER_FILE_SCHEMAS_SQL = f"""{_LINES_CTE}
SELECT file_id, column_no::INT AS column_no, column_name,
    CASE WHEN count(cell) = 0 THEN 'unknown'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+'))
            AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '{_NUMBER_PATTERN}')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(line_no) - count(cell) AS missing
FROM (SELECT file_id, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_no
    FROM headers WHERE NOT empty)
LEFT JOIN (SELECT file_id, line_no, unnest(cells) AS cell,
    generate_subscripts(cells, 1) AS column_no FROM data_lines WHERE NOT ragged)
    USING (file_id, column_no)
GROUP BY file_id, column_no, column_name"""


def ingest_answer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of all answer files into a single typed log."""
    files_df = read_table(spark, data_dir, "answer_files")
    return run_ingestion(spark, files_df, scratch_path(spark, "ingestion")).table


def _parse_integer_sql(field: str) -> str:
    return f"""CASE WHEN regexp_full_match({field}, '{_NUMBER_PATTERN}')
        AND try_cast({field} AS DECIMAL(38, 18)) % 1 = 0
        THEN try_cast(try_cast({field} AS DECIMAL(38, 18)) AS BIGINT) END"""


INGEST_ANSWER_FILES_SQL = f"""{_LINES_CTE},
picked AS (
    SELECT file_id, line_no, [cells[list_position(header, c)] FOR c IN {_REQUIRED_FIELDS}] AS v
    FROM data_lines
    WHERE NOT ragged AND list_sort([h FOR h IN header IF list_contains({_REQUIRED_FIELDS}, h)])
        = list_sort({_REQUIRED_FIELDS}))
SELECT file_id, line_no, {_parse_integer_sql("v[1]")} AS timestamp_ms,
    {_parse_integer_sql("v[2]")} AS solving_id, v[3] AS question_id, v[4] AS user_answer,
    {_parse_integer_sql("v[5]")} AS elapsed_time, v[6] AS user_id
FROM picked
WHERE (v[1] IS NULL) = (timestamp_ms IS NULL) AND (v[2] IS NULL) = (solving_id IS NULL)
    AND (v[5] IS NULL) = (elapsed_time IS NULL)"""


def export_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log to CSV and read it back; the only change is that empty strings become null."""
    export_dir = scratch_path(spark, "export")
    write_csv(read_table(spark, data_dir, "answer_log"), export_dir)
    return read_csv(spark, export_dir, RAW_LOG_SCHEMA, separator=",")


EXPORT_CSV_ROUND_TRIP_SQL = """
SELECT * REPLACE (nullif(question_id, '') AS question_id, nullif(user_answer, '') AS user_answer,
    nullif(user_id, '') AS user_id)
FROM answer_log"""
