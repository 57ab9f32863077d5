"""Validation, schema inference and parsing of raw files, read whole (``file_text``) or by line.

Each file has its own header, column order and delimiter (tab if the header contains one, otherwise
comma), so a single CSV scan cannot read them all. Lines end in LF or CRLF, a leading byte-order
mark is ignored, and multiline fields are not supported. Lines are parsed without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from itemgauge.functions import delimited
from itemgauge.operators.joins import join_lookup
from itemgauge.schemas import RAW_LOG_SCHEMA, require_columns
from itemgauge.scratch import materialize

# Maps each required header field to its column in the raw log schema.
REQUIRED_FIELDS = {
    "timestamp": "timestamp_ms",
    "solving_id": "solving_id",
    "question_id": "question_id",
    "user_answer": "user_answer",
    "elapsed_time": "elapsed_time",
    "user_id": "user_id",
}

_BYTE_ORDER_MARK = "\ufeff"
_LINE_END = r"\r?\n"
_LAYOUT_COLUMNS = ["file_id", "tabbed", "width", "positions", "fault"]


def check_files(files: DataFrame) -> DataFrame:
    """Report each file's delimiter, missing columns, and data and ragged line counts.

    For a duplicate file, ``copy_of`` is the lowest ``file_id`` with the same content.
    """
    files_with_header = _with_header(files)
    lines_by_file = _data_lines(files_with_header).groupBy("file_id")
    line_counts = lines_by_file.agg(
        F.count("*").alias("data_lines"), F.count_if("ragged").alias("ragged_lines")
    )
    file_metadata = materialize(
        files_with_header.select(
            "file_id",
            F.when(F.col("tabbed"), "tab").otherwise("comma").alias("separator"),
            F.array_join(_missing_fields(), ",").alias("missing_columns"),
            F.when(~F.col("empty"), F.sha2("file_text", 256)).alias("digest"),
        )
    )
    duplicate_digests = (
        file_metadata.dropna(subset=["digest"])
        .groupBy("digest")
        .agg(F.min("file_id").alias("original"), F.count("*").alias("deliveries"))
        .filter("deliveries > 1")
    )
    return (
        join_lookup(file_metadata, duplicate_digests, ["digest"])
        .join(line_counts, "file_id", "left")
        .fillna(0, ["data_lines", "ragged_lines"])
        .withColumn("copy_of", F.nullif("original", "file_id"))
        .select(
            "file_id",
            "separator",
            "missing_columns",
            "data_lines",
            "ragged_lines",
            "copy_of",
        )
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type and count missing values for each column of each file."""
    files_with_header = _with_header(files)
    header_fields = F.posexplode(F.when(~F.col("empty"), F.col("header"))).alias(
        "position", "column_name"
    )
    field_values = F.posexplode(F.when(~F.col("ragged"), F.col("fields"))).alias(
        "position", "text"
    )
    value = delimited.null_if_missing(F.col("text"))
    column_stats = (
        _data_lines(files_with_header)
        .select("file_id", field_values)
        .groupBy("file_id", "position")
        .agg(
            F.max(delimited.type_rank(value)).alias("rank"),
            F.count_if(value.isNull()).alias("missing"),
        )
    )
    return (
        files_with_header.select("file_id", header_fields)
        .join(column_stats, ["file_id", "position"], "left")
        .fillna(0, ["rank", "missing"])
        .select(
            "file_id",
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            F.get(F.lit(list(delimited.TYPE_NAMES)), F.col("rank")).alias(
                "inferred_type"
            ),
            "missing",
        )
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Return line 1 of every file, plus each valid file's non-empty data lines as log columns.

    Rejected records have a ``reason`` and keep their raw text in ``line``. A reason on line 1
    rejects the entire file, in which case ``line`` holds the full file text.
    """
    text = F.col("file_text")
    line_array = F.when(F.isnull("fault"), F.split(text, _LINE_END)).otherwise(
        F.array(text)
    )
    return _parse_records(
        _explode_lines(_with_layout(_with_header(files)), line_array, _LAYOUT_COLUMNS)
    )


def parse_lines(lines: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Parse rows of ``file_id``, ``line_no`` and ``line`` in the same way as ``parse_files``.

    ``first_lines`` lists every ``file_id`` with its ``first_line`` (null for an empty file). For a
    rejected file, that line is reported instead of the full text.
    """
    files = _with_layout(_with_header_fields(first_lines))
    valid_layouts = files.filter(F.isnull("fault")).select(_LAYOUT_COLUMNS)
    data_lines = join_lookup(
        lines.filter("line_no > 1"), valid_layouts, ["file_id"], "inner"
    )
    header_lines = files.withColumns({"line_no": F.lit(1), "line": F.col("first_line")})
    return _parse_records(data_lines.union(header_lines.select(data_lines.columns)))


def _parse_records(lines: DataFrame) -> DataFrame:
    is_data = F.col("line_no") > 1
    lines = _with_fields(lines.filter(~is_data | (F.col("line") != ""))).withColumns(
        {
            column: delimited.null_if_missing(F.get("fields", F.get("positions", i)))
            for i, column in enumerate(REQUIRED_FIELDS.values())
        }
    )
    long_columns = [
        c
        for c in REQUIRED_FIELDS.values()
        if isinstance(RAW_LOG_SCHEMA[c].dataType, LongType)
    ]
    lines = lines.withColumns(
        {f"_{c}": delimited.parse_long(F.col(c)) for c in long_columns}
    )
    reason = F.coalesce(
        "fault",
        F.when(F.col("ragged"), "wrong_field_count"),
        *[
            F.when(F.isnotnull(c) & F.isnull(f"_{c}"), f"bad_number:{c}")
            for c in long_columns
        ],
    )
    return lines.select(
        "file_id",
        "line_no",
        *[
            F.col(f"_{c}" if c in long_columns else c).alias(c)
            for c in REQUIRED_FIELDS.values()
        ],
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
    )


def _with_header(files: DataFrame) -> DataFrame:
    require_columns(files, ["file_id", "file_text"])
    text = F.col("file_text")
    head = F.when(~text.isin("", _BYTE_ORDER_MARK), F.substring_index(text, "\n", 2))
    first_line = F.regexp_extract(
        head, rf"\A{_BYTE_ORDER_MARK}?([^\n]*?)(?:{_LINE_END}|\z)", 1
    )
    return _with_header_fields(files.withColumn("first_line", first_line))


def _with_header_fields(files: DataFrame) -> DataFrame:
    first_line = F.coalesce("first_line", F.lit(""))
    return (
        files.withColumns(
            {"empty": F.isnull("first_line"), "tabbed": first_line.contains("\t")}
        )
        .withColumn("header", delimited.split_fields(first_line, F.col("tabbed")))
        .withColumn("width", F.size("header"))
    )


def _with_layout(files_with_header: DataFrame) -> DataFrame:
    positions = [
        F.array_position("header", name).cast("int") - 1 for name in REQUIRED_FIELDS
    ]
    return files_with_header.withColumns(
        {"positions": F.array(positions), "fault": _header_error()}
    )


def _explode_lines(
    files: DataFrame, line_array: Column, passthrough_columns: list[str]
) -> DataFrame:
    lines = files.select(
        *passthrough_columns, F.posexplode(line_array).alias("index", "line")
    )
    return lines.withColumn("line_no", F.col("index").cast("long") + 1)


def _with_fields(lines: DataFrame) -> DataFrame:
    fields = F.when(
        F.col("line_no") > 1, delimited.split_fields(F.col("line"), F.col("tabbed"))
    )
    is_ragged = F.array_size("fields") != F.col("width")
    return lines.withColumn("fields", fields).withColumn("ragged", is_ragged)


def _data_lines(files_with_header: DataFrame) -> DataFrame:
    """Return one row per non-empty line after the header, split into ``fields``."""
    lines = _explode_lines(
        files_with_header,
        F.split("file_text", _LINE_END),
        ["file_id", "tabbed", "width"],
    )
    return _with_fields(lines.filter("line_no > 1 AND line != ''"))


def _missing_fields() -> Column:
    return F.array_except(F.lit(list(REQUIRED_FIELDS)), "header")


def _header_error() -> Column:
    missing = _missing_fields()
    match_count = F.size(F.filter("header", lambda field: field.isin(*REQUIRED_FIELDS)))
    return (
        F.when(F.col("empty"), "empty_file")
        .when(
            F.size(missing) > 0,
            F.concat(F.lit("missing_columns:"), F.array_join(missing, ",")),
        )
        .when(match_count > len(REQUIRED_FIELDS), "repeated_columns")
    )
