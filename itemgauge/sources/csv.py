"""Read and write standard CSV: header row, UTF-8, double quotes, inner quotes escaped by doubling.

Reads are lossless. Line endings may be LF or CRLF, even mixed within a file, and quoted fields may
contain line breaks. Files of any size are split across tasks without affecting the result. A
malformed record fails the job unless the caller provides a quarantine directory.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itemgauge.functions import delimited
from itemgauge.functions.times import parse_timestamp
from itemgauge.scratch import materialize_result
from itemgauge.sources import filesystem
from itemgauge.sources.lines import MalformedCsvError, read_records

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, folder: str, separator: str = ",") -> None:
    """Write ``df`` to ``folder`` as CSV files with headers, overwriting any existing table."""
    filesystem.require_safe_to_overwrite(df.sparkSession, folder)
    df.write.mode("overwrite").options(**_WRITE_OPTIONS, sep=separator).csv(str(folder))


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | None = None,
    *,
    separator: str | None = None,
    missing_tokens: Sequence[str] = (),
    aliases: Mapping[str, str] | None = None,
    order_column: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Read CSV files with headers, matching columns to ``schema`` by name or inferring their types.

    Empty lines are skipped. Empty fields and ``missing_tokens`` become null, as do unparseable
    timestamps and common missing-value markers in numeric columns. Columns not in ``schema`` remain
    strings. The separator defaults to a tab if the header contains one, otherwise a comma.
    ``aliases`` maps alternative column names to schema names. If ``order_column`` is missing, it is
    added as a row number in file order.

    A record with a misplaced quote or CR, the wrong field count, or an invalid number raises
    ``MalformedCsvError``. If ``quarantine`` is set, such records are instead written there as
    Parquet with ``file``, ``line_no``, ``reason`` and ``text``, and the valid rows are returned.
    Mismatched headers and unterminated quotes always raise.
    """
    separator = separator or ("\t" if "\t" in first_line(spark, location) else ",")

    def parse_records() -> DataFrame:
        records = _parse_fields(
            read_records(spark, str(location), separator), separator
        )
        names = _resolve_column_names(records, location, aliases or {})
        data_rows = records.filter(F.col("row_no").isNotNull())
        return _apply_schema(
            data_rows, names, schema, ["", *missing_tokens], order_column
        )

    parsed_df = materialize_result(parse_records)
    rejected_df = parsed_df.filter(F.col("reason").isNotNull()).select(
        "rejected.*", "reason"
    )
    if quarantine:
        filesystem.require_safe_to_overwrite(spark, quarantine)
        rejected_df.write.mode("overwrite").parquet(str(quarantine))
    else:
        _raise_if_malformed(rejected_df)
    return parsed_df.filter(F.col("reason").isNull()).select("row.*")


def first_line(spark: SparkSession, location: str) -> str:
    """Return the first non-empty line of one of the files at ``location``."""
    lines = spark.read.text(
        filesystem.escape_glob(filesystem.find_first_data_file(spark, location))
    )
    return "".join(lines.filter("value != ''").first() or [])


def _parse_fields(records: DataFrame, separator: str) -> DataFrame:
    fields = delimited.split_on(F.col("text"), separator)
    is_well_formed = delimited.is_well_quoted(F.col("text"), separator)
    return records.withColumns({"fields": fields, "is_sound": is_well_formed})


def _resolve_column_names(
    records: DataFrame, location: str, aliases: Mapping[str, str]
) -> list[str]:
    """Return the header shared by all files, suffixing empty or duplicate names with their index."""
    header_groups = records.filter(F.col("row_no").isNull()).groupBy(
        "fields", "is_sound"
    )
    headers = header_groups.agg(F.min("file").alias("file")).take(2)
    if len(headers) > 1:
        raise MalformedCsvError(
            f"{headers[0].file} and {headers[1].file} have different headers"
        )
    if not headers or not headers[0].is_sound:
        raise MalformedCsvError(
            f"{location} has no readable header; lines must end in LF or CRLF"
        )
    name_counts = Counter(name.lower() for name in headers[0].fields)
    names = [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{position}"
        for position, name in enumerate(headers[0].fields)
    ]
    for alias, canonical_name in aliases.items():
        if alias in names and canonical_name not in names:
            names[names.index(alias)] = canonical_name
    return names


def _apply_schema(
    df: DataFrame,
    names: Sequence[str],
    schema: StructType | None,
    missing_tokens: Sequence[str],
    order_column: str | None,
) -> DataFrame:
    """Cast each record to a typed ``row``, adding a ``reason`` and source location if malformed."""
    has_wrong_field_count = F.size("fields") != len(names)
    format_error = F.when(~F.col("is_sound"), "misplaced_quote_or_cr").when(
        has_wrong_field_count, "wrong_field_count"
    )
    fields = (F.get("fields", position) for position in range(len(names)))
    raw_cols = [delimited.null_if_missing(field, missing_tokens) for field in fields]
    if schema is None:
        types = _infer_types(df.filter(format_error.isNull()), raw_cols)
    else:
        schema_types = {field.name: field.dataType.simpleString() for field in schema}
        types = [schema_types.get(name, "string") for name in names]

    typed_cols = {
        f"value{i}": _cast_column(raw_col, dtype)
        for i, (raw_col, dtype) in enumerate(zip(raw_cols, types))
    }
    cast_errors = [
        F.when(
            F.isnull(typed_name) & delimited.null_if_missing(raw_col).isNotNull(),
            f"bad_value:{name}",
        )
        for name, raw_col, dtype, typed_name in zip(names, raw_cols, types, typed_cols)
        if dtype not in ("string", "timestamp")
    ]
    output_cols = [
        F.col(typed_name).alias(name) for name, typed_name in zip(names, typed_cols)
    ]
    if order_column and order_column not in names:
        output_cols.insert(0, F.col("row_no").alias(order_column))
    error_context = F.when(
        F.col("reason").isNotNull(), F.struct("file", "line_no", "text")
    )
    validated_df = df.withColumns(typed_cols).withColumn(
        "reason", F.coalesce(format_error, *cast_errors)
    )
    return validated_df.select(
        F.struct(output_cols).alias("row"), "reason", error_context.alias("rejected")
    )


def _infer_types(df: DataFrame, raw_cols: Sequence[Column]) -> list[str]:
    ranks = df.agg(
        *[F.max(delimited.type_rank(raw_col)) for raw_col in raw_cols]
    ).first()
    # Default all-null columns to double, assuming they are measurements not yet populated.
    return [delimited.TYPE_NAMES[rank] if rank else "double" for rank in ranks]


def _cast_column(raw_col: Column, data_type: str) -> Column:
    if data_type == "timestamp":
        return parse_timestamp(raw_col)
    if data_type in ("int", "bigint"):
        return delimited.parse_long(raw_col).try_cast(data_type)
    return raw_col.try_cast(data_type)


def _raise_if_malformed(rejected_df: DataFrame) -> None:
    error_summary = rejected_df.groupBy("reason").agg(
        F.count("*"), F.min(F.struct("file", "line_no"))
    )
    messages = [
        f"{count} with {reason}, the first in line {first.line_no} of {first.file}"
        for reason, count, first in sorted(error_summary.collect())
    ]
    if messages:
        raise MalformedCsvError(f"unreadable records: {'; '.join(messages)}")
