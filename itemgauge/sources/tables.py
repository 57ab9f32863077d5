"""Load job input from a DataFrame, Parquet files or CSV files with headers."""

import os
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from itemgauge.functions.delimited import MISSING_TOKENS
from itemgauge.operators.conversions import text_to_timestamp
from itemgauge.operators.ordering import add_file_order_row_number
from itemgauge.schemas import (
    CLEAN_ANSWERS,
    RAW_LOG_SCHEMA,
    ROW_ID,
    require_columns,
    text_columns,
)
from itemgauge.sources import csv, filesystem

Source = DataFrame | str | os.PathLike

_PARQUET_MAGIC = b"PAR1"


def table_location(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the question bank at ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the question bank at ``data_dir``."""
    return spark.read.parquet(table_location(data_dir, name))


def is_csv(spark: SparkSession, source: Source) -> bool:
    """Return whether ``source`` points to non-Parquet files, based on magic bytes, not extension."""
    if isinstance(source, DataFrame):
        return False
    file = filesystem.find_first_data_file(spark, source)
    return (
        filesystem.read_leading_bytes(spark, file, len(_PARQUET_MAGIC))
        != _PARQUET_MAGIC
    )


def load(
    spark: SparkSession,
    source: Source,
    schema: StructType | None = None,
    *,
    aliases: Mapping[str, str] | None = None,
    order_column: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Load ``source``, which may be a DataFrame or a path to Parquet or CSV files.

    CSV column types come from ``schema``, or are inferred if it is omitted. ``aliases`` maps
    alternative column names to schema names. If the files lack ``order_column``, it is added as a
    row number in file order. Malformed CSV records raise ``MalformedCsvError`` unless a
    ``quarantine`` directory is provided.
    """
    if isinstance(source, DataFrame):
        return _apply_column_aliases(source, aliases)
    location = os.fspath(source)
    if is_csv(spark, location):
        return csv.read_csv(
            spark,
            location,
            schema,
            missing_tokens=_get_missing_tokens(spark, location, schema),
            aliases=aliases,
            order_column=order_column,
            quarantine=quarantine,
        )
    df = spark.read.parquet(location)
    needs_row_number = order_column is not None and order_column not in df.columns
    return _apply_column_aliases(
        add_file_order_row_number(df, order_column) if needs_row_number else df, aliases
    )


def load_raw_log(
    spark: SparkSession, source: Source, quarantine: str | None = None
) -> DataFrame:
    """Load a raw log with ``RAW_LOG_SCHEMA``, accepting ``timestamp`` for ``timestamp_ms``."""
    aliases = {"timestamp": "timestamp_ms"}
    raw_log = load(
        spark,
        source,
        RAW_LOG_SCHEMA,
        aliases=aliases,
        order_column=ROW_ID,
        quarantine=quarantine,
    )
    require_columns(raw_log, RAW_LOG_SCHEMA.names)
    return raw_log.select(RAW_LOG_SCHEMA.names)


def load_answers(
    spark: SparkSession, source: Source, order_column: str | None = None
) -> DataFrame:
    """Load answers with durations in seconds, parsing string timestamps into ``answered_at``.

    Missing columns are allowed here because each operator validates the columns it requires.
    """
    aliases = {"timestamp_text": "answered_at", "timestamp": "answered_at"}
    answers = load(
        spark, source, CLEAN_ANSWERS, aliases=aliases, order_column=order_column
    )
    is_text = "answered_at" in text_columns(answers)
    return text_to_timestamp(answers, "answered_at") if is_text else answers


def write_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing table, and read it back."""
    filesystem.require_safe_to_overwrite(df.sparkSession, folder)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.mode("overwrite").parquet(str(folder))
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


def _get_missing_tokens(
    spark: SparkSession, location: str, schema: StructType | None
) -> Sequence[str]:
    """Return the null tokens. ``NA`` means null in external files but is an answer in our exports."""
    if schema is not None and ROW_ID not in schema.names:
        return ()
    is_export = schema is not None and ROW_ID in re.findall(
        r"\w+", csv.first_line(spark, location)
    )
    return () if is_export else MISSING_TOKENS


def _apply_column_aliases(
    df: DataFrame, aliases: Mapping[str, str] | None
) -> DataFrame:
    for alias, canonical_name in (aliases or {}).items():
        if canonical_name not in df.columns:
            df = df.withColumnRenamed(alias, canonical_name)
    return df
