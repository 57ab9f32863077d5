"""Schemas of the domain tables, and helpers that validate required columns and types."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ROW_ID = "row_id"
SECONDS = "elapsed_time_seconds"

# Identifies a submission. The timestamp is first: it rarely ties, and sorts compare that key fastest.
SUBMISSION_KEY = ("timestamp_ms", "user_id", "question_id")
DELIVERY_ORDER = ("received_at", "feed_id")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ANSWER_FIELDS = {
    "timestamp_ms": LongType(),
    "solving_id": LongType(),
    "question_id": StringType(),
    "user_answer": StringType(),
    "elapsed_time": LongType(),
    "user_id": StringType(),
}
ANSWER_COLUMNS = tuple(_ANSWER_FIELDS)

RAW_LOG_SCHEMA = _build_schema(row_id=LongType(), **_ANSWER_FIELDS)

ANSWER_FEED = _build_schema(
    feed_id=LongType(), received_at=TimestampType(), **_ANSWER_FIELDS
)

CLEAN_ANSWERS = _build_schema(
    row_id=LongType(),
    answered_at=TimestampType(),
    solving_id=LongType(),
    question_id=StringType(),
    user_answer=StringType(),
    user_id=StringType(),
    elapsed_time_seconds=DoubleType(),
)

QUESTION_FEATURES = _build_schema(
    question_id=StringType(),
    attempts=LongType(),
    success_rate=DoubleType(),
    avg_time=DoubleType(),
    median_time=DoubleType(),
    time_std=DoubleType(),
    min_time=DoubleType(),
    max_time=DoubleType(),
    time_range=DoubleType(),
    log_attempts=DoubleType(),
    time_skew=DoubleType(),
    relative_time_variance=DoubleType(),
    success_z=DoubleType(),
    time_z=DoubleType(),
    difficulty=DoubleType(),
    difficulty_class=StringType(),
)

INTERACTION_FEATURES = _build_schema(
    row_id=LongType(),
    elapsed_time_seconds=DoubleType(),
    is_correct=IntegerType(),
    question_success_rate=DoubleType(),
    avg_time_per_question=DoubleType(),
    user_accuracy=DoubleType(),
    avg_user_time=DoubleType(),
    attempt_order=LongType(),
    difficulty_proxy=DoubleType(),
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has an unsupported type."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` listing any columns in ``names`` that are missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(
            f"required columns are absent: {missing}; the table has {df.columns}"
        )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def require_numeric(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` unless all columns in ``names`` exist and are numeric."""
    _require_column_types(df, list(names), numeric_columns(df), "numeric")


def resolve_numeric_columns(df: DataFrame, names: Iterable[str] | None) -> list[str]:
    """Return ``names``, defaulting to all numeric columns. Raise if empty or not all numeric."""
    selected = numeric_columns(df) if names is None else list(names)
    if not selected:
        raise SchemaError(f"no numeric column to work on among {df.dtypes}")
    require_numeric(df, selected)
    return selected


def require_text(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` unless all columns in ``names`` exist and are strings."""
    _require_column_types(df, list(names), text_columns(df), "text")


def _require_column_types(
    df: DataFrame, names: list[str], allowed: list[str], type_label: str
) -> None:
    require_columns(df, names)
    mismatched = {
        name: dtype
        for name, dtype in df.dtypes
        if name in names and name not in allowed
    }
    if mismatched:
        raise SchemaError(f"columns must be {type_label}, but are: {mismatched}")
