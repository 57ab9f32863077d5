"""Projections that change the unit, type or name of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from itemgauge.functions import times
from itemgauge.functions.columns import double_or_null, col_by_name, col_or_null
from itemgauge.functions.numbers import clip
from itemgauge.functions.text import normalize_answer
from itemgauge.schemas import SECONDS, require_columns, require_numeric, require_text


def epoch_to_timestamp(
    df: DataFrame, column: str, unit: str = "ms", into: str | None = None
) -> DataFrame:
    """Convert a numeric epoch column (``s``, ``ms``, ``us`` or ``ns``) to timestamps."""
    require_numeric(df, [column])
    return _replace_column(
        df, column, times.from_epoch(col_by_name(column), unit), into
    )


def text_to_timestamp(
    df: DataFrame,
    column: str,
    into: str | None = None,
    extra_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse strings in mixed ISO formats as timestamps. Unparseable values become null."""
    require_text(df, [column])
    return _replace_column(
        df, column, times.parse_timestamp(col_by_name(column), extra_formats), into
    )


def elapsed_to_seconds(
    df: DataFrame,
    column: str = "elapsed_time",
    divisor: float = 1000,
    into: str = SECONDS,
) -> DataFrame:
    """Drop ``column`` and append it divided by ``divisor``, unrounded (default: ms to seconds)."""
    require_numeric(df, [column])
    if divisor == 0:
        raise ValueError("the divisor must not be 0")
    other_columns = [
        col_by_name(name) for name in df.columns if name not in (column, into)
    ]
    return df.select(*other_columns, (double_or_null(df, column) / divisor).alias(into))


def cap_values(
    df: DataFrame, column: str, upper: float, into: str | None = None
) -> DataFrame:
    """Cap values at ``upper``, in place or into a new column. Missing values stay missing."""
    require_numeric(df, [column])
    return df.withColumn(into or column, clip(double_or_null(df, column), upper=upper))


def cast_to_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to strings, e.g. for IDs read as numbers. Missing values become null.

    Whole numbers are formatted as integers, even in fractional columns: 7.0 becomes ``7``.
    """
    require_columns(df, columns)

    def to_string(name: str) -> Column:
        value = col_or_null(df, name)
        if not isinstance(df.schema[name].dataType, FractionalType):
            return value.cast("string")
        int_value = F.coalesce(value.try_cast("long"), value.try_cast("decimal(38,0)"))
        return F.coalesce(
            F.when(value % 1 == 0, int_value.cast("string")), value.cast("string")
        )

    return df.withColumns({name: to_string(name) for name in columns})


def normalize_answers(df: DataFrame, column: str = "user_answer") -> DataFrame:
    """Lowercase and trim answers so that variants of the same option are counted together."""
    require_text(df, [column])
    return df.withColumn(column, normalize_answer(col_by_name(column)))


def add_calendar_parts(df: DataFrame, column: str = "answered_at") -> DataFrame:
    """Add the UTC ``hour_of_day``, ``day_name`` and ``answer_date`` of a timestamp column."""
    require_columns(df, [column])
    timestamp = col_by_name(column)
    return df.withColumns(
        {
            "hour_of_day": times.hour_of_day(timestamp),
            "day_name": times.day_name(times.day_number(timestamp)),
            "answer_date": times.utc_date(timestamp),
        }
    )


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and then rename columns. Renaming a nonexistent column is a no-op.

    NaN and infinite values are treated as missing and become null.
    """
    keep = df.columns if keep is None else keep
    require_columns(df, [*keep, *drop])
    rename = rename or {}
    return df.select(
        [col_or_null(df, n).alias(rename.get(n, n)) for n in keep if n not in drop]
    )


def _replace_column(
    df: DataFrame, column: str, value: Column, into: str | None
) -> DataFrame:
    """Replace ``column`` with ``value`` at the same position, renaming it to ``into`` if given."""
    into = into or column
    names = [name for name in df.columns if name == column or name != into]
    return df.select(
        [value.alias(into) if name == column else col_by_name(name) for name in names]
    )
