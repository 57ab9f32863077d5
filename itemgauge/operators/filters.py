"""Row filters for incomplete, implausible and malformed answers."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from itemgauge.functions import text
from itemgauge.functions.columns import col_by_name, col_or_null
from itemgauge.operators.quantiles import (
    compute_quantile_by_counting,
    compute_exact_quantiles,
)
from itemgauge.schemas import require_columns, require_numeric, require_text


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate matching rows with no missing values in ``columns`` (default: all)."""
    columns = df.columns if columns is None else columns
    require_columns(df, columns)
    return reduce(
        and_, (col_or_null(df, name).isNotNull() for name in columns), F.lit(True)
    )


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (default: all)."""
    return df.filter(is_complete(df, columns))


def keep_range(
    df: DataFrame, column: str, low: float | None = None, high: float | None = None
) -> DataFrame:
    """Keep rows whose ``column`` is non-missing and within the given inclusive bounds."""
    require_numeric(df, [column])
    df = drop_missing(df, [column])
    # Compare integer columns with integer bounds, otherwise predicate pushdown does not apply.
    is_integral = isinstance(df.schema[column].dataType, IntegralType)
    if low is not None:
        df = df.filter(
            col_by_name(column)
            >= (
                math.ceil(low)
                if is_integral and _is_in_safe_integer_range(low)
                else low
            )
        )
    if high is not None:
        df = df.filter(
            col_by_name(column)
            <= (
                math.floor(high)
                if is_integral and _is_in_safe_integer_range(high)
                else high
            )
        )
    return df


def trim_upper_tail(df: DataFrame, column: str, level: float = 0.99) -> DataFrame:
    """Keep the rows at or below the exact ``level`` quantile of ``column``."""
    require_numeric(df, [column])
    if isinstance(df.schema[column].dataType, IntegralType):
        cutoff = compute_quantile_by_counting(df, column, level)
    else:
        (cutoff,) = compute_exact_quantiles(df, column, [level])
    return keep_range(df, column, high=cutoff)


def keep_prefixed_ids(df: DataFrame) -> DataFrame:
    """Keep the answers whose question id starts with ``q`` and whose user id starts with ``u``."""
    require_text(df, ["question_id", "user_id"])
    return df.filter(
        text.has_question_prefix(F.col("question_id"))
        & text.has_user_prefix(F.col("user_id"))
    )


def keep_well_formed_ids(df: DataFrame) -> DataFrame:
    """Keep the answers whose question id is ``q`` plus digits and whose user id is not blank."""
    require_text(df, ["question_id", "user_id"])
    return df.filter(
        text.is_question_id(F.col("question_id")) & text.has_content(F.col("user_id"))
    )


def _is_in_safe_integer_range(bound: float) -> bool:
    """Return whether ``bound`` is in the range where doubles represent every integer exactly."""
    return abs(bound) < 2**53
