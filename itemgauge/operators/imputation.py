"""Impute missing values (null, NaN, infinity).

Each operator fills the given ``columns``, by default every column with missing values. A column
that is entirely missing has no values to impute from.
"""

import math
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    MapType,
    StructType,
    TimestampNTZType,
)

from itemgauge.functions.columns import double_or_null, col_by_name, col_or_null
from itemgauge.operators.joins import join_lookup
from itemgauge.operators.ordering import compute_range_boundaries
from itemgauge.operators.partitions import get_shuffle_partitions
from itemgauge.operators.quantiles import Quantile, median, summarize
from itemgauge.schemas import ROW_ID, numeric_columns, require_columns, require_numeric

Columns = Sequence[str] | None


def fill_median(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Cast numeric columns to double and fill with the exact median. Other columns are skipped."""
    return _fill_numeric(df, columns, median)


def fill_mean(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Cast numeric columns to double and fill with the mean. Other columns are skipped."""
    return _fill_numeric(df, columns, lambda name: F.avg(double_or_null(df, name)))


def fill_mode(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Fill columns of any type with their most frequent value, breaking ties by smallest value.

    Uses a distributed count because the built-in ``mode`` would hold all values in a single task.
    """
    columns = _resolve_columns(df, columns)
    if not columns:
        return df
    values = df.select(
        [col_or_null(df, name).alias(f"c{i}") for i, name in enumerate(columns)]
    )
    counts = values.groupingSets([[c] for c in values.columns], *values.columns).count()
    modes = counts.selectExpr(
        *[
            f"min_by({c}, (-count, {c})) FILTER (WHERE {c} IS NOT NULL)"
            for c in values.columns
        ]
    ).first()
    return _fill_with_literals(df, dict(zip(columns, modes)))


def fill_constant(
    df: DataFrame, columns: Columns = None, value: float | str = 0
) -> DataFrame:
    """Fill columns of any type with a constant, cast to each column's type.

    A fractional value is not truncated; numeric columns are cast to double instead. A number is
    interpreted as days since the Unix epoch for dates and as seconds for timestamps. Structs get
    the value in every field, and arrays and maps get it as their only entry.
    """
    columns = _resolve_columns(df, columns)
    if isinstance(value, float) and not value.is_integer():
        df = df.withColumns(
            {n: double_or_null(df, n) for n in numeric_columns(df) if n in columns}
        )
    return _fill_with_literals(
        df,
        {
            name: _to_castable_literal(value, df.schema[name].dataType)
            for name in columns
        },
    )


def fill_forward(
    df: DataFrame, columns: Columns = None, order_by: str = ROW_ID
) -> DataFrame:
    """Forward-fill missing values across the whole table. Leading missing values stay unfilled."""
    return _fill_directional(df, columns, order_by, descending=False)


def fill_backward(
    df: DataFrame, columns: Columns = None, order_by: str = ROW_ID
) -> DataFrame:
    """Backfill missing values across the whole table. Trailing missing values stay unfilled."""
    return _fill_directional(df, columns, order_by, descending=True)


def _resolve_columns(df: DataFrame, columns: Columns) -> list[str]:
    if columns is not None:
        require_columns(df, columns)
        return list(columns)
    missing_counts = df.agg(
        *[F.count_if(col_or_null(df, name).isNull()) for name in df.columns]
    ).first()
    return [name for name, count in zip(df.columns, missing_counts) if count]


def _fill_numeric(
    df: DataFrame, columns: Columns, statistic: Callable[[str], Column | Quantile]
) -> DataFrame:
    numeric_cols = numeric_columns(df)
    target_cols = [
        name for name in _resolve_columns(df, columns) if name in numeric_cols
    ]
    if not target_cols:
        return df
    fill_values = summarize(
        df, [], {name: statistic(name) for name in target_cols}
    ).first()
    return df.withColumns(
        {
            name: F.coalesce(double_or_null(df, name), F.lit(value))
            for name, value in zip(target_cols, fill_values)
        }
    )


def _fill_with_literals(df: DataFrame, fill_values: dict[str, object]) -> DataFrame:
    return df.withColumns(
        {
            name: F.coalesce(
                col_or_null(df, name), F.lit(value).cast(df.schema[name].dataType)
            )
            for name, value in fill_values.items()
        }
    )


def _to_castable_literal(value: float | str, data_type: DataType) -> Column:
    """Convert ``value`` to a literal expression that can be cast to ``data_type``."""
    is_number = not isinstance(value, str)
    if isinstance(data_type, DateType) and is_number:
        return F.date_from_unix_date(F.lit(math.floor(value)))
    if isinstance(data_type, TimestampNTZType) and is_number:
        return F.lit((datetime(1970, 1, 1) + timedelta(seconds=value)).isoformat())
    if isinstance(data_type, BinaryType):
        return F.lit(str(value))
    if isinstance(data_type, ArrayType):
        return F.array(_to_castable_literal(value, data_type.elementType))
    if isinstance(data_type, MapType):
        return F.create_map(
            _to_castable_literal(value, data_type.keyType),
            _to_castable_literal(value, data_type.valueType),
        )
    if isinstance(data_type, StructType):
        return F.struct(
            *[_to_castable_literal(value, field.dataType) for field in data_type]
        )
    return F.lit(value)


def _fill_directional(
    df: DataFrame, columns: Columns, order_by: str, descending: bool
) -> DataFrame:
    """Fill along the unique, numeric ``order_by`` column with a single shuffle of the table.

    The table is split into one range per shuffle partition, and a window fills each range
    independently. Leading missing values in a range take the last non-null value from the
    preceding ranges.
    """
    require_numeric(df, [order_by])
    columns = [name for name in _resolve_columns(df, columns) if name != order_by]
    if not columns:
        return df
    bucketed_df = _with_range_partition_id(df, order_by, descending)
    order_col = col_by_name(order_by)
    values = [col_or_null(df, name) for name in columns]
    last_by = F.min_by if descending else F.max_by
    last_values = bucketed_df.groupBy("_stretch").agg(
        *[
            last_by(value, F.when(value.isNotNull(), order_col)).alias(f"_handed{i}")
            for i, value in enumerate(values)
        ]
    )
    fill_window = (
        Window.partitionBy("_stretch")
        .orderBy(order_col.desc() if descending else order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    locally_filled_df = bucketed_df.repartitionById(
        get_shuffle_partitions(df), "_stretch"
    ).withColumns(
        {
            name: F.last(value, ignorenulls=True).over(fill_window)
            for name, value in zip(columns, values)
        }
    )
    return (
        join_lookup(locally_filled_df, _get_carry_in_values(last_values), ["_stretch"])
        .withColumns(
            {
                n: F.coalesce(col_by_name(n), f"_handed{i}")
                for i, n in enumerate(columns)
            }
        )
        .select(*map(col_by_name, df.columns))
    )


def _with_range_partition_id(
    df: DataFrame, order_by: str, descending: bool
) -> DataFrame:
    position = col_by_name(order_by).cast("double")
    df = df.withColumn("_position", -position if descending else position)
    boundaries = compute_range_boundaries(df, "_position", get_shuffle_partitions(df))[
        1:
    ]
    splits = [-math.inf, *(list(filter(math.isfinite, boundaries)) or [0.0]), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_position", outputCol="_bucket"
    ).transform(df)
    return bucketed_df.withColumn("_stretch", F.col("_bucket").cast("int"))


def _get_carry_in_values(last_values: DataFrame) -> DataFrame:
    """Return the last non-null values preceding each range partition.

    The global window is safe because the input has only one row per partition.
    """
    preceding_window = Window.orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return last_values.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in last_values.columns[1:]
        }
    )
