"""Column helpers for arbitrary schemas. Null, NaN and infinity are all treated as missing."""

import json
import math
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def col_by_name(name: str) -> Column:
    """Return the column named exactly ``name``, treating special characters literally."""
    return F.col(quote_identifier(name))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities in a floating-point column with null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(value) < math.inf, value)


def col_or_null(df: DataFrame, name: str) -> Column:
    """Return column ``name`` in its original type, with missing values as null."""
    is_float = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    return finite_or_null(col_by_name(name)) if is_float else col_by_name(name)


def double_or_null(df: DataFrame, name: str) -> Column:
    """Cast numeric column ``name`` to double, with missing values as null."""
    return col_or_null(df, name).cast("double")


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call; ``lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record. Record values are columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))
