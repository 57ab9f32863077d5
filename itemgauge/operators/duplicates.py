"""Duplicate detection and deduplication.

Key comparison is null-safe. All operations are grouped aggregations, so duplicates are combined
map-side and even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemgauge.choices import require_choice
from itemgauge.functions.columns import col_by_name
from itemgauge.schemas import ROW_ID, require_columns

KEEP_OPTIONS = ("first", "last", "none")


def deduplicate(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    keep: str = "first",
    order_by: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the first, last or none of each set of duplicates.

    If ``columns`` is omitted, rows are compared on all columns except ``order_by``.
    """
    require_choice("keep option", keep, KEEP_OPTIONS)
    keys = list(columns or [name for name in df.columns if name not in order_by])
    require_columns(df, [*keys, *order_by])
    value_columns = [name for name in df.columns if name not in keys]
    sort_key = (
        F.struct(*map(col_by_name, order_by))
        if len(order_by) > 1
        else col_by_name(order_by[0])
    )
    agg_func = F.max_by if keep == "last" else F.min_by
    # A single fixed-width column allows hash aggregation; a struct forces sort aggregation.
    payload = (
        col_by_name(value_columns[0])
        if len(value_columns) == 1
        else F.struct(*map(col_by_name, value_columns))
    )

    groups = df.groupBy(*map(col_by_name, keys)).agg(
        agg_func(payload, sort_key).alias("_kept"), F.count("*").alias("_copies")
    )
    if keep == "none":
        groups = groups.filter("_copies = 1")
    selected = F.col("_kept")
    values = {
        name: selected if len(value_columns) == 1 else selected.getField(name)
        for name in value_columns
    }
    return groups.withColumns(values).select(*map(col_by_name, df.columns))


def count_duplicates(df: DataFrame, key_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count rows, duplicates (rows after a key's first) and duplicated keys per named key set."""

    def count_for_keys(name: str, keys: Sequence[str]) -> DataFrame:
        require_columns(df, keys)
        group_size = F.col("_copies")
        groups = df.groupBy(*map(col_by_name, keys)).agg(F.count("*").alias("_copies"))
        return groups.agg(
            F.lit(name).alias("basis"),
            F.coalesce(F.sum(group_size), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(group_size - 1), F.lit(0)).alias("duplicate_rows"),
            F.count_if(group_size > 1).alias("repeated_groups"),
        )

    return reduce(
        DataFrame.unionByName,
        (count_for_keys(name, keys) for name, keys in key_sets.items()),
    )
