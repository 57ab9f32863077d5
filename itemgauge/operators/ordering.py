"""Global row numbers and running totals that avoid moving all rows to a single partition.

The table is range-partitioned and materialized, which keeps partition assignments stable even if
executors are lost later. Each partition is processed independently and offset by the totals of
the preceding partitions. Because partitioning uses the full sort key, a skewed group simply spans
several partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemgauge.functions.columns import constant_array, col_by_name
from itemgauge.operators.joins import join_lookup
from itemgauge.scratch import materialize

SortKeys = Sequence[str | Column]

# ``monotonically_increasing_id`` stores the row index within a partition in the lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1
_SAMPLES_PER_RANGE = 100


def add_row_number(df: DataFrame, order_by: SortKeys, name: str) -> DataFrame:
    """Add a 1-based global row number as column ``name``. ``order_by`` should have no ties."""
    sort_cols = _to_columns(order_by)
    local_row_number = (
        F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK) + 1
    )
    partitioned_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns({"_slice": F.spark_partition_id(), name: local_row_number})
    )
    return partitioned_df.withColumn(
        name, _partition_offset(partitioned_df, F.lit(1)) + col_by_name(name)
    ).drop("_slice")


def add_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortKeys,
    name: str,
    group_measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as column ``name``. Rows with a null key are dropped.

    ``group_measures`` are per-group aggregates that are added to every row in the same join.
    """
    numbered_df = add_row_number(df, [*group_by, *order_by], name)
    group_stats = numbered_df.groupBy(_to_columns(group_by)).agg(
        F.min(col_by_name(name)).alias("_first"),
        *[agg.alias(alias) for alias, agg in (group_measures or {}).items()],
    )
    joined_df = join_lookup(numbered_df, group_stats, group_by, "inner")
    return joined_df.withColumn(name, col_by_name(name) - F.col("_first") + 1).drop(
        "_first"
    )


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: SortKeys, weight: str, name: str
) -> DataFrame:
    """Add the sum of the integer column ``weight`` over all preceding rows as column ``name``."""
    sort_cols = _to_columns(order_by)
    partitioned_df = materialize(
        df.repartitionByRange(*sort_cols).withColumn("_slice", F.spark_partition_id())
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight_col = col_by_name(weight)
    prefix_sum = (
        _partition_offset(partitioned_df, weight_col)
        + F.sum(weight_col).over(running_window)
        - weight_col
    )
    return partitioned_df.withColumn(name, prefix_sum).drop("_slice")


def add_file_order_row_number(df: DataFrame, name: str) -> DataFrame:
    """Prepend row number column ``name`` to a file scan, ordered by file path and position.

    Only the per-split row counts are sorted, not the rows themselves.
    """
    split_cols = {
        "_file": F.col("_metadata.file_path"),
        "_start": F.col("_metadata.file_block_start"),
    }
    indexed_df = materialize(
        df.withColumns({**split_cols, "_id": F.monotonically_increasing_id()})
    )
    split_sizes = indexed_df.groupBy(*split_cols).agg(
        F.min("_id").alias("first"), F.count("*").alias("size")
    )
    split_offsets = add_exclusive_prefix_sum(
        split_sizes, list(split_cols), "size", "before"
    ).select(*split_cols, (F.col("before") + 1 - F.col("first")).alias("_shift"))
    row_number = (F.col("_id") + F.col("_shift")).alias(name)
    return join_lookup(indexed_df, split_offsets, list(split_cols), "inner").select(
        row_number, *map(col_by_name, df.columns)
    )


def compute_range_boundaries(df: DataFrame, column: str, num_partitions: int) -> list:
    """Return the lower bounds of up to ``num_partitions`` similarly sized ranges of ``column``.

    A small sample of the column is range-partitioned on the cluster, and one value per partition
    is collected. Sampling affects the boundaries, and therefore task sizes, but never results.
    """
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_partitions / max(df.count(), 1))
    sample_df = (
        df.select(col_by_name(column).alias("value"))
        .sample(fraction=fraction, seed=0)
        .dropna()
    )
    partitioned_df = sample_df.repartitionByRange(num_partitions, "value").withColumn(
        "slice", F.spark_partition_id()
    )
    return sorted(
        {
            start
            for _, start in partitioned_df.groupBy("slice")
            .agg(F.min("value"))
            .collect()
        }
    )


def get_top_n_rows(df: DataFrame, score: str, tie_break: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``score``, with the rank in a leading ``place`` column.

    Ties are broken by ascending ``tie_break``.
    """
    top_df = df.orderBy(col_by_name(score).desc(), col_by_name(tie_break)).limit(n)
    entry = F.struct(
        -col_by_name(score), col_by_name(tie_break), F.struct("*").alias("row")
    )
    sorted_entries_df = top_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return sorted_entries_df.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias("place"), "col.row.*"
    )


def _to_columns(keys: SortKeys) -> list[Column]:
    return [col_by_name(key) if isinstance(key, str) else key for key in keys]


def _partition_offset(partitioned_df: DataFrame, weight: Column) -> Column:
    """Return the total ``weight`` of all preceding partitions. Collects one sum per partition."""
    totals = dict(partitioned_df.groupBy("_slice").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return F.get(constant_array(offsets, "long"), F.col("_slice"))
