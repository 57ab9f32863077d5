"""Statistics for histograms, box plots, density curves, pair plots and line charts."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemgauge.functions.columns import (
    explode_records,
    constant_array,
    double_or_null,
    col_by_name,
    col_or_null,
)
from itemgauge.functions.numbers import equal_width_bin
from itemgauge.operators.joins import join_lookup
from itemgauge.operators.ordering import add_row_number
from itemgauge.operators.partitions import coalesce_for_sketch
from itemgauge.operators.quantiles import Quantile, median, summarize
from itemgauge.schemas import ROW_ID, require_columns, require_numeric

WHISKER_IQR_FACTOR = 1.5


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Compute counts and densities for equal-width bins between the minimum and maximum value.

    Empty bins are included. The range of a constant column is padded by 0.5 on each side; a column
    with no valid values returns no rows.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    values = _values(df, column)
    total, low, high = values.agg(
        F.count("*"), F.min("_value"), F.max("_value")
    ).first()
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    width = (high - low) / bins

    bin_no = F.col("bin_no")
    row_count = F.col("row_count")
    all_bins = df.sparkSession.range(0, bins if total else 0, numPartitions=1)
    return (
        values.select(equal_width_bin(F.col("_value"), low, high, bins), F.lit(1))
        .union(all_bins.select(F.col("id").cast("int"), F.lit(0)))
        .toDF("bin_no", "rows")
        .groupBy("bin_no")
        .agg(F.sum("rows").alias("row_count"))
        .select(
            bin_no,
            (low + bin_no * width).alias("bin_from"),
            F.when(bin_no == bins - 1, high)
            .otherwise(low + (bin_no + 1) * width)
            .alias("bin_to"),
            row_count,
            F.try_divide(row_count, F.lit(total * width)).alias("density"),
        )
    )


def box_plot_stats(df: DataFrame, column: str, by: str | None = None) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count, overall or grouped by ``by``.

    The whiskers are the furthest values within 1.5 interquartile ranges of the box.
    """
    keys = [by] if by else []
    values = _values(df, column, keys)
    quartiles = {
        "q1": Quantile("_value", 0.25),
        "median": median("_value"),
        "q3": Quantile("_value", 0.75),
    }
    quartiles_df = summarize(values, keys, quartiles)
    if keys:
        values = join_lookup(values, quartiles_df, keys, "inner")
    else:
        quartiles_row = quartiles_df.first()
        values = values.withColumns(
            {name: F.lit(quartiles_row[name]).cast("double") for name in quartiles}
        )

    value = F.col("_value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    max_whisker_length = WHISKER_IQR_FACTOR * (q3 - q1)
    is_inlier = value.between(q1 - max_whisker_length, q3 + max_whisker_length)
    return values.groupBy(*map(col_by_name, keys)).agg(
        F.count("*").alias("value_count"),
        *[F.min(name).alias(name) for name in quartiles],
        F.min(F.when(is_inlier, value)).alias("whisker_low"),
        F.max(F.when(is_inlier, value)).alias("whisker_high"),
        F.count_if(~is_inlier).alias("outliers"),
    )


def kernel_density(df: DataFrame, column: str, num_points: int = 200) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth at ``num_points`` evenly spaced points.

    Kernel contributions of the distinct values are summed map-side, so that step shuffles only one
    partial curve per task. Returns no rows if there are fewer than two distinct values.
    """
    if num_points < 2:
        raise ValueError("a density curve needs at least two points")
    values = _values(df, column)
    total, stddev, low, high = values.agg(
        F.count("*"), F.stddev_samp("_value"), F.min("_value"), F.max("_value")
    ).first()
    if low == high:
        return df.sparkSession.createDataFrame(
            [], "point_no int, value double, density double"
        )
    bandwidth = stddev * total ** (-1 / 5)

    grid_point = low + F.col("point_no") * ((high - low) / (num_points - 1))
    distance = (grid_point - F.col("_value")) / bandwidth
    kernel_sum = F.sum(F.col("count") * F.exp(distance * distance / -2))
    return (
        values.groupBy("_value")
        .count()
        .withColumn("point_no", F.explode(constant_array(range(num_points), "int")))
        .groupBy("point_no")
        .agg((kernel_sum / (total * bandwidth * math.sqrt(math.tau))).alias("density"))
        .select("point_no", grid_point.alias("value"), "density")
    )


def pair_density(
    df: DataFrame, columns: Sequence[str], bins: int = 30, by: str | None = None
) -> DataFrame:
    """Compute a ``bins`` x ``bins`` 2D histogram per pair of ``columns``, optionally by group.

    Use this in place of scatter and pair plots, which do not scale to billions of points.
    """
    require_numeric(df, columns)
    if len(columns) < 2:
        raise ValueError("a pair density needs at least two columns")
    values = {name: double_or_null(df, name) for name in columns}
    ranges = df.agg(
        *[F.array(F.min(value), F.max(value)) for value in values.values()]
    ).first()
    binned = {
        name: equal_width_bin(values[name], low, high, bins)
        for name, (low, high) in zip(columns, ranges)
    }
    bin_pairs = explode_records(
        {"column_x": x, "column_y": y, "bin_x": binned[x], "bin_y": binned[y]}
        for x, y in combinations(columns, 2)
    )
    points = df.select(*([col_by_name(by)] if by else []), bin_pairs)
    return (
        points.filter("bin_x IS NOT NULL AND bin_y IS NOT NULL")
        .groupBy(*map(col_by_name, points.columns))
        .agg(F.count("*").alias("row_count"))
    )


def ordered_series(df: DataFrame, x: str, y: str, order_by: str = ROW_ID) -> DataFrame:
    """Return all points, unaggregated, with a ``point_no`` by ascending ``x`` (missing last)."""
    require_columns(df, [order_by, x, y])
    points = df.select(*map(col_by_name, (order_by, x, y)))
    numbered = add_row_number(
        points, [col_or_null(df, x).asc_nulls_last(), order_by], "point_no"
    )
    return numbered.select(*map(col_by_name, (order_by, "point_no", x, y)))


def approx_quantiles(
    df: DataFrame, column: str, percentiles: Sequence[int], rank_error: float = 0.001
) -> DataFrame:
    """Estimate each percentile to within ``rank_error`` of its true rank, in a single scan."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketch = coalesce_for_sketch(_values(df, column)).agg(
        F.count("*").alias("n"),
        F.percentile_approx(
            "_value", probabilities, _rank_error_to_accuracy(rank_error)
        ).alias("estimates"),
    )
    return sketch.select(
        explode_records(
            {
                "pct": percentile,
                "value_count": F.col("n"),
                "estimate": F.get("estimates", index),
            }
            for index, percentile in enumerate(percentiles)
        )
    )


def approx_medians(
    df: DataFrame, by: str, column: str, rank_error: float = 0.01
) -> DataFrame:
    """Compute count, mean and median (within ``rank_error``) using bounded memory per group."""
    measures = {
        "value_count": F.count("*"),
        "mean": F.avg("_value"),
        "median_estimate": F.percentile_approx(
            "_value", 0.5, _rank_error_to_accuracy(rank_error)
        ),
    }
    return summarize(coalesce_for_sketch(_values(df, column, [by])), [by], measures)


def _values(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    require_numeric(df, [column])
    require_columns(df, keys)
    values = df.select(
        *map(col_by_name, keys), double_or_null(df, column).alias("_value")
    )
    return values.filter("_value IS NOT NULL")


def _rank_error_to_accuracy(rank_error: float) -> int:
    # Give the sketch half of the error budget; the rest covers rounding to integer ranks.
    return math.ceil(2 / rank_error)
