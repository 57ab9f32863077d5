"""Correlation matrices and trend lines over pairwise-complete rows."""

import math
from collections.abc import Sequence
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemgauge.choices import require_choice
from itemgauge.functions.columns import (
    explode_records,
    constant_array,
    finite_or_null,
    double_or_null,
)
from itemgauge.functions.numbers import clip, floor_div, has_variance
from itemgauge.operators.joins import join_lookup
from itemgauge.operators.ordering import add_row_number, add_exclusive_prefix_sum
from itemgauge.schemas import resolve_numeric_columns, numeric_columns, require_numeric
from itemgauge.scratch import materialize

METHODS = ("pearson", "spearman", "kendall")

# Number of distinct points that one task processes in memory when computing Kendall's tau.
MAX_POINTS_PER_BUCKET = 100_000


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    method: str = "pearson",
    *,
    slab_points: int = MAX_POINTS_PER_BUCKET,
) -> DataFrame:
    """Correlate each ordered pair of ``columns`` (default: all numeric columns except ``*_id``).

    Returns one row per pair, computed from the rows where both values are finite. Spearman ranks
    within those rows and gives ties their average rank; Kendall is tau-b. All three methods are
    exact and return null if either column is constant.
    """
    require_choice("correlation method", method, METHODS)
    default_columns = [name for name in numeric_columns(df) if not name.endswith("_id")]
    columns = resolve_numeric_columns(df, columns or default_columns)
    pairs = list(combinations_with_replacement(columns, 2))
    values = {name: double_or_null(df, name) for name in columns}
    points = df.select(
        explode_records(
            {"pair": i, "x": values[x], "y": values[y]}
            for i, (x, y) in enumerate(pairs)
        )
    ).dropna()

    if method == "pearson":
        coefficients = _pearson(points)
    else:
        # Self-correlation is 1 for every method, so skip ranking on the diagonal.
        on_diagonal = F.col("pair").isin(
            [i for i, (x, y) in enumerate(pairs) if x == y]
        )
        grouped = points.filter(~on_diagonal).groupBy("pair", "x", "y")
        point_counts = materialize(grouped.agg(F.count("*").alias("weight")))
        rank_corr = (
            _spearman(point_counts)
            if method == "spearman"
            else _kendall(point_counts, slab_points)
        )
        coefficients = rank_corr.unionByName(_pearson(points.filter(on_diagonal)))

    column_pairs = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode_records(
            {"pair": i, "column_x": x, "column_y": y}
            for i, pair in enumerate(pairs)
            for x, y in dict.fromkeys([pair, pair[::-1]])
        )
    )
    return column_pairs.join(F.broadcast(coefficients), "pair", "left").select(
        "column_x",
        "column_y",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        clip(F.col("coefficient"), -1, 1).alias("coefficient"),
    )


def trendline(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row of ``row_count`` and the OLS ``slope``, ``intercept`` and ``r_squared``."""
    require_numeric(df, [x, y])
    points = df.select(
        double_or_null(df, x).alias("x"), double_or_null(df, y).alias("y")
    ).dropna()
    x_has_variance = has_variance(F.col("x"))
    return points.agg(
        F.count("*").alias("row_count"),
        F.when(x_has_variance, F.regr_slope("y", "x")).alias("slope"),
        F.when(x_has_variance, F.regr_intercept("y", "x")).alias("intercept"),
        F.pow(clip(_pearson_coefficient(), -1, 1), 2).alias("r_squared"),
    )


def _pearson_coefficient() -> Column:
    # The built-in ``corr`` raises on a constant column under ANSI mode.
    x, y = F.col("x"), F.col("y")
    ratio = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variance(x) & has_variance(y), finite_or_null(ratio))


def _pearson(points: DataFrame) -> DataFrame:
    return points.groupBy("pair").agg(
        F.count("*").alias("row_count"), _pearson_coefficient().alias("coefficient")
    )


def _marginal_weights(point_counts: DataFrame) -> DataFrame:
    """Sum the weights per column pair, axis (0 for x, 1 for y) and distinct value."""
    axes = F.posexplode(F.array("x", "y")).alias("axis", "value")
    grouped = point_counts.select("pair", "weight", axes).groupBy(
        "pair", "axis", "value"
    )
    return grouped.agg(F.sum("weight").alias("weight"))


def _spearman(point_counts: DataFrame) -> DataFrame:
    # Rank all marginals with one global prefix sum. A column pair with n rows spans two
    # consecutive ranges of length n, one per axis.
    row_counts = dict(point_counts.groupBy("pair").sum("weight").collect())
    sizes = [row_counts.get(pair, 0) for pair in range(max(row_counts, default=0) + 1)]
    size = F.get(constant_array(sizes, "long"), F.col("pair"))
    offset = 2 * F.get(
        constant_array(accumulate(sizes, initial=0), "long"), F.col("pair")
    )
    weight = F.col("weight")
    centred_rank = F.col("before") - offset - F.col("axis") * size + (weight - size) / 2
    prefix_sums = add_exclusive_prefix_sum(
        _marginal_weights(point_counts), ["pair", "axis", "value"], "weight", "before"
    )
    ranks = materialize(
        prefix_sums.select("axis", "pair", "value", centred_rank.alias("rank"))
    )

    for axis, axis_name in enumerate("xy"):
        lookup = (
            ranks.filter(F.col("axis") == axis)
            .drop("axis")
            .toDF("pair", axis_name, f"rank_{axis_name}")
        )
        point_counts = join_lookup(point_counts, lookup, ["pair", axis_name], "inner")
    x, y = F.col("rank_x"), F.col("rank_y")
    denominator = F.sqrt(F.sum(weight * x * x) * F.sum(weight * y * y))
    return point_counts.groupBy("pair").agg(
        F.sum(weight).alias("row_count"),
        F.try_divide(F.sum(weight * x * y), denominator).alias("coefficient"),
    )


def _kendall(point_counts: DataFrame, slab_points: int) -> DataFrame:
    """Compute Kendall's tau-b from discordant and tie counts, all over ordered row pairs."""
    weight_squared = F.pow("weight", 2)
    joint_ties = point_counts.groupBy("pair").agg(
        F.sum("weight").alias("row_count"), F.sum(weight_squared).alias("tied_both")
    )
    marginal_ties = (
        _marginal_weights(point_counts)
        .groupBy("pair")
        .agg(
            F.sum(F.when(F.col("axis") == 0, weight_squared)).alias("tied_x"),
            F.sum(F.when(F.col("axis") == 1, weight_squared)).alias("tied_y"),
        )
    )
    partial_counts = _count_discordant_pairs(point_counts, slab_points)
    discordant = partial_counts.groupBy("pair").agg(
        (2 * F.sum("discordant")).alias("discordant")
    )

    untied_x = F.pow("row_count", 2) - F.col("tied_x")
    untied_y = F.pow("row_count", 2) - F.col("tied_y")
    untied_both = untied_x - F.col("tied_y") + F.col("tied_both")
    tau = F.try_divide(
        untied_both - 2 * F.col("discordant"), F.sqrt(untied_x * untied_y)
    )
    totals = joint_ties.join(marginal_ties, "pair").join(discordant, "pair")
    return totals.select("pair", "row_count", tau.alias("coefficient"))


def _count_discordant_pairs(point_counts: DataFrame, slab_points: int) -> DataFrame:
    """Return partial counts of discordant row pairs for each column pair.

    If there are too many points for one task, they are range-bucketed by x and by y. Any two
    points then share an x bucket, share only a y bucket, or are ordered by their bucket IDs alone.
    The first two cases are counted per bucket; the third recurses on the much coarser bucket grid.
    """
    max_points = (
        point_counts.groupBy("pair").count().agg(F.max("count")).first()[0] or 0
    )
    if max_points <= slab_points:
        return _count_inversions(point_counts, [])

    bucket_size = max(slab_points, 4 * math.isqrt(max_points))
    ranked_x = add_row_number(point_counts, ["pair", "x", "y"], "x_slab")
    ranked_xy = add_row_number(ranked_x, ["pair", "y", "x"], "y_slab")
    bucketed = ranked_xy.withColumns(
        {n: floor_div(F.col(n), bucket_size) for n in ("x_slab", "y_slab")}
    )
    grid = (
        bucketed.groupBy("pair", "x_slab", "y_slab")
        .sum("weight")
        .toDF(*point_counts.columns)
    )
    return (
        _count_inversions(bucketed, ["x_slab"])
        .union(_count_inversions(bucketed.withColumn("x", F.col("x_slab")), ["y_slab"]))
        .union(_count_discordant_pairs(materialize(grid), bucket_size))
    )


def _count_inversions(point_counts: DataFrame, bucket_keys: list[str]) -> DataFrame:
    """Count weighted inversions within each bounded-size group in O(n log n) steps."""

    # Nested so that it is pickled by value and executors only need numpy and pyarrow.
    def count_group_inversions(group: pa.Table) -> pa.Table:
        x, y, weight = (group[name].to_numpy() for name in ("x", "y", "weight"))
        x_order = np.lexsort((y, x))
        rank = np.unique(y, return_inverse=True)[1][x_order]
        weight = weight[x_order].astype(float)
        total = 0.0
        # Each inversion is counted at the most significant bit where the two y ranks differ.
        for bit in reversed(range(int(rank.max()).bit_length())):
            prefix = rank >> (bit + 1)
            set_bit_weight = weight * ((rank >> bit) & 1)
            preceding_weight = np.cumsum(set_bit_weight) - set_bit_weight
            preceding_weight -= preceding_weight[np.searchsorted(prefix, prefix)]
            total += float(np.sum((weight - set_bit_weight) * preceding_weight))
            sort_order = np.argsort(rank >> bit, kind="stable")
            rank = rank[sort_order]
            weight = weight[sort_order]
        return pa.table({"pair": group["pair"][:1], "discordant": [total]})

    groups = point_counts.select("pair", *bucket_keys, "x", "y", "weight").groupBy(
        "pair", *bucket_keys
    )
    return groups.applyInArrow(count_group_inversions, "pair int, discordant double")
