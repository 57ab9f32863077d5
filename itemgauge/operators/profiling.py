"""Data profiling: table size, missing values, cardinality, column roles and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemgauge.functions.columns import (
    explode_records,
    double_or_null,
    col_by_name,
    col_or_null,
)
from itemgauge.functions.numbers import sample_skewness
from itemgauge.operators.partitions import coalesce_for_sketch
from itemgauge.operators.quantiles import Quantile, median, summarize
from itemgauge.schemas import (
    ROW_ID,
    resolve_numeric_columns,
    numeric_columns,
    require_columns,
    require_numeric,
    text_columns,
)

MAX_CATEGORIES = 20
MAX_TOP_CATEGORIES = 1000
TIME_COLUMN_KEYWORDS = ("time", "date")

# 2 ** 14 HyperLogLog registers give a standard error below one percent.
_SKETCH_BITS = 14


def summarize_table(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count``, ``column_count`` and ``missing_cells``."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        sum(_count_missing(df, name) for name in df.columns).alias("missing_cells"),
    )


def preview(df: DataFrame, n: int = 10, order_by: str = ROW_ID) -> DataFrame:
    """Return the first ``n`` rows, sorted by ``order_by`` if that column exists."""
    return (df.orderBy(col_by_name(order_by)) if order_by in df.columns else df).limit(
        n
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and exact row, missing and distinct counts."""
    return df.select(
        explode_records(
            {
                "column_name": name,
                "column_no": position,
                "data_type": data_type,
                "row_count": F.count("*"),
                "missing": _count_missing(df, name),
                "distinct_values": F.count_distinct(col_or_null(df, name)),
            }
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
    )


def profile_columns_approx(df: DataFrame) -> DataFrame:
    """Compute exact value and missing counts and a distinct estimate per column in one scan."""

    def estimate_distinct(value: Column) -> Column:
        # Hash first to support all data types and to count empty strings, which the sketch skips.
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))

    return coalesce_for_sketch(df).select(
        explode_records(
            {
                "column_name": name,
                "value_count": F.count(col_or_null(df, name)),
                "missing": _count_missing(df, name),
                "distinct_estimate": estimate_distinct(col_or_null(df, name)),
            }
            for name in df.columns
        )
    )


def summarize_missing_values(df: DataFrame) -> DataFrame:
    """Return the missing count and percentage for each column that has missing values.

    Percentages are rounded half to even to two decimal places.
    """
    counts = df.select(
        explode_records(
            {
                "column_name": name,
                "missing": _count_missing(df, name),
                "rows": F.count("*"),
            }
            for name in df.columns
        )
    )
    percentage = F.rint(F.col("missing") * 10_000 / F.col("rows")) / 100
    return (
        counts.filter("missing > 0").withColumn("missing_pct", percentage).drop("rows")
    )


def infer_column_roles(
    df: DataFrame, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Infer whether each column is numeric, time-like (based on its name) or categorical.

    String columns are categorical, as are numeric columns with at most ``max_categories`` distinct
    values. An approximate distinct count first rules out high-cardinality columns, so only the
    remaining ones need an exact count.
    """
    numeric_cols = numeric_columns(df)
    text_cols = text_columns(df)
    approx_counts = [
        F.approx_count_distinct(col_or_null(df, name)) for name in numeric_cols
    ]
    estimates = (
        dict(zip(numeric_cols, df.agg(*approx_counts).first())) if numeric_cols else {}
    )

    def is_categorical(name: str) -> Column:
        if name in numeric_cols and estimates[name] <= 10 * max_categories:
            return F.count_distinct(col_or_null(df, name)) <= max_categories
        return F.lit(name in text_cols)

    flags = df.groupBy().agg(
        F.array(*map(is_categorical, df.columns)).alias("categorical")
    )
    return flags.select(
        explode_records(
            {
                "column_name": name,
                "is_numeric": name in numeric_cols,
                "is_time_like": any(
                    keyword in name.lower() for keyword in TIME_COLUMN_KEYWORDS
                ),
                "is_categorical": F.get("categorical", position),
            }
            for position, name in enumerate(df.columns)
        )
    )


def describe(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    percentiles: Sequence[int] = (25, 50, 75),
    *,
    row_count: int | None = None,
) -> DataFrame:
    """Return count, mean, sample stddev, min, max, percentiles and skewness per numeric column.

    Pass the ``row_count`` of ``df``, if known, to avoid an extra scan.
    """
    aggregates, records = {}, []
    for position, name in enumerate(resolve_numeric_columns(df, columns)):
        value = double_or_null(df, name)
        stats = {
            "value_count": F.count(value),
            "mean": F.avg(value),
            "std": F.stddev_samp(value),
            "min_value": F.min(value),
            **{
                f"p{percentile}": Quantile(name, percentile / 100)
                for percentile in percentiles
            },
            "max_value": F.max(value),
            "skew": sample_skewness(value),
        }
        aggregates |= {f"{stat}_{position}": agg for stat, agg in stats.items()}
        records.append(
            {"column_name": name}
            | {stat: F.col(f"{stat}_{position}") for stat in stats}
        )
    return summarize(df, [], aggregates, row_count=row_count).select(
        explode_records(records)
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and share of each non-missing value (``category``, a string) per column."""
    require_columns(df, columns)
    values = explode_records(
        {"column_name": name, "category": col_or_null(df, name).cast("string")}
        for name in columns
    )
    counts = (
        df.select(values)
        .dropna()
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("row_count"))
    )
    column_totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    return (
        counts.join(F.broadcast(column_totals), "column_name")
        .withColumn("share", F.col("row_count") / F.col("total"))
        .drop("total")
    )


def top_categories(df: DataFrame, columns: Sequence[str], n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent values of each column, breaking ties lexicographically.

    Spark applies the top ``n`` limit within each partition before shuffling for this window.
    """
    if not 1 <= n <= MAX_TOP_CATEGORIES:
        raise ValueError(
            f"ask for 1 to {MAX_TOP_CATEGORIES} categories, or use value_counts"
        )
    rank_window = Window.partitionBy("column_name").orderBy(
        F.desc("row_count"), "category"
    )
    return (
        value_counts(df, columns)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n)
        .select("column_name", "place", "category", "row_count", "share")
    )


def aggregate_by(df: DataFrame, by: str, column: str) -> DataFrame:
    """Return the count, sum, mean and exact median of ``column`` per non-null value of ``by``."""
    require_numeric(df, [column])
    value = double_or_null(df, column)
    aggregates = {
        "value_count": F.count(value),
        "total": F.coalesce(F.sum(value), F.lit(0.0)),
        "mean": F.avg(value),
        "median": median(column),
    }
    return summarize(df, [by], aggregates)


def _count_missing(df: DataFrame, name: str) -> Column:
    return F.count_if(F.isnull(col_or_null(df, name)))
