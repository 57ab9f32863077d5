"""Outlier detection and treatment for numeric columns, with three methods for the bounds.

``iqr``
    ``threshold`` interquartile ranges beyond the quartiles.
``zscore``
    ``threshold`` sample standard deviations around the mean. Falls back to the minimum and maximum
    if the standard deviation is zero or undefined.
``percentile``
    The quantiles at ``1 - threshold`` and ``threshold``.

Bounds are computed once from all finite values, including the outliers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemgauge.choices import require_choice
from itemgauge.functions.columns import explode_records, double_or_null
from itemgauge.functions.numbers import clip
from itemgauge.operators.filters import keep_range
from itemgauge.operators.quantiles import Quantile, median, summarize
from itemgauge.schemas import require_numeric

DEFAULT_THRESHOLDS = {"iqr": 1.5, "zscore": 3.0, "percentile": 0.99}
ACTIONS = ("remove", "cap", "median", "mean")


@dataclass(frozen=True)
class OutlierBounds:
    """Inclusive bounds for non-outlier values. Both are ``None`` if the column has no values."""

    lower: float | None
    upper: float | None

    def exclude(self, value: Column) -> Column:
        """Return whether ``value`` is strictly outside the bounds. Nulls are never outliers."""
        return F.coalesce(
            (value < F.lit(self.lower)) | (value > F.lit(self.upper)), F.lit(False)
        )


@dataclass(frozen=True)
class OutlierRule:
    """A detection method applied to one column."""

    column: str
    method: str = "iqr"
    threshold: float | None = None

    def __post_init__(self) -> None:
        require_choice("outlier method", self.method, DEFAULT_THRESHOLDS)
        if self._reach < (0.5 if self.method == "percentile" else 0):
            raise ValueError(
                f"{self.method} threshold {self.threshold} would cross the bounds"
            )

    @property
    def _reach(self) -> float:
        return (
            DEFAULT_THRESHOLDS[self.method]
            if self.threshold is None
            else self.threshold
        )

    def measures(self, df: DataFrame) -> dict[str, Column | Quantile]:
        """Return the aggregate expressions over ``df`` that ``bounds`` requires."""
        require_numeric(df, [self.column])
        if self.method == "zscore":
            value = double_or_null(df, self.column)
            zscore_aggs = {"mean": F.avg(value), "std": F.stddev_samp(value)}
            return {"low": F.min(value), "high": F.max(value), **zscore_aggs}
        upper_level = 0.75 if self.method == "iqr" else self._reach
        # Use Decimal because 1 - 0.99 != 0.01 in floating point, which would shift the bound.
        lower_level = float(1 - Decimal(str(upper_level)))
        return {
            "low": Quantile(self.column, lower_level),
            "high": Quantile(self.column, upper_level),
        }

    def bounds(self, stats: Mapping[str, float | None]) -> OutlierBounds:
        """Compute the outlier bounds from the evaluated ``measures``."""
        low, high = stats["low"], stats["high"]
        if low == high or self.method == "percentile":
            return OutlierBounds(low, high)
        if self.method == "iqr":
            margin = self._reach * (high - low)
            return OutlierBounds(low - margin, high + margin)
        margin = self._reach * stats["std"]
        return OutlierBounds(stats["mean"] - margin, stats["mean"] + margin)


def compute_outlier_bounds(
    df: DataFrame, rules: Sequence[OutlierRule]
) -> list[OutlierBounds]:
    """Compute the bounds for each rule. All rules share the same table scans."""
    stats_per_rule = _evaluate_aggregates(df, [rule.measures(df) for rule in rules])
    return [rule.bounds(stats) for rule, stats in zip(rules, stats_per_rule)]


def outlier_report(df: DataFrame, rules: Sequence[OutlierRule]) -> DataFrame:
    """Report the bounds and outlier count per rule, omitting columns with no values."""
    records = []
    for rule, bounds in zip(rules, compute_outlier_bounds(df, rules)):
        value = double_or_null(df, rule.column)
        records.append(
            {
                "column_name": rule.column,
                "method": rule.method,
                "lower_bound": F.lit(bounds.lower).cast("double"),
                "upper_bound": F.lit(bounds.upper).cast("double"),
                "value_count": F.count(value),
                "outliers": F.count_if(bounds.exclude(value)),
            }
        )
    return (
        df.select(explode_records(records))
        .filter("value_count > 0")
        .withColumn("outlier_pct", F.col("outliers") * 100 / F.col("value_count"))
    )


def treat_outliers(
    df: DataFrame,
    column: str,
    method: str = "iqr",
    action: str = "remove",
    threshold: float | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Remove the outliers of ``column``, cap them, or replace them with its median or mean.

    Removal also drops rows where the value is missing. The other actions keep every row, cast the
    column to double, and mark the changed rows in the boolean column ``flag``, if given.
    """
    require_choice("outlier action", action, ACTIONS)
    rule = OutlierRule(column, method, threshold)
    aggregates = rule.measures(df)
    value = double_or_null(df, column)
    if action in ("median", "mean"):
        aggregates["centre"] = median(column) if action == "median" else F.avg(value)
    (stats,) = _evaluate_aggregates(df, [aggregates])
    bounds = rule.bounds(stats)

    if action == "remove":
        return keep_range(df, column, bounds.lower, bounds.upper)
    is_outlier = bounds.exclude(value)
    if action == "cap":
        treated = clip(value, bounds.lower, bounds.upper)
    else:
        treated = F.when(is_outlier, stats["centre"]).otherwise(value)
    return df.withColumns({column: treated} | ({flag: is_outlier} if flag else {}))


def _evaluate_aggregates(
    df: DataFrame, groups: Sequence[Mapping[str, Column | Quantile]]
) -> list[dict[str, float | None]]:
    aggregates = {
        f"{name}{i}": agg
        for i, group in enumerate(groups)
        for name, agg in group.items()
    }
    row = summarize(df, [], aggregates).first()
    return [
        {name: row[f"{name}{i}"] for name in group} for i, group in enumerate(groups)
    ]
