"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module first
bounds the quantile of a large group: a rank sketch with a guaranteed error yields a lower and an
upper bound that enclose it. Values outside the bounds are only counted, and the few inside are
collected and sorted. Each narrowing pass cuts the number of candidates by more than 100x and
shuffles only sketches. Groups within the size limit need no narrowing.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemgauge.functions.columns import (
    constant_array,
    double_or_null,
    col_by_name,
    col_or_null,
    quote_identifier,
)
from itemgauge.operators.joins import join_lookup, find_skewed_keys
from itemgauge.operators.ordering import add_exclusive_prefix_sum
from itemgauge.operators.partitions import coalesce_for_sketch
from itemgauge.schemas import require_columns, require_numeric
from itemgauge.scratch import materialize, temporary_tables

# Approximate maximum number of values collected per group and quantile.
GROUP_LIMIT = 50_000

# The sketch returns this many equal rank steps, with an error of up to one step. The bounds extend
# two steps beyond the target ranks on each side, so they span at most eight steps.
_SKETCH_STEPS = 1000
_MARGIN_STEPS = 2
_SHRINK_FACTOR = _SKETCH_STEPS // 8

_UNSTABLE_INPUT_MESSAGE = (
    "the input changed between two passes of an exact quantile; materialize it first"
)


@dataclass(frozen=True)
class Quantile:
    """The exact quantile at ``level`` (0 to 1) of the finite values of ``column``."""

    column: str
    level: float

    def __post_init__(self) -> None:
        if not 0 <= self.level <= 1:
            raise ValueError(
                f"a quantile level lies between 0 and 1, not at {self.level}"
            )


def median(column: str) -> Quantile:
    """Return a measure for the exact median of ``column``."""
    return Quantile(column, 0.5)


@dataclass(frozen=True)
class _SearchColumns:
    """Names of the temporary columns used to search for one quantile."""

    level: float
    value: str
    low: str
    high: str

    @property
    def is_inside(self) -> str:
        """SQL predicate for whether a row's value lies strictly between the bounds."""
        return f"({self.value} > {self.low} AND {self.value} < {self.high})"

    @property
    def position(self) -> str:
        """SQL aggregate for the quantile's fractional, zero-based rank in its group."""
        return f"((count({self.value}) - 1) * {self.level!r}D)"

    @property
    def rank_inside(self) -> str:
        """SQL aggregate for the floor of ``position``, as an index into the values within bounds."""
        return f"(floor({self.position}) - count_if({self.value} <= {self.low}))"


def summarize(
    df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, Column | Quantile],
    *,
    group_limit: int = GROUP_LIMIT,
    row_count: int | None = None,
) -> DataFrame:
    """Aggregate like ``df.groupBy(by).agg(...)``, also accepting exact quantiles as measures.

    Rows with a null grouping key are dropped. Without grouping keys the result has exactly one
    row, and passing ``row_count`` avoids an extra scan to count the input.
    """
    require_columns(df, by)
    keys = [col_by_name(key) for key in by]
    for key in keys:
        df = df.filter(key.isNotNull())

    quantiles = list(
        dict.fromkeys(m for m in measures.values() if isinstance(m, Quantile))
    )
    columns = list(dict.fromkeys(quantile.column for quantile in quantiles))
    require_numeric(df, columns)
    searches = {
        q: _SearchColumns(
            float(q.level), f"_value{columns.index(q.column)}", f"_low{i}", f"_high{i}"
        )
        for i, q in enumerate(quantiles)
    }
    if searches:
        df = df.withColumns(
            {f"_value{i}": double_or_null(df, name) for i, name in enumerate(columns)}
        )
        df = _add_search_bounds(df, by, list(searches.values()), group_limit, row_count)

    aggregates, output_cols = [], []
    for name, measure in measures.items():
        if isinstance(measure, Quantile):
            aggregates.append(
                _collect_candidates(searches[measure], searches.values()).alias(name)
            )
            output_cols.append(_interpolate(quote_identifier(name)).alias(name))
        else:
            aggregates.append(measure.alias(name))
            output_cols.append(quote_identifier(name))
    return df.groupBy(keys).agg(*aggregates).select(*keys, *output_cols)


def compute_exact_quantiles(
    df: DataFrame, column: str, levels: Sequence[float]
) -> list[float | None]:
    """Return exact quantiles of a whole column; each is ``None`` if the column has no values."""
    measures = {f"level{i}": Quantile(column, level) for i, level in enumerate(levels)}
    return list(summarize(df, [], measures).first())


def compute_quantile_by_counting(
    df: DataFrame, column: str, level: float
) -> float | None:
    """Compute an exact quantile in one scan. Suits low-cardinality columns such as durations."""
    require_numeric(df, [column])
    values_df = df.select(col_or_null(df, column).alias("value")).dropna()
    with temporary_tables():
        counts_df = materialize(values_df.groupBy("value").count())
        return compute_quantile_from_counts(counts_df, "value", "count", level)


def compute_quantile_from_counts(
    counts_df: DataFrame,
    column: str,
    weight_column: str,
    level: float,
    *,
    group_limit: int = GROUP_LIMIT,
) -> float | None:
    """Compute an exact quantile from a table of distinct values and their frequencies.

    Up to ``group_limit`` rows are collected to the driver; larger tables use a distributed
    prefix sum.
    """
    level = Quantile(column, level).level
    counts_df = counts_df.select(
        col_by_name(column).alias("value"), col_by_name(weight_column).alias("weight")
    )
    local_counts = counts_df.orderBy("value").limit(group_limit + 1).toArrow()
    if not len(local_counts):
        return None
    if len(local_counts) <= group_limit:
        cumulative_counts = np.cumsum(local_counts["weight"].to_numpy())
        rank, fraction = divmod((int(cumulative_counts[-1]) - 1) * level, 1)
        indices = np.searchsorted(cumulative_counts[:-1], [rank, rank + 1], "right")
        lower, upper = local_counts["value"].take(indices).to_pylist()
    else:
        with temporary_tables():
            prefix_sum_df = add_exclusive_prefix_sum(
                counts_df, ["value"], "weight", "before"
            )
            rank, fraction = divmod(
                (prefix_sum_df.agg(F.sum("weight")).first()[0] - 1) * level, 1
            )
            values_up_to_rank = [
                F.when(F.col("before") <= r, F.col("value")) for r in (rank, rank + 1)
            ]
            lower, upper = prefix_sum_df.agg(*map(F.max, values_up_to_rank)).first()
    return lower + (upper - lower) * fraction


def _add_search_bounds(
    df: DataFrame,
    by: Sequence[str],
    searches: list[_SearchColumns],
    limit: int,
    row_count: int | None,
) -> DataFrame:
    """Add bound columns for each search, enclosing at most about ``limit`` values per group."""
    initial_bounds = {s.low: -math.inf for s in searches} | {
        s.high: math.inf for s in searches
    }
    bounded_df = df.withColumns(
        {name: F.lit(bound) for name, bound in initial_bounds.items()}
    )
    if not by:
        for _ in range(
            _count_required_passes(
                df.count() if row_count is None else row_count, limit
            )
        ):
            bounds = _narrow_bounds(bounded_df, by, searches).first().asDict()
            bounded_df = df.withColumns(
                {name: F.lit(bound) for name, bound in bounds.items()}
            )
        return bounded_df

    skewed_keys_df = materialize(find_skewed_keys(df, by, limit))
    num_passes = _count_required_passes(
        skewed_keys_df.agg(F.max("estimated_rows")).first()[0] or 0, limit
    )
    if not num_passes:
        return bounded_df
    bounds_df = skewed_keys_df.drop("estimated_rows")
    bounds_df = bounds_df.withColumns(
        {name: F.lit(bound) for name, bound in initial_bounds.items()}
    )
    for _ in range(num_passes):
        bounds_df = _narrow_bounds(
            join_lookup(df, bounds_df, by, "inner"), by, searches
        )
    return join_lookup(df, bounds_df, by, "left").withColumns(
        {name: F.coalesce(name, F.lit(bound)) for name, bound in initial_bounds.items()}
    )


def _count_required_passes(num_values: float, limit: int) -> int:
    return (
        math.ceil(math.log(num_values / limit, _SHRINK_FACTOR))
        if num_values > limit
        else 0
    )


def _narrow_bounds(
    df: DataFrame, by: Sequence[str], searches: list[_SearchColumns]
) -> DataFrame:
    """Compute tighter bounds per group from a sketch of the values within the current bounds."""
    levels = constant_array(
        (step / _SKETCH_STEPS for step in range(_SKETCH_STEPS + 1)), "double"
    )
    bounds = []
    for s in searches:
        in_bounds = s.is_inside
        sketch = F.percentile_approx(
            F.expr(f"if({in_bounds}, {s.value}, NULL)"), levels, _SKETCH_STEPS
        )
        steps_per_rank = f"try_divide({_SKETCH_STEPS}, count_if({in_bounds}))"
        low_step = f"floor({s.rank_inside} * {steps_per_rank}) - {_MARGIN_STEPS}"
        high_step = f"ceil(({s.rank_inside} + 2) * {steps_per_rank}) + {_MARGIN_STEPS}"
        # A low step before the sketch or a high step past it yields null, keeping the current bound.
        low = F.get(
            sketch, F.expr(f"int(greatest(-1, least({low_step}, {_SKETCH_STEPS})))")
        )
        high = F.get(
            sketch, F.expr(f"int(greatest(0, least({high_step}, {_SKETCH_STEPS + 1})))")
        )
        bounds += [
            F.coalesce(low, F.min(s.low)).alias(s.low),
            F.coalesce(high, F.min(s.high)).alias(s.high),
        ]
    return (
        coalesce_for_sketch(df).groupBy([col_by_name(key) for key in by]).agg(*bounds)
    )


def _collect_candidates(
    search: _SearchColumns, searches: Iterable[_SearchColumns]
) -> Column:
    """Aggregate the bounds, the sorted values between them, and the quantile's rank and weight."""
    value = search.value
    low = f"min({search.low})"
    high = f"min({search.high})"
    # Searches on the same column share an identical collect_list, so Spark evaluates it only once.
    in_any_bounds = " OR ".join(
        other.is_inside for other in searches if other.value == value
    )
    candidates = f"collect_list(if({in_any_bounds}, {value}, NULL))"
    out_of_bounds = (
        f"count_if({value} < {search.low}) > {search.position} "
        f"OR count_if({value} <= {search.high}) - 1 < {search.position}"
    )
    return F.expr(f"""struct(
        {low} AS low,
        {high} AS high,
        sort_array(filter({candidates}, _x -> _x > {low} AND _x < {high})) AS inside,
        {search.rank_inside} AS rank,
        CASE WHEN count({value}) = 0 THEN NULL
            WHEN {out_of_bounds} THEN raise_error('{_UNSTABLE_INPUT_MESSAGE}')
            ELSE {search.position} % 1 END AS weight)""")


def _interpolate(struct_column: str) -> Column:
    """Interpolate the quantile from the struct built by ``_collect_candidates``.

    A rank outside the candidate list refers to a value equal to one of the bounds.
    """

    def value_at(rank: str) -> str:
        candidate = f"get({struct_column}.inside, try_cast({rank} AS int))"
        return f"if({rank} < 0, {struct_column}.low, coalesce({candidate}, {struct_column}.high))"

    lower = value_at(f"{struct_column}.rank")
    upper = value_at(f"{struct_column}.rank + 1")
    weight = f"{struct_column}.weight"
    return F.expr(f"{lower} + if({weight} = 0, 0, ({upper} - {lower}) * {weight})")
