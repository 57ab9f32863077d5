"""Numeric expressions that preserve missing values and are independent of row order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this magnitude a double lacks the precision to split off thousandths.
_LARGEST_WITH_THOUSANDTHS = 1e12


def stable_mean(value: Column) -> Column:
    """Compute a mean that is exact, and so order-independent, for values with three decimals.

    Durations are whole milliseconds, and ties between their means affect ranks and class labels.
    The thousandths are summed as integers, and any finer remainder is averaged separately.
    """
    thousandths, remainder = _split_thousandths(value)
    return F.try_divide(F.sum(thousandths), F.count(value) * 1000.0) + F.avg(remainder)


def stable_std(value: Column) -> Column:
    """Compute a sample standard deviation that is order-independent when integer sums are exact.

    This covers small groups, whose standard deviations often tie. If rounding error broke those
    ties, tree models would choose different splits for the same data stored in a different order.
    """
    thousandths, remainder = _split_thousandths(value)
    n = F.count(value).cast("double")
    total = F.sum(thousandths)
    scaled_sum_sq = n * F.sum(thousandths * thousandths)
    is_exact = (scaled_sum_sq < 2.0**53) & F.bool_and(remainder == 0)
    exact_std = F.sqrt(F.try_divide(scaled_sum_sq - total * total, n * (n - 1))) / 1000
    return F.when(is_exact, exact_std).otherwise(F.stddev_samp(value))


def _split_thousandths(value: Column) -> tuple[Column, Column]:
    in_range = F.abs(value) < _LARGEST_WITH_THOUSANDTHS
    thousandths = F.when(in_range, F.rint(value * 1000)).otherwise(0.0)
    return thousandths, value - thousandths / 1000


def sample_skewness(value: Column) -> Column:
    """Compute bias-corrected skewness: null for fewer than three values, 0 for constant input."""
    n = F.count(value).cast("double")
    corrected = F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n >= 3, F.when(has_variance(value), corrected).otherwise(0.0))


def has_variance(value: Column) -> Column:
    """Check whether a group has at least two distinct values, unaffected by rounding error."""
    return F.min(value) < F.max(value)


def clip(
    value: Column, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip ``value`` to the given bounds. Unlike ``least``, this preserves nulls."""
    low = F.lit(lower).cast("double")
    high = F.lit(upper).cast("double")
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def equal_width_bin(value: Column, low: float, high: float, bins: int) -> Column:
    """Return the bin index, 0 to ``bins - 1``. Bins are left-closed; the last includes ``high``."""
    if low == high:
        return F.when(value.isNotNull(), 0)
    bin_index = F.floor(bins * (value - low) / (high - low))
    return F.when(bin_index >= bins, bins - 1).otherwise(bin_index).cast("int")


def count_edges_below(value: Column, edges: Sequence[float | None]) -> Column:
    """Count the ``edges`` strictly below ``value``, which gives its right-closed bin index."""
    return sum(((value > F.lit(edge)).cast("int") for edge in edges), F.lit(0))


def power_of_two_floor(count: Column) -> Column:
    """Round a positive integer down to the nearest power of two."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(count)) - 1
    )
