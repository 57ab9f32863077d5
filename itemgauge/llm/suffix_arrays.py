"""Suffix array construction for a single shard, and vectorized multi-pattern search."""

import numpy as np

from itemgauge.llm.arrays import is_run_start

SENTINEL = 0


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols`` by prefix doubling.

    A suffix ends at the next ``SENTINEL``, and ``symbols`` must end with one. Sentinel positions
    are excluded, and the order of equal suffixes is unspecified. Each round re-sorts only ties.
    """
    suffixes = np.flatnonzero(symbols != SENTINEL)
    # Each sentinel gets a unique rank below all other symbols, so ties never extend past it.
    ranks = np.arange(len(symbols))
    tied = np.arange(len(suffixes))
    keys = symbols[suffixes].astype(np.int64)
    prefix_length = 1
    while len(tied):
        sort_order = np.argsort(keys)
        positions = suffixes[tied][sort_order]
        is_group_start = is_run_start(keys[sort_order])
        suffixes[tied] = positions
        ranks[positions] = len(symbols) + np.maximum.accumulate(tied * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = ranks[positions] << 32 | ranks[positions + prefix_length]
        prefix_length *= 2
    return suffixes


def lower_bound(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    prefix_length: int,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary search each ``[low, high)`` range of the suffix array for its target symbol.

    The suffixes in a range must share their first ``prefix_length`` symbols. Returns the first
    index whose next symbol is at least the target, or the end of the range if there is none.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_below = symbols[suffixes[middle] + prefix_length] < targets[active]
        low[active] = np.where(is_below, middle + 1, low[active])
        high[active] = np.where(is_below, high[active], middle)
        active = active[low[active] < high[active]]
    return low
