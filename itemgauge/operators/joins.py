"""Skew-aware joins between a large fact table and a lookup table with one row per key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemgauge.functions.columns import col_by_name
from itemgauge.schemas import text_columns
from itemgauge.scratch import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_ROWS = 500_000

# Maximum number of hot keys that bypass the shuffle. Any other key has under 0.1% of the rows and
# goes through the regular join, where adaptive query execution handles the remaining skew.
_BYPASSED_KEYS = 1000
_PROBES_PER_HEAVY_KEY = 500
_BYTES_PER_CELL = 16

# Four bits per key in 64-bit words give the Bloom filter a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def find_skewed_keys(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Return the keys with more than roughly ``min_rows`` rows, along with ``estimated_rows``.

    Counts are estimated from a small sample of the key columns to minimize the shuffle. The
    estimates only select between two exact processing strategies and never affect results.
    """
    fraction = min(1.0, _PROBES_PER_HEAVY_KEY / min_rows)
    key_cols = [col_by_name(key) for key in keys]
    return (
        df.select(key_cols)
        .sample(fraction=fraction, seed=0)
        .groupBy(key_cols)
        .agg((F.count("*") / fraction).alias("estimated_rows"))
        .filter(F.col("estimated_rows") > min_rows)
    )


def is_broadcastable(lookup: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether ``lookup`` is small enough to broadcast. Triggers a scan of ``lookup``."""
    return _size_in_bytes(lookup) <= broadcast_bytes


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    broadcast_bytes: int = BROADCAST_BYTES,
    hot_key_rows: int = HOT_KEY_ROWS,
    is_small: bool = False,
) -> DataFrame:
    """Join ``lookup``, which has one row per key, onto ``facts`` (left, inner, semi, anti or full).

    The lookup is broadcast if its estimated size is within ``broadcast_bytes``. Otherwise hot keys
    use a broadcast join against just their lookup rows, and the rest use a sort-merge join. Set
    ``is_small`` to skip the size check for a lookup that has already passed ``is_broadcastable``.

    A full outer join cannot broadcast, so it skips the size and skew checks. It is best suited to
    facts without hot keys.
    """
    keys = list(keys)
    lookup = materialize(lookup)
    if how == "full":
        return facts.join(lookup.hint("merge"), keys, how)
    if is_small or is_broadcastable(lookup, broadcast_bytes):
        return facts.join(F.broadcast(lookup), keys, how)

    key_hash = F.xxhash64(
        *[col_by_name(key).cast(facts.schema[key].dataType) for key in keys]
    )
    hot_keys_df = find_skewed_keys(facts, keys, hot_key_rows).orderBy(
        F.desc("estimated_rows")
    )
    hot_key_hashes = [
        row[0] for row in hot_keys_df.limit(_BYPASSED_KEYS).select(key_hash).collect()
    ]
    if not hot_key_hashes:
        return facts.join(lookup.hint("merge"), keys, how)
    is_hot = key_hash.isin(hot_key_hashes)
    hot_joined_df = facts.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), keys, how
    )
    return (
        facts.filter(~is_hot)
        .join(lookup.hint("merge"), keys, how)
        .unionByName(hot_joined_df)
    )


def likely_matches(
    facts: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    *,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Prefilter ``facts`` to rows whose key may be in ``keys_df``, without shuffling ``facts``.

    The keys are broadcast as a Bloom filter of bounded size. The false positive rate rises beyond
    roughly ten million keys, but there are no false negatives. Callers must follow this with an
    exact join.
    """
    num_words = (
        min(keys_df.count() // _KEYS_PER_WORD, broadcast_bytes // (2 * _BYTES_PER_CELL))
        or 1
    )
    key_hash = F.xxhash64(
        *[col_by_name(key).try_cast(facts.schema[key].dataType) for key in keys]
    )
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    bit_positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (F.col("_at") == F.col("_word")) & F.expr("(_bits & _mask) = _mask")
    probe_df = facts.withColumns({"_at": word_index, "_mask": mask})
    return probe_df.join(F.broadcast(bloom_filter), might_contain, "left_semi").drop(
        "_at", "_mask"
    )


def _size_in_bytes(df: DataFrame) -> int:
    string_bytes = [
        F.coalesce(F.octet_length(col_by_name(name)), F.lit(0))
        for name in text_columns(df)
    ]
    row_bytes = sum(string_bytes, F.lit(_BYTES_PER_CELL * len(df.columns)).cast("long"))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
