"""Detect and remove benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array for each shard.
Every suffix of every benchmark item is then binary-searched in it, one word at a time until no
shard suffix matches, which yields the longest exact matches and their positions. Words are encoded
with the benchmark's vocabulary, so comparisons are exact and an out-of-vocabulary word terminates
a suffix.

Document text is never shuffled. The benchmark is split by size into bounded blocks and broadcast,
with one pass over the corpus per block.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemgauge.llm.arrays import (
    distinct_pairs,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_lists,
    to_struct_lists,
)
from itemgauge.llm.documents import (
    KEY_COLUMNS,
    Columns,
    filter_texts,
    select_keyed_rows,
    select_keyed_texts,
    map_column,
    sanitize_text,
)
from itemgauge.llm.suffix_arrays import SENTINEL, lower_bound, suffix_array
from itemgauge.llm.words import ALPHANUMERIC_RULE, TokenizedTexts, split_words
from itemgauge.llm.workers import cache_per_worker
from itemgauge.operators.joins import join_lookup

WINDOW = 10
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 2 << 20

_FINDINGS_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
)

_BlockLoader = Callable[[], "_Benchmark"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, a DataFrame of ``item_id`` and ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A match is
    at least ``window`` consecutive words of an item, or all words of a shorter item. Returns:

    - ``doc_id`` and ``n_words``;
    - ``item_ids``: the ids of all matched items, as sorted strings;
    - ``matches``: the maximal matches per benchmark block, each with its ``start`` and ``length``
      in words, and the ``item_id`` and ``item_start`` of one occurrence in the benchmark;
    - ``n_hit``: the number of words covered by any match.

    Null and empty texts have no words, in either input. Rows with the same id and text are
    deduplicated, and a null ``doc_id`` is treated like any other id. Items that share an id are
    listed once, and a null ``item_id`` is reported as an empty string. Other columns are ignored.
    An empty benchmark produces no matches, and empty ``docs`` produces no rows.
    """
    return _build_report(docs, _broadcast_blocks(benchmark, window, block_bytes)).drop(
        *KEY_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns.

    A single-block benchmark needs one pass and no shuffle, regardless of how many documents match.
    """
    block_loaders = _broadcast_blocks(benchmark, window, block_bytes)
    if len(block_loaders) == 1:
        return filter_texts(
            docs, lambda shard: block_loaders[0]().unquoted_in(shard), SHARD_BYTES
        )
    contaminated_df = _build_report(docs, block_loaders).filter(F.col("n_hit") > 0)
    return join_lookup(
        select_keyed_rows(docs),
        contaminated_df.select(*KEY_COLUMNS),
        KEY_COLUMNS,
        "left_anti",
    ).select("row.*")


def _broadcast_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> list[_BlockLoader]:
    if window < 1:
        raise ValueError("window must be at least one word")
    items = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text().alias("text")
    )
    items = items.distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length("item_id") + F.octet_length("text"))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def broadcast_block(block_id: int) -> _BlockLoader:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        return cache_per_worker(benchmark.sparkSession, _Benchmark, block, window)

    return list(map(broadcast_block, range(num_blocks)))


def _build_report(docs: DataFrame, block_loaders: Sequence[_BlockLoader]) -> DataFrame:
    def find_block_matches(load_block: _BlockLoader) -> DataFrame:
        return map_column(
            select_keyed_texts(docs),
            lambda shard: load_block().find_in(shard),
            _FINDINGS_SCHEMA,
            "text",
            SHARD_BYTES,
        )

    def collect_sorted(name: str) -> Column:
        return F.sort_array(F.flatten(F.collect_set(name)))

    findings = reduce(DataFrame.union, map(find_block_matches, block_loaders))
    report = findings.groupBy("doc_id", *KEY_COLUMNS, "n_words").agg(
        F.array_distinct(collect_sorted("item_ids")).alias("item_ids"),
        collect_sorted("matches").alias("matches"),
    )
    return report.withColumn("n_hit", _count_covered_words(F.col("matches")))


def _count_covered_words(matches: Column) -> Column:
    def add_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc.reach, match.start + match.length)
        num_covered = acc.words + max_end - F.greatest(acc.reach, match.start)
        return F.struct(num_covered.alias("words"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("reach")), add_match
    ).words


def _add_sentinels(
    words: TokenizedTexts, word_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return 1-based word symbols with a sentinel after each text, and the updated text offsets."""
    symbols = np.insert(
        word_ids.fill_null(SENTINEL - 1).to_numpy() + 1, words.offsets[1:], SENTINEL
    )
    return symbols, sizes_to_offsets(words.counts + 1)


class _Benchmark:
    """One block of benchmark items, encoded as a sequence of word ids."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_RULE)
        encoded = words.spellings().dictionary_encode()
        self._ids = items["item_id"].combine_chunks()
        self._vocabulary = encoded.dictionary
        self._symbols, self._offsets = _add_sentinels(words, encoded.indices)
        self._item = offsets_to_segment_ids(self._offsets)
        self._window = np.minimum(words.counts, window)[self._item]

    def find_in(self, shard: pa.Array) -> Columns:
        """Return the ``_FINDINGS_SCHEMA`` columns for each text in a shard."""
        words = split_words(shard, ALPHANUMERIC_RULE)
        symbols, offsets = _add_sentinels(
            words, pc.index_in(words.spellings(), self._vocabulary)
        )
        sorted_suffixes = suffix_array(symbols)
        lengths, sources, window_hits = self._search(symbols, sorted_suffixes)
        item_ids = self._quoted_items(window_hits, sorted_suffixes, offsets)
        return words.counts, item_ids, self._maximal_matches(lengths, sources, offsets)

    def unquoted_in(self, shard: pa.Array) -> np.ndarray:
        """Return a mask of the texts in a shard that have no benchmark matches."""
        *_, matches = self.find_in(shard)
        return matches.value_lengths().to_numpy() == 0

    def _search(
        self, symbols: np.ndarray, sorted_suffixes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Binary-search the suffix array for every item suffix, narrowing one word at a time.

        Returns the length of the longest match starting at each shard position, the item suffix
        matched at each position, and the suffix array range and item index of every matched window.
        """
        lengths, sources = np.zeros((2, len(symbols)), np.int64)
        window_hits = [np.zeros((3, 0), np.int64)]
        suffix = np.flatnonzero(self._symbols != SENTINEL)
        low = np.zeros_like(suffix)
        high = np.full_like(suffix, len(sorted_suffixes))
        depth = 0
        while len(suffix):
            target = self._symbols[suffix + depth]
            new_high = lower_bound(
                symbols, sorted_suffixes, depth, target + 1, low, high
            )
            new_low = lower_bound(
                symbols,
                sorted_suffixes,
                depth,
                target.clip(SENTINEL + 1),
                low,
                new_high,
            )

            window = self._window[suffix]
            window_hits.append(
                np.stack((low, high, self._item[suffix]))[:, window == depth]
            )
            # Same-depth ranges are equal or disjoint, and longer matches overwrite shorter ones.
            ending = np.flatnonzero(
                (window <= depth) & (new_high - new_low < high - low)
            )
            ending = ending[np.unique(low[ending], return_index=True)[1]]
            sizes = high[ending] - low[ending]
            positions = sorted_suffixes[concat_ranges(low[ending], sizes)]
            lengths[positions], sources[positions] = depth, np.repeat(
                suffix[ending], sizes
            )

            active = new_low < new_high
            suffix = suffix[active]
            low = new_low[active]
            high = new_high[active]
            depth = depth + 1
        return lengths, sources, np.hstack(window_hits)

    def _quoted_items(
        self, window_hits: np.ndarray, sorted_suffixes: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Return each text's matched item ids. Windows are deduplicated overall, then per text."""
        low, high, item_idx = window_hits
        distinct_ranges, range_idx = np.unique(
            low << 32 | (high - low), return_inverse=True
        )
        low = distinct_ranges >> 32
        sizes = distinct_ranges & 0xFFFFFFFF
        range_idx, item_idx = distinct_pairs(range_idx, item_idx)
        item_counts = np.bincount(range_idx, minlength=len(distinct_ranges))

        doc_idx = (
            np.searchsorted(
                offsets, sorted_suffixes[concat_ranges(low, sizes)], "right"
            )
            - 1
        )
        doc_idx, hit_ranges = distinct_pairs(
            doc_idx, offsets_to_segment_ids(sizes_to_offsets(sizes))
        )
        item_idx = item_idx[
            concat_ranges(
                sizes_to_offsets(item_counts)[hit_ranges], item_counts[hit_ranges]
            )
        ]
        doc_idx, item_idx = distinct_pairs(
            np.repeat(doc_idx, item_counts[hit_ranges]), item_idx
        )
        return to_lists(
            self._ids.take(item_idx), np.searchsorted(doc_idx, np.arange(len(offsets)))
        )

    def _maximal_matches(
        self, lengths: np.ndarray, sources: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        starts = np.flatnonzero(lengths)
        max_end = np.maximum.accumulate(starts + lengths[starts])
        starts = starts[np.diff(max_end, prepend=0) > 0]
        match_offsets = np.searchsorted(starts, offsets)
        item_idx = self._item[sources[starts]]
        return to_struct_lists(
            match_offsets,
            start=starts - offsets[offsets_to_segment_ids(match_offsets)],
            length=lengths[starts],
            item_id=self._ids.take(item_idx),
            item_start=sources[starts] - self._offsets[item_idx],
        )
