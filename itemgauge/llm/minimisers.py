"""Minimiser-based suffix sampling, and comparison of suffixes that start with the same n-gram.

A window is a sequence of words of the minimum repeat length. Its minimiser is the position of its
word n-gram with the smallest hash. This depends only on the window's words, so identical windows
select a suffix at the same offset, and both suffixes start with the same n-gram. A suffix's context
is the span of words covered by all the windows that select it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from itemgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    from_lists,
    from_strings,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    to_binaries,
    to_lists,
)
from itemgauge.llm.documents import KEY_COLUMNS, Columns
from itemgauge.llm.words import (
    VERBATIM_RULE,
    TokenizedTexts,
    split_words,
    hash_word_ngrams,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Minimisers:
    """Minimiser scheme with windows of ``window`` words and n-grams of ``gram`` words."""

    window: int
    gram: int

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend on either side of its n-gram."""
        return self.window - self.gram

    def select(self, chunk: pa.RecordBatch) -> Columns:
        """Select the minimiser suffixes of each text.

        Returns ``KEY_COLUMNS``, context hash, n-gram hash, position, first window start and window
        count for each suffix.
        """
        words = split_words(chunk["text"], VERBATIM_RULE)
        ngram_hashes = hash_word_ngrams(words.hashes(), self.gram)
        # Pack the position into the low bits so the leftmost n-gram wins ties, then compute the
        # sliding-window minimum by doubling.
        minima = ngram_hashes & ~_POSITION_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self.reach + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - self.window + 1, 0)
        )
        minimiser_positions = (minima[window_starts] & _POSITION_MASK).view(np.int64)

        run_starts = np.flatnonzero(is_run_start(minimiser_positions))
        position = minimiser_positions[run_starts]
        first_window = window_starts[run_starts]
        text_index = np.searchsorted(words.offsets, position, "right") - 1
        text_offset = words.offsets[text_index]
        keys = chunk.select(KEY_COLUMNS).take(text_index).columns
        n_windows = np.diff(run_starts, append=len(window_starts))
        # N-grams taken at a stride of ``gram`` words, clamped to the last, cover the whole context.
        context_hash = n_windows.astype(np.uint64)
        for shift in range(0, 2 * self.reach + self.gram, self.gram):
            context_hash = (
                context_hash * GOLDEN_RATIO_64
                + ngram_hashes[
                    first_window + np.minimum(shift, n_windows - 1 + self.reach)
                ]
            )
        hashes = context_hash.view(np.int64), ngram_hashes[position].view(np.int64)
        return (
            *keys,
            *hashes,
            position - text_offset,
            first_window - text_offset,
            n_windows,
        )

    def surroundings(self, chunk: pa.RecordBatch) -> Columns:
        """Extract the left and right context of each suffix listed in the chunk.

        Returns ``KEY_COLUMNS``, n-gram hash, position, ``has_copy`` and both contexts. Words are
        encoded as non-zero 32-bit hashes, ordered outwards from the n-gram and zero-padded.
        """
        words, text_index, (gram, position, first_window, n_windows, has_copy) = (
            _unpack_suffixes(chunk)
        )
        text_offset = words.offsets[text_index]
        keys = chunk.select(KEY_COLUMNS).take(text_index).columns
        word_hashes = (words.hashes() >> 32).astype(np.uint32) | 1
        distances = np.arange(self.reach)
        ngram_start = (text_offset + position)[:, None]
        left_indices = ngram_start - 1 - distances
        right_indices = ngram_start + self.gram + distances
        context_start = (text_offset + first_window)[:, None]
        context_end = context_start + n_windows[:, None] - 1 + self.window
        left = word_hashes.take(left_indices, mode="clip") * (
            left_indices >= context_start
        )
        right = word_hashes.take(right_indices, mode="clip") * (
            right_indices < context_end
        )
        return (
            *keys,
            gram,
            position,
            has_copy,
            _to_binary_rows(left),
            _to_binary_rows(right),
        )

    def extensions(self, chunk: pa.RecordBatch) -> Columns:
        """Expand the listed suffixes into their windows, deduplicated within each text.

        Returns ``KEY_COLUMNS``, window hash, start positions and ``has_copy``.
        """
        words, text_index, (_, _, first_window, n_windows, has_copy) = _unpack_suffixes(
            chunk
        )
        text_index = np.repeat(text_index, n_windows)
        window_starts = concat_ranges(first_window, n_windows)
        hashes = hash_word_ngrams(words.hashes(), self.window)[
            words.offsets[text_index] + window_starts
        ]
        order = np.lexsort((window_starts, hashes, text_index))
        run_starts = np.flatnonzero(
            is_run_start(text_index[order]) | is_run_start(hashes[order])
        )
        keys = chunk.select(KEY_COLUMNS).take(text_index[order[run_starts]]).columns
        grouped_starts = to_lists(
            window_starts[order], np.append(run_starts, len(order))
        )
        has_copy = np.logical_or.reduceat(
            np.repeat(has_copy, n_windows)[order], run_starts
        )
        return *keys, hashes[order[run_starts]].view(np.int64), grouped_starts, has_copy

    def compare(self, suffixes: pa.RecordBatch) -> Columns:
        """Find duplicate windows within complete groups of ``surroundings`` rows.

        Sorting once by right context and once by left context gives each suffix's longest common
        prefix (LCP) with its neighbour in each direction. Suffixes share a window if, for some
        left/right split of that window, they fall in the same run of matches on both sides.
        Returns ``KEY_COLUMNS``, the start and count of a range of windows, and a flag that is true
        if an earlier document also contains the range and false if only later ones do.
        """
        suffixes = suffixes.sort_by([(name, "ascending") for name in KEY_COLUMNS])
        doc_index = np.cumsum(
            np.logical_or(
                *(is_run_start(suffixes[name].to_numpy()) for name in KEY_COLUMNS)
            )
        )
        gram = suffixes["gram"].to_numpy()
        position = suffixes["position"].to_numpy()
        has_copy = suffixes["has_copy"].to_numpy(zero_copy_only=False)
        left = _SortedContexts(gram, suffixes["left"])
        right = _SortedContexts(gram, suffixes["right"])

        min_left, max_left = np.full((2, 2, len(gram)), -1)
        for n_left in range(self.reach + 1):
            n_right = self.reach - n_left
            candidates = np.flatnonzero(
                (left.lengths >= n_left) & (right.lengths >= n_right)
            )
            window_keys = (
                left.runs(n_left)[candidates] << 32 | right.runs(n_right)[candidates]
            )
            _, first, window_ids = np.unique(
                window_keys, return_index=True, return_inverse=True
            )
            is_duplicate = (
                doc_index[candidates] != doc_index[candidates[first]][window_ids]
            )
            has_duplicate = ~is_duplicate & (
                np.bincount(window_ids, is_duplicate | has_copy[candidates])[window_ids]
                > 0
            )
            for match_type, matches in enumerate(
                (candidates[has_duplicate], candidates[is_duplicate])
            ):
                min_left[match_type, matches[max_left[match_type, matches] < 0]] = (
                    n_left
                )
                max_left[match_type, matches] = n_left

        match_type, matches = np.nonzero(max_left >= 0)
        first, last = (
            position[matches] - extent[match_type, matches]
            for extent in (max_left, min_left)
        )
        return (
            *suffixes.select(KEY_COLUMNS).take(matches).columns,
            first,
            last - first + 1,
            match_type == 1,
        )


class _SortedContexts:
    """Suffixes sorted by n-gram and one side's context, with the LCP length of adjacent entries."""

    def __init__(self, gram: np.ndarray, contexts: pa.Array):
        words = from_strings(contexts)[0].view(np.uint32).reshape(len(gram), -1)
        self.lengths = np.count_nonzero(words, axis=1)
        self._order = np.lexsort((words.view(f"S{words[0].nbytes}").ravel(), gram))
        sorted_words = words[self._order]
        lcp_lengths = np.logical_and.accumulate(
            sorted_words[1:] == sorted_words[:-1], axis=1
        ).sum(axis=1)
        self._agreement = np.where(
            is_run_start(gram[self._order]), -1, np.append(0, lcp_lengths)
        )

    def runs(self, n_words: int) -> np.ndarray:
        """Assign one run id to suffixes with the same n-gram and first ``n_words`` of context."""
        run_ids = np.empty(len(self._order), np.int64)
        run_ids[self._order] = np.cumsum(self._agreement < n_words)
        return run_ids


def _unpack_suffixes(
    chunk: pa.RecordBatch,
) -> tuple[TokenizedTexts, np.ndarray, Columns]:
    """Return the chunk's tokenized texts, plus the text index and fields of each listed suffix."""
    suffixes, offsets = from_lists(chunk["suffixes"])
    fields = [field.to_numpy(zero_copy_only=False) for field in suffixes.flatten()]
    return (
        split_words(chunk["text"], VERBATIM_RULE),
        offsets_to_segment_ids(offsets),
        fields,
    )


def _to_binary_rows(words: np.ndarray) -> pa.Array:
    return to_binaries(
        words.ravel(), np.arange(len(words) + 1) * words.shape[1] * words.itemsize
    )
