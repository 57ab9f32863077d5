"""Shingle sets, bottom-k sketches and executor-side Jaccard similarity comparisons."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from itemgauge.llm.arrays import (
    from_lists,
    mix64,
    sizes_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    to_lists,
)
from itemgauge.llm.components import union_pairs
from itemgauge.llm.documents import Columns
from itemgauge.llm.words import LOWERCASE_RULE, split_words, hash_word_ngrams

# A corpus-wide inverted index needs all 63 hash bits, but 31 are enough to compare two sketches.
_VALUE_BITS = 31


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and sketch accuracy settings.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``percent``. A sketch holds the ``sketch_size`` smallest hashes of a set. The
    false negative rate of the sketch filter is below ``miss_rate`` for pairs exactly at the
    threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )
        if (1 - self.percent / 100) ** self.sketch_size > self.miss_rate:
            raise ValueError("sketch_size is too small for this percent and miss_rate")

    def shingle_sets(self, chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 63-bit shingle hashes, sorted, and the per-text offsets."""
        words = split_words(chunk, LOWERCASE_RULE)
        padding = self.shingle_words - 1
        # Zero-pad each text so that one with fewer than ``shingle_words`` words yields one shingle.
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        sizes = np.maximum(words.counts - padding, words.counts > 0)
        starts = concat_ranges(sizes_to_offsets(words.counts + padding)[:-1], sizes)
        hashes = (hash_word_ngrams(padded, self.shingle_words)[starts] >> 1).view(
            np.int64
        )
        offsets = sizes_to_offsets(sizes)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = is_run_start(hashes)
        is_first[offsets[:-1][sizes > 0]] = True
        return hashes[is_first], sizes_to_offsets(is_first)[offsets]

    def summarize(self, chunk: pa.Array) -> Columns:
        """Return each text's shingle count, both halves of its 128-bit set digest, and its sketch."""
        hashes, offsets = self.shingle_sets(chunk)
        mixed_hashes = mix64(hashes.view(np.uint64)).view(np.int64)
        digests = [
            np.diff(sizes_to_offsets(terms)[offsets])
            for terms in (hashes, mixed_hashes)
        ]
        return np.diff(offsets), *digests, self.sketches(hashes, offsets)

    def sketches(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the bottom-k sketch (the smallest hashes) of each set."""
        sizes = np.minimum(np.diff(offsets), self.sketch_size)
        return to_lists(
            hashes[concat_ranges(offsets[:-1], sizes)], sizes_to_offsets(sizes)
        )

    def needed_overlaps(self) -> np.ndarray:
        """Return the minimum sketch overlap required of a near-duplicate pair, indexed by set size.

        The overlap is the number of the union's smallest hashes that occur in both sets. The last
        entry applies to all larger sets. Those hashes are sampled from the union without
        replacement, so short texts, where boilerplate matters most, get the strictest bound.
        """
        k = self.sketch_size
        max_size = 8 * self.sketch_size
        bounds_by_union_size = [
            self._low_quantile(union_size) for union_size in range(max_size)
        ]
        bounds_by_union_size.append(self._low_quantile(10**6 * k))
        feasible_bounds = (
            bounds_by_union_size[set_size : 100 * set_size // self.percent + 1]
            for set_size in range(max_size + 1)
        )
        return np.array(list(map(min, feasible_bounds)))

    def _low_quantile(self, union_size: int) -> int:
        n_shared = -(-union_size * self.percent // 100)
        n_sampled = min(self.sketch_size, union_size)
        error_budget = self.miss_rate
        overlap = max(n_sampled - (union_size - n_shared), 0)
        while True:
            n_combinations = math.comb(n_shared, overlap) * math.comb(
                union_size - n_shared, n_sampled - overlap
            )
            if (
                error_budget := error_budget
                - n_combinations / math.comb(union_size, n_sampled)
            ) < 0:
                return overlap
            overlap += 1


def link_within_tiles(rows: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    """Return edges connecting near duplicates in each tile: at most one per row, never all pairs.

    ``rows`` must be sorted by ``tile`` and have ``side``, ``label``, ``n_shingles``, ``needed`` and
    ``sketch`` columns. Rows with different sides are compared unless their labels are already in
    the same connected component. A pair must pass the Jaccard estimate from the sketch of its union
    and then, if a ``shingles`` column is present, the exact check. Edge endpoints are labels.
    """
    tiles, sides, sizes, min_overlaps = (
        rows[name].to_numpy() for name in ("tile", "side", "n_shingles", "needed")
    )
    labels, label_idx = np.unique(rows["label"].to_numpy(), return_inverse=True)
    sketches = _to_padded_matrix(rows["sketch"], similarity.sketch_size)
    has_shingles = "shingles" in rows.schema.names
    shingle_sets = (
        rows["shingles"].to_numpy(zero_copy_only=False) if has_shingles else None
    )

    # Each iteration compares every row with the row ``lag`` positions later in the same tile.
    roots = np.arange(len(labels))
    active = np.arange(len(tiles))
    rows_after = np.searchsorted(tiles, tiles, "right") - active - 1
    for lag in range(1, rows_after.max() + 1):
        active = active[rows_after[active] >= lag]
        left = active[sides[active] != sides[active + lag]]
        left = left[roots[label_idx[left]] != roots[label_idx[left + lag]]]
        smaller = np.minimum(sizes[left], sizes[left + lag])
        larger = np.maximum(sizes[left], sizes[left + lag])
        left = left[100 * smaller >= similarity.percent * larger]
        overlaps = _count_sketch_overlaps(sketches[left], sketches[left + lag])
        left = left[
            overlaps >= np.maximum(min_overlaps[left], min_overlaps[left + lag])
        ]
        if has_shingles:
            left = left[
                [
                    _meets_jaccard_threshold(
                        shingle_sets[row], shingle_sets[row + lag], similarity.percent
                    )
                    for row in left.tolist()
                ]
            ]
        union_pairs(roots, label_idx[left], label_idx[left + lag])
    is_merged = labels[roots] != labels
    return labels[is_merged], labels[roots][is_merged]


def _to_padded_matrix(sketches: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per sketch, padding short ones with large, unique values."""
    values, offsets = from_lists(sketches)
    matrix = (
        np.arange(len(sketches) * width, dtype=np.uint32).reshape(-1, width)
        | 1 << _VALUE_BITS
    )
    matrix[offsets_to_segment_ids(offsets), concat_ranges(0, np.diff(offsets))] = (
        values.to_numpy() >> (63 - _VALUE_BITS)
    )
    return matrix


def _count_sketch_overlaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the shared values among the k smallest of each union (k times the Jaccard estimate)."""
    merged = np.sort(np.hstack((left, right)))
    is_duplicate = merged[:, 1:] == merged[:, :-1]
    union_rank = np.arange(1, merged.shape[1], dtype=np.int16) - is_duplicate.cumsum(
        1, np.int16
    )
    return np.count_nonzero(is_duplicate & (union_rank < left.shape[1]), axis=1)


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    merged = np.concatenate((left, right))
    merged.sort(kind="stable")
    n_shared = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * n_shared >= percent * (len(merged) - n_shared)
