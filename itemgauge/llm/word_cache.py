"""A per-worker cache mapping words to byte strings, backed by fixed-size flat arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from itemgauge.llm.arrays import from_strings, to_binaries
from itemgauge.llm.words import hash_spans


class WordCache:
    """An open-addressing hash table with vectorized batch lookups. It is cleared when full.

    Each entry uses about 55 bytes, a third of what a ``dict`` would need.
    """

    def __init__(self, capacity: int):
        self._slots = np.zeros(2 * capacity, np.int32)
        self._words = _ByteStringPool(capacity, 16 * capacity)
        self._values = _ByteStringPool(capacity, 24 * capacity)

    def fetch(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the values for ``words``, which must be distinct, calling ``compute`` on misses."""
        data, offsets = from_strings(words)
        slots = (hash_spans(data, offsets[:-1], offsets[1:]) % len(self._slots)).view(
            np.int64
        )
        pending = np.arange(len(words))
        while len(pending):
            entry_ids = self._slots[slots[pending]]
            is_mismatch = pc.not_equal(self._words.take(entry_ids), words.take(pending))
            pending = pending[
                (entry_ids > 0) & is_mismatch.to_numpy(zero_copy_only=False)
            ]
            slots[pending] = (slots[pending] + 1) % len(self._slots)

        entry_ids = self._slots[slots]
        is_miss = entry_ids == 0
        new_words = words.filter(is_miss)
        new_values = compute(new_words)
        values = pc.replace_with_mask(self._values.take(entry_ids), is_miss, new_values)
        self._store(new_words, new_values, slots[is_miss])
        return values

    def _store(self, words: pa.Array, values: pa.Array, slots: np.ndarray) -> None:
        entry_ids = np.arange(len(words)) + self._words.count
        if not (self._words.add(words) and self._values.add(values)):
            self._slots.fill(0)
            self._words.count = self._values.count = 1
            return
        while len(entry_ids):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entry_ids[is_free]
            has_collision = self._slots[slots] != entry_ids
            entry_ids = entry_ids[has_collision]
            slots = (slots[has_collision] + 1) % len(self._slots)


class _ByteStringPool:
    """Indexed byte strings in a contiguous buffer. Index 0 is an empty placeholder for no entry."""

    def __init__(self, capacity: int, size: int):
        self._data = np.zeros(size, np.uint8)
        self._offsets = np.zeros(capacity + 2, np.int64)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        return to_binaries(self._data, self._offsets[: self.count + 1]).take(indices)

    def add(self, strings: pa.Array) -> bool:
        """Append the strings if they all fit, and return whether they were added."""
        data, offsets = from_strings(strings)
        used_bytes = self._offsets[self.count]
        offsets_end = self.count + len(offsets)
        if offsets_end > len(self._offsets) or used_bytes + len(data) > len(self._data):
            return False
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[self.count : offsets_end] = used_bytes + offsets
        self.count += len(strings)
        return True
