"""Word tokenization and word and character n-gram hashing for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from itemgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    from_strings,
    pack_leading_bytes,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_binaries,
)

_SPACE = ord(" ")

# A rule is a translation table that normalizes each byte and maps word delimiters to a space.
# Split on ASCII whitespace, preserving case:
VERBATIM_RULE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
# Split on ASCII whitespace and lowercase A-Z:
LOWERCASE_RULE = VERBATIM_RULE.lower()
# Keep runs of ASCII letters, digits and non-ASCII bytes, and lowercase A-Z:
ALPHANUMERIC_RULE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in LOWERCASE_RULE
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word spans for a batch of texts. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        word_bytes = np.frombuffer(self.data.tobytes().translate(None, b" "), np.uint8)
        return to_binaries(word_bytes, sizes_to_offsets(self.ends - self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``, processing the whole span in 8-byte blocks."""
    sizes = ends - starts
    hashes = mix64(
        pack_leading_bytes(data, starts, sizes)
        + sizes.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_extra_blocks)
    block_offsets = concat_ranges(1, n_extra_blocks) << 3
    blocks = pack_leading_bytes(
        data, starts[span_ids] + block_offsets, sizes[span_ids] - block_offsets
    )
    np.add.at(
        hashes,
        span_ids,
        mix64(blocks - block_offsets.view(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes


def split_words(texts: pa.Array, rule: bytes) -> TokenizedTexts:
    """Split ``texts`` into words using one of the ``*_RULE`` translation tables."""
    raw_bytes, text_offsets = from_strings(texts)
    data = np.frombuffer(raw_bytes.tobytes().translate(rule), np.uint8)
    in_word = np.zeros(len(data) + 2, bool)
    np.not_equal(data, _SPACE, out=in_word[1:-1])
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_word_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash of every sliding window of ``size`` consecutive words."""
    n_windows = max(len(hashes) - size + 1, 0)
    ngram_hashes = np.zeros(n_windows, np.uint64)
    for shift in range(size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[shift : shift + n_windows]
    return mix64(ngram_hashes)


def hash_char_ngrams(
    texts: pa.Array, sizes: range, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the text index and ``hash_bits``-bit hash of every character n-gram.

    Texts are first lowercased and padded with a space on each side.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    utf32_bytes = from_strings(padded)[0].tobytes().decode().encode("utf-32-le")
    codepoints = np.frombuffer(utf32_bytes, np.uint32)
    text_ids = offsets_to_segment_ids(
        sizes_to_offsets(pc.utf8_length(padded).to_numpy())
    ).astype(np.uint32)
    rolling_hashes = np.zeros(len(codepoints) + 1, np.uint32)
    for size in range(1, sizes.stop):
        rolling_hashes = rolling_hashes[:-1]
        rolling_hashes ^= rolling_hashes >> 15
        rolling_hashes += codepoints[size - 1 :]
        rolling_hashes *= np.uint32(GOLDEN_RATIO_64 >> 32)
        if size in sizes:
            in_same_text = text_ids[: len(rolling_hashes)] == text_ids[size - 1 :]
            yield text_ids[size - 1 :][in_same_text], rolling_hashes[in_same_text] >> (
                32 - hash_bits
            )
