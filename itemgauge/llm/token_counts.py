"""Map-side token counting with a two-tier lookup.

A text's token count is the sum of the token counts of its pre-tokens, most of which are common.
The first tier is a broadcast hash table mapping frequent pre-tokens to their token counts. Misses
are encoded by the tokenizer and stored in a per-worker cache. No shuffle is required.
"""

import json
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from itemgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    from_strings,
    pack_leading_bytes,
    mix64,
    sizes_to_offsets,
    to_binaries,
)
from itemgauge.llm.documents import Columns, iter_chunks, map_column, select_texts
from itemgauge.llm.pretokens import (
    BYTE_TO_CODEPOINT,
    PreTokenizer,
    read_tokenizer,
    special_tokens,
)
from itemgauge.llm.workers import cache_per_worker

MAX_CACHED_PRETOKENS = 1_000_000

_KEY_BYTES = 15
_MAX_CACHED_BYTES = 64
_SAMPLE_TEXT_BYTES = 16_384

# The low and high halves of each slot's key, and its token count: 17 bytes per slot.
LookupTable = tuple[np.ndarray, np.ndarray, np.ndarray]


def count_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    table_bits: int = 18,
    probed_texts: int = 2000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and the exact ``n_tokens`` for every row of ``docs``.

    ``tokenizer`` is the path to a byte-level BPE file. No special tokens are added, and any that
    appear in a text count as one token each. The lookup table has ``2 ** table_bits`` slots and is
    built from a sample of ``probed_texts`` texts. Both affect only the hit rate, never the counts.

    Null or empty text has zero bytes and tokens, and long texts are not truncated. Null ids and
    duplicate rows are counted like any other row, extra columns are ignored, and empty input
    produces empty output.
    """
    description = read_tokenizer(tokenizer)
    texts_df = select_texts(docs)
    sample_df = texts_df.filter(F.octet_length("text") <= _SAMPLE_TEXT_BYTES).limit(
        probed_texts
    )
    sample = pa.array([row.text for row in sample_df.collect()], pa.large_string())
    table = _build_lookup_table(sample, _CachedEncoder(description), table_bits)
    get_state = cache_per_worker(
        docs.sparkSession,
        lambda config, lookup_table: (_CachedEncoder(config), lookup_table),
        description,
        table,
    )
    return map_column(
        texts_df,
        lambda chunk: _count_chunk_tokens(chunk, *get_state()),
        "n_bytes long, n_tokens long",
    )


class _CachedEncoder:
    """Second lookup tier: the tokenizer, wrapped in a bounded cache."""

    def __init__(self, description: dict[str, Any]):
        self._specials = special_tokens(description)
        self._model = Tokenizer.from_str(json.dumps(description)).model
        self._cache: dict[bytes, int] = {}
        self.splitter = PreTokenizer(self._specials)

    def lengths(self, pretokens: pa.Array) -> np.ndarray:
        get_cached = self._cache.get
        pretoken_bytes = pretokens.to_numpy(zero_copy_only=False)
        return np.array(
            [
                get_cached(pretoken) or self._encode(pretoken)
                for pretoken in pretoken_bytes
            ],
            np.int64,
        )

    def _encode(self, pretoken: bytes) -> int:
        if pretoken in self._specials:
            return 1
        n_tokens = len(
            self._model.tokenize(
                pretoken.decode("latin-1").translate(BYTE_TO_CODEPOINT)
            )
        )
        if len(self._cache) >= MAX_CACHED_PRETOKENS:
            self._cache.clear()
        if len(pretoken) <= _MAX_CACHED_BYTES:
            self._cache[pretoken] = n_tokens
        return n_tokens


def _compute_keys(data: np.ndarray, offsets: np.ndarray, n_slots: int) -> LookupTable:
    """Return each pre-token's key and slot. Keys store the raw bytes and size, so hits are exact."""
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    key_low = pack_leading_bytes(data, starts, sizes)
    key_high = pack_leading_bytes(data, starts + 8, sizes - 8) << 8 | sizes.view(
        np.uint64
    )
    return (
        key_low,
        key_high,
        (mix64(key_low + key_high * GOLDEN_RATIO_64) & (n_slots - 1)).view(np.int64),
    )


def _build_lookup_table(
    sample: pa.Array, encoder: _CachedEncoder, table_bits: int
) -> LookupTable:
    """Build the first-tier table, keeping the most frequent pre-token when slots collide."""
    batches = iter_chunks([pa.record_batch([sample], names=["text"])])
    pretoken_chunks = [
        to_binaries(*encoder.splitter.cut(batch["text"])[:2]) for batch in batches
    ]
    frequencies = pa.chunked_array(pretoken_chunks, pa.large_binary()).value_counts()
    pretokens = frequencies.field("values").take(
        np.argsort(-frequencies.field("counts").to_numpy())
    )
    data, offsets = from_strings(pretokens)
    key_low, key_high, slots = _compute_keys(data, offsets, 1 << table_bits)
    eligible = np.flatnonzero(np.diff(offsets) <= _KEY_BYTES)
    selected = eligible[np.unique(slots[eligible], return_index=True)[1]]

    table = tuple(
        np.zeros(1 << table_bits, dtype) for dtype in (np.uint64, np.uint64, np.uint8)
    )
    entries = (
        key_low[selected],
        key_high[selected],
        encoder.lengths(pretokens.take(selected)),
    )
    for column, values in zip(table, entries, strict=True):
        column[slots[selected]] = values
    return table


def _count_chunk_tokens(
    chunk: pa.Array, encoder: _CachedEncoder, table: LookupTable
) -> Columns:
    data, offsets, text_offsets = encoder.splitter.cut(chunk)
    table_low, table_high, table_counts = table
    key_low, key_high, slots = _compute_keys(data, offsets, len(table_low))
    token_counts = table_counts[slots].astype(np.int64)
    miss_idx = np.flatnonzero(
        (table_low[slots] != key_low) | (table_high[slots] != key_high)
    )
    misses = to_binaries(data, offsets).take(miss_idx).dictionary_encode()
    token_counts[miss_idx] = encoder.lengths(misses.dictionary)[
        misses.indices.to_numpy()
    ]
    return np.diff(offsets[text_offsets]), np.diff(
        sizes_to_offsets(token_counts)[text_offsets]
    )
