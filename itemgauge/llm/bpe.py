"""Trie-based byte-pair encoding (BPE) and decoding.

Removing the last token from an encoding gives the encoding of the preceding bytes. One state per
prefix, its last token, therefore describes the encodings of all prefixes of a word, and words with
a common prefix share those states. Each task inserts the pre-tokens missing from its worker's cache
into a trie, computes the states depth-first, and backtracks along the path to recover each word's
tokens. No shuffle is needed.
"""

from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from itemgauge.llm.arrays import from_lists, from_strings, to_binaries, to_lists
from itemgauge.llm.documents import Columns, map_column, select_texts
from itemgauge.llm.pretokens import (
    BYTE_TO_CODEPOINT,
    PreTokenizer,
    read_tokenizer,
    special_tokens,
)
from itemgauge.llm.word_cache import WordCache
from itemgauge.llm.workers import cache_per_worker

MAX_CACHED_WORDS = 1_500_000

_WORD_END = -1


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, using the byte-level BPE file ``tokenizer``.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null or
    empty text produces no tokens, and long text is not truncated. Null ids and duplicate rows are
    encoded like any other row, other columns are ignored, and empty input produces empty output.
    """
    get_codec = cache_per_worker(docs.sparkSession, Codec, read_tokenizer(tokenizer))
    return map_column(
        select_texts(docs),
        lambda batch: [get_codec().encode(batch)],
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``token_ids``, including special tokens.

    A null list decodes to an empty string. Null and unknown token ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD. Rows and other columns are handled as in ``encode``.
    """
    get_codec = cache_per_worker(
        encoded_df.sparkSession, Codec, read_tokenizer(tokenizer)
    )
    tokens_df = encoded_df.select("doc_id", "token_ids")
    return map_column(
        tokens_df, lambda batch: [get_codec().decode(batch)], "text string", "token_ids"
    )


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return the output of ``encode`` plus the round-tripped text as ``decoded``, in one pass."""
    get_codec = cache_per_worker(docs.sparkSession, Codec, read_tokenizer(tokenizer))

    def round_trip(batch: pa.Array) -> Columns:
        token_ids = get_codec().encode(batch)
        return token_ids, get_codec().decode(token_ids)

    return map_column(
        select_texts(docs), round_trip, "token_ids array<int>, decoded string"
    )


class Codec:
    """Per-worker BPE encoder and decoder for Arrow batches."""

    def __init__(
        self, description: dict[str, Any], cached_words: int = MAX_CACHED_WORDS
    ):
        vocabulary = description["model"]["vocab"]
        codepoint_to_byte = {
            codepoint: byte for byte, codepoint in BYTE_TO_CODEPOINT.items()
        }
        pieces = {
            token_id: token.translate(codepoint_to_byte).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        self._merges = _MergeRules(description["model"], pieces)
        self._specials = special_tokens(description)
        self._splitter = PreTokenizer(self._specials)
        pieces |= {token_id: piece for piece, token_id in self._specials.items()}
        self._pieces = pa.array(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 2)]
        )
        self._cache = WordCache(cached_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, word_offsets, doc_offsets = self._splitter.cut(texts)
        words = to_binaries(data, word_offsets).dictionary_encode()
        encodings = self._cache.fetch(words.dictionary, self._encode_words)
        packed, byte_offsets = from_strings(encodings.take(words.indices))
        return to_lists(packed.view(np.int32), byte_offsets[doc_offsets] // 4)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, doc_offsets = from_lists(token_ids)
        ids = ids.fill_null(-1).to_numpy()
        unknown_id = len(self._pieces) - 1
        safe_ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, byte_offsets = from_strings(self._pieces.take(safe_ids))
        raw_texts = to_binaries(data, byte_offsets[doc_offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, packed as 32-bit integers."""
        words = distinct_words.to_numpy(zero_copy_only=False)
        encodings = _walk_trie(_build_trie(words), self._merges)
        specials = ((piece, [token_id]) for piece, token_id in self._specials.items())
        packed = {
            word: array("i", ids).tobytes() for word, ids in chain(encodings, specials)
        }
        return pa.array(map(packed.get, words), pa.large_binary())


class _MergeRules:
    """Ranked BPE merge rules, each of which creates a new token from two earlier tokens."""

    def __init__(self, model: dict[str, Any], pieces: dict[int, bytes]):
        self.sizes = {token_id: len(piece) for token_id, piece in pieces.items()}
        self._bytes = {
            piece[0]: token_id for token_id, piece in pieces.items() if len(piece) == 1
        }
        self._origins = dict.fromkeys(self._bytes.values(), (-1, None))
        self._rules_ending_in: dict[int, dict[int, tuple[int, int]]] = {}
        for rank, rule in enumerate(model["merges"]):
            first, second = rule.split(" ") if isinstance(rule, str) else rule
            left, right, merged = (
                model["vocab"][token] for token in (first, second, first + second)
            )
            if (
                merged in self._origins
                or left not in self._origins
                or right not in self._origins
            ):
                raise ValueError(
                    f"merge {rank} does not make a new token from two older ones"
                )
            self._origins[merged] = (rank, right)
            self._rules_ending_in.setdefault(right, {})[left] = (rank, merged)

    def last_token(self, states: list[int], byte: int) -> int:
        """Compute a prefix's state (last token) from its last byte and all shorter prefixes' states.

        The bytes to the left of the current token merge as they would in isolation. In reverse
        merge order, their last token was their state, then its right child, then that token's right
        child, and so on. The current token merges with the earliest of these candidates whose rule
        ranks before the merge that consumed the candidate. This repeats until no rule applies.
        """
        token = self._bytes[byte]
        token_start = len(states)
        while token_start and (rules := self._rules_ending_in.get(token)):
            left_token = states[token_start - 1]
            rank_limit = len(self._origins)
            merged_token = None
            while left_token is not None:
                rule = rules.get(left_token)
                if rule and rule[0] < rank_limit:
                    merged_token = rule[1]
                rank_limit, left_token = self._origins[left_token]
            if merged_token is None:
                break
            token = merged_token
            token_start = len(states) + 1 - self.sizes[merged_token]
        return token


def _build_trie(words: Iterable[bytes]) -> dict:
    root: dict = {}
    for word in words:
        node = root
        for byte in word:
            node = node.setdefault(byte, {})
        node[_WORD_END] = word
    return root


def _walk_trie(trie: dict, merges: _MergeRules) -> Iterator[tuple[bytes, list[int]]]:
    """Yield each word and its token ids depth-first, computing each node's state only once."""
    path, states = [trie], []
    while path:
        if not path[-1]:
            path.pop()
            del states[-1:]
            continue
        byte, child = path[-1].popitem()
        if byte != _WORD_END:
            states.append(merges.last_token(states, byte))
            path.append(child)
            continue
        ids, end = [], len(states)
        while end:
            ids.append(states[end - 1])
            end -= merges.sizes[ids[-1]]
        yield child, ids[::-1]
