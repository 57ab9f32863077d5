"""Load a byte-level BPE tokenizer and split texts into pre-tokens.

A byte-level BPE tokenizer first extracts its special tokens, then splits the rest with the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and encodes each pre-token independently. Split points depend only on neighbouring characters, so
splitting is vectorized over a whole batch without creating a Python string for each pre-token.
"""

import json
import os
import re
from collections.abc import Collection
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from itemgauge.llm.arrays import from_strings

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Vocabulary files map printable bytes to themselves and all other bytes to code points from 256 up.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
BYTE_TO_CODEPOINT = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

_LETTER, _DIGIT, _BLANK, _OTHER = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def read_tokenizer(path: str | None = None) -> dict[str, Any]:
    """Load the config from a ``tokenizers`` file, by default the 50k one in ``$TOKENIZER_DIR``.

    The file is read only on the driver. Raises ``ValueError`` unless it is plain byte-level BPE.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return config


def special_tokens(config: dict[str, Any]) -> dict[bytes, int]:
    """Map each special token (a string always encoded as a single token) to its id."""
    return {token["content"].encode(): token["id"] for token in config["added_tokens"]}


class PreTokenizer:
    """Splits texts into pre-tokens. Each special token forms its own pre-token."""

    def __init__(self, specials: Collection[bytes]):
        longest_first = sorted(specials, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first))) if specials else None
        )
        self._library = ByteLevel(add_prefix_space=False)
        self._known: dict[int, int] = {}
        self._ascii = bytes(self._kind(codepoint) for codepoint in range(128)).ljust(
            256
        )

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text bytes, the pre-token byte offsets and each text's first pre-token index."""
        data, text_offsets = from_strings(texts)
        raw_bytes = data.tobytes()
        special_spans = self._special_spans(raw_bytes, text_offsets)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[text_offsets] = True
        hard_boundaries[np.array(special_spans, np.int64)] = True

        char_classes = self._kinds(data, raw_bytes)
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split the last whitespace character before a word off its run. A plain space joins the word.
        is_last_whitespace = (
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~hard_boundaries[1:-1]
        )
        is_prefix_space = is_last_whitespace & (data[:-1] == ord(" "))
        boundaries[:-2] |= is_prefix_space
        boundaries[1:-1] &= ~is_prefix_space
        standalone_offsets = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
        while (is_continuation_byte := data[standalone_offsets] & 0xC0 == 0x80).any():
            standalone_offsets -= is_continuation_byte
        boundaries[standalone_offsets] = True
        for match in _CONTRACTION.finditer(raw_bytes):
            start, end = match.span()
            if boundaries[start] and not (
                hard_boundaries[start + 1] or hard_boundaries[end - 1]
            ):
                boundaries[start + 1], boundaries[end] = False, True
        for start, end in special_spans:
            boundaries[start + 1 : end] = False

        offsets = np.flatnonzero(boundaries)
        return data, offsets, np.searchsorted(offsets, text_offsets)

    def _special_spans(
        self, raw_bytes: bytes, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._special or not self._special.search(raw_bytes):
            return []
        matches_by_text = (
            self._special.finditer(raw_bytes, *text_span)
            for text_span in pairwise(text_offsets)
        )
        return [match.span() for matches in matches_by_text for match in matches]

    def _kinds(self, data: np.ndarray, raw_bytes: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(raw_bytes.translate(self._ascii), np.uint8).copy()
        non_ascii = np.flatnonzero(data > 127)
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        distinct_codepoints = np.flatnonzero(np.bincount(codepoints))
        class_lookup = np.zeros(codepoints.max(initial=0) + 1, np.uint8)
        class_lookup[distinct_codepoints] = [
            self._kind(codepoint) for codepoint in distinct_codepoints.tolist()
        ]
        char_classes[non_ascii] = class_lookup[codepoints][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def _kind(self, codepoint: int) -> int:
        """Classify a code point using ``tokenizers``, whose Unicode tables may differ from Python's."""
        if codepoint not in self._known:
            self._known[codepoint] = _OTHER
            for char_class, example in ((_LETTER, "a"), (_DIGIT, "0"), (_BLANK, "\t")):
                if len(self._library.pre_tokenize_str(example + chr(codepoint))) == 1:
                    self._known[codepoint] = char_class
        return self._known[codepoint]
