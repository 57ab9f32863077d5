"""Synthetic text data and helpers for the corpus operator tests."""

import random
import re
import string
from collections.abc import Sequence

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(count: int, seed: object, syllables: Sequence[str] = _SYLLABLES) -> list[str]:
    """Generate ``count`` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(
    count: int, seed: object, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate a text of ``count`` space-separated synthetic words."""
    return " ".join(words(count, seed, syllables))


def replace_words(text: str, count: int, seed: object) -> str:
    """Replace ``count`` randomly chosen words in ``text`` with words that occur nowhere else."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for pos in rng.sample(range(len(tokens)), count):
        tokens[pos] = f"x{rng.getrandbits(40)}"
    return " ".join(tokens)


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters in ``text``, treating None as an empty string."""
    return (text or "").translate(_LOWER_CASE)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    """Split ``text`` into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


# Exceeds the chunk size and ends with a unique, very long word.
LONG_TEXT = "\n".join(
    [*(generate_text(20, line) for line in range(11_000)), "ab" * 5000]
)

# Covers nulls in either column, empty texts, special characters, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r "),
    (4, "one"),
    (5, "Ünï ÇÖDÉ 中文 😀 \x00 it's <|endoftext|>"),
    (6, "the same row twice, word for word"),
    (6, "the same row twice, word for word"),
    (7, "one id"),
    (7, "for two texts"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "123 456 !!!"),
    (2**63 - 1, LONG_TEXT),
]
