"""Features for distinguishing leaked credentials from false positives."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token prefixes of well-known issuers, taken from their public documentation.
ISSUER_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gho_",
    "ghp_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "npm_",
    "rk_live_",
    "sk_live_",
    "xoxb-",
    "xoxp-",
    "-----BEGIN",
)

# Words commonly found in identifiers, paths and placeholders.
DICTIONARY = tuple("""
    access account admin and api app application array auth base buffer build cache change class
    client code config connection content context count create data database default delete demo
    description dummy element enable environ error event example fake false field file for format
    from function get handler header here host image index information input insert item key length
    list load local login main manager message method model module name none null number object
    option output page password path placeholder private process project public read redacted
    replace request required response result sample secret server service session set setting source
    state static string system test the this time token true type update user value version view
    window with write your
    """.split())

_CREDENTIAL_WORDS = (
    r"\b(?:\w*(?:apikey|password|secret|token)s?|auth|authorization|bearer|credentials?|key|pass"
    r"|passphrase|passwd|pwd)\b"
)
_DIGEST_WORDS = (
    r"\b(?:checksum|commit|digest|etag|fingerprint|hash|id|integrity|md|sha|uuid)\b"
)
_SAMPLE_WORDS = r"\b(?:demo|dummy|example|fake|fixture|mock|sample|spec|test)s?\b"
_SETTINGS_WORDS = (
    r"\b(?:conf|config|credentials|env|ini|properties|secrets|settings|yaml|yml)\b"
)


def features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build the random forest's feature vector for a candidate secret, as an array of doubles."""
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_pattern = "|".join(
        map(re.escape, sorted(map(str.lower, dictionary), key=len, reverse=True))
    )

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def preceding_words(count: int) -> Column:
        return F.substring_index(_normalize_words(before), " ", -count)

    transition_rates = [
        match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        match_rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        match_rate("(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"),
        match_rate(r"(.)(?=\1)"),
    ]
    dictionary_coverage = (
        1 - F.length(F.regexp_replace(F.lower(value), dictionary_pattern, "")) / length
    )
    has_issuer_prefix = value.rlike(f"^(?:{'|'.join(ISSUER_PREFIXES)})")
    path_flags = [
        _normalize_words(path).rlike(pattern)
        for pattern in (_SAMPLE_WORDS, _SETTINGS_WORDS)
    ]
    context_flags = [
        preceding_words(1).rlike(_CREDENTIAL_WORDS),
        preceding_words(3).rlike(_CREDENTIAL_WORDS),
        preceding_words(3).rlike(_DIGEST_WORDS),
        F.substring_index(_normalize_words(after), " ", 3).rlike(_SAMPLE_WORDS),
    ]
    feature_columns = [
        length,
        *transition_rates,
        dictionary_coverage,
        has_issuer_prefix,
        *path_flags,
        *context_flags,
    ]
    return F.array(*(feature.cast("double") for feature in feature_columns))


def _normalize_words(text: Column) -> Column:
    """Normalize text to lowercase, space-separated words; ``apiKey`` and ``api_key`` become ``api key``."""
    return F.lower(F.trim(F.regexp_replace(text, r"\P{L}+|(?<=\p{Ll})(?=\p{Lu})", " ")))
