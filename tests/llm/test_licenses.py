"""Tests for exact matching of license names and fuzzy matching of license notices."""

import random

import pytest

from itemgauge.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from itemgauge.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, split_normalized_words, generate_text

MIT, _, GPL, LGPL, *_ = (notice.wording for notice in NOTICES)


def collect_license_spans(docs, templates):
    rows = scan_licenses(docs, templates).orderBy("doc_id").collect()
    return [
        [(s.start, s.length, s.label, s.coverage) for s in row.spans] for row in rows
    ]


def test_phrase_spans_match_brute_force(documents):
    rng = random.Random(4)
    fragments = "GNU General|general Public|public license|license|Apache|MIT|cc|CC-BY|by|é".split(
        "|"
    )
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(200)]
    phrases = [
        (split_normalized_words(phrase.wording), phrase.label)
        for phrase in BASE_PHRASES
    ]
    expected = [
        [
            (start, len(phrase), label, 1.0)
            for start in range(len(words))
            for phrase, label in phrases
            if words[start : start + len(phrase)] == phrase
        ]
        for words in map(split_normalized_words, texts)
    ]
    assert collect_license_spans(documents(texts), BASE_PHRASES) == expected


def test_detects_exact_and_edited_notices(documents):
    length = len(split_normalized_words(MIT))
    edited = MIT.replace("any person", "any kind and willing person").replace(
        " merge,", ""
    )
    reversed_clauses = ",".join(reversed(MIT.split(",")))
    texts = [
        f"{generate_text(7, 1)} {MIT} {MIT}",
        edited,
        reversed_clauses,
        MIT[:80],
        GPL,
        LGPL,
    ]
    repeated, (edited_span,), reordered, truncated, gpl, lgpl = collect_license_spans(
        documents(texts), NOTICES
    )
    assert repeated == [(7, length, "mit", 1.0), (7 + length, length, "mit", 1.0)]
    assert edited_span == (0, length + 2, "mit", pytest.approx((length - 1) / length))
    assert reordered == truncated == []
    assert [span[2] for span in gpl + lgpl] == ["gpl", "lgpl"]


def test_handles_edge_case_rows(odd_documents):
    search_terms = ("word", "ab" * 5000)
    scanned_df = scan_licenses(
        odd_documents, [LicenseTemplate("any", word) for word in search_terms]
    )
    expected = [
        (
            doc_id,
            len(words),
            [pos for pos, word in enumerate(words) if word in search_terms],
        )
        for doc_id, words in (
            (doc_id, split_normalized_words(text))
            for doc_id, text in set(EDGE_CASE_ROWS)
        )
    ]
    assert_same_rows(scanned_df.select("doc_id", "n_words", "spans.start"), expected)


def test_handles_empty_input(no_documents):
    assert scan_licenses(no_documents).isEmpty()


def test_rejects_template_without_words(no_documents):
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(no_documents, [LicenseTemplate("blank", "--")])
