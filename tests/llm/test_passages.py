"""Tests that repeated passages cover exactly the word windows shared between documents."""

import random

import pytest

from itemgauge.llm.passages import remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    split_on_whitespace,
    generate_text,
)


def brute_force_repeated_passages(texts, window_size):
    doc_ids_by_window = {}
    tokenized_texts = list(map(split_on_whitespace, texts))
    for doc_id, words in enumerate(tokenized_texts):
        for start in range(len(words) - window_size + 1):
            doc_ids_by_window.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(doc_id)
    for doc_id, words in enumerate(tokenized_texts):
        repeated, removed = set(), set()
        for start in range(len(words) - window_size + 1):
            other_ids = doc_ids_by_window[tuple(words[start : start + window_size])] - {
                doc_id
            }
            if other_ids:
                repeated.update(range(start, start + window_size))
            if other_ids and min(other_ids) < doc_id:
                removed.update(range(start, start + window_size))
        yield repeated, removed, [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def get_covered_positions(passages):
    return {start + offset for start, length in passages for offset in range(length)}


@pytest.mark.parametrize("crowd", [10_000, 40, 1])
def test_small_vocabulary_matches_brute_force(documents, many_partitions, crowd):
    # With a two-word vocabulary, a suffix's best match is often not adjacent in either sort order.
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 70))) for _ in range(60)]
    texts += [
        "a " * 40,
        "a " * 15,
        "c d " * 30,
        *texts[:9],
        *(text[20:] for text in texts[9:20]),
    ]
    result_df = remove_repeated_passages(
        documents(texts), min_words=13, gram_words=4, crowd=crowd
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [
        (
            get_covered_positions(r.repeated),
            get_covered_positions(r.removed),
            split_on_whitespace(r.text),
        )
        for r in rows
    ] == list(brute_force_repeated_passages(texts, 13))
    assert all(
        (r.n_repeated, r.n_removed)
        == (len(get_covered_positions(r[3])), len(get_covered_positions(r[5])))
        for r in rows
    )


def test_removes_fifty_word_passages_and_keeps_first_occurrence(documents):
    long_passage = generate_text(50, "long")
    short_passage = generate_text(49, "short")
    whitespace_variant = long_passage.replace(" ", "\n\t", 3)
    texts = [
        f"A {long_passage} B {short_passage} C",
        f"Dé {whitespace_variant} E {short_passage} F",
        long_passage.upper(),
    ]
    result_df = remove_repeated_passages(documents(texts))
    assert_same_rows(
        result_df.select("doc_id", "n_repeated", "n_removed", "text"),
        [
            (0, 50, 0, texts[0]),
            (1, 50, 50, f"Dé  E {short_passage} F"),
            (2, 0, 0, texts[2]),
        ],
    )


def test_handles_edge_case_rows(odd_documents, documents):
    head, _, tail = LONG_TEXT.partition("\n")
    docs = odd_documents.unionByName(documents([(100, tail)]), allowMissingColumns=True)
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS[:-1]]
    expected += [(100, tail), (2**63 - 1, f"{head}\n")]
    assert_same_rows(remove_repeated_passages(docs).select("doc_id", "text"), expected)


def test_handles_empty_input(no_documents):
    assert remove_repeated_passages(no_documents).isEmpty()
