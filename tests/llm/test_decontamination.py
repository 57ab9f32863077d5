"""Tests that benchmark contamination detection matches a brute-force sliding-window search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from itemgauge.llm.decontamination import drop_contaminated, find_contamination
from itemgauge.llm.suffix_arrays import SENTINEL, suffix_array
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    split_normalized_words,
    generate_text,
    words,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


@pytest.fixture
def benchmark(table):
    return lambda items: table("item_id long, text string", items)


def brute_force_contamination(rows, items, window=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        item_words = split_normalized_words(text)
        width = min(window, len(item_words))
        for start in range(len(item_words) - width + 1 if item_words else 0):
            item_id_str = "" if item_id is None else str(item_id)
            item_ids_by_ngram.setdefault(
                tuple(item_words[start : start + width]), set()
            ).add(item_id_str)
    for doc_id, text in set(rows):
        doc_words = split_normalized_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(doc_words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(doc_words[start : start + width])
                ):
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids
        yield doc_id, len(doc_words), len(matched_positions), sorted(matched_item_ids)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, SENTINEL]
    suffix_starts = suffix_array(np.array(symbols))
    suffixes = [
        symbols[start : symbols.index(SENTINEL, start)] for start in suffix_starts
    ]
    assert suffixes == sorted(suffixes)
    assert sorted(suffix_starts) == [
        index for index, symbol in enumerate(symbols) if symbol != SENTINEL
    ]


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_matches_brute_force_on_small_vocabulary(documents, benchmark, block_bytes):
    rng = random.Random(1)

    def make_text(min_words, max_words):
        return " ".join(
            rng.choices(["a", "B,", "b", "ç"], k=rng.randint(min_words, max_words))
        )

    rows = [
        (doc_id, f"{make_text(0, 30)} unknown {make_text(0, 30)}")
        for doc_id in range(150)
    ]
    items = [(item_id, make_text(4, 12)) for item_id in range(25)]
    result_df = find_contamination(
        documents(rows), benchmark(items), window=7, block_bytes=block_bytes
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS), brute_force_contamination(rows, items, 7)
    )


def test_reports_longest_matches_with_offsets(documents, benchmark):
    item_words = words(40, "item")
    text = " ".join(
        ["x", "y", *item_words[5:30], "z", *item_words[:9], "z", *item_words[30:]]
    ).upper()
    (row,) = find_contamination(
        documents([text]), benchmark([(7, " ".join(item_words))])
    ).collect()
    assert list(map(tuple, row.matches)) == [(2, 25, "7", 5), (38, 10, "7", 30)]


def test_handles_edge_case_rows_in_documents_and_benchmark(odd_documents, benchmark):
    items = [
        (None, "ONE"),
        (2, None),
        (3, "?!"),
        (10, "word"),
        (10, "word"),
        (9, "for word"),
    ]
    items.append((11, LONG_TEXT[-10_200:]))
    result_df = find_contamination(odd_documents, benchmark(items))
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS),
        brute_force_contamination(EDGE_CASE_ROWS, items),
    )

    is_contaminated = (
        "coalesce(doc_id IN (4, 6) OR text = 'one id' OR length(text) > 10000, false)"
    )
    clean_df = drop_contaminated(odd_documents, benchmark(items))
    assert clean_df.columns == odd_documents.columns
    assert_same_rows(clean_df, odd_documents.filter(f"NOT {is_contaminated}"))


def test_single_block_avoids_shuffle_and_matches_multi_block_join(documents, benchmark):
    benchmark_df = benchmark(
        [(item_id, generate_text(12, item_id)) for item_id in range(0, 12, 3)]
    )
    rows = [(doc_id, f"x {generate_text(12, doc_id)} y") for doc_id in range(12)]
    expected_rows = [row for row in rows if row[0] % 3]
    single_block_df = drop_contaminated(documents(rows), benchmark_df)
    assert "Exchange" not in get_physical_plan(single_block_df)
    assert_same_rows(single_block_df, expected_rows)
    assert_same_rows(
        drop_contaminated(documents(rows), benchmark_df, block_bytes=150), expected_rows
    )


def test_handles_empty_inputs(documents, no_documents, benchmark):
    assert drop_contaminated(no_documents, benchmark([(1, "a")])).isEmpty()
    assert find_contamination(no_documents, benchmark([(1, "a")])).isEmpty()
    result_df = find_contamination(documents([generate_text(12, 1)]), benchmark([]))
    assert_same_rows(result_df.select(*RESULT_COLUMNS), [(0, 12, 0, [])])
