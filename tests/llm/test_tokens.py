"""Tests that token counts and byte-pair encoding match the tokenizers library."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from itemgauge.llm import bpe
from itemgauge.llm.pretokens import DEFAULT_TOKENIZER, read_tokenizer
from itemgauge.llm.token_counts import count_tokens
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.texts import EDGE_CASE_ROWS, generate_text

TEXT_FRAGMENTS = [
    *"aestd1!=é中😀²́\x00",
    *" \n\t\xa0\x1c\x85　",
    *(
        "'",
        "'ll",
        "'re",
        "'S",
        "ll",
        "  ",
        "aaaa",
        "----",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoded_rows(library_ids):
    return [(doc_id, text or "", library_ids(text)) for doc_id, text in EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def codec():
    """Return a codec whose word cache is small enough to cause collisions and fill up often."""
    return bpe.Codec(read_tokenizer(), cached_words=60)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encoding_matches_reference_tokenizer_and_round_trips(
    codec, library_ids, texts
):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(library_ids, texts))
    assert codec.decode(token_ids).to_pylist() == texts


def test_shared_prefix_is_encoded_once(monkeypatch):
    calls = []
    original_last_token = bpe._MergeRules.last_token
    monkeypatch.setattr(
        bpe._MergeRules,
        "last_token",
        lambda *args: calls.append(1) or original_last_token(*args),
    )
    bpe.Codec(read_tokenizer()).encode(pa.array(["walk", "walked", "walker", "walked"]))
    assert len(calls) == len("walke" + "d" + "r")


def test_edge_case_rows_round_trip(odd_documents, encoded_rows):
    round_trip_df = bpe.encode_and_decode(odd_documents)
    assert_same_rows(
        round_trip_df, [(doc_id, ids, text) for doc_id, text, ids in encoded_rows]
    )
    assert "Exchange" not in get_physical_plan(round_trip_df)
    decoded_df = bpe.decode(bpe.encode(odd_documents))
    assert_same_rows(decoded_df, [(doc_id, text) for doc_id, text, _ in encoded_rows])


def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8(spark, library_ids):
    partial_char_ids = library_ids("😀")[:1]
    rows = [
        (1, None),
        (2, [None, -1, 10**6, *library_ids("fine")]),
        (3, partial_char_ids),
    ]
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, token_ids array<int>"
    ).coalesce(1)
    assert_same_rows(bpe.decode(encoded_df), [(1, ""), (2, "fine"), (3, "�")])


def test_counts_tokens_in_edge_case_rows_without_shuffle(odd_documents, encoded_rows):
    counts_df = count_tokens(odd_documents)
    expected = [
        (doc_id, len(text.encode()), len(ids)) for doc_id, text, ids in encoded_rows
    ]
    assert_same_rows(counts_df, expected)
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("table_bits, probed_texts", [(1, 1), (12, 0), (12, 100)])
def test_counts_are_independent_of_lookup_table_settings(
    documents, library_ids, table_bits, probed_texts
):
    # Lookup table keys hold only the first 15 bytes of a word, so include words sharing that prefix.
    texts = [
        generate_text(200, 1),
        "".join(TEXT_FRAGMENTS),
        "a" * 15,
        "a" * 16,
        "a" * 15 + "zq",
        "a\x00",
        "\x00",
    ]
    counts_df = count_tokens(
        documents(texts), table_bits=table_bits, probed_texts=probed_texts
    )
    assert_same_rows(
        counts_df.drop("n_bytes"), enumerate(len(library_ids(text)) for text in texts)
    )


def test_handles_empty_input(no_documents):
    assert (
        count_tokens(no_documents).isEmpty()
        and bpe.decode(bpe.encode(no_documents)).isEmpty()
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
