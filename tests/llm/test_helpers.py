"""Tests for word tokenization and for chunking and regrouping Arrow batches."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from itemgauge.llm.documents import iter_chunks, rebatch_by_group
from itemgauge.llm.words import ALPHANUMERIC_RULE, VERBATIM_RULE, split_words
from tests.llm.texts import split_on_whitespace, split_normalized_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB é,\n\x00\x1c", max_size=40) | st.text(), min_size=1
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_split_words_matches_reference_and_hashes_consistently(texts):
    sliced_array = pa.array(["before", *texts, "after"]).slice(1, len(texts))
    for rule, reference_split in (
        (VERBATIM_RULE, split_on_whitespace),
        (ALPHANUMERIC_RULE, split_normalized_words),
    ):
        words = split_words(sliced_array, rule)
        tokens = [word.decode() for word in words.spellings().to_pylist()]
        assert tokens == [word for text in texts for word in reference_split(text)]
        assert words.counts.tolist() == [len(reference_split(text)) for text in texts]
        hashes = words.hashes().tolist()
        assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_iter_chunks_limits_size_without_splitting_rows():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d"]})
    assert [chunk.num_rows for chunk in iter_chunks([batch], size=4)] == [3, 1, 1]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-3, 3), min_size=1), st.integers(1, 5))
def test_rebatch_keeps_each_group_in_one_batch(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")
    ]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))
