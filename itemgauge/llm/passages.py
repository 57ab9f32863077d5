"""Remove long passages that repeat across documents, using a sparse suffix array.

1. Sample only the suffixes at minimiser positions, about one in twenty. Suffixes whose leading n-gram
   is unique cannot match any other and are filtered out immediately.
2. Deduplicate suffixes with identical surrounding context, keeping the earliest document's. The
   rest are known copies, so a group of duplicates of any size needs no comparisons.
3. Sort the remaining suffixes. Comparing adjacent suffixes and extending matches in both directions
   finds every window shared by two documents (see ``minimisers``).
4. An n-gram with very many distinct contexts would skew a single task. Its suffixes are instead
   extended first and grouped by the hash of each extension, which allows partial aggregation before
   the shuffle and gives the same result.
5. Merge each document's windows into passages and remove the later copies from the text.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itemgauge.llm.arrays import (
    from_lists,
    from_strings,
    sizes_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    to_binaries,
    to_struct_lists,
)
from itemgauge.llm.documents import (
    KEY_COLUMNS,
    Columns,
    iter_chunks,
    select_keyed_texts,
    map_batches,
    map_groups,
)
from itemgauge.llm.minimisers import Minimisers
from itemgauge.llm.words import VERBATIM_RULE, split_words
from itemgauge.scratch import materialize, materialize_result, release

_KEY_SCHEMA = "id_order long, text_hash long"
_SUFFIX_SCHEMA = "gram long, position int, first_window int, n_windows int"
_CONTEXT_SCHEMA = "gram long, position int, has_copy boolean, left binary, right binary"
_EXTENSION_SCHEMA = "words long, starts array<int>, has_copy boolean"
_MATCH_SCHEMA = "first_window int, n_windows int, is_copy boolean"
_PASSAGES_SCHEMA = "array<struct<start: long, length: long>>"
_RESULT_SCHEMA = (
    f"n_words long, n_repeated long, repeated {_PASSAGES_SCHEMA}, n_removed long, removed {_PASSAGES_SCHEMA}, "
    "text string"
)


def remove_repeated_passages(
    docs: DataFrame, *, min_words: int = 50, gram_words: int = 12, crowd: int = 512
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in an earlier document.

    Texts are split on ASCII whitespace, and words are compared by hash without normalization.
    ``gram_words`` is the minimiser length, and ``crowd`` is the skew threshold: the maximum number
    of contexts sorted as one group. Neither affects the result. For every input row, this returns:

    - ``doc_id`` and ``n_words``;
    - ``repeated``: the passages shared with any other document, with ``start`` and ``length`` in
      words, and their total length ``n_repeated``;
    - ``removed`` and ``n_removed``: the same for passages that occur in an earlier document;
    - ``text``: the text without the removed passages; the whitespace around them is preserved.

    Documents are ordered by id, with nulls last and ties broken by text hash. Repeats within a
    single text are kept. Rows with the same id and text count as one document and get identical
    results. Null texts are treated as empty, and long texts are not truncated. Other columns are
    ignored, and empty input produces empty output.
    """
    if not 0 < gram_words < min_words:
        raise ValueError("gram_words must be positive and less than min_words")
    minimisers = Minimisers(min_words, gram_words)
    texts = select_keyed_texts(docs)
    shared_suffixes = materialize_result(
        lambda: _find_shared_suffixes(texts, minimisers, crowd)
    )

    def map_suffixes(role: str, func: Callable, schema: str) -> DataFrame:
        with_suffixes = texts.join(
            shared_suffixes.filter(F.col("role") == role).hint("merge"),
            list(KEY_COLUMNS),
        )
        return _map_chunks(with_suffixes, func, f"{_KEY_SCHEMA}, {schema}")

    suffix_contexts = map_suffixes("sorted", minimisers.surroundings, _CONTEXT_SCHEMA)
    matches = map_groups(
        suffix_contexts, "gram", minimisers.compare, f"{_KEY_SCHEMA}, {_MATCH_SCHEMA}"
    )
    match_vote = _window_votes(
        matches.first_window, matches.n_windows, 1, matches.is_copy.cast("int")
    )
    votes = (
        matches.select(*KEY_COLUMNS, F.array(match_vote).alias("marks"))
        .union(_build_initial_votes(shared_suffixes))
        .union(
            _build_correction_votes(
                map_suffixes("crowded", minimisers.extensions, _EXTENSION_SCHEMA)
            )
        )
    )

    votes_by_doc = votes.groupBy(*KEY_COLUMNS).agg(
        F.flatten(F.collect_set("marks")).alias("marks")
    )
    with_votes = texts.join(votes_by_doc, list(KEY_COLUMNS), "left")
    output_schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return _map_chunks(
        with_votes, partial(_strip_passages, min_words=min_words), output_schema
    )


def _map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(func, iter_chunks(batches))

    return map_batches(df, process_batches, schema)


def _find_shared_suffixes(
    texts: DataFrame, minimisers: Minimisers, crowd: int
) -> DataFrame:
    """Collect the sampled ``suffixes`` whose leading n-gram is not unique, per document and ``role``.

    Aggregates are materialized before being joined back, as Spark cannot otherwise split skewed keys.
    """
    sampled = materialize(
        _map_chunks(
            texts, minimisers.select, f"{_KEY_SCHEMA}, context long, {_SUFFIX_SCHEMA}"
        )
    )
    repeated_grams = materialize(
        sampled.groupBy("gram").count().filter(F.col("count") > 1).drop("count")
    )
    suffixes = materialize(sampled.join(repeated_grams, "gram", "left_semi"))
    release(sampled)

    doc_key = F.struct(*KEY_COLUMNS)
    context_aggs = F.min(doc_key).alias("first"), (
        F.min(doc_key) != F.max(doc_key)
    ).alias("has_copy")
    contexts = materialize(suffixes.groupBy("gram", "context").agg(*context_aggs))
    context_counts = materialize(
        contexts.groupBy("gram").agg(F.count("*").alias("variants"))
    )
    candidate_contexts = contexts.join(context_counts, "gram").filter(
        "has_copy OR variants > 1"
    )
    role = (
        F.when(doc_key != F.col("first"), "copy")
        .when(F.col("variants") > crowd, "crowded")
        .when(F.col("variants") > 1, "sorted")
        .otherwise("original")
    )
    suffix_set = F.collect_set(
        F.struct(*StructType.fromDDL(_SUFFIX_SCHEMA).names, "has_copy")
    )
    by_role = suffixes.join(candidate_contexts, ["gram", "context"]).groupBy(
        *KEY_COLUMNS, role.alias("role")
    )
    return by_role.agg(suffix_set.alias("suffixes"))


def _window_votes(
    first_window: Column,
    n_windows: Column | int,
    repeat_vote: Column | int,
    copy_vote: Column | int,
) -> Column:
    """Build the vote struct for a range of windows.

    A window counts as repeated, or as a copy, if the sum of the corresponding votes is positive.
    """
    fields = {
        "first": first_window,
        "count": n_windows,
        "repeated": repeat_vote,
        "copied": copy_vote,
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _build_initial_votes(shared_suffixes: DataFrame) -> DataFrame:
    """Build votes from identical contexts, assuming every window of a skewed suffix is a copy."""
    is_skewed = (F.col("role") == "crowded").cast("int")
    copy_vote = F.col("role").isin("copy", "crowded").cast("int")

    def build_vote(suffix: Column) -> Column:
        repeat_vote = suffix.has_copy.cast("int") + is_skewed
        return _window_votes(
            suffix.first_window, suffix.n_windows, repeat_vote, copy_vote
        )

    return shared_suffixes.select(*KEY_COLUMNS, F.transform("suffixes", build_vote))


def _build_correction_votes(windows: DataFrame) -> DataFrame:
    """Cancel the assumed votes of skewed suffixes for the first document containing each window.

    This emits one row per distinct window, regardless of how many documents share it.
    """
    doc_key = F.struct(*KEY_COLUMNS)
    is_unique = (F.min(doc_key) == F.max(doc_key)) & ~F.bool_or("has_copy")
    first_occurrences = windows.groupBy("words").agg(
        F.min(F.struct(*KEY_COLUMNS, "starts")).alias("first"),
        is_unique.cast("int").alias("is_alone"),
    )
    corrections = F.transform(
        "first.starts", lambda start: _window_votes(start, 1, -F.col("is_alone"), -1)
    )
    return first_occurrences.select(
        *(f"first.{name}" for name in KEY_COLUMNS), corrections
    )


def _strip_passages(chunk: pa.RecordBatch, min_words: int) -> Columns:
    words = split_words(chunk["text"], VERBATIM_RULE)
    vote_structs, offsets = from_lists(chunk["marks"])
    first_window, n_windows, repeat_votes, copy_votes = (
        field.to_numpy() for field in vote_structs.flatten()
    )
    windows = concat_ranges(
        words.offsets[offsets_to_segment_ids(offsets)] + first_window, n_windows
    )

    def merge_windows(votes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge adjacent or overlapping windows with a positive vote sum into (text index, start, end)."""
        selected = np.flatnonzero(np.bincount(windows, np.repeat(votes, n_windows)) > 0)
        text_idx = np.searchsorted(words.offsets, selected, "right") - 1
        is_passage_start = is_run_start(text_idx) | (
            np.diff(selected, prepend=0) > min_words
        )
        start = selected - words.offsets[text_idx]
        return (
            text_idx[is_passage_start],
            start[is_passage_start],
            start[np.roll(is_passage_start, -1)] + min_words,
        )

    def build_passage_columns(
        text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> Columns:
        passage_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
        total_words = np.diff(sizes_to_offsets(end - start)[passage_offsets])
        return total_words, to_struct_lists(
            passage_offsets, start=start, length=end - start
        )

    repeated = merge_windows(repeat_votes)
    removed = text_idx, start, end = merge_windows(copy_votes)
    first_byte = words.starts[words.offsets[text_idx] + start]
    removed_indices = concat_ranges(
        first_byte, words.ends[words.offsets[text_idx] + end - 1] - first_byte
    )
    data, text_offsets = from_strings(chunk["text"])
    cleaned = to_binaries(
        np.delete(data, removed_indices),
        text_offsets - np.searchsorted(removed_indices, text_offsets),
    )
    return (
        chunk["doc_id"],
        words.counts,
        *build_passage_columns(*repeated),
        *build_passage_columns(*removed),
        cleaned,
    )
