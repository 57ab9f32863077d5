"""License detection using k-gram matching and diagonal voting.

Every rolling word k-gram of each text is hashed and joined to the template k-grams. A match at
word ``p`` of a text and word ``t`` of a template votes for the diagonal ``p - t``, the offset where
that template would start. Inserting or deleting a word shifts the rest of a notice to an adjacent
diagonal, so nearby diagonals are merged into bands. Each band is then verified: its matches must
be exact word matches, follow the template's order, and meet its minimum coverage.

Only the templates are broadcast, and only the matches and one row per document are shuffled.
"""

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemgauge.llm.documents import KEY_COLUMNS, select_keyed_texts
from itemgauge.llm.license_templates import TEMPLATES, LicenseTemplate

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_WORDS = 1_000_000

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DOCUMENT_COLUMNS = ["doc_id", *KEY_COLUMNS, "n_words"]
_NGRAMS_SCHEMA = (
    "array<struct<gram: array<string>, place: int, essential: boolean, template: struct<"
    "number: int, label: string, length: int, k: int, slack: int, min_coverage: double, "
    "n_essential: int>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    k: int = 3,
    slack: int = 8,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and the ``spans`` that match a template.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A
    template shorter than ``k`` words forms a single n-gram. Diagonals at most ``slack`` apart are
    merged, except for templates that require a full match. Each span has a ``start`` and ``length``
    in words, the ``template`` index and its ``label``, and a ``coverage`` from 0 to 1. Spans are
    sorted by start; if several templates match at the same position, all are reported.

    Null and empty texts have no words or spans, and long texts are not truncated. Rows are
    deduplicated by id and text; a null ``doc_id`` is treated as a regular id. Other columns are
    ignored, and empty input produces empty output.
    """
    ngrams = [
        row
        for entry in enumerate(templates)
        for row in _build_template_ngrams(*entry, k, slack)
    ]
    if not 0 < len(ngrams) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have from 1 to {MAX_TEMPLATE_WORDS} words"
        )
    ngram_sizes = sorted({len(row["gram"]) for row in ngrams})
    matches_df = _match_ngrams(
        docs, _create_ngram_df(docs.sparkSession, ngrams), ngram_sizes
    )

    vote = F.struct("place", "position", "essential")
    diagonal = (F.col("position") - F.col("place")).alias("diagonal")
    votes_df = matches_df.groupBy(*_DOCUMENT_COLUMNS, "template", diagonal).agg(
        F.collect_set(vote).alias("votes")
    )

    diagonal_window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy(
        "diagonal"
    )
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "template.slack"
    )
    bands_df = (
        votes_df.repartition(*KEY_COLUMNS)
        .withColumn("is_far", is_new_band)
        .withColumn("band", F.count_if("is_far").over(diagonal_window))
        .groupBy(*_DOCUMENT_COLUMNS, "template", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )
    spans = F.sort_array(
        F.collect_list(_verify_span(F.col("votes"), F.col("template")))
    )
    return (
        bands_df.groupBy(*_DOCUMENT_COLUMNS)
        .agg(spans.alias("spans"))
        .drop(*KEY_COLUMNS)
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWER_CASE))


def _build_template_ngrams(
    template_index: int, template: LicenseTemplate, k: int, slack: int
) -> list[dict]:
    words = _words(template.wording)
    essential = " ".join(_words(template.essential))
    if not words:
        raise ValueError(f"the template for {template.label} has no words")
    k = min(k, len(words))
    ngrams = [words[offset : offset + k] for offset in range(len(words) - k + 1)]
    # An n-gram is essential if the essential phrase contains it, or is a prefix of it.
    essential_flags = [
        bool(essential)
        and (
            padded_ngram in f" {essential} "
            or padded_ngram.startswith(f" {essential} ")
        )
        for padded_ngram in (f" {' '.join(ngram)} " for ngram in ngrams)
    ]
    metadata = {
        "number": template_index,
        "label": template.label,
        "length": len(words),
        "k": k,
        "slack": slack if template.min_coverage < 1 else 0,
        "min_coverage": template.min_coverage,
        "n_essential": sum(essential_flags),
    }
    return [
        {
            "gram": ngram,
            "place": offset,
            "essential": essential_flags[offset],
            "template": metadata,
        }
        for offset, ngram in enumerate(ngrams)
    ]


def _create_ngram_df(spark: SparkSession, ngrams: list[dict]) -> DataFrame:
    df = spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(ngrams)), _NGRAMS_SCHEMA))
    )
    return df.withColumn("gram_hash", F.xxhash64(F.size("gram"), "gram"))


def _match_ngrams(
    docs: DataFrame, template_ngrams_df: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return the n-grams that match a template, plus a null-template sentinel row per text."""
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.col("words")
    position = F.col("position")
    hashes = [
        F.xxhash64(
            F.lit(size), *(F.get(words, position + offset) for offset in range(size))
        )
        for size in ngram_sizes
    ]
    text_ngrams_df = (
        select_keyed_texts(docs)
        .select(
            "doc_id",
            *KEY_COLUMNS,
            F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .withColumn("position", F.explode_outer(F.sequence(F.lit(0), F.size(words))))
        .withColumn("text_gram_hash", F.explode_outer(F.array(*hashes)))
    )
    same_hash = F.col("text_gram_hash") == F.col("gram_hash")
    same_words = F.slice(words, position + 1, F.size("gram")) == F.col("gram")
    joined_df = text_ngrams_df.join(
        F.broadcast(template_ngrams_df), same_hash & same_words, "left"
    )
    matches_df = joined_df.filter(
        F.col("place").isNotNull() | (position == F.size(words))
    )
    return matches_df.withColumn("n_words", F.size(words).cast("long"))


def _verify_span(votes: Column, template: Column) -> Column:
    """Chain a band's in-order votes into a span; return null if it doesn't satisfy the template."""

    def build_chain(
        start: Column, last_vote: Column, n_covered: Column, n_essential: Column
    ) -> Column:
        fields = {
            "start": start,
            "last": last_vote,
            "covered": n_covered,
            "essentials": n_essential,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def extend_chain(acc: Column, vote: Column) -> Column:
        step = F.least(vote.place - acc.last.place, vote.position - acc.last.position)
        n_covered = acc.covered + F.least(step, template.k)
        n_essential = acc.essentials + vote.essential.cast("int")
        return F.when(
            step > 0, build_chain(acc.start, vote, n_covered, n_essential)
        ).otherwise(acc)

    def finalize_span(chain: Column) -> Column:
        coverage = chain.covered / template.length
        span = F.struct(
            chain.start.cast("long").alias("start"),
            (chain.last.position + template.k - chain.start)
            .cast("long")
            .alias("length"),
            template.number.alias("template"),
            template.label.alias("label"),
            coverage.alias("coverage"),
        )
        is_match = (coverage >= template.min_coverage) & (
            chain.essentials == template.n_essential
        )
        return F.when(is_match, span)

    first_vote = votes[0]
    initial_chain = build_chain(
        first_vote.position, first_vote, template.k, first_vote.essential.cast("int")
    )
    return F.aggregate(votes, initial_chain, extend_chain, finalize_span)
