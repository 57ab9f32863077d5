"""Tests for built-in queries on a generated corpus, against SQL, the tokenizer and held-out labels."""

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from itemgauge.llm import queries
from itemgauge.llm.pretokens import DEFAULT_TOKENIZER
from itemgauge.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.license_findings, queries.LICENSE_PHRASES_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_passages, queries.REPEATED_WORDS_SQL),
        (queries.near_duplicate_classes, queries.NEAR_DUPLICATE_CLASSES_SQL),
    ],
    ids=["licenses", "contamination", "passages", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, sample_bank, query, statement):
    sql_columns = run_sql(f"{statement} LIMIT 0", sample_bank).column_names
    assert_matches_sql(
        query(spark, sample_bank).select(sql_columns), statement, sample_bank
    )


def test_token_queries_match_reference_tokenizer(spark, sample_bank):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    docs = read_table(spark, sample_bank, "documents").collect()
    rows = [
        (d.doc_id, d.text, tokenizer.encode(d.text, add_special_tokens=False).ids)
        for d in docs
    ]
    assert_same_rows(
        queries.token_counts(spark, sample_bank),
        [
            (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
            for doc_id, text, ids in rows
        ],
    )
    assert_same_rows(
        queries.bpe_round_trip(spark, sample_bank),
        [
            (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
            for doc_id, text, ids in rows
        ],
    )


def test_toxicity_accuracy_on_held_out_set(spark, corpus):
    predictions_df = queries.toxicity_scores(spark, corpus).filter("held_out")
    labeled_pdf = predictions_df.join(
        read_table(spark, corpus, "labels"), "doc_id"
    ).toPandas()
    assert (labeled_pdf.predicted == labeled_pdf.toxic).mean() > max(
        0.93, (labeled_pdf.toxic == 0).mean()
    )


def test_language_accuracy_on_held_out_set(spark, corpus):
    predictions_df = queries.document_languages(spark, corpus).filter("held_out")
    labeled_pdf = predictions_df.join(
        read_table(spark, corpus, "documents"), "doc_id"
    ).toPandas()
    assert (
        len(labeled_pdf) > 200
        and (labeled_pdf.lang_pred == labeled_pdf.lang).mean() > 0.97
    )


def test_flags_only_token_assignments_as_secrets(spark, corpus):
    assignment_count = F.regexp_count("text", F.lit('"[0-9a-fA-F]{40}"'))
    expected = read_table(spark, corpus, "documents").select("doc_id", assignment_count)
    assert_same_rows(
        queries.secret_findings(spark, corpus).select("doc_id", "n_secrets"), expected
    )
