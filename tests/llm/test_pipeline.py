"""Tests that the tokenized output reflects every stage. The insult and credential are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from itemgauge.llm.bpe import decode
from itemgauge.llm.secret_scan import MASK
from itemgauge.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, generate_text, replace_words

CREDENTIAL = f"{random.Random(1).getrandbits(160):040x}"
BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_TEXTS = [generate_text(100, seed) for seed in range(60)]
TOXIC_TEXTS = [f"{generate_text(50, -seed)} grobnik" for seed in range(1, 21)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, documents, table):
    dirty_texts = [
        f'{generate_text(20, "leak")} token = "{CREDENTIAL}"',
        f"{generate_text(40, 'unlabelled')} Grobnik!",
        CLEAN_TEXTS[0],
        replace_words(CLEAN_TEXTS[1], 1, 1),
        f"{generate_text(20, 'quote')} {BENCHMARK_ITEM}",
    ]
    docs = documents([*CLEAN_TEXTS, *TOXIC_TEXTS, *dirty_texts]).withColumns(
        {
            "lang": F.lit("xx"),
            "source": F.lit("web"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    tables = {
        "documents": docs,
        "labels": table(
            "doc_id long, toxic int", [(i, int(i >= 60)) for i in range(80)]
        ),
        "benchmark": table("item_id long, text string", [(1, BENCHMARK_ITEM)]),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_drops_or_masks_dirty_documents_and_keeps_clean_ones(spark, folder):
    expected = [
        *enumerate(CLEAN_TEXTS),
        (80, f'{generate_text(20, "leak")} token = "{MASK}"'),
    ]
    assert_same_rows(decode(corpus_pipeline.run(spark, folder)), expected)


@pytest.mark.parametrize("rows", ["odd_documents", "no_documents"])
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, folder, request, rows):
    docs = input_df = request.getfixturevalue(rows)
    *filters, (_, tokenize) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
    expected = (
        []
        if input_df.isEmpty()
        else [(doc_id, text or "") for doc_id, text in set(EDGE_CASE_ROWS)]
    )
    assert_same_rows(decode(tokenize(spark, docs, folder)), expected)
