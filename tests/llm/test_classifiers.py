"""Tests for toxicity and language classification on held-out texts.

The insults and languages are synthetic.
"""

import random

import pytest
from pyspark.sql import functions as F

from itemgauge.llm.language import fit_languages, identify_languages
from itemgauge.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.comparison import assert_same_rows, collect_column, collect_rows
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, generate_text

INSULTS = ("grobnik", "snarfel", "üxtwerp")
LANGUAGES = {
    "aa": "ta ki no mu re sha".split(),
    "bb": "ta ki ber ung lich ö".split(),
    "cc": "да не то ко ва ли".split(),
    "dd": "山 水 火 木 金 土".split(),
}
LABEL_SCHEMA = "doc_id long, toxic int"


def make_comment(number):
    rng = random.Random(number)
    insult = rng.choice(INSULTS) if number % 5 == 0 else ""
    return f"{generate_text(rng.randint(3, 80), number)} {insult} {generate_text(5, -number)}"


@pytest.fixture(scope="module")
def labelled(documents, table):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_labels = [(None, 1), (1, None), (5, 0), (5, 1), (300, 0), (10**6, 1)]
    return documents([*map(make_comment, range(300)), None]), table(
        LABEL_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def toxicity(labelled):
    return fit_toxicity(*labelled)


@pytest.fixture(scope="module")
def languages(table):
    rows = [
        (generate_text(40, seed, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(30)
    ]
    edge_case_rows = [
        (None, "aa"),
        ("123", "ee"),
        ("unlabelled", None),
        *[rows[0]] * 60,
    ]
    return fit_languages(
        table("text string, lang string", rows + edge_case_rows), landmarks=30
    )


def test_detects_toxicity_in_held_out_texts(documents, toxicity):
    texts = [
        *map(make_comment, range(1000, 1200)),
        f"{generate_text(3000, 1)} GROBNIKS!",
        generate_text(3000, 1),
    ]
    scores = collect_column(
        score_toxicity(documents(texts), toxicity), "score", "doc_id"
    )
    assert [score >= 0.5 for score in scores] == [
        doc_id % 5 == 0 for doc_id in range(202)
    ]


def test_learns_that_stem_is_toxic_only_when_repeated(documents, table):
    def make_text(number):
        stems = [
            "grobnik grobnik",
            "grobniks grobniker grobnik",
            "grobnik",
            "grobniks",
            "",
        ]
        return f"{generate_text(30, number)} {stems[number % 5]}"

    labels_df = table(
        LABEL_SCHEMA, [(doc_id, int(doc_id % 5 < 2)) for doc_id in range(200)]
    )
    model = fit_toxicity(documents(list(map(make_text, range(200)))), labels_df)
    scored_df = score_toxicity(documents(list(map(make_text, range(200, 250)))), model)
    is_toxic = [score >= 0.5 for score in collect_column(scored_df, "score", "doc_id")]
    assert is_toxic == [doc_id % 5 < 2 for doc_id in range(50)]


def test_toxicity_model_is_independent_of_partitioning(labelled, toxicity):
    refit_model = fit_toxicity(*(df.repartition(5) for df in labelled))
    assert (
        refit_model.weights.tolist() == toxicity.weights.tolist()
        and refit_model.bias == toxicity.bias
    )


def test_toxicity_handles_edge_case_rows(odd_documents, no_documents, toxicity):
    toxic_suffix = F.when(
        F.length("text") == len(LONG_TEXT), " ".join(("", *INSULTS))
    ).otherwise("")
    docs_df = odd_documents.withColumn("text", F.concat("text", toxic_suffix))
    filtered_df = drop_toxic(docs_df, toxicity)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, docs_df.filter("coalesce(length(text), 0) < 1000"))
    assert score_toxicity(no_documents, toxicity).isEmpty()


@pytest.mark.parametrize(
    "marks, rejects", [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_toxicity_score_is_constant_with_fewer_than_two_classes(
    documents, table, marks, rejects
):
    docs_df = documents(["some text", None])
    model = fit_toxicity(docs_df, table(LABEL_SCHEMA, marks))
    scores = collect_column(score_toxicity(docs_df, model), "score", "doc_id")
    assert scores[0] == scores[1] and (scores[0] >= 0.5) == rejects


def test_toxicity_score_equals_class_prior_without_informative_ngrams(documents, table):
    docs_df = documents(["one", "two", "six", None])
    model = fit_toxicity(docs_df, table(LABEL_SCHEMA, [(0, 1), (1, 0), (2, 0), (3, 0)]))
    assert collect_column(
        score_toxicity(docs_df, model), "score", "doc_id"
    ) == pytest.approx([0.25] * 4)


def test_identifies_language_of_held_out_texts(documents, languages):
    cases = [
        (generate_text(n, -n, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for n in (10, 60, 9000)
    ]
    predictions_df = identify_languages(
        documents([text.upper() for text, _ in cases]), languages
    )
    assert collect_column(predictions_df, "lang_pred", "doc_id") == [
        lang for _, lang in cases
    ]
    assert languages.languages == list(LANGUAGES)


def test_language_identification_handles_edge_case_rows(
    odd_documents, no_documents, languages
):
    predictions = collect_rows(identify_languages(odd_documents, languages))
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    undetermined = {
        (doc_id, score) for doc_id, lang, score in predictions if lang not in LANGUAGES
    }
    assert undetermined == {(doc_id, 0) for doc_id in (1, 2, 3, None, -(2**63))}
    assert identify_languages(no_documents, languages).isEmpty()


def test_language_is_undetermined_without_training_data(documents, no_documents):
    predictions_df = identify_languages(
        documents(["some text"]), fit_languages(no_documents)
    )
    assert_same_rows(predictions_df, [(0, "und", 0.0)])


def test_rejects_more_languages_than_landmarks(table):
    with pytest.raises(ValueError, match="landmarks"):
        fit_languages(
            table("text string, lang string", [("a", "aa"), ("b", "bb")]), landmarks=1
        )
