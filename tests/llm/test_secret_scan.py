"""Tests that the secret scan masks credentials and leaves similar non-secret strings unchanged.

All credentials in this file are synthetic and come from a seeded random generator.
"""

import random
import string

import pytest

from itemgauge.llm.secret_examples import generate_synthetic_findings
from itemgauge.llm.secret_scan import (
    MASK,
    fit_secret_filter,
    mask_secrets,
    scan_secrets,
)
from tests.comparison import assert_same_rows, collect_column, get_physical_plan
from tests.llm.texts import LONG_TEXT, generate_text

HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits


def make_random_string(alphabet, length, seed):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_filter(generate_synthetic_findings(spark))


def test_accuracy_on_held_out_set(documents, model):
    secret_templates = [
        ('token = "{}"', HEX, 40),
        ("export STRIPE_SECRET={}", BASE62, 32),
        ("db.password: '{}'", BASE62, 14),
        ("X-Api-Key: {}", HEX.upper(), 32),
        ("clone it with ghp_{}", BASE62, 36),
    ]
    benign_templates = [
        ("merged in commit {}", HEX, 40),
        ("sha256={}", HEX, 64),
        ("parcel {} has left", BASE62, 24),
        ('api_key = "your-api-key-{}"', "x", 8),
        ("password = os.environ.get{}", "_", 1),
        ("paid by card {}", string.digits, 16),
    ]
    cases = [
        (
            f"{generate_text(9, seed)} {template.format(make_random_string(alphabet, length, seed))} {generate_text(4, seed)}",
            is_secret,
        )
        for is_secret, templates in (
            (True, secret_templates),
            (False, benign_templates),
        )
        for template, alphabet, length in templates
        for seed in range(20)
    ]
    docs = documents([text for text, _ in cases])
    masked_texts = collect_column(scan_secrets(docs, model), "text", "doc_id")
    misclassified = [
        text
        for (text, is_secret), masked in zip(cases, masked_texts)
        if is_secret != (masked != text)
    ]
    assert len(misclassified) <= 0.03 * len(cases), misclassified


def test_offsets_and_masking_in_long_text(documents, model):
    lines = [
        f'é token = "{make_random_string(HEX, 40, i)}" commit {make_random_string(HEX, 40, -i)}'
        for i in range(300)
    ]
    key_body = "\n".join(make_random_string(BASE62, 64, i) for i in range(3))
    key_block = (
        f"-----BEGIN RSA PRIVATE KEY-----\n{key_body}\n-----END RSA PRIVATE KEY-----"
    )
    text = "\n".join([LONG_TEXT, *lines, generate_text(5, 1), key_block])
    (row,) = scan_secrets(documents([text]), model).collect()
    assert [candidate.is_secret for candidate in row.candidates] == [
        *[True, False] * 300,
        True,
    ]
    assert all(
        text.startswith(candidate.value, candidate.start)
        for candidate in row.candidates
    )
    masked_lines = [
        f'é token = "{MASK}" commit {make_random_string(HEX, 40, -i)}'
        for i in range(300)
    ]
    assert row.text == "\n".join([LONG_TEXT, *masked_lines, generate_text(5, 1), MASK])


def test_file_path_affects_classification(table, model):
    text = f'secret = "{make_random_string(BASE62, 32, 1)}"'
    rows = [(0, text, "app/db.py"), (1, text, "test/db.py")]
    docs = table("doc_id long, text string, file string", rows)
    masked_texts = collect_column(
        scan_secrets(docs, model, path="file"), "text", "doc_id"
    )
    assert masked_texts == [f'secret = "{MASK}"', text]


def test_random_forest_learns_from_training_labels(documents, table):
    schema = "value string, before string, after string, path string, is_secret int"
    findings = [
        (make_random_string(HEX, 40, seed), before, None, None, label)
        for seed in range(30)
        for before, label in (("commit ", 1), ("token ", 0), ("token ", None))
    ]
    inverted_model = fit_secret_filter(table(schema, findings), trees=5)
    texts = [
        f"{word} {make_random_string(HEX, 40, 99)}" for word in ("commit", "token")
    ]
    masked_texts = collect_column(
        scan_secrets(documents(texts), inverted_model), "text", "doc_id"
    )
    assert masked_texts == [f"commit {MASK}", texts[1]]
    with pytest.raises(ValueError, match="both"):
        fit_secret_filter(table(schema, findings[:1]))


def test_preserves_edge_case_rows_without_python_udf_or_shuffle(
    odd_documents, no_documents, model
):
    masked_df = mask_secrets(odd_documents, model, path="source")
    assert masked_df.columns == odd_documents.columns
    assert_same_rows(masked_df, odd_documents)
    assert not any(
        node in get_physical_plan(masked_df) for node in ("Exchange", "Python", "Arrow")
    )
    assert scan_secrets(no_documents, model).isEmpty()
