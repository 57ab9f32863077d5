"""Tests for Merkle tree fingerprints, similarity scores and edit detection."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from itemgauge.llm.fingerprints import (
    fingerprint,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, generate_text


def compute_merkle_root(text):
    def hash_node(level, content):
        return sha256(f"{level}:{content}".encode()).hexdigest()

    sections, previous_line = [], None
    for line in (text or "").split("\n"):
        follows_blank_line = previous_line in ("", "\r") and line not in ("", "\r")
        if (
            not sections
            or line.startswith("#")
            or follows_blank_line
            or sections[-1][-1] < "2"
        ):
            sections.append([])
        sections[-1].append(hash_node("paragraph", line))
        previous_line = line
    return hash_node(
        "document",
        "".join(hash_node("section", "".join(leaves)) for leaves in sections),
    )


@pytest.fixture
def compare(table):
    def compare_pairs(*pairs):
        texts_df = table("old string, new string", pairs)
        old_col, new_col = map(F.col, texts_df.columns)
        trees_df = texts_df.withColumns(
            {"old": merkle_tree(old_col), "new": merkle_tree(new_col)}
        )
        return trees_df.select(
            tree_similarity(old_col, new_col), locate_edits(old_col, new_col)
        ).collect()

    return compare_pairs


def test_merkle_roots_match_reference_implementation(documents):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(["a", "é", "\n", "\r\n", "# "], k=size))
        for size in range(80)
    ]
    fingerprints_df = fingerprint(documents(texts))
    assert_same_rows(
        fingerprints_df.drop("tree"), enumerate(map(compute_merkle_root, texts))
    )
    assert len(set(map(compute_merkle_root, texts))) == len(set(texts))


def test_handles_edge_case_rows_without_python_udf_or_shuffle(
    odd_documents, no_documents
):
    fingerprints_df = fingerprint(odd_documents)
    assert_same_rows(
        fingerprints_df.drop("tree"),
        [(doc_id, compute_merkle_root(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert not any(
        node in get_physical_plan(fingerprints_df)
        for node in ("Exchange", "Python", "Arrow")
    )
    assert fingerprint(no_documents).isEmpty()


def test_tree_similarity(compare):
    pairs = [
        (None, ""),
        ("a\nb", "a\nb"),
        ("aaa\nbbb", "aaa\nccc"),
        ("a", "b"),
        ("a", ""),
    ]
    assert [similarity for similarity, _ in compare(*pairs)] == [1, 1, 0.5, 0, 0]


def test_locates_edits_in_long_text(compare):
    old_lines = LONG_TEXT.split("\n")
    new_lines = [
        *old_lines[:40],
        "inserted é",
        *old_lines[40:700],
        *old_lines[701:9000],
        generate_text(9, "new"),
        *old_lines[9001:],
    ]
    ((similarity, edits),) = compare((LONG_TEXT, "\n".join(new_lines)))
    assert 0.999 < similarity < 1
    assert [edit.paragraph for edit in edits.removed] == [700, 9000]
    assert [edit.paragraph for edit in edits.added] == [40, 9000]
    for lines, line_edits in ((old_lines, edits.removed), (new_lines, edits.added)):
        for edit in line_edits:
            assert (
                "\n".join(lines)[edit.start : edit.start + edit.length]
                == lines[edit.paragraph]
            )


def test_insertion_changes_only_one_section_hash(documents):
    lines = [generate_text(8, seed) for seed in range(200)]
    texts = ["\n".join(lines), "\n".join([*lines[:3], "inserted", *lines[3:]])]
    hash_rows = fingerprint(documents(texts)).select("tree.sections.hash").collect()
    old_hashes, new_hashes = (set(row[0]) for row in hash_rows)
    assert len(old_hashes) > 10 and len(old_hashes - new_hashes) == 1
