"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from itemgauge.llm.components import connected_components
from itemgauge.llm.near_duplicates import (
    TaskSizes,
    drop_near_duplicates,
    find_near_duplicates,
)
from itemgauge.llm.sketches import SimilarityConfig
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.texts import (
    LONG_TEXT,
    split_on_whitespace,
    lower_ascii,
    generate_text,
    replace_words,
)


def shingles(text):
    words = split_on_whitespace(lower_ascii(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def classes(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(texts):
    shingle_sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = classes(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    variants = [generate_text(150, "family")]
    for seed in range(120):
        variants.append(replace_words(rng.choice(variants), rng.randint(1, 6), seed))
    boilerplate = [
        f"{generate_text(60, 'shared')} {generate_text(rng.randint(1, 40), i)}"
        for i in range(80)
    ]
    chain = [" ".join(f"w{pos}" for pos in range(9 * i, 9 * i + 80)) for i in range(25)]
    # Sharing 300 of 400 shingles meets the Jaccard threshold exactly; 299 falls just below it.
    boundary_cases = [
        " ".join(f"{prefix}{pos}" for pos in range(length + 4))
        for prefix, length in (("a", 400), ("a", 300), ("b", 400), ("b", 299))
    ]
    short_texts = ["One two", "one  TWO\n", "one two three", "É", "é", None, "", None]
    texts = [
        *variants,
        *boilerplate,
        *chain,
        *boundary_cases,
        *short_texts,
        *[variants[0]] * 100,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("sizes", [TaskSizes(), TaskSizes(list_nodes=3, block_nodes=8)])
def test_clusters_match_brute_force(documents, corpus, sizes):
    result_df = find_near_duplicates(documents(corpus).repartition(3), sizes=sizes)
    assert_same_rows(result_df, brute_force_near_duplicates(corpus))


def test_handles_edge_case_rows(odd_documents, documents):
    near_duplicate_df = documents([(100, replace_words(LONG_TEXT, 500, 1))])
    docs = odd_documents.unionByName(near_duplicate_df, allowMissingColumns=True)
    rows = collect_rows(find_near_duplicates(docs))
    assert len(rows) == docs.count()
    assert [row for row in rows if not row[3] or row[0] != row[2]] == [
        (2**63 - 1, len(shingles(LONG_TEXT)), 100, False)
    ]
    assert {row[0] for row in rows if row[1] == 0} == {1, 2, 3, None}


def test_drop_preserves_columns_and_deduplicates_identical_rows(odd_documents):
    short_df = odd_documents.filter("coalesce(length(text), 0) < 1000")
    duplicates_df = short_df.filter("doc_id = 5").withColumn(
        "doc_id", F.explode(F.lit([50, None]))
    )
    deduplicated_df = drop_near_duplicates(short_df.unionByName(duplicates_df))
    assert deduplicated_df.columns == short_df.columns
    assert_same_rows(deduplicated_df, short_df.distinct())


def test_handles_empty_input(no_documents):
    assert find_near_duplicates(no_documents).isEmpty()


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="sketch_size"):
        SimilarityConfig(sketch_size=4)


def test_connected_components_with_graph_contraction(table):
    rng = random.Random(5)
    path = [(node, node + 1) for node in range(150)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    sparse = [tuple(rng.sample(range(-200, 0), 2)) for _ in range(90)]
    edges = [*path, *star, *sparse, *star]
    component_by_node = dict(
        collect_rows(
            connected_components(table("a long, b long", edges), edges_per_task=50)
        )
    )
    nodes = {node for edge in edges for node in edge}
    assert classes(nodes, component_by_node.items()) == classes(nodes, edges)
    assert all(
        component_by_node[component] == component
        for component in component_by_node.values()
    )
