"""Near-duplicate clustering with bottom-k MinHash sketches.

1. Hash each shingle with a single hash function and keep the k smallest values as the text's sketch.
   Texts with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. Build an inverted index of sketch values to find overlapping sketches. Near duplicates share many
   values, so each node is indexed only under its rarest ones (prefix filtering). Boilerplate values
   are therefore only indexed for texts that consist mostly of boilerplate.
3. Within each posting list, estimate pairwise similarity from the sketch of the pair's union.
   Candidate pairs are merged into neighbourhoods (connected components of the candidate graph). A
   posting list that is too long to search is merged into one neighbourhood without comparison.
4. Load the full shingle sets of the candidate nodes once and verify edges with exact Jaccard
   similarity. Large neighbourhoods are split into tiles of bounded size. A first pass connects most
   nodes in linear work; only nodes outside the largest component are then compared with all others.

Tasks emit spanning edges rather than all pairs, and the number of matches or candidates is never
capped. Aggregates are materialized before being joined back to their source rows, because Spark can
only split the join's skewed keys in that case.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemgauge.functions.columns import constant_array
from itemgauge.llm.arrays import to_lists
from itemgauge.llm.components import EDGES_PER_TASK, connected_components
from itemgauge.llm.documents import (
    KEY_COLUMNS,
    Columns,
    select_keyed_rows,
    select_keyed_texts,
    map_column,
    map_groups,
)
from itemgauge.llm.sketches import SimilarityConfig, link_within_tiles
from itemgauge.operators.joins import join_lookup
from itemgauge.scratch import materialize, materialize_result

_SHINGLE_SET_KEY = ["n_shingles", "digest_low", "digest_high"]


@dataclass(frozen=True)
class TaskSizes:
    """Per-task size limits. These affect performance only, not results."""

    list_nodes: int = 256
    block_nodes: int = 256
    block_shingles: int = 1 << 20
    edges: int = EDGES_PER_TASK


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Texts are split on ASCII whitespace and A to Z are lowercased. A text shorter than the shingle
    size forms a single shingle. ``component_id`` is the smallest id in the connected component, and
    ``kept`` is true for the document with that id.

    Null texts and texts without words have no shingles and match nothing. Long texts are not
    truncated. Duplicate rows get identical results. Null ids sort last, and ties on id are broken by
    text hash. Other columns are ignored, and empty input produces empty output.
    """
    assignments = materialize_result(
        lambda: _assign_components(docs, similarity, sizes)
    )
    return assignments.drop(*KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """

    def find_duplicate_keys() -> DataFrame:
        key_counts = (
            _assign_components(docs, similarity, sizes)
            .groupBy(*KEY_COLUMNS, "kept")
            .count()
        )
        return key_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")

    duplicate_keys = materialize_result(find_duplicate_keys)
    flagged = join_lookup(select_keyed_rows(docs), duplicate_keys, KEY_COLUMNS)
    unique_rows = flagged.filter(F.col("kept").isNull()).select("row.*")
    if duplicate_keys.filter("kept").isEmpty():
        return unique_rows
    deduplicated = (
        flagged.filter("kept").groupBy(*KEY_COLUMNS).agg(F.first("row").alias("row"))
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, sizes: TaskSizes
) -> DataFrame:
    schema = "n_shingles long, digest_low long, digest_high long, sketch array<long>"
    sketched_docs = materialize(
        map_column(select_keyed_texts(docs), similarity.summarize, schema)
    )
    doc_key = F.struct(*KEY_COLUMNS, "doc_id")
    nodes = materialize(
        _build_nodes(sketched_docs.withColumn("first", doc_key), similarity)
    )

    candidate_edges = _find_candidate_edges(nodes, similarity, sizes)
    neighbourhoods = connected_components(candidate_edges, sizes.edges).toDF(
        "node", "neighbourhood"
    )
    members = materialize(
        _attach_shingle_sets(docs, nodes.join(neighbourhoods, "node"), similarity)
    )
    components = _verify_components(members, similarity, sizes)

    component_docs = components.join(nodes.select("node", "first"), "node")
    representatives = materialize(
        component_docs.groupBy("component").agg(F.min("first").alias("head"))
    )
    clusters = nodes.join(components.join(representatives, "component"), "node", "left")
    clusters = clusters.select(
        *_SHINGLE_SET_KEY, F.coalesce("head", "first").alias("head")
    )
    representative = F.coalesce("head", doc_key)
    return sketched_docs.join(clusters, _SHINGLE_SET_KEY, "left").select(
        "doc_id",
        *KEY_COLUMNS,
        "n_shingles",
        representative.doc_id.alias("component_id"),
        representative.eqNullSafe(doc_key).alias("kept"),
    )


def _build_nodes(sketched_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one node per distinct shingle set, with an id, first document and minimum overlap."""
    min_overlaps = similarity.needed_overlaps().tolist()
    overlap_index = F.least("n_shingles", F.lit(len(min_overlaps) - 1)).cast("int")
    return (
        sketched_docs.filter(F.col("n_shingles") > 0)
        .groupBy(*_SHINGLE_SET_KEY)
        .agg(F.min("first").alias("first"), F.first("sketch").alias("sketch"))
        .withColumn("needed", F.get(constant_array(min_overlaps, "int"), overlap_index))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidate_edges(
    nodes: DataFrame, similarity: SimilarityConfig, sizes: TaskSizes
) -> DataFrame:
    """Return spanning edges that connect all nodes whose sketches indicate a possible match."""
    postings = nodes.select("node", "needed", F.explode("sketch").alias("value"))
    # Values with identical posting lists get the same list id, so each list is searched only once.
    posting_lists = postings.groupBy("value").agg(
        F.count("*").alias("length"), F.bit_xor(F.xxhash64("node")).alias("tile")
    )
    shared_postings = postings.join(
        materialize(posting_lists.filter(F.col("length") > 1)), "value"
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("length", "tile")))
    ranked = shared_postings.groupBy("node", "needed").agg(by_frequency.alias("lists"))
    # Prefix filter: the rarest value shared by two matching nodes precedes at least needed - 1 others.
    prefix = F.slice(
        "lists", 1, F.greatest(F.size("lists") - F.col("needed") + 1, F.lit(0))
    )
    index_entries = materialize(
        ranked.select("node", F.inline(F.array_distinct(prefix)))
    )

    is_long_list = F.col("length") > sizes.list_nodes
    hub_node = F.bitwise_not(F.shiftrightunsigned("tile", 1))
    long_list_edges = index_entries.filter(is_long_list).select(
        F.col("node").alias("a"), hub_node.alias("b")
    )
    short_lists = index_entries.filter(~is_long_list).select(
        "tile", "node", *_singleton_label_columns()
    )
    sketches = nodes.select("node", "n_shingles", "needed", "sketch")
    return _find_tile_edges(short_lists, sketches, similarity).union(long_list_edges)


def _attach_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compute_sketches_and_shingles(texts: pa.Array) -> Columns:
        shingle_sets = similarity.shingle_sets(texts)
        return similarity.sketches(*shingle_sets), to_lists(*shingle_sets)

    lookup = nodes.select(
        "first.*", "node", "neighbourhood", "n_shingles", "needed"
    ).drop("doc_id")
    matched = (
        join_lookup(select_keyed_texts(docs), lookup, KEY_COLUMNS, "inner")
        .drop("doc_id", *KEY_COLUMNS)
        .distinct()
    )
    return map_column(
        matched,
        compute_sketches_and_shingles,
        "sketch array<long>, shingles array<long>",
    )


def _verify_components(
    members: DataFrame, similarity: SimilarityConfig, sizes: TaskSizes
) -> DataFrame:
    """Compute connected components within each neighbourhood using exact Jaccard similarity."""
    shingle_sets = members.drop("neighbourhood")
    load = F.greatest(
        F.lit(1 / sizes.block_nodes), F.col("n_shingles") / sizes.block_shingles
    )
    capped_load = F.least(load, F.lit(1.0)).cast("decimal(10, 9)")
    node_loads = members.select("node", "neighbourhood", capped_load.alias("load"))
    block_counts = _count_blocks(node_loads, "blocks")
    sized_nodes = node_loads.join(block_counts, "neighbourhood")

    # Partition multi-block neighbourhoods with two salts, so blocks overlap and their edges connect.
    salt = F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    tile = F.xxhash64("neighbourhood", "deal", _assign_block(F.col("deal"), "blocks"))
    initial_tiles = sized_nodes.withColumn("deal", salt).select(
        tile.alias("tile"), "node", *_singleton_label_columns()
    )
    initial_components = connected_components(
        _find_tile_edges(initial_tiles, shingle_sets, similarity), sizes.edges
    )
    if block_counts.filter(F.col("blocks") > 1).isEmpty():
        return initial_components

    multi_block_nodes = sized_nodes.filter(F.col("blocks") > 1).join(
        initial_components, "node", "left"
    )
    multi_block_nodes = materialize(
        multi_block_nodes.withColumn("label", F.coalesce("component", "node"))
    )
    outlier_edges = _find_tile_edges(
        _build_outlier_tiles(multi_block_nodes), shingle_sets, similarity
    )
    return connected_components(outlier_edges.union(initial_components), sizes.edges)


def _build_outlier_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each outlier with every other node in its neighbourhood.

    An outlier is a node outside the neighbourhood's largest component (the ``bulk``).
    """
    component_sizes = members.groupBy("neighbourhood", "label").count()
    largest_label = F.max(F.struct("count", "label")).label
    largest_components = materialize(
        component_sizes.groupBy("neighbourhood").agg(largest_label.alias("bulk"))
    )
    members = members.join(largest_components, "neighbourhood")
    is_outlier = F.col("label") != F.col("bulk")
    members = members.join(
        _count_blocks(members.filter(is_outlier), "stray_blocks"), "neighbourhood"
    )

    # Outlier blocks are numbered first, and each is paired with itself and all later blocks.
    # Blocks of the largest component are never paired with each other.
    block_id = F.when(is_outlier, _assign_block(F.lit(0), "stray_blocks"))
    block_id = block_id.otherwise(
        F.col("stray_blocks") + _assign_block(F.lit(0), "bulk_blocks")
    )
    n_paired_blocks = F.col("stray_blocks") + F.when(
        is_outlier, F.col("bulk_blocks")
    ).otherwise(0)
    block_pairs = (
        members.withColumn("bulk_blocks", F.col("blocks") - F.col("stray_blocks") + 1)
        .withColumn("own", block_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
    )
    tile = F.xxhash64(
        "neighbourhood", F.least("own", "other"), F.greatest("own", "other")
    )
    side = F.when(F.col("own") == F.col("other"), F.col("node")).otherwise(F.col("own"))
    return block_pairs.select(tile.alias("tile"), "node", side.alias("side"), "label")


def _count_blocks(members: DataFrame, output_col: str) -> DataFrame:
    n_blocks = F.ceil(F.sum("load")).cast("long").alias(output_col)
    return materialize(members.groupBy("neighbourhood").agg(n_blocks))


def _assign_block(salt: Column, block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node", salt), F.col(block_count_col))


def _singleton_label_columns() -> list[Column]:
    return [F.col("node").alias("side"), F.col("node").alias("label")]


def _find_tile_edges(
    tiles: DataFrame, node_data: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    find_edges = partial(link_within_tiles, similarity=similarity)
    return map_groups(
        tiles.join(node_data, "node"), "tile", find_edges, "a long, b long"
    )
