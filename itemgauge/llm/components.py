"""Connected components of a graph represented as an edge DataFrame."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemgauge.llm.documents import Columns, map_groups
from itemgauge.scratch import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the edges ``a, b`` to ``component``, its component's representative node.

    Each round contracts every node into its lowest-hash neighbour, which shrinks the graph by a
    constant factor regardless of diameter and removes completed components. Minima are aggregated
    map-side, so high-degree nodes do not skew that shuffle. Once at most ``edges_per_task`` edges
    remain, they are processed in a single task.
    """
    edges = materialize(_normalize_edges(edges))
    num_edges = edges.count()
    if num_edges <= edges_per_task:
        single_group_df = edges.withColumn("part", F.lit(0))
        return materialize(
            map_groups(
                single_group_df, "part", _label_components, "node long, component long"
            )
        )

    def hash_key(name: str) -> Column:
        return F.struct(
            F.xxhash64(name, F.lit(num_edges)).alias("lot"), F.col(name).alias("node")
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(hash_key("a"), hash_key("b")),
    )
    min_neighbours = (
        endpoints.toDF("node", "lot")
        .groupBy("node")
        .agg(F.min("lot").node.alias("leader"))
    )
    leaders = materialize(min_neighbours)
    contracted = edges.join(leaders.toDF("a", "new_a"), "a").join(
        leaders.toDF("b", "new_b"), "b"
    )
    leader_components = connected_components(
        contracted.select("new_a", "new_b").toDF("a", "b"), edges_per_task
    )
    labelled = leaders.join(
        leader_components.toDF("leader", "component"), "leader", "left"
    )
    component = F.coalesce("component", "leader").alias("component")
    return materialize(labelled.select("node", component))


def union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair's sets in place. ``roots`` holds each set's minimum, on entry and on exit."""
    while len(unmerged := np.flatnonzero(roots[a] != roots[b])):
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _label_components(edges: pa.RecordBatch) -> Columns:
    endpoints = np.concatenate((edges["a"].to_numpy(), edges["b"].to_numpy()))
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_pairs(roots, *np.split(node_indices, 2))
    return nodes, nodes[roots]
