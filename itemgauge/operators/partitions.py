"""Helpers for choosing partition counts."""

from pyspark.sql import DataFrame


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to just enough partitions to keep the cluster busy, without a shuffle.

    A single task merges the partial sketches from all partitions, and one sketch per file split
    of a large table would overload it.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(2 * parallelism, get_shuffle_partitions(df)))
