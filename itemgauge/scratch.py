"""Materialize intermediate tables in shared storage so that results survive executor loss."""

import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from itemgauge.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_lock = threading.Lock()
_scratch_dirs: dict[tuple[str, str], str] = {}
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_TempTables = list[tuple[SparkSession, str]]
_temp_tables: ContextVar[_TempTables | None] = ContextVar(
    "temporary_tables", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh location below ``spark.checkpoint.dir`` that lasts until the application exits."""
    with _lock:
        root = _checkpoint_root(spark)
        cache_key = (spark.sparkContext.applicationId, root)
        if cache_key not in _scratch_dirs:
            _scratch_dirs[cache_key] = filesystem.create_temp_dir(
                spark, root, "itemgauge"
            )
    return f"{_scratch_dirs[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet and return a DataFrame that reads it back.

    This truncates the lineage, prevents recomputation from changing values, and enables column
    pruning in later passes. A DataFrame already returned by this function is returned unchanged.
    """
    return df if df in _materialized_paths else _store(df, _temp_tables.get())


def release(df: DataFrame) -> None:
    """Delete the files backing a DataFrame from ``materialize``. No-op for any other DataFrame."""
    if location := _materialized_paths.pop(df, None):
        filesystem.remove_temp_subdir(df.sparkSession, location)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized in this context on exit. Also usable as a decorator."""
    tables: _TempTables = []
    token = _temp_tables.set(tables)
    try:
        yield
    finally:
        _temp_tables.reset(token)
        for spark, location in tables:
            filesystem.remove_temp_subdir(spark, location)


def materialize_result(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate tables."""
    outer_scope = _temp_tables.get()
    with temporary_tables():
        return _store(build_fn(), outer_scope)


def checkpoint(df: DataFrame) -> DataFrame:
    """Return a reliable checkpoint. Unlike ``materialize``, it preserves partitions and row order."""
    with _lock:
        _checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _store(df: DataFrame, cleanup_scope: _TempTables | None) -> DataFrame:
    spark = df.sparkSession
    location = scratch_path(spark, "table")
    df.write.parquet(location)
    if cleanup_scope is not None:
        cleanup_scope.append((spark, location))
    materialized_df = spark.read.schema(df.schema).parquet(location)
    _materialized_paths[materialized_df] = location
    return materialized_df


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="itemgauge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root
