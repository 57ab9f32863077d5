"""Exactly-once ingestion of delivered answer files into a single typed log.

The output folder is a ``BatchStore`` with four tables: ``log``, ``rejected_files``,
``rejected_lines`` and the manifest ``files``, which lists every delivery, accepted or rejected.
Each batch is committed to all four atomically, so a restart never finds a partially ingested
file.
"""

import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.operators import deliveries
from itemgauge.operators.joins import join_lookup
from itemgauge.operators.ordering import add_row_number
from itemgauge.plans.results import JobResult, publish
from itemgauge.schemas import require_columns
from itemgauge.scratch import materialize, scratch_path, temporary_tables
from itemgauge.sources import filesystem
from itemgauge.sources.lines import read_lines, strip_trailing_cr
from itemgauge.sources.store import BatchStore
from itemgauge.sources.tables import Source, is_csv, load

# An interrupted run redoes at most one batch. Batches grow for large backlogs to cap their count.
FILES_PER_BATCH = 100_000
MAX_BATCHES = 32

LINE_ORDER = ("file_id", "line_no")

_TABLES = ("files", "rejected_files", "log", "rejected_lines")
_LISTING_SCHEMA = pa.schema(
    {"modified": pa.int64(), "file_name": pa.string(), "length": pa.int64()}
)
# Hadoop adds this suffix to files that are still being uploaded.
_IN_PROGRESS_SUFFIX = "._COPYING_"
_BYTE_ORDER_MARK_BYTES = 3


@temporary_tables()
def run_ingestion(
    spark: SparkSession,
    source: Source,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Ingest new files from ``source`` into ``output`` and report each table's row count.

    ``source`` is a directory of delivered files, or a table with ``file_id``, ``file_name`` and
    ``file_text``. Files in a directory are ingested regardless of name or size. Each is identified
    by path, length and modification time, so an overwritten file counts as a new delivery. They
    get IDs in arrival order and are read line by line, with large files split across tasks.
    """
    store = BatchStore(spark, output)
    if _is_file_directory(spark, source):
        _ingest_directory(str(source), store, files_per_batch)
    else:
        _ingest_table(load(spark, source), store, files_per_batch)
    return publish(
        store.read("log"), output, {}, {t: store.read(t).count for t in _TABLES}
    )


def _is_file_directory(spark: SparkSession, source: Source) -> bool:
    try:
        return is_csv(spark, source)
    except FileNotFoundError:
        # No table was found, but the directory may still contain empty or hidden files.
        return True


def _ingest_table(files_df: DataFrame, store: BatchStore, batch_size: int) -> None:
    require_columns(files_df, ["file_id", "file_name", "file_text"])
    null_metadata = dict.fromkeys(("length", "modified"), F.lit(None).cast("long"))
    for new_ids_df in _iter_new_batches(files_df.select("file_id"), store, batch_size):
        # The ID range is pushed down to the scan, which avoids reading the text of other files.
        in_id_range = F.col("file_id").between(
            *new_ids_df.agg(F.min("file_id"), F.max("file_id")).first()
        )
        batch_df = files_df.select("file_id", "file_name", "file_text").filter(
            in_id_range
        )
        with temporary_tables():
            if store.parts("files"):
                batch_df = join_lookup(batch_df, new_ids_df, ["file_id"], "left_semi")
            _commit_batch(
                store,
                batch_df.withColumns(null_metadata),
                deliveries.parse_files(batch_df),
            )


def _ingest_directory(directory: str, store: BatchStore, batch_size: int) -> None:
    entries = filesystem.list_files_recursive(store.spark, directory)
    rows = [
        dict(zip(_LISTING_SCHEMA.names, e))
        for e in entries
        if not e.location.endswith(_IN_PROGRESS_SUFFIX)
    ]
    listing_df = store.spark.createDataFrame(
        pa.Table.from_pylist(rows, _LISTING_SCHEMA)
    )
    last_id = (
        store.read("files").agg(F.max("file_id")).first()[0]
        if store.parts("files")
        else 0
    )
    for batch_df in _iter_new_batches(listing_df, store, batch_size):
        files_df = batch_df.withColumn("file_id", F.col("arrival") + (last_id or 0))
        with temporary_tables():
            _commit_batch(store, files_df, deliveries.parse_lines(*_read(files_df)))


def _iter_new_batches(
    listing_df: DataFrame, store: BatchStore, batch_size: int
) -> Iterator[DataFrame]:
    """Yield ordered batches of the files not yet in the manifest, numbered by ``arrival``."""
    join_keys = listing_df.columns
    if store.parts("files"):
        listing_df = listing_df.join(store.read("files"), join_keys, "left_anti")
    pending_df = add_row_number(listing_df, join_keys, "arrival")
    # The first run commits even if there is nothing to ingest, so that the tables are created.
    count = max(pending_df.count(), 0 if store.parts("files") else 1)
    batch_size = max(batch_size, math.ceil(count / MAX_BATCHES))
    for offset in range(0, count, batch_size):
        yield pending_df.filter(
            F.col("arrival").between(offset + 1, offset + batch_size)
        )


def _read(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read a batch of files and return all their lines and the first line of each file."""
    spark = files_df.sparkSession
    non_empty_files = (
        files_df.filter("length > 0").select("file_name", "file_id").collect()
    )
    ids_by_path = {
        _ensure_readable_path(spark, name): file_id for name, file_id in non_empty_files
    }
    if ids_by_path:
        raw_lines_df = read_lines(spark, list(map(filesystem.escape_glob, ids_by_path)))
    else:
        raw_lines_df = spark.createDataFrame(
            [], "file string, line_no long, line string"
        )

    line = F.col("line")
    is_first = F.col("line_no") == 1
    file_stats_df = raw_lines_df.groupBy("file").agg(
        F.max("line_no").alias("last_line"),
        F.sum(F.octet_length(line) + 1).alias("bytes_read"),
    )
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    file_ids_df = spark.createDataFrame(
        list(ids_by_path.items()), "path string, file_id long"
    )
    file_id = F.coalesce(
        "file_id", F.raise_error(F.concat("path", F.lit(" was not listed")))
    )
    # The reader strips the byte-order mark and any final LF, so infer the LF from the file length.
    has_final_lf = ~(F.col("length") - F.col("bytes_read") + 1).isin(
        0, _BYTE_ORDER_MARK_BYTES
    )
    file_metadata_df = (
        file_stats_df.withColumn("path", path)
        .join(file_ids_df, "path", "left")
        .withColumn("file_id", file_id)
        .join(files_df, "file_id")
        .select(
            "file",
            "file_id",
            F.when(~has_final_lf, F.col("last_line")).alias("unended"),
        )
    )
    text = F.when(F.col("line_no") == F.col("unended"), line).otherwise(
        strip_trailing_cr(line)
    )
    lines_df = join_lookup(raw_lines_df, file_metadata_df, ["file"], "inner")
    lines_df = lines_df.select(*LINE_ORDER, F.make_valid_utf8(text).alias("line"))
    first_lines_df = lines_df.filter(is_first).select(
        "file_id", line.alias("first_line")
    )
    return lines_df, materialize(
        files_df.select("file_id").join(first_lines_df, "file_id", "left")
    )


def _ensure_readable_path(spark: SparkSession, path: str) -> str:
    """Return a readable path, copying files prefixed with ``_`` or ``.``, which Spark skips."""
    name = path.rpartition("/")[2]
    if not name.startswith(("_", ".")):
        return path
    return filesystem.copy_file(spark, path, scratch_path(spark, "delivery") + name)


def _commit_batch(store: BatchStore, files_df: DataFrame, parsed_df: DataFrame) -> None:
    manifest_df = files_df.select("file_id", "file_name", "length", "modified")
    parsed_df = parsed_df.persist()
    is_rejected = F.isnotnull("reason")
    lines_df = parsed_df.filter("line_no > 1")
    file_status_df = parsed_df.filter("line_no = 1")
    rejected_files_df = file_status_df.filter(is_rejected).selectExpr(
        "file_id", "line AS file_text", "reason"
    )
    tables = {
        "files": manifest_df,
        "rejected_files": manifest_df.select("file_id", "file_name").join(
            rejected_files_df, "file_id"
        ),
        "log": lines_df.filter(~is_rejected).drop("reason", "line"),
        "rejected_lines": lines_df.filter(is_rejected).select(
            *LINE_ORDER, "reason", "line"
        ),
    }
    try:
        store.commit(f"files-{uuid.uuid4().hex}", append=tables)
    finally:
        parsed_df.unpersist()
