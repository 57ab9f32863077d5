"""Streaming source for the answer feed and the base class for all feed jobs.

Answers arrive up to a year late and some clocks run a year ahead, so no job sets a watermark:
it would drop late data and be advanced too far by future timestamps. Instead, state for every key
is kept on disk in RocksDB, distributed across the shuffle partitions and checkpointed alongside
the job's tables.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itemgauge.schemas import ANSWER_FEED, require_columns
from itemgauge.scratch import temporary_tables
from itemgauge.sources import filesystem
from itemgauge.sources.store import BatchStore, MergeFn

MAX_BYTES_PER_BATCH = 64 * 1024**3

# Defaults for streaming queries, applied only where the session has not set a value.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` with the feed's declared schema.

    Micro-batches are limited by file count if ``files_per_batch`` is given, otherwise by bytes.
    """
    reader = spark.readStream.schema(ANSWER_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    if filesystem.is_file(spark, path):
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        parent_dir, separator, file_name = str(path).rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(str(path))


def deduplicate_deliveries(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``feed_id`` and ``columns`` and drop duplicate deliveries, however late they arrive."""
    return deduplicate_stream(feed_df.select("feed_id", *columns))


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row in the micro-batch where it first occurs. Requires update mode.

    Built-in streaming deduplication does no partial aggregation before the shuffle, so a heavily
    duplicated row would overload one task. An aggregation avoids this skew. It tracks the timestamps
    of the first and latest batch containing each row, which Spark preserves when replaying a batch.
    """
    timestamped_df = stream_df.withColumn("_batch", F.current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    return (
        timestamped_df.groupBy(stream_df.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


class FeedJob(ABC):
    """Base class for streaming queries that incrementally update tables in one output directory.

    Spark replays an interrupted micro-batch with the same batch ID, and the store ignores IDs it
    has already committed. A job can therefore be stopped at any time and restarted on the same
    directory without losing or duplicating rows.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        keyed: Mapping[str, MergeFn] | None = None,
    ) -> None:
        self.spark = spark
        self.store = BatchStore(spark, output, keyed)

    @abstractmethod
    def changes(self, feed_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation to the feed."""

    @abstractmethod
    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        """Commit the micro-batch ``batch_df`` to the store as ``batch_name``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's table as of its last committed batch."""

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, running at an interval such as ``"1 minute"`` or else until caught up."""
        require_columns(feed_df, ANSWER_FEED.names)
        writer = (
            self.changes(feed_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.folder}/_checkpoint")
            .foreachBatch(self._process)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with _use_state_store_defaults(self.spark):
            return writer.start()

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the current table."""
        self.start(feed_df).awaitTermination()
        return self.read()

    @temporary_tables()
    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"stream-{batch_id}"
        if self.store.has(batch_name):
            # Already committed, but Spark only updates its state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_name, batch_df)
        self.store.compact()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults that the session has not configured.

    A query copies the session config when it starts, so the config can be restored right after.
    """
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
