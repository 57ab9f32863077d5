"""Upserts of new, late-arriving and corrected answers from the feed into the stored log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.operators.duplicates import deduplicate
from itemgauge.operators.filters import is_complete
from itemgauge.operators.joins import join_lookup, is_broadcastable
from itemgauge.plans.results import JobResult, publish
from itemgauge.schemas import (
    ANSWER_COLUMNS,
    ANSWER_FEED,
    DELIVERY_ORDER,
    ROW_ID,
    SUBMISSION_KEY,
)
from itemgauge.scratch import materialize
from itemgauge.sources.receipts import DEFAULT_BATCH_COUNT, split_by_receipt_time
from itemgauge.sources.store import BatchStore
from itemgauge.sources.tables import Source, load, load_raw_log
from itemgauge.sources.time_ranges import sort_by_time, build_time_range_filter

_UPDATABLE_COLUMNS = tuple(
    name for name in ANSWER_COLUMNS if name not in SUBMISSION_KEY
)


class MergedLog:
    """A merge-on-read log that returns the latest delivered version of each submission.

    The base log is written once, sorted by time, and never rewritten. Batches only append to the
    ``changes`` table, where each row records its delivery order, so they can be replayed or arrive
    out of order. Reads scan the base log and replace the changed submissions; only rows in the
    time ranges affected by the feed take part in the join.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = BatchStore(spark, folder, keyed={"changes": _get_latest_versions})

    def start(self, log: DataFrame) -> None:
        """Store the first row of each submission as the base log, unless one already exists."""
        has_complete_key = is_complete(log, SUBMISSION_KEY)
        base_df = _cast_to_feed_schema(
            deduplicate(log.filter(has_complete_key), SUBMISSION_KEY), ANSWER_COLUMNS
        )
        rejected_df = _to_rejected_rows(log.filter(~has_complete_key), "log", ROW_ID)
        self.store.commit(
            "start", {"start": sort_by_time(base_df), "quarantine": rejected_df}
        )

    def merge(self, batch: str, feed: DataFrame) -> None:
        """Upsert the submissions in one batch of the feed."""
        has_complete_key = is_complete(feed, SUBMISSION_KEY)
        changes = _get_latest_versions(
            _cast_to_feed_schema(feed.filter(has_complete_key), ANSWER_FEED.names)
        )
        rejected_df = _to_rejected_rows(
            feed.filter(~has_complete_key), "feed", "feed_id"
        )
        self.store.commit(batch, {"changes": changes, "quarantine": rejected_df})
        self.store.compact()

    def read(self) -> DataFrame:
        """Return the current log, with ``origin`` marking each row as kept, inserted or updated."""
        base_df = self.store.read("start")
        if not self.store.parts("changes"):
            return _with_origin(base_df, F.lit("kept"))
        changes = materialize(self.store.read("changes"))
        in_changed_range = build_time_range_filter(changes)
        upsert = (
            _upsert_with_broadcast
            if is_broadcastable(changes)
            else _upsert_with_shuffle
        )
        unchanged_df = _with_origin(base_df.filter(~in_changed_range), F.lit("kept"))
        return unchanged_df.union(upsert(base_df.filter(in_changed_range), changes))

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined for having an incomplete key."""
        return self.store.read("quarantine").distinct()


def _upsert_with_broadcast(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes small enough to broadcast. The log is scanned twice but not shuffled."""
    join_keys = list(SUBMISSION_KEY)
    unchanged_df = join_lookup(log, changes, join_keys, "left_anti", is_small=True)
    log_keys_df = log.select(*join_keys, F.lit("updated").alias("origin"))
    upserted_df = changes.join(
        join_lookup(log_keys_df, changes, join_keys, "semi", is_small=True),
        join_keys,
        "left",
    )
    origin = F.coalesce("origin", F.lit("inserted"))
    return _with_origin(unchanged_df, F.lit("kept")).union(
        _with_origin(upserted_df, origin)
    )


def _upsert_with_shuffle(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes of any size in one full join. Unique keys on both sides rule out skew."""
    joined_df = join_lookup(log, changes, SUBMISSION_KEY, "full")
    in_log, in_changes = (df["timestamp_ms"].isNotNull() for df in (log, changes))
    values = [
        F.when(in_changes, changes[c]).otherwise(log[c]).alias(c)
        for c in _UPDATABLE_COLUMNS
    ]
    origin = F.when(~in_changes, "kept").when(in_log, "updated").otherwise("inserted")
    merged_df = joined_df.select(*SUBMISSION_KEY, *values, origin.alias("origin"))
    return _with_origin(merged_df, F.col("origin"))


def _cast_to_feed_schema(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select([F.col(name).cast(ANSWER_FEED[name].dataType) for name in columns])


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return deduplicate(versions, SUBMISSION_KEY, "last", DELIVERY_ORDER)


def _with_origin(df: DataFrame, origin: Column) -> DataFrame:
    columns = ["user_id", "question_id", "timestamp_ms", *_UPDATABLE_COLUMNS]
    return df.select(*columns, origin.alias("origin"))


def _to_rejected_rows(df: DataFrame, source: str, id_column: str) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        F.col(id_column).alias("source_id"),
        F.lit("incomplete_key").alias("reason"),
        *ANSWER_COLUMNS,
    )


def run_merge(
    spark: SparkSession,
    source: Source,
    output: str,
    feed: Source,
    batches: int = DEFAULT_BATCH_COUNT,
) -> JobResult:
    """Store the raw log ``source`` in ``output`` and upsert ``feed`` in batches."""
    log = MergedLog(spark, output)
    log.start(load_raw_log(spark, source))
    feed_batches = split_by_receipt_time(load(spark, feed, ANSWER_FEED), batches)
    for name, batch_df in feed_batches.items():
        log.merge(name, batch_df)
    return publish(log.read(), output, {}, {"batches": list(feed_batches)})
