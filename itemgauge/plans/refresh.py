"""Incremental refresh of the stored difficulty scores as feed batches arrive."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.functions.columns import explode_records
from itemgauge.operators import cleaning, difficulty
from itemgauge.operators.filters import keep_range
from itemgauge.operators.joins import likely_matches
from itemgauge.operators.quantiles import compute_quantile_from_counts
from itemgauge.plans.results import JobResult, publish
from itemgauge.schemas import (
    ANSWER_FEED,
    DELIVERY_ORDER,
    ROW_ID,
    SUBMISSION_KEY,
    require_columns,
)
from itemgauge.scratch import materialize, temporary_tables
from itemgauge.sources.receipts import DEFAULT_BATCH_COUNT, split_by_receipt_time
from itemgauge.sources.store import BatchStore
from itemgauge.sources.tables import Source, load, load_raw_log
from itemgauge.sources.time_ranges import (
    sort_by_time,
    reduce_and_sort_by_time,
    build_time_range_filter,
)

_VOTE = ["question_id", "user_answer"]
# Structs compare field by field with nulls first, so log rows (null receipt time) sort first.
_VERSION = [*DELIVERY_ORDER, "user_answer", "elapsed_time"]
_SUBMISSION = [*SUBMISSION_KEY, "version"]

_Reducer = Callable[[DataFrame], DataFrame]


class DifficultyScores:
    """Incrementally maintained difficulty scores that always match a full recomputation.

    Each stored submission records its delivery order. If an earlier delivery arrives, the stored
    answer is retracted and the earlier one added, so batch boundaries and order do not affect the
    result. Each batch appends its changes to these tables, in the same commit as the scores:

    - ``submissions``: sorted by time. A batch reads only the time ranges it affects and shuffles
      few rows beyond those matching its own keys.
    - ``timings``: every added or retracted answer, sorted by duration. When the 99th-percentile
      cutoff moves, only the durations between the old and new cutoff are read.
    - ``durations``: answer counts per duration, used to compute the cutoff.
    - ``votes``: answer counts and total milliseconds within the cutoff, per question and answer,
      used to compute the scores. Scores are relative to all questions, so each batch rewrites all.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = BatchStore(
            spark,
            folder,
            {"durations": _aggregate_by_duration, "votes": _aggregate_by_vote},
        )

    def start(self, log: DataFrame) -> None:
        """Ingest the raw log, unless one was already ingested. Its rows precede all deliveries."""
        self._take("start", log, _deduplicate_log)

    def take(
        self, batch: str, feed: DataFrame, history: DataFrame | None = None
    ) -> None:
        """Ingest one batch of the feed and update the scores.

        ``history`` is the result of ``shared_history`` for a feed that includes this batch.
        """
        typed_df = feed.withColumn(
            "received_at", F.col("received_at").cast("timestamp")
        )
        self._take(batch, typed_df, _deduplicate_feed, history)

    def shared_history(
        self, feed: DataFrame, batches: Collection[str]
    ) -> DataFrame | None:
        """Prefetch the rows that ``batches`` of ``feed`` need from the first ``submissions`` part.

        Late-arriving answers span the whole history, so each batch would otherwise do a full scan.
        This runs one lookup for all batches. Returns ``None`` if fewer than two batches are
        pending, or if the lookup would hold more keys than an average batch.
        """
        if sum(not self.store.has(batch) for batch in batches) < 2:
            return None
        received_ms = F.unix_millis(F.col("received_at").cast("timestamp"))
        min_received_ms, delivery_count = feed.agg(
            F.min(received_ms), F.count(received_ms)
        ).first()
        is_historical = F.col("timestamp_ms") < min_received_ms
        late_keys_df = materialize(feed.filter(is_historical).select(*SUBMISSION_KEY))
        if late_keys_df.count() > delivery_count / len(batches):
            return None
        history = self.store.versions("submissions", slice(1)).select(_SUBMISSION)
        return materialize(_known(history, late_keys_df)).union(
            history.filter(~is_historical)
        )

    def read(self) -> DataFrame:
        """Return the current score and class of every question."""
        return self.store.read("scores")

    @temporary_tables()
    def _take(
        self,
        batch: str,
        rows: DataFrame,
        deduplicate: _Reducer,
        history: DataFrame | None = None,
    ) -> None:
        require_columns(rows, SUBMISSION_KEY)
        if self.store.has(batch):
            return
        changes = self.store.stage(
            "submissions", self._changes(rows, deduplicate, history)
        )
        timings = _to_timing_deltas(changes)
        durations = self.store.stage("durations", _aggregate_by_duration(timings))
        all_durations = self._with_stored(
            "durations", durations, _aggregate_by_duration
        )
        cutoff = (
            compute_quantile_from_counts(
                all_durations, "elapsed_time", "answers", cleaning.TAIL_LEVEL
            )
            or 0
        )
        votes = self.store.stage("votes", self._votes(timings, cutoff))
        deltas = {
            "submissions": changes,
            "timings": timings.sortWithinPartitions("elapsed_time"),
            "durations": durations,
            "votes": votes,
        }
        scores = _compute_scores(self._with_stored("votes", votes, _aggregate_by_vote))
        self.store.commit(
            batch, deltas, replace={"scores": scores}, facts={"cut": cutoff}
        )
        self.store.compact()

    def _changes(
        self, rows: DataFrame, deduplicate: _Reducer, history: DataFrame | None
    ) -> DataFrame:
        """Return the versions that are new or precede the stored version, sorted by time.

        Except on the initial load, the ``displaced`` column holds the version being replaced.
        """
        if not self.store.parts("submissions"):
            return _to_version_structs(reduce_and_sort_by_time(rows, deduplicate))
        incoming_df = materialize(_to_version_structs(deduplicate(rows)))
        existing_df = materialize(_known(self._submissions(history), incoming_df))
        candidates_df = incoming_df.unionByName(
            existing_df.withColumnRenamed("version", "displaced"),
            allowMissingColumns=True,
        )
        min_versions = [F.min(name).alias(name) for name in ("version", "displaced")]
        earliest_df = (
            sort_by_time(candidates_df).groupBy(*SUBMISSION_KEY).agg(*min_versions)
        )
        # Stored submissions that are not in the batch have a null version and are filtered out.
        is_new_or_earlier = F.isnull("displaced") | (
            F.col("version") < F.col("displaced")
        )
        return earliest_df.filter(is_new_or_earlier).sortWithinPartitions(
            "timestamp_ms"
        )

    def _submissions(self, history: DataFrame | None) -> DataFrame:
        """Return the stored versions, substituting ``history`` for the first part if given."""
        if history is None:
            return self.store.read("submissions").select(_SUBMISSION)
        if len(self.store.parts("submissions")) == 1:
            return history
        return history.union(
            self.store.versions("submissions", slice(1, None)).select(_SUBMISSION)
        )

    def _votes(self, timings: DataFrame, cut: float) -> DataFrame:
        """Compute the vote deltas from the batch's ``timings`` and any change in the cutoff."""
        deltas_df = keep_range(timings, "elapsed_time", high=cut)
        previous_cutoff = self.store.facts().get("cut", cut)
        if cut != previous_cutoff:
            low, high = sorted((cut, previous_cutoff))
            between_cutoffs_df = keep_range(
                self.store.read("timings"), "elapsed_time", low, high
            )
            between_cutoffs_df = between_cutoffs_df.filter(F.col("elapsed_time") > low)
            sign = 1 if cut > previous_cutoff else -1
            deltas_df = deltas_df.union(
                between_cutoffs_df.withColumn("answers", sign * F.col("answers"))
            )
        # Sum as decimal to avoid overflow, and rounding error when a huge duration is retracted.
        milliseconds = F.col("elapsed_time").cast("decimal(19,0)") * F.col("answers")
        return _aggregate_by_vote(deltas_df.withColumn("milliseconds", milliseconds))

    def _with_stored(
        self, table: str, rows: DataFrame, aggregate: _Reducer
    ) -> DataFrame:
        return (
            aggregate(rows.union(self.store.versions(table)))
            if self.store.parts(table)
            else rows
        )


def _deduplicate_log(log: DataFrame) -> DataFrame:
    order_columns = {
        "received_at": F.lit(None).cast("timestamp"),
        "feed_id": F.col(ROW_ID),
    }
    return cleaning.first_complete_submissions(log).withColumns(order_columns)


def _deduplicate_feed(feed: DataFrame) -> DataFrame:
    return cleaning.first_complete_submissions(feed, DELIVERY_ORDER)


def _to_version_structs(submissions_df: DataFrame) -> DataFrame:
    return submissions_df.select(*SUBMISSION_KEY, F.struct(*_VERSION).alias("version"))


def _known(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all stored versions of the submissions in ``keys_df``, allowing false positives."""
    return likely_matches(
        stored_df.filter(build_time_range_filter(keys_df)), keys_df, SUBMISSION_KEY
    )


def _to_timing_deltas(changes: DataFrame) -> DataFrame:
    delta_records = explode_records(
        {name: F.col(f"{version}.{name}") for name in ("user_answer", "elapsed_time")}
        | {"n": sign}
        for version, sign in (("version", 1), ("displaced", -1))
        if version in changes.columns
    )
    deltas_df = changes.select("question_id", delta_records)
    valid_df = keep_range(deltas_df, "elapsed_time", low=cleaning.MIN_MILLISECONDS)
    return valid_df.select(
        "elapsed_time", *_VOTE, F.col("n").cast("long").alias("answers")
    )


def _aggregate_by_duration(rows: DataFrame) -> DataFrame:
    totals_df = rows.groupBy("elapsed_time").agg(F.sum("answers").alias("answers"))
    return totals_df.filter("answers != 0")


def _aggregate_by_vote(rows: DataFrame) -> DataFrame:
    return rows.groupBy(_VOTE).agg(
        *[F.sum(c).alias(c) for c in ("answers", "milliseconds")]
    )


def _compute_scores(votes: DataFrame) -> DataFrame:
    attempts = F.sum("answers")
    question_stats_df = (
        votes.filter("answers > 0")
        .groupBy("question_id")
        .agg(
            attempts.alias("attempts"),
            (F.max("answers") / attempts).alias("success_rate"),
            (F.sum("milliseconds").cast("double") / (attempts * 1000)).alias(
                "avg_time"
            ),
        )
    )
    scored_df = difficulty.score_composite(materialize(question_stats_df))
    return difficulty.add_quantile_classes(scored_df.drop("success_z", "time_z"))


def run_refresh(
    spark: SparkSession,
    source: Source,
    output: str,
    feed: Source,
    batches: int = DEFAULT_BATCH_COUNT,
) -> JobResult:
    """Score the raw log ``source`` into ``output``, and rescore after each batch of ``feed``."""
    scores = DifficultyScores(spark, output)
    with temporary_tables():
        scores.start(load_raw_log(spark, source))
        feed_df = load(spark, feed, ANSWER_FEED)
        feed_batches = split_by_receipt_time(feed_df, batches)
        history = scores.shared_history(feed_df, feed_batches)
        for name, batch_df in feed_batches.items():
            scores.take(name, batch_df, history)
    return publish(scores.read(), output, {}, {"batches": list(feed_batches)})
