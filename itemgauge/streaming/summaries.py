"""Streaming jobs that maintain running aggregates per question, user or hour.

Streaming state is used only for deduplication. Each micro-batch is aggregated to one row per
changed key and upserted into the stored table, where it is added to that key's running totals.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.functions import times
from itemgauge.functions.columns import explode_records
from itemgauge.operators.activity import MAX_ANSWER_SECONDS, add_segments
from itemgauge.operators.voting import ANSWER_KEY_COLUMN
from itemgauge.streaming.feed import FeedJob, deduplicate_deliveries, deduplicate_stream


class AggregationJob(FeedJob):
    """Base class for feed jobs that maintain a single table of aggregates per key."""

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output, keyed={"summary": self.combine})

    @abstractmethod
    def totals(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate one batch of new rows to one row of totals per key."""

    def combine(self, totals_df: DataFrame) -> DataFrame:
        """Sum each key's partial aggregates across batches."""
        return totals_df.groupBy(*self.keys).agg(
            *_sum_columns(totals_df.drop(*self.keys))
        )

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        self.store.commit(batch_name, {"summary": self.totals(batch_df)})


class QuestionStatsJob(AggregationJob):
    """Track attempts, the most common answer, its vote share and timing statistics per question.

    The stored table has one rollup row per question and one row per question and answer.
    """

    keys = ("question_id", "user_answer", "is_whole")

    def changes(self, feed_df: DataFrame) -> DataFrame:
        answers_df = feed_df.dropna(subset=["question_id"])
        return deduplicate_deliveries(
            answers_df, "question_id", "user_answer", "user_id", "elapsed_time"
        )

    def totals(self, batch_df: DataFrame) -> DataFrame:
        grouping_sets = [["question_id"], ["question_id", "user_answer"]]
        return batch_df.groupingSets(grouping_sets, "question_id", "user_answer").agg(
            (F.grouping("user_answer") == 1).alias("is_whole"),
            F.count("*").alias("answers"),
            F.count("user_id").alias("attempts"),
            *_elapsed_time_aggregates(),
            (F.var_pop("elapsed_time") * F.count("elapsed_time")).alias("squares"),
        )

    def combine(self, totals_df: DataFrame) -> DataFrame:
        """Merge partial aggregates, adding the between-group term to the sum of squared deviations.

        The store holds few partial aggregates per key, so collecting them into a list is safe.
        """
        timed_count = F.col("timed")
        total_ms = F.col("milliseconds")
        partial_stats = F.when(
            timed_count > 0,
            F.struct(timed_count, (total_ms / timed_count).alias("mean")),
        )
        sums = _sum_columns(totals_df.drop(*self.keys))
        merged_df = totals_df.groupBy(*self.keys).agg(
            *sums, F.collect_list(partial_stats).alias("parts")
        )

        def add_squared_deviation(acc: Column, part: Column) -> Column:
            return acc + part.timed * F.pow(part["mean"] - total_ms / timed_count, 2)

        return merged_df.withColumn(
            "squares", F.aggregate("parts", "squares", add_squared_deviation)
        ).drop("parts")

    def read(self) -> DataFrame:
        vote_sort_key = F.struct(
            (-F.col("answers")).alias("minus_votes"), "user_answer"
        )
        by_question = self.store.read("summary").groupBy("question_id")
        stats_df = by_question.agg(
            F.min(F.when(F.isnotnull("user_answer"), vote_sort_key)).alias("leader"),
            F.max(F.when(F.col("is_whole"), F.struct("*"))).alias("whole"),
        ).select("whole.*", "leader")
        variance = F.try_divide("squares", F.col("timed") - 1)
        top_votes = F.coalesce(-F.col("leader.minus_votes"), F.lit(0))
        return stats_df.select(
            "question_id",
            "attempts",
            F.col("leader.user_answer").alias(ANSWER_KEY_COLUMN),
            (top_votes / F.col("answers")).alias("success_rate"),
            _mean_seconds(),
            F.coalesce(F.sqrt(variance) / 1000, F.lit(0.0)).alias("time_std"),
        )


class UserSegmentsJob(AggregationJob):
    """Track each user's attempts, mean answer time in seconds and the segments derived from them.

    Only answers given within ``MAX_ANSWER_SECONDS`` are counted.
    """

    keys = ("user_id",)

    def changes(self, feed_df: DataFrame) -> DataFrame:
        within_limit_df = feed_df.filter(
            F.col("elapsed_time") <= MAX_ANSWER_SECONDS * 1000
        )
        return deduplicate_deliveries(
            within_limit_df.dropna(subset=["user_id"]), "user_id", "elapsed_time"
        )

    def totals(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("user_id").agg(*_elapsed_time_aggregates())

    def read(self) -> DataFrame:
        users_df = self.store.read("summary")
        return add_segments(
            users_df.select(
                "user_id", users_df.timed.alias("attempts"), _mean_seconds()
            )
        )


class HourlyActivityJob(AggregationJob):
    """Track answers, exact distinct users and mean answer time in seconds per UTC event-time hour.

    Each delivery produces an answer event and a visit event for its user and hour. Each distinct
    visit has its own state row, so no state row grows with the number of users.
    """

    keys = ("hour_start",)

    def changes(self, feed_df: DataFrame) -> DataFrame:
        hour_start = times.hour_start(times.from_epoch(F.col("timestamp_ms"))).alias(
            "hour_start"
        )
        answer_event = {
            "feed_id": feed_df.feed_id,
            "elapsed_time": feed_df.elapsed_time,
            "visitor": None,
        }
        visit_event = {
            "feed_id": None,
            "elapsed_time": None,
            "visitor": feed_df.user_id,
        }
        events_df = feed_df.select(
            hour_start, explode_records([answer_event, visit_event])
        )
        return deduplicate_stream(events_df.dropna(subset=["hour_start"]))

    def totals(self, batch_df: DataFrame) -> DataFrame:
        counts = F.count("feed_id").alias("answers"), F.count("visitor").alias(
            "active_users"
        )
        return batch_df.groupBy("hour_start").agg(*counts, *_elapsed_time_aggregates())

    def read(self) -> DataFrame:
        hourly_df = self.store.read("summary")
        return hourly_df.select(
            "hour_start", "answers", "active_users", _mean_seconds()
        )


def _elapsed_time_aggregates() -> list[Column]:
    total_ms = F.sum(F.col("elapsed_time").cast("double"))
    return [F.count("elapsed_time").alias("timed"), total_ms.alias("milliseconds")]


def _mean_seconds() -> Column:
    return (F.try_divide("milliseconds", "timed") / 1000).alias("avg_time")


def _sum_columns(df: DataFrame) -> list[Column]:
    return [F.sum(name).alias(name) for name in df.columns]
