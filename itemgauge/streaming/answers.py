"""Streaming jobs whose output tables have one row per answer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.operators import cleaning, voting
from itemgauge.operators.conversions import normalize_answers
from itemgauge.operators.filters import is_complete
from itemgauge.schemas import ANSWER_COLUMNS, DELIVERY_ORDER
from itemgauge.scratch import materialize
from itemgauge.streaming.feed import FeedJob, deduplicate_deliveries


class CleanAnswersJob(FeedJob):
    """Keep one complete, valid answer per submission and quarantine invalid rows with a reason.

    The earliest delivery of a submission takes precedence, even if it arrives in a later batch or
    is invalid. The store therefore always retains that delivery, and validation is applied on read.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output, keyed={"submissions": _deduplicate_submissions})

    def changes(self, feed_df: DataFrame) -> DataFrame:
        return feed_df

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        invalid_df = batch_df.withColumn("reason", _rejection_reason(batch_df)).dropna(
            subset=["reason"]
        )
        self.store.commit(
            batch_name,
            {
                "submissions": _deduplicate_submissions(batch_df),
                "quarantine": invalid_df,
            },
        )

    def read(self) -> DataFrame:
        submissions_df = self.store.read("submissions")
        valid_df = submissions_df.filter(
            _rejection_reason(submissions_df).isNull()
        ).drop("received_at")
        return normalize_answers(cleaning.to_answer_layout(valid_df))

    def quarantine(self) -> DataFrame:
        """Return the distinct invalid deliveries, each with its rejection ``reason``."""
        return self.store.read("quarantine").distinct()


def _deduplicate_submissions(rows: DataFrame) -> DataFrame:
    return cleaning.first_complete_submissions(rows, DELIVERY_ORDER)


def _rejection_reason(rows: DataFrame) -> Column:
    rules = {
        "missing_value": is_complete(rows, ANSWER_COLUMNS),
        **cleaning.strict_rules(),
    }
    return F.coalesce(
        *[F.when(~is_valid, reason) for reason, is_valid in rules.items()]
    )


class MarkedAnswersJob(FeedJob):
    """Deduplicate deliveries and grade them against a majority-vote answer key from a stored log.

    The answer key is stored when the output directory is first used and then reused, so grading is
    consistent across restarts. ``is_correct`` is null for questions missing from the answer key.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        log: DataFrame,
        min_answers: int = voting.MIN_ANSWERS,
    ) -> None:
        super().__init__(spark, output)
        answer_key_df = voting.build_answer_key(
            voting.compute_majority_vote(log), min_answers
        ).dropna()
        self.store.commit("key", {"key": answer_key_df})
        self.key = materialize(self.store.read("key"))

    def changes(self, feed_df: DataFrame) -> DataFrame:
        return deduplicate_deliveries(feed_df, "question_id", "user_answer")

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        # Persist the batch because the join scans it more than once when the answer key is large.
        batch_df.persist()
        try:
            marked_df = voting.mark_correct(batch_df, self.key, keep_unlisted=True)
            is_correct = F.when(
                F.isnotnull(voting.ANSWER_KEY_COLUMN), F.col("is_correct")
            )
            self.store.commit(
                batch_name, {"marked": marked_df.withColumn("is_correct", is_correct)}
            )
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        return self.store.read("marked")
