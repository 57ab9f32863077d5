"""Infer the missing answer key by majority vote.

Each row counts as one vote, and answers are compared as exact strings. Votes are pre-aggregated
by question and answer, so a hot question key shuffles only a few counts per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemgauge.choices import require_choice
from itemgauge.functions.columns import col_by_name
from itemgauge.functions.text import matches_key
from itemgauge.operators.filters import drop_missing
from itemgauge.operators.joins import join_lookup
from itemgauge.schemas import ROW_ID, require_columns

ANSWER_KEY_COLUMN = "assumed_correct_answer"
MIN_ANSWERS = 10
TIE_BREAK_RULES = ("smallest", "first_seen")


def compute_majority_vote(
    answers_df: DataFrame, tie_break_rule: str = "smallest", order_by: str = ROW_ID
) -> DataFrame:
    """Return each question's row count, most frequent answer, and that answer's votes and share.

    Ties go to the ``smallest`` answer or to the one ``first_seen`` in ``order_by`` order. Null
    answers cannot win, but they count as incorrect in ``success_rate``.
    """
    require_choice("tie rule", tie_break_rule, TIE_BREAK_RULES)
    tie_break_column = "user_answer" if tie_break_rule == "smallest" else order_by
    require_columns(answers_df, ["question_id", "user_answer", tie_break_column])
    precedence = (
        F.col("user_answer")
        if tie_break_rule == "smallest"
        else F.min(col_by_name(order_by))
    )
    vote_counts_df = (
        drop_missing(answers_df, ["question_id"])
        .groupBy("question_id", "user_answer")
        .agg(F.count("*").alias("votes"), precedence.alias("precedence"))
    )
    votes = F.col("votes")
    is_answered = F.col("user_answer").isNotNull()
    return (
        vote_counts_df.groupBy("question_id")
        .agg(
            F.sum(votes).alias("answers"),
            F.min_by(
                "user_answer", F.when(is_answered, F.struct(-votes, "precedence"))
            ).alias(ANSWER_KEY_COLUMN),
            F.max(F.when(is_answered, votes).otherwise(0)).alias("top_votes"),
        )
        .withColumn("success_rate", F.col("top_votes") / F.col("answers"))
    )


def compute_majority_vote_with_ties(
    answers_df: DataFrame, order_by: str = ROW_ID
) -> DataFrame:
    """Return each answered question's winner per tie-break rule and the number of tied answers."""
    require_columns(answers_df, ["question_id", "user_answer", order_by])
    tie_groups_df = (
        drop_missing(answers_df, ["question_id", "user_answer"])
        .groupBy("question_id", "user_answer")
        .agg(
            F.count("*").alias("votes"), F.min(col_by_name(order_by)).alias("first_row")
        )
        .groupBy("question_id", "votes")
        .agg(
            F.min("user_answer").alias("smallest"),
            F.min_by("user_answer", "first_row").alias("first_seen"),
            F.count("*").alias("tied"),
        )
    )
    return tie_groups_df.groupBy("question_id").agg(
        F.max_by("smallest", "votes").alias(ANSWER_KEY_COLUMN),
        F.max_by("first_seen", "votes").alias("first_seen_answer"),
        F.max("votes").alias("top_votes"),
        F.sum(F.col("votes") * F.col("tied")).alias("total_votes"),
        F.max_by("tied", "votes").alias("tied_answers"),
    )


def build_answer_key(votes_df: DataFrame, min_answers: int = MIN_ANSWERS) -> DataFrame:
    """Build the answer key for questions with at least ``min_answers`` rows.

    ``votes_df`` is the output of ``compute_majority_vote``.
    """
    return votes_df.filter(F.col("answers") >= min_answers).select(
        "question_id", ANSWER_KEY_COLUMN
    )


def mark_correct(
    answers_df: DataFrame, answer_key_df: DataFrame, keep_unlisted: bool = False
) -> DataFrame:
    """Add the answer key and a 0/1 ``is_correct`` flag to each answer, replacing existing ones.

    Answers with no match in ``answer_key_df`` are dropped unless ``keep_unlisted`` is set.
    """
    require_columns(answers_df, ["question_id", "user_answer"])
    unmarked_df = answers_df.drop(ANSWER_KEY_COLUMN, "is_correct")
    joined_df = join_lookup(
        unmarked_df,
        answer_key_df,
        ["question_id"],
        "left" if keep_unlisted else "inner",
    )
    is_correct = matches_key(F.col("user_answer"), F.col(ANSWER_KEY_COLUMN)).alias(
        "is_correct"
    )
    lookup_columns = [name for name in answer_key_df.columns if name != "question_id"]
    return joined_df.select(
        *map(col_by_name, unmarked_df.columns + lookup_columns), is_correct
    )


def filter_by_min_answers(
    answers_df: DataFrame, min_answers: int = MIN_ANSWERS
) -> DataFrame:
    """Keep the answers to questions that have at least ``min_answers`` rows."""
    require_columns(answers_df, ["question_id"])
    counts_df = answers_df.groupBy("question_id").count()
    eligible_questions_df = counts_df.filter(F.col("count") >= min_answers).select(
        "question_id"
    )
    filtered_df = join_lookup(
        answers_df, eligible_questions_df, ["question_id"], "left_semi"
    )
    return filtered_df.select(*map(col_by_name, answers_df.columns))


def summarize_correctness(
    votes_df: DataFrame, min_answers: int = MIN_ANSWERS
) -> DataFrame:
    """Return one row of question and row counts before and after the ``min_answers`` filter.

    The row also has the overall success rate after filtering.
    """
    has_min_answers = F.col("answers") >= min_answers
    rows_after = F.sum(F.when(has_min_answers, F.col("answers")))
    return votes_df.agg(
        F.count("*").alias("questions_before"),
        F.count_if(has_min_answers).alias("questions_after"),
        F.coalesce(F.sum("answers"), F.lit(0)).alias("rows_before"),
        F.coalesce(rows_after, F.lit(0)).alias("rows_after"),
        (F.sum(F.when(has_min_answers, F.col("top_votes"))) / rows_after).alias(
            "success_rate"
        ),
    )
