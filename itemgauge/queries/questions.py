"""Queries for answer keys, question features and difficulty scores."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.operators import difficulty, voting
from itemgauge.operators.difficulty import CLASS_COLUMN, CLASS_NAMES, SCORE_COLUMN
from itemgauge.operators.exams import compose_exams
from itemgauge.operators.features import exam_statistics
from itemgauge.operators.imputation import fill_median
from itemgauge.plans import features
from itemgauge.plans.insights import run_insights
from itemgauge.queries import sql
from itemgauge.scratch import materialize, scratch_path
from itemgauge.sources.tables import read_table

_MEAN_TIME_SETTINGS = features.FeatureSettings(statistics=["avg_time"])


def _summaries_sql(answers_table: str, min_answers: int) -> str:
    return f"""(
    WITH answer_rows AS (SELECT * FROM {answers_table})
    SELECT *, top_votes / answers AS success_rate, max_time - min_time AS time_range,
        ln(1 + attempts) AS log_attempts, avg_time - median_time AS time_skew,
        time_std / nullif(avg_time, 0) AS relative_time_variance,
        coalesce(avg_time, median(avg_time) OVER ()) AS filled_time
    FROM {sql.votes("answer_rows")} JOIN (
        SELECT question_id, count(user_id) AS attempts, {sql.MEAN_SECONDS} AS avg_time,
            median(seconds) AS median_time, stddev_samp(seconds) AS time_std,
            min(seconds) AS min_time, max(seconds) AS max_time
        FROM answer_rows GROUP BY question_id) USING (question_id)
    WHERE answers >= {min_answers})"""


def _scores_sql(
    summaries_table: str,
    time_column: str = "avg_time",
    score_expr: str = "time_z - success_z",
) -> str:
    def z_score(column: str) -> str:
        standardized = (
            f"({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER ()"
        )
        return f"if(min({column}) OVER () < max({column}) OVER (), {standardized}, 0 * {column})"

    return f"""(SELECT *, round({score_expr}, 13) AS difficulty FROM (
        SELECT *, {z_score("success_rate")} AS success_z, {z_score(time_column)} AS time_z
        FROM {summaries_table}))"""


def _classes_sql(scores_table: str, num_classes: int = 3) -> str:
    bin_edges = [
        f"quantile_cont(difficulty, {i} / {num_classes}) OVER ()"
        for i in range(1, num_classes)
    ]
    class_index = " + ".join(
        f"(difficulty > {edge} + 1e-14)::INT" for edge in bin_edges
    )
    return f"(SELECT *, {list(CLASS_NAMES)}[1 + {class_index}] AS difficulty_class FROM {scores_table})"


def question_difficulty_sql(cleaned_table: str) -> str:
    """Build SQL for the difficulty score and class of each question in ``cleaned_table``."""
    return f"""
    SELECT question_id, attempts, success_rate, avg_time, difficulty, difficulty_class
    FROM {_classes_sql(_scores_sql(_summaries_sql(cleaned_table, 1)))}"""


_ELIGIBLE_QUESTIONS = _summaries_sql(sql.ARCHIVE, 10)
_TRAINING_COLUMNS = """question_id, attempts, success_rate, avg_time, median_time, time_std,
    log_attempts, time_skew, relative_time_variance, success_z, time_z, difficulty"""
_TRAINING_FEATURES = _TRAINING_COLUMNS.replace(",", " ").split()[1:]


def answer_key_by_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's most frequent answer in the log under both tie-breaking rules."""
    return voting.compute_majority_vote_with_ties(
        read_table(spark, data_dir, "answer_log")
    )


ANSWER_KEY_BY_VOTE_SQL = """
WITH tallies AS (
    SELECT question_id, user_answer, count(*) AS votes, min(row_id) AS first_row,
        sum(count(*)) OVER (PARTITION BY question_id) AS total_votes
    FROM answer_log WHERE question_id IS NOT NULL AND user_answer IS NOT NULL
    GROUP BY question_id, user_answer
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY question_id))
SELECT question_id, min(user_answer) AS assumed_correct_answer,
    arg_min(user_answer, first_row) AS first_seen_answer, votes AS top_votes,
    total_votes::BIGINT AS total_votes, count(*) AS tied_answers
FROM tallies GROUP BY ALL"""


def mark_correct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark answers against the majority-vote key for questions with at least ten answers."""
    log_df = read_table(spark, data_dir, "answer_log").select(
        "row_id", "question_id", "user_answer"
    )
    return features.run_answer_marking(spark, log_df).table


MARK_CORRECT_ANSWERS_SQL = f"""
SELECT row_id, question_id, user_answer, assumed_correct_answer,
    if(user_answer = assumed_correct_answer, 1, 0) AS is_correct
FROM answer_log JOIN {sql.votes("answer_log")} USING (question_id) WHERE answers >= 10"""


def well_attempted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to questions with at least ten answers."""
    return voting.filter_by_min_answers(read_table(spark, data_dir, "answer_log"))


WELL_ATTEMPTED_ANSWERS_SQL = """
SELECT * FROM answer_log QUALIFY count(question_id) OVER (PARTITION BY question_id) >= 10"""


def correctness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts before and after the ten-answer filter, and the success rate after it."""
    return voting.summarize_correctness(
        voting.compute_majority_vote(read_table(spark, data_dir, "answer_log"))
    )


CORRECTNESS_SUMMARY_SQL = f"""
SELECT (SELECT count(DISTINCT question_id) FROM answer_log) AS questions_before,
    count(DISTINCT question_id) AS questions_after,
    (SELECT count(question_id) FROM answer_log) AS rows_before,
    count(*) AS rows_after, avg(is_correct) AS success_rate
FROM ({MARK_CORRECT_ANSWERS_SQL})"""


def _run_feature_job(
    spark: SparkSession, data_dir: str, settings: features.FeatureSettings
) -> DataFrame:
    archive_df = read_table(spark, data_dir, "answer_archive")
    output_path = scratch_path(spark, "features")
    return features.run_question_features(
        spark, archive_df, output_path, settings
    ).table


def question_features_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate, timing and difficulty score of each archived question."""
    return _run_feature_job(spark, data_dir, features.CORE)


QUESTION_FEATURES_CORE_SQL = f"""
SELECT question_id, attempts, success_rate, avg_time, median_time,
    coalesce(time_std, 0) AS time_std, success_z, time_z, difficulty
FROM {_scores_sql(_summaries_sql(sql.ARCHIVE, 1))}"""


def question_features_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full features for the Easy and Hard tertiles of questions with ten or more answers."""
    return _run_feature_job(spark, data_dir, features.EXTREMES)


QUESTION_FEATURES_EXTREMES_SQL = f"""
SELECT {_TRAINING_COLUMNS}, difficulty_class
FROM {_classes_sql(_scores_sql(_ELIGIBLE_QUESTIONS))} WHERE difficulty_class != 'Medium'"""


def question_features_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full features for questions with ten or more answers; label scores above 1 Hard."""
    return _run_feature_job(spark, data_dir, features.THRESHOLD)


QUESTION_FEATURES_THRESHOLD_SQL = f"""
SELECT {_TRAINING_COLUMNS}, if(difficulty <= 1, 'Easy', 'Hard') AS difficulty_class
FROM {_scores_sql(_ELIGIBLE_QUESTIONS)}"""


def question_features_graded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all statistics and an Easy/Medium/Hard label for questions with ten or more answers."""
    return _run_feature_job(spark, data_dir, features.GRADED)


QUESTION_FEATURES_GRADED_SQL = f"""
SELECT question_id, attempts, success_rate, avg_time, median_time, time_std, min_time, max_time,
    time_range, log_attempts, time_skew, relative_time_variance, success_z, time_z, difficulty,
    difficulty_class
FROM {_classes_sql(_scores_sql(_ELIGIBLE_QUESTIONS, "filled_time"))}"""


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature before and after dropping the Medium class."""
    archive_df = read_table(spark, data_dir, "answer_archive")
    settings = features.EXTREMES
    classified_df = features.score_and_classify_questions(
        features.summarize_questions(archive_df, settings), settings
    )
    return features.describe_features(classified_df, settings)


FEATURE_STATISTICS_SQL = f"""
WITH graded AS (SELECT * FROM {_classes_sql(_scores_sql(_ELIGIBLE_QUESTIONS))}),
cells AS (
    SELECT difficulty_class, unnest({_TRAINING_FEATURES}) AS name,
        unnest([{", ".join(_TRAINING_FEATURES)}]) AS v
    FROM graded),
wanted AS (
    SELECT stage, unnest({_TRAINING_FEATURES}) AS feature
    FROM unnest(['scored', 'training']) AS stages(stage))
SELECT stage, feature, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std,
    min(v) AS min_value, quantile_cont(v, 0.25) AS p25, median(v) AS p50,
    quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM wanted LEFT JOIN cells ON name = feature AND (stage = 'scored' OR difficulty_class != 'Medium')
WHERE stage = 'training' OR NOT ends_with(feature, '_z') GROUP BY stage, feature"""


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correctness, question/user means, attempt order and difficulty proxy per answer."""
    archive_df = read_table(spark, data_dir, "answer_archive")
    output_path = scratch_path(spark, "features")
    return features.run_interaction_features(spark, archive_df, output_path).table


INTERACTION_FEATURES_SQL = f"""
WITH marked AS (
    SELECT *, if(user_answer = assumed_correct_answer, 1, 0) AS is_correct,
        top_votes / answers AS question_success_rate,
        avg(seconds) OVER (PARTITION BY question_id) AS avg_time_per_question
    FROM {sql.ARCHIVE} JOIN {sql.votes("answer_archive", "row_id")} USING (question_id))
SELECT row_id, seconds AS elapsed_time_seconds, is_correct, question_success_rate,
    avg_time_per_question, avg(is_correct) OVER (PARTITION BY user_id) AS user_accuracy,
    avg(seconds) OVER (PARTITION BY user_id) AS avg_user_time,
    row_number() OVER (PARTITION BY user_id ORDER BY answered_at NULLS LAST, row_id)
        AS attempt_order,
    (1 - question_success_rate) * avg_time_per_question AS difficulty_proxy
FROM marked WHERE user_id IS NOT NULL"""


def _score_log_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    settings = features.FeatureSettings(
        min_answers=1,
        statistics=["attempts", "avg_time"],
        derived=[],
        fill_missing_time=False,
    )
    summaries_df = features.summarize_raw_log(
        read_table(spark, data_dir, "answer_log"), settings
    )
    return features.score_and_classify_questions(summaries_df, settings).drop(
        "success_z", "time_z"
    )


def rank_question_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard cleaning to the raw log and rank its questions from hardest to easiest."""
    return difficulty.add_difficulty_rank(_score_log_questions(spark, data_dir))


RANK_QUESTION_DIFFICULTY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY difficulty DESC, question_id) AS place
FROM ({question_difficulty_sql(sql.standard_cleaning())})"""


def rank_exam_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank exams hardest first, applying the question formula to exam scores and minutes spent."""
    exam_stats_df = materialize(
        exam_statistics(read_table(spark, data_dir, "exam_sittings"))
    )
    scored_df = difficulty.score_composite(exam_stats_df).drop("success_z", "time_z")
    ranked_df = difficulty.add_difficulty_rank(
        difficulty.add_quantile_classes(scored_df), "exam_code"
    )
    return ranked_df.withColumnRenamed("avg_time", "avg_minutes")


_EXAM_SUMMARIES = f"""(
    SELECT exam_code, count(*) AS sittings, avg(score_pct) / 100 AS success_rate,
        avg(minutes_spent) AS avg_time
    FROM {sql.SITTINGS} WHERE exam_code IS NOT NULL AND score_pct BETWEEN 0 AND 100 GROUP BY 1)"""

RANK_EXAM_DIFFICULTY_SQL = f"""
SELECT exam_code, sittings, success_rate, avg_time AS avg_minutes, difficulty, difficulty_class,
    row_number() OVER (ORDER BY difficulty DESC NULLS LAST, exam_code) AS place
FROM {_classes_sql(_scores_sql(_EXAM_SUMMARIES))}"""


def exam_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each exam's questions by class and estimate its difficulty and duration from them."""
    exam_questions_df = read_table(spark, data_dir, "exam_questions")
    return compose_exams(exam_questions_df, _score_log_questions(spark, data_dir))


EXAM_COMPOSITION_SQL = f"""
SELECT exam_code, count(*) AS questions, count(difficulty) AS scored_questions,
    count(*) FILTER (difficulty_class = 'Easy') AS easy_questions,
    count(*) FILTER (difficulty_class = 'Medium') AS medium_questions,
    count(*) FILTER (difficulty_class = 'Hard') AS hard_questions,
    avg(success_rate) AS expected_success_rate, count(*) * avg(avg_time) AS expected_seconds,
    avg(difficulty) AS mean_difficulty,
    first(question_id ORDER BY difficulty DESC, question_id) FILTER (difficulty IS NOT NULL)
        AS hardest_question
FROM (SELECT DISTINCT exam_code, question_id FROM exam_questions)
LEFT JOIN ({question_difficulty_sql(sql.standard_cleaning())}) USING (question_id)
WHERE exam_code IS NOT NULL AND question_id IS NOT NULL GROUP BY exam_code"""


def hard_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived questions in the top quartile for both mean duration and wrong answers."""
    archive_df = read_table(spark, data_dir, "answer_archive")
    very_hard_df = difficulty.filter_very_hard(
        features.summarize_questions(archive_df, _MEAN_TIME_SETTINGS)
    )
    return very_hard_df.select("question_id", "answers", "wrong_answers", "avg_time")


HARD_QUESTIONS_SQL = f"""
SELECT question_id, answers, answers - top_votes AS wrong_answers, avg_time
FROM {_summaries_sql(sql.ARCHIVE, 1)} WHERE avg_time IS NOT NULL
QUALIFY avg_time >= quantile_cont(avg_time, 0.75) OVER () - 1e-12
    AND wrong_answers >= quantile_cont(answers - top_votes, 0.75) OVER ()"""


def _score_with_imputed_times(
    spark: SparkSession, data_dir: str, settings: features.FeatureSettings
) -> DataFrame:
    archive_df = read_table(spark, data_dir, "answer_archive")
    summaries_df = features.summarize_questions(archive_df, settings)
    eligible_df = summaries_df.filter(F.col("answers") >= settings.min_answers)
    imputed_df = fill_median(eligible_df, ["avg_time"])
    return features.score_and_classify_questions(
        imputed_df, replace(settings, fill_missing_time=False)
    )


def difficulty_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five difficulty classes, weighting success rate three times as heavily as time."""
    settings = replace(
        _MEAN_TIME_SETTINGS, success_weight=1.5, time_weight=0.5, classes=5
    )
    return _score_with_imputed_times(spark, data_dir, settings).drop(
        "success_z", "time_z"
    )


DIFFICULTY_WEIGHTED_SQL = f"""
SELECT question_id, success_rate, filled_time AS avg_time, difficulty, difficulty_class FROM
{_classes_sql(_scores_sql(_ELIGIBLE_QUESTIONS, "filled_time", "0.5 * time_z - 1.5 * success_z"), 5)}"""


def difficulty_time_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign three difficulty classes using only mean duration."""
    classified_df = _score_with_imputed_times(
        spark, data_dir, replace(_MEAN_TIME_SETTINGS, target="time")
    )
    return classified_df.select("question_id", "avg_time", SCORE_COLUMN, CLASS_COLUMN)


DIFFICULTY_TIME_ONLY_SQL = f"""
SELECT question_id, filled_time AS avg_time, difficulty, difficulty_class
FROM {_classes_sql(_scores_sql(_ELIGIBLE_QUESTIONS, "filled_time", "time_z"))}"""


def difficulty_success_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign three difficulty classes using only the failure rate in the raw log."""
    settings = features.FeatureSettings(statistics=[], target="success")
    return features.build_question_features(
        read_table(spark, data_dir, "answer_log"), settings
    )


DIFFICULTY_SUCCESS_ONLY_SQL = "SELECT * FROM " + _classes_sql(f"""(
    SELECT question_id, top_votes / answers AS success_rate, 1 - top_votes / answers AS difficulty
    FROM {sql.votes("answer_log")} WHERE answers >= 10)""")


def educator_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag questions and exams in the log that are too hard or too easy, with a reason for each."""
    log_df = read_table(spark, data_dir, "answer_log")
    return run_insights(spark, log_df, scratch_path(spark, "insights")).table
