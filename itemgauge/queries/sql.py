"""DuckDB SQL fragments shared by multiple queries."""

SUBMISSION = "user_id, question_id, timestamp_ms"

IS_COMPLETE = """(timestamp_ms IS NOT NULL AND solving_id IS NOT NULL AND question_id IS NOT NULL
    AND user_answer IS NOT NULL AND elapsed_time IS NOT NULL AND user_id IS NOT NULL)"""

ANSWERED_AT = """CASE WHEN timestamp_ms BETWEEN -62135596800000 AND 253402300799999
    THEN make_timestamp(timestamp_ms * 1000) END"""

WHITESPACE_CHARS = r"\t-\r\x85\p{Z}"
NORMALIZED_ANSWER = f"regexp_replace(lower(user_answer), '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"

# Sum as integers to avoid accumulating floating-point error, so equal means compare equal.
MEAN_SECONDS = "sum((seconds * 1e9)::HUGEINT) / (count(seconds) * 1e9)"

# The answer archive with ``seconds`` (null unless finite) and a parsed ``answered_at`` timestamp.
ARCHIVE = r"""(
    SELECT *,
        CASE WHEN isfinite(elapsed_time_seconds) THEN elapsed_time_seconds END AS seconds,
        CASE WHEN regexp_full_match(timestamp_text,
            '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN make_timestamp(epoch_us(try_cast(
            timestamp_text || if(regexp_matches(timestamp_text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
            AS TIMESTAMPTZ))) END AS answered_at
    FROM answer_archive)"""
ATTENTIVE_ANSWERS = f"(SELECT * FROM {ARCHIVE} WHERE seconds <= 120)"

# Measurement columns of the exam sittings. ``SITTINGS`` (wide format) and ``SITTING_VALUES``
# (long format) expose them as doubles, with non-finite values replaced by null.
MEASUREMENTS = (
    "grade_level",
    "questions_seen",
    "score_pct",
    "minutes_spent",
    "form_version",
    "bonus_points",
)


def finite_or_null(column: str) -> str:
    """Build SQL that casts ``column`` to double and replaces non-finite values with null."""
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


SITTINGS = f"""(SELECT * REPLACE ({", ".join(f"{finite_or_null(c)} AS {c}" for c in MEASUREMENTS)})
    FROM exam_sittings)"""
SITTING_VALUES = f"""(SELECT sitting_id, unnest({list(MEASUREMENTS)}) AS column_name,
    unnest([{", ".join(MEASUREMENTS)}]) AS value FROM {SITTINGS})"""


def standard_cleaning(table: str = "answer_log", order_by: str = "row_id") -> str:
    """Build SQL that applies standard cleaning to ``table`` and adds a ``seconds`` column."""
    return f"""(
    WITH firsts AS (
        SELECT * FROM {table} WHERE {IS_COMPLETE}
        QUALIFY row_number() OVER (PARTITION BY {SUBMISSION} ORDER BY {order_by}) = 1),
    unhurried AS (SELECT * FROM firsts WHERE elapsed_time >= 1000)
    SELECT *, elapsed_time / 1000 AS seconds FROM unhurried
    WHERE elapsed_time <= (SELECT quantile_cont(elapsed_time, 0.99) + 1e-6 FROM unhurried))"""


def with_user_segments(user_stats_sql: str) -> str:
    """Build SQL that adds activity and speed segments based on ``attempts`` and ``avg_time``."""
    return f"""SELECT *,
        CASE WHEN attempts < 30 THEN 'Casual' WHEN attempts < 100 THEN 'Normal'
            WHEN attempts < 500 THEN 'Heavy' ELSE 'Extreme' END AS attempt_segment,
        CASE WHEN avg_time < 20 THEN 'Fast' WHEN avg_time < 30 THEN 'Normal'
            ELSE 'Slow' END AS speed_segment
    FROM ({user_stats_sql})"""


def votes(table: str, tie_breaker: str = "user_answer") -> str:
    """Build SQL for each question's ``answers``, ``top_votes`` and ``assumed_correct_answer``."""
    return f"""(
    SELECT question_id, sum(votes)::BIGINT AS answers,
        coalesce(max(votes) FILTER (user_answer IS NOT NULL), 0) AS top_votes,
        first(user_answer ORDER BY votes DESC, precedence) FILTER (user_answer IS NOT NULL)
            AS assumed_correct_answer
    FROM (SELECT question_id, user_answer, count(*) AS votes, min({tie_breaker}) AS precedence
        FROM {table} WHERE question_id IS NOT NULL GROUP BY question_id, user_answer)
    GROUP BY question_id)"""
