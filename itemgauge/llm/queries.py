"""Queries that run each corpus operator on a directory of ``documents``, ``labels`` and ``benchmark``.

Every query takes ``(spark, data_dir)`` and returns one row per document. Where all or part of the
result can be expressed in SQL, a reference DuckDB query is defined next to the function.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.llm.bpe import encode_and_decode
from itemgauge.llm.decontamination import find_contamination
from itemgauge.llm.language import fit_languages, identify_languages
from itemgauge.llm.license_templates import BASE_PHRASES
from itemgauge.llm.licenses import WORD_PATTERN, scan_licenses
from itemgauge.llm.near_duplicates import find_near_duplicates
from itemgauge.llm.passages import remove_repeated_passages
from itemgauge.llm.secret_examples import generate_synthetic_findings
from itemgauge.llm.secret_scan import fit_secret_filter, scan_secrets
from itemgauge.llm.token_counts import count_tokens
from itemgauge.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from itemgauge.sources.tables import read_table

CONTEXT_TOKENS = 1024

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = f"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{WORD_PATTERN}')"


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret locations and masked text. Secret values are never returned."""
    model = fit_secret_filter(generate_synthetic_findings(spark))
    scanned = scan_secrets(_read_documents(spark, data_dir), model, path="source")

    def to_span(candidate: Column) -> Column:
        length = F.length(candidate.value).alias("length")
        return F.struct(
            candidate.start.alias("start"), length, candidate.score.alias("score")
        )

    secrets = F.transform(
        F.filter("candidates", lambda candidate: candidate.is_secret), to_span
    )
    return scanned.select(
        "doc_id",
        F.size("candidates").cast("long").alias("n_candidates"),
        F.size(secrets).cast("long").alias("n_secrets"),
        secrets.alias("secrets"),
        F.col("text").alias("masked_text"),
    )


LICENSE_PHRASES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts),
ahead AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) || ' ' AS words_ahead
    FROM places),
found AS (
    SELECT doc_id, place, label
    FROM ahead JOIN (VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'),
        ('cc by ', 'cc-by'), ('mit license ', 'mit')) AS phrases(phrase, label)
    ON starts_with(words_ahead, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with separate columns for the four base phrases.

    ``score`` is the highest coverage of any template, or 0 if none matches.
    """

    def join_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans.label)), ",")

    spans = F.col("spans")
    base_spans = F.filter(spans, lambda span: span.template < len(BASE_PHRASES))
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans.start).alias("first_word"),
        F.array_max(base_spans.start).alias("last_word"),
        join_labels(base_spans).alias("base_labels"),
        join_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans.coverage), F.lit(0.0)).alias("score"),
        spans,
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_WORDS_SQL} AS words,
        least(len(words), 10) AS width
    FROM benchmark),
windows AS (
    SELECT item_id, unnest([
        array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)
    ]) AS phrase
    FROM items WHERE width > 0),
runs AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start, unnest([
        array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)
    ]) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM items) ON width BETWEEN 1 AND len(words)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM runs JOIN windows USING (phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, the matched items and the longest match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    longest_match = F.coalesce(F.array_max("matches.length"), F.lit(0))
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        longest_match.alias("longest_match"),
        "matches",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the ``labels`` table, holding out one of five folds."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return fit_toxicity(_read_documents(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )


REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 49)) AS start, unnest([
        md5(array_to_string(words[i + 1 : i + 50], ' ')) FOR i IN range(len(words) - 49)
    ]) AS phrase
    FROM texts),
shared AS (
    SELECT phrase, min(doc_id) AS first_id FROM windows
    GROUP BY phrase HAVING first_id < max(doc_id)),
covered AS (
    SELECT doc_id, doc_id > first_id AS is_copy, unnest(range(start, start + 50)) AS place
    FROM windows JOIN shared USING (phrase))
SELECT doc_id, n_words, count(place) > 0 AS has_repeat, count(DISTINCT place) AS n_repeated,
    count(DISTINCT place) FILTER (is_copy) AS n_removed
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id, n_words
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shared passages of at least 50 words, and each text with later copies removed."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        (F.col("n_repeated") > 0).alias("has_repeat"),
        "n_repeated",
        "n_removed",
        "repeated",
        "removed",
        "text",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(_read_documents(spark, data_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the decoded text."""
    # to_json serializes the ids into a single buffer; a cast would allocate a string per id.
    serialized_ids = F.substring_index(
        F.substr(F.to_json("token_ids"), F.lit(2)), "]", 1
    )
    return encode_and_decode(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three of four folds and holding out the other."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 75 * (x.n_shingles + y.n_shingles - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, *, of: int) -> Column:
    """Test fold membership by the id's CRC32, which other tools can reproduce. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
