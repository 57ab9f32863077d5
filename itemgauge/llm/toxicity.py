"""A toxicity classifier using character n-grams scaled by naive Bayes log-count ratios.

Each n-gram yields two binary features: whether it occurs in at least one word of the text, and in
at least two. The second distinguishes abuse from a harmless word that happens to share a stem.
Each feature is scaled by the log ratio of its frequency in toxic and clean texts, and a regularized
logistic regression is fitted to the scaled features (Wang and Manning, 2012). Features that naive
Bayes finds informative are therefore penalized less. Feature counting and scoring run on Spark.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.llm.arrays import (
    distinct_pairs,
    from_strings,
    sizes_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    to_binaries,
)
from itemgauge.llm.documents import (
    Columns,
    iter_chunks,
    filter_texts,
    map_batches,
    map_column,
    select_texts,
)
from itemgauge.llm.words import ALPHANUMERIC_RULE, hash_char_ngrams, split_words
from itemgauge.llm.workers import cache_per_worker
from itemgauge.scratch import materialize, temporary_tables

NGRAM_SIZES = range(3, 13)
HASH_BITS = 22
# A feature id is twice the n-gram hash, plus one for the "at least two words" variant.
NUM_FEATURES = 2 << HASH_BITS

# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_CHI2_THRESHOLD = 10.83
_MAX_SWEEPS = 60
_SWEEPS_PER_SEARCH = 3
_NEW_FEATURES_PER_SWEEP = 256
# Counting keeps all of a chunk's n-grams in memory, about three per input byte.
_COUNT_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Feature ids, their weights (premultiplied by the log-count ratios) and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


@temporary_tables()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    max_features: int = 8192,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a classifier on ``docs`` joined by ``doc_id`` to the 0/1 ``toxic`` column of ``labels``.

    Uses at most ``max_examples`` labelled ids, sampled by hash, and the ``max_features`` most
    discriminative features. The regression collects one bit per example and feature to the driver,
    at most 31 MB by default. ``penalty`` is the strength of both the L1 and L2 terms.

    Rows with a null id or label are skipped, and null text is treated as empty. Texts are
    deduplicated, and conflicting labels for an id or text resolve to toxic. Extra columns are
    ignored. If either class is missing, the model predicts a constant score, which is below 0.5
    unless all examples were toxic.
    """
    examples_df = materialize(_select_training_examples(docs, labels, max_examples))
    examples_df = examples_df.coalesce(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    n_toxic, n_total = examples_df.agg(F.count_if("toxic"), F.count("*")).first()
    prior_log_odds = float(np.log((n_toxic + 0.5) / (n_total - n_toxic + 1)))
    if n_toxic in (0, n_total):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), prior_log_odds)

    features, ratios = _log_count_ratios(
        examples_df, n_toxic, n_total - n_toxic, max_features
    )

    def pack_features(chunk: pa.Array) -> Columns:
        has_feature = np.zeros((len(chunk), len(features)), bool)
        has_feature[_extract_features(chunk, _build_feature_index(features))] = True
        feature_bits = np.packbits(has_feature, axis=1)
        return [
            to_binaries(
                feature_bits.ravel(), np.arange(len(chunk) + 1) * feature_bits.shape[1]
            )
        ]

    train_table = (
        map_column(examples_df, pack_features, "bits binary").toArrow().sort_by("order")
    )
    feature_bits = (
        from_strings(train_table["bits"].combine_chunks())[0]
        .reshape(n_total, -1)
        .T.copy()
    )
    weights, bias = _fit_logistic_regression(
        feature_bits, train_table["toxic"].to_numpy(), ratios, prior_log_odds, penalty
    )
    is_nonzero = weights != 0
    return ToxicityModel(features[is_nonzero], (weights * ratios)[is_nonzero], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is toxic, for every row.

    Null and empty texts score the same as a text with no known n-grams. Null ids and duplicate
    rows are scored like any other row, extra columns are ignored, and empty input produces empty
    output.
    """
    score_chunk = _make_scorer(docs.sparkSession, model)
    return map_column(
        select_texts(docs), lambda chunk: [score_chunk(chunk)], "score double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, with all columns."""
    score_chunk = _make_scorer(docs.sparkSession, model)
    return filter_texts(docs, lambda chunk: score_chunk(chunk) < threshold)


def _make_scorer(
    spark: SparkSession, model: ToxicityModel
) -> Callable[[pa.Array], np.ndarray]:
    get_state = cache_per_worker(
        spark,
        lambda features, *rest: (_build_feature_index(features), *rest),
        *astuple(model),
    )

    def score_chunk(chunk: pa.Array) -> np.ndarray:
        feature_index, weights, bias = get_state()
        text_ids, feature_positions = _extract_features(chunk, feature_index)
        return _sigmoid(
            bias + np.bincount(text_ids, weights[feature_positions], len(chunk))
        )

    return score_chunk


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_df = sampled_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled_df = select_texts(docs).join(F.broadcast(sampled_df), "doc_id")
    deduplicated_df = labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return deduplicated_df.withColumn("order", F.xxhash64("text"))


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Map every possible feature id to its position in ``features``, or -1 if absent."""
    feature_index = np.full(NUM_FEATURES, -1, np.min_scalar_type(-len(features) - 1))
    feature_index[features] = np.arange(len(features))
    return feature_index


def _extract_features(
    chunk: pa.Array, feature_index: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature id) pairs in ``chunk``.

    If ``feature_index`` is given, feature ids are mapped through it and unknown ones are dropped.
    N-grams are computed once per distinct word in the chunk.
    """
    words = split_words(chunk, ALPHANUMERIC_RULE)
    encoded_words = words.spellings().dictionary_encode()
    ngrams_by_size = hash_char_ngrams(encoded_words.dictionary, NGRAM_SIZES, HASH_BITS)
    word_ids, ngrams = map(np.concatenate, zip(*ngrams_by_size, strict=True))
    if feature_index is not None:
        once_positions, twice_positions = (
            feature_index.reshape(-1, 2).take(ngrams, axis=0).T
        )
        known_idx = np.flatnonzero(np.maximum(once_positions, twice_positions) >= 0)
        word_ids = word_ids[known_idx]
        ngrams = ngrams[known_idx]
    word_ids, ngrams = distinct_pairs(word_ids, ngrams)
    ngram_counts = np.bincount(word_ids, minlength=len(encoded_words.dictionary))

    text_word_ids = encoded_words.indices.to_numpy()
    has_ngrams = ngram_counts[text_word_ids] > 0
    text_ids, text_word_ids, _ = _keep_first_two_occurrences(
        offsets_to_segment_ids(words.offsets)[has_ngrams], text_word_ids[has_ngrams]
    )
    ngram_idx = concat_ranges(
        sizes_to_offsets(ngram_counts)[text_word_ids], ngram_counts[text_word_ids]
    )
    text_ids, ngrams, is_second = _keep_first_two_occurrences(
        np.repeat(text_ids, ngram_counts[text_word_ids]), ngrams[ngram_idx]
    )
    feature_ids = 2 * ngrams + is_second
    if feature_index is None:
        return text_ids, feature_ids
    positions = feature_index[feature_ids]
    return text_ids[positions >= 0], positions[positions >= 0]


def _keep_first_two_occurrences(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort the pairs, keep at most two occurrences of each, and flag the second occurrences."""
    packed = left.astype(np.int64) << 32 | right
    packed.sort()
    is_first = is_run_start(packed)
    keep_idx = np.flatnonzero(is_first | np.roll(is_first, 1))
    return packed[keep_idx] >> 32, packed[keep_idx] & 0xFFFFFFFF, ~is_first[keep_idx]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each feature's document frequency in the clean and toxic texts of one partition."""
    counts = np.zeros(2 * NUM_FEATURES, np.int32)
    for chunk in iter_chunks(batches, size=_COUNT_CHUNK_BYTES):
        text_ids, feature_ids = _extract_features(chunk["text"])
        toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        np.add.at(counts, 2 * feature_ids + toxic[text_ids], np.int32(1))
    clean, toxic = counts[0::2], counts[1::2]
    for observed_ids in np.array_split(np.flatnonzero(clean | toxic), 16):
        yield observed_ids, clean[observed_ids], toxic[observed_ids]


def _log_count_ratios(
    examples_df: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the most significant features by G-test and return their ids and log-count ratios."""
    partial_counts_df = map_batches(
        examples_df, _count_features, "feature int, clean int, toxic int"
    )
    counts_df = (
        partial_counts_df.groupBy("feature")
        .sum("clean", "toxic")
        .toDF(*partial_counts_df.columns)
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    g_statistic = sum(
        g_test_term(observed, class_size * pooled_rate)
        + g_test_term(class_size - observed, class_size * (1 - pooled_rate))
        for observed, class_size in ((toxic, n_toxic), (clean, n_clean))
    )
    # Additive smoothing: one pseudocount, split in proportion to class size, keeps the ratio finite.
    smoothing = 1 / (n_toxic + n_clean)
    ratio = F.log((toxic / n_toxic + smoothing) / (clean / n_clean + smoothing))
    ranked_df = counts_df.filter(g_statistic >= _CHI2_THRESHOLD).orderBy(
        g_statistic.desc(), "feature"
    )
    top_features_df = ranked_df.limit(max_features).select(
        "feature", ratio.alias("ratio")
    )
    table = top_features_df.toArrow().sort_by("feature")
    return table["feature"].to_numpy(), table["ratio"].to_numpy()


def _fit_logistic_regression(
    feature_bits: np.ndarray,
    is_toxic: np.ndarray,
    ratios: np.ndarray,
    bias: float,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression by coordinate descent.

    Each row of ``feature_bits`` packs eight features. A sweep updates the active set (the nonzero
    weights) and the features that would gain most from entering it. Steps are clipped so that no
    margin changes by more than one, which keeps Newton's method from overshooting.
    """
    weights = np.zeros(len(ratios))
    margins = np.full(len(is_toxic), bias)
    for sweep in range(_MAX_SWEEPS):
        if sweep % _SWEEPS_PER_SEARCH == 0:
            gradients = _feature_totals(feature_bits, _sigmoid(margins) - is_toxic)[
                : len(ratios)
            ]
            gains = np.abs(ratios * gradients) - penalty
            candidates = np.argsort(-gains, kind="stable")[:_NEW_FEATURES_PER_SWEEP]
        for feature_idx in (
            *candidates[gains[candidates] > 0],
            *np.flatnonzero(weights),
        ):
            rows = np.flatnonzero(
                feature_bits[feature_idx >> 3] & np.uint8(128 >> (feature_idx & 7)) > 0
            )
            ratio = ratios[feature_idx]
            weight = weights[feature_idx]
            gradient, hessian = _log_loss_derivatives(margins[rows], is_toxic[rows])
            linear_term = hessian * ratio**2 * weight - gradient * ratio
            target_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - penalty, 0)
                / (hessian * ratio**2 + penalty)
            )
            step = (target_weight - weight) / max(
                1, abs((target_weight - weight) * ratio)
            )
            weights[feature_idx] += step
            margins[rows] += step * ratio
        gradient, hessian = _log_loss_derivatives(margins, is_toxic)
        step = -gradient / max(hessian, abs(gradient), 1e-9)
        bias, margins = bias + step, margins + step
    return weights, float(bias)


def _feature_totals(feature_bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each feature, sum ``values`` over the examples that contain it."""
    totals_by_byte = np.array(
        [np.bincount(row, values, 256) for row in feature_bits]
    ).reshape(-1, 256)
    return (
        totals_by_byte @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    ).ravel()


def _log_loss_derivatives(
    margins: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Return the first and second derivatives of the log loss for a uniform shift in ``margins``."""
    probabilities = _sigmoid(margins)
    return (probabilities - is_toxic).sum(), (probabilities * (1 - probabilities)).sum()


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
