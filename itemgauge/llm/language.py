"""Language identification with a string kernel.

Two texts are the more alike the more character n-grams, of all sizes from one to four, occur in
both: the blended-spectrum presence kernel, scaled so that a text's likeness to itself is 1. A text
is described by its kernel values against a few landmark texts (the Nyström method), and a kernel
ridge regression per language tells that language from the rest. Tasks sum the regression's normal
equations, and score a batch of texts with two matrix products.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemgauge.llm.arrays import is_run_start, offsets_to_segment_ids, to_lists
from itemgauge.llm.documents import (
    Columns,
    iter_chunks,
    map_batches,
    map_column,
    sanitize_text,
    select_texts,
)
from itemgauge.llm.words import hash_char_ngrams
from itemgauge.llm.workers import cache_per_worker
from itemgauge.scratch import materialize, temporary_tables

UNDETERMINED = "und"
NGRAM_SIZES = range(1, 5)
HASH_BITS = 18

_LETTER = r"\p{L}"
_CHUNK_BYTES = 1 << 19
_CELLS_PER_PRODUCT = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """The languages, each landmark's n-grams, and a coefficient per landmark and language."""

    languages: Sequence[str]
    landmarks: Sequence[np.ndarray]
    coefficients: np.ndarray


@temporary_tables()
def fit_languages(
    labelled: DataFrame,
    *,
    landmarks: int = 128,
    examples_per_language: int = 4000,
    ridge: float = 0.01,
) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``.

    A language with more rows than ``examples_per_language`` is thinned to about that many, by the
    hash of the text. The ``landmarks`` are shared evenly; there must be one for each language.

    Rows without a language or without a letter teach nothing, repeated rows count once, and other
    columns are ignored. A model that has learned nothing calls every text undetermined.
    """
    rows = labelled.select(
        sanitize_text().alias("text"), F.col("lang").cast("string")
    ).dropna()
    sizes = dict(rows.groupBy("lang").count().limit(landmarks + 1).collect())
    if len(sizes) > landmarks:
        raise ValueError(f"{landmarks} landmarks are too few to give each language one")
    names = sorted(sizes)
    number = (
        F.array_position(F.lit(names).cast("array<string>"), F.col("lang")).cast("int")
        - 1
    )
    shares = F.lit([examples_per_language / sizes[name] for name in names]).cast(
        "array<double>"
    )
    lot = F.xxhash64("text") / 2.0**64 + 0.5
    drawn = rows.filter((lot <= F.get(shares, number)) & F.col("text").rlike(_LETTER))
    examples = materialize(drawn.select("text", number.alias("language")).distinct())

    chosen = _choose_landmarks(examples, landmarks // max(len(names), 1))
    if not chosen:
        return LanguageModel([], [], np.zeros((0, 0)))
    products = _normal_equations(examples, chosen, len(names))
    gram = products[:, : len(chosen)]
    targets = products[:, len(chosen) :]

    # In the basis that whitens the landmarks' own kernel matrix, this is plain ridge regression.
    values, vectors = np.linalg.eigh(_Kernel(chosen).among_landmarks())
    solid = values > 1e-8 * values[-1]
    basis = vectors[:, solid] / np.sqrt(values[solid])
    system = basis.T @ gram @ basis + ridge * np.eye(basis.shape[1])
    coefficients = basis @ np.linalg.solve(system, basis.T @ targets)
    learned = np.flatnonzero(targets.any(axis=0))
    return LanguageModel(
        [names[no] for no in learned], chosen, coefficients[:, learned]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row, from its whole text alone.

    The score is the winner's share of all positive responses; a tie goes to the first language by
    name. A text that is null or has no letter is ``und`` with score 0. Null ids and repeated rows
    are treated like any row, other columns are ignored, and no rows give no rows.
    """
    if not model.languages:
        undetermined = F.lit(UNDETERMINED).alias("lang_pred")
        return docs.select("doc_id", undetermined, F.lit(0.0).alias("score"))
    kernel = cache_per_worker(docs.sparkSession, _Kernel, model.landmarks)
    languages = np.array(model.languages)
    coefficients = model.coefficients

    def predict(chunk: pa.Array) -> Columns:
        responses = kernel().against_landmarks(chunk) @ coefficients
        positive = np.maximum(responses, 1e-12)
        return languages[responses.argmax(axis=1)], positive.max(axis=1) / positive.sum(
            axis=1
        )

    rows = select_texts(docs).withColumn("readable", F.col("text").rlike(_LETTER))
    scored = map_column(
        rows, predict, "best string, share double", chunk_size=_CHUNK_BYTES
    )
    return scored.select(
        "doc_id",
        F.when(F.col("readable"), F.col("best"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("readable"), F.round("share", 6)).otherwise(0.0).alias("score"),
    )


def _extract_ngrams(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of each text, and their offsets."""
    by_size = hash_char_ngrams(chunk, NGRAM_SIZES, HASH_BITS)
    keys = np.concatenate([text << HASH_BITS | gram for text, gram in by_size])
    keys.sort()
    keys = keys[np.flatnonzero(is_run_start(keys))]
    offsets = np.searchsorted(
        keys, np.arange(len(chunk) + 1, dtype=np.uint32) << HASH_BITS
    )
    return keys & ((1 << HASH_BITS) - 1), offsets


class _Kernel:
    """The landmarks as a 0/1 matrix with a row for each n-gram that any of them has."""

    def __init__(self, landmarks: Sequence[np.ndarray]):
        grams = np.unique(np.concatenate(landmarks))
        self._row_of = np.full(1 << HASH_BITS, len(grams), np.int32)
        self._row_of[grams] = np.arange(len(grams))
        self._matrix = np.zeros((len(grams) + 1, len(landmarks)), np.float32)
        for column, landmark in enumerate(landmarks):
            self._matrix[self._row_of[landmark], column] = 1
        self._norms = np.sqrt([len(landmark) for landmark in landmarks])
        texts_per_product = max(_CELLS_PER_PRODUCT // len(self._matrix), 1)
        self._presence = np.empty((texts_per_product, len(self._matrix)), np.float32)

    def among_landmarks(self) -> np.ndarray:
        return self._matrix.T @ self._matrix / np.outer(self._norms, self._norms)

    def against_landmarks(self, chunk: pa.Array) -> np.ndarray:
        grams, offsets = _extract_ngrams(chunk)
        step, shared = len(self._presence), []
        for first in range(0, len(chunk), step):
            bounds = offsets[first : first + step + 1]
            presence = self._presence[: len(bounds) - 1]
            presence.fill(0)
            rows = self._row_of.take(grams[bounds[0] : bounds[-1]])
            presence.ravel()[
                offsets_to_segment_ids(bounds) * len(self._matrix) + rows
            ] = 1
            shared.append(presence @ self._matrix)
        return np.concatenate(shared) / np.outer(np.sqrt(np.diff(offsets)), self._norms)


def _choose_landmarks(examples: DataFrame, per_language: int) -> list[np.ndarray]:
    place = F.row_number().over(
        Window.partitionBy("language").orderBy(F.xxhash64("text"))
    )
    chosen = examples.withColumn("place", place).filter(F.col("place") <= per_language)
    spectra = map_column(
        chosen, lambda chunk: [to_lists(*_extract_ngrams(chunk))], "grams array<int>"
    )
    table = spectra.toArrow().sort_by(
        [("language", "ascending"), ("place", "ascending")]
    )
    return list(table["grams"].to_numpy())


def _normal_equations(
    examples: DataFrame, landmarks: Sequence[np.ndarray], languages: int
) -> np.ndarray:
    """``K'K`` and ``K'Y`` side by side: K holds kernel values, Y one 0/1 column per language."""
    kernel = cache_per_worker(examples.sparkSession, _Kernel, landmarks)
    shape = (len(landmarks), len(landmarks) + languages)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(shape)
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            values = kernel().against_landmarks(chunk["text"])
            sums += values.T @ np.hstack(
                (values, np.eye(languages)[chunk["language"].to_numpy()])
            )
        yield np.arange(sums.size), sums.ravel()

    tasks = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    partial = map_batches(tasks, sum_products, "cell int, value double")
    cells = (
        partial.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return cells["value"].to_numpy().reshape(shape)
