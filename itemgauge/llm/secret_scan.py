"""Finding and masking leaked credentials, in built-in functions only.

A generous pattern proposes candidates: assigned values, long runs of letters and digits, and
private key blocks. Most are harmless, so a random forest, trained from labelled findings, votes on
each. The fitted trees become a column expression. Scanning is thus one projection, with no shuffle
and no Python in the tasks.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemgauge.llm.documents import sanitize_text
from itemgauge.llm.expressions import evaluate_once, running_totals
from itemgauge.llm.secret_features import DICTIONARY, ISSUER_PREFIXES, features
from itemgauge.scratch import checkpoint

MASK = "[SECRET]"
CONTEXT_CHARACTERS = 48

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
# Printable ASCII without quotes, round or angle brackets, commas and semicolons.
_VALUE_CHAR = r"[!#-&*+\--:=?-~]"
_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)"
)
_ASSIGNED_VALUE = rf"""(?<=[:=][ \t]{{0,2}}["']?)(?!//){_VALUE_CHAR}++"""
_ISSUED_OR_MIXED = (
    rf"(?={'|'.join(ISSUER_PREFIXES)}|(?={_TOKEN_CHAR}*?[0-9]){_TOKEN_CHAR}*?[A-Za-z])"
)
_PADDING = rf"""(?:={{1,2}}+(?!["']?{_VALUE_CHAR}))?"""
_DOTTED_PARTS = rf"(?:\.{_TOKEN_CHAR}{{16,}}+){{0,2}}"
_LONG_TOKEN = (
    f"(?={_TOKEN_CHAR}{{16}}){_ISSUED_OR_MIXED}{_TOKEN_CHAR}++{_DOTTED_PARTS}{_PADDING}"
)
CANDIDATE_PATTERN = f"(?<!{_TOKEN_CHAR})(?={_VALUE_CHAR}{{8}})(?:{_KEY_BLOCK}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"

_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class SecretFilter:
    """A forest: per tree, SQL that gives 0 or 1 for the array ``features``; and its dictionary."""

    trees: Sequence[str]
    dictionary: Sequence[str]


def fit_secret_filter(
    findings: DataFrame,
    *,
    dictionary: Sequence[str] = DICTIONARY,
    trees: int = 25,
    depth: int = 8,
    seed: int = 42,
) -> SecretFilter:
    """Train on all ``findings``: ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    ``scan_secrets`` reports candidates with the first three, so reviewed ones can be fed back.
    Findings without a label are skipped, and other nulls are empty text. Raises ``ValueError``
    unless there are findings of both kinds.
    """
    described = features(
        *map(sanitize_text, ("value", "before", "after", "path")), dictionary
    )
    label = F.col("is_secret").cast("boolean").cast("double").alias("label")
    labelled = findings.filter(F.col("is_secret").isNotNull())
    cases = checkpoint(
        labelled.select(array_to_vector(described).alias("features"), label)
    )
    if cases.agg(F.max("label") - F.min("label")).first()[0] != 1:
        raise ValueError("the findings must include both secrets and false positives")
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=4,
        seed=seed,
    ).fit(cases)
    descriptions = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretFilter(tuple(map(_tree_to_sql, descriptions)), tuple(dictionary))


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    *,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """For every row: ``doc_id``, its ``candidates``, and its ``text`` with the secrets masked.

    ``path`` names a column that says where the document came from. A candidate has its ``start`` in
    characters from 0, its ``value``, the text ``before`` and ``after`` it, the ``score``, which is
    the share of trees that vote for it, and ``is_secret``, true from ``threshold`` on.

    A null text stays null and, like an empty one, has no candidates; a null path is empty. A long
    text is scanned whole. Null ids and repeated rows are scanned like any row, other columns are
    ignored, and no rows give no rows.
    """
    return _score_candidates(docs, model, path, threshold).select(
        "row.doc_id", "candidates", "text"
    )


def mask_secrets(
    docs: DataFrame,
    model: SecretFilter,
    *,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """All rows and columns of ``docs``, with ``text`` as ``scan_secrets`` masks it."""
    scanned = _score_candidates(docs, model, path, threshold)
    return scanned.withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    ).select("row.*")


def _tree_to_sql(lines: Iterator[str]) -> str:
    """One subtree of a tree's description, which lists its nodes in preorder."""
    line = next(lines)
    if not (split := _TREE_SPLIT_PATTERN.search(line)):
        return str(int(float(line.rpartition(" ")[2])))
    below = _tree_to_sql(lines)
    _ = next(lines)
    above = _tree_to_sql(lines)
    return f"if(features[{split[1]}] <= {split[2]}D, {below}, {above})"


def _score_candidates(
    docs: DataFrame, model: SecretFilter, path: str | None, threshold: float
) -> DataFrame:
    def cut(text: Column) -> Column:
        """The candidates, and the gaps around them, which together spell the text."""

        def with_gaps(values: Column) -> Column:
            gaps = F.when(
                F.size(values) > 0, F.split(text, CANDIDATE_PATTERN)
            ).otherwise(F.array(text))
            return F.struct(values.alias("values"), gaps.alias("gaps"))

        return evaluate_once(
            F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), with_gaps
        )

    def locate(pieces: Column) -> Column:
        values, gaps = pieces["values"], pieces.gaps

        def candidate(number: Column, passed: Column) -> Column:
            return F.struct(
                (passed[number] + F.length(gaps[number])).alias("start"),
                values[number].alias("value"),
                F.right(gaps[number], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[number + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        steps = F.transform(
            values, lambda value, no: F.length(gaps[no]) + F.length(value)
        )
        return evaluate_once(
            running_totals(steps),
            lambda passed: F.transform(
                values, lambda _, number: candidate(number, passed)
            ),
        )

    def describe(found: Column) -> Column:
        return features(
            found.value, found.before, found.after, F.col("path"), model.dictionary
        )

    def judge(found: Column, score: Column) -> Column:
        return found.withField("score", score).withField(
            "is_secret", score >= threshold
        )

    def rewrite(gap: Column, found: Column) -> Column:
        return F.concat_ws(
            "", gap, F.when(found.is_secret, MASK).otherwise(found.value)
        )

    votes = " + ".join(model.trees)
    scores = F.expr(f"transform(described, features -> ({votes}) / {len(model.trees)})")
    masked = F.array_join(F.zip_with("pieces.gaps", "candidates", rewrite), "")
    rows = docs.select(
        F.struct("*").alias("row"),
        sanitize_text(path or F.lit("")).alias("path"),
        evaluate_once(sanitize_text(), cut).alias("pieces"),
    )
    return (
        rows.withColumn("found", evaluate_once(F.col("pieces"), locate))
        .withColumn("described", F.transform("found", describe))
        .withColumn("candidates", F.zip_with("found", scores, judge))
        .withColumn("text", F.when(F.col("row.text").isNotNull(), masked))
    )
