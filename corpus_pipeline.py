"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All
stages except the last preserve their input columns, regardless of name. Null and empty texts pass
every stage and produce no tokens, rows with the same id and text are deduplicated, and empty input
produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.llm.bpe import encode_and_decode
from itemgauge.llm.decontamination import drop_contaminated
from itemgauge.llm.near_duplicates import drop_near_duplicates
from itemgauge.llm.queries import toxicity_model
from itemgauge.llm.secret_examples import generate_synthetic_findings
from itemgauge.llm.secret_scan import MASK, fit_secret_filter, mask_secrets
from itemgauge.llm.toxicity import drop_toxic
from itemgauge.scratch import materialize_result, release
from itemgauge.session import build_session
from itemgauge.sources.tables import read_table, write_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the text and update ``n_chars``. No documents are dropped."""
    masked_df = mask_secrets(
        docs, fit_secret_filter(generate_synthetic_findings(spark)), path="source"
    )
    new_length = F.when(F.col("text").contains(MASK), F.length("text"))
    return masked_df.withColumn("n_chars", F.coalesce(new_length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and the SHA-256 of its decoded text."""
    return encode_and_decode(docs).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous_docs = docs
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "source", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the tokens, as Parquet")
    arguments = parser.parse_args()
    write_parquet(run(build_session(), arguments.source), arguments.output)
