"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenise.

Each stage consumes the output of the previous one, and all but the last preserve the input
columns, including any extra ones. Every stage processes the full text, treats null text as
empty, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.llm import (
    decontamination,
    near_duplicates,
    secret_scan,
    sentence_pieces,
    toxicity,
)
from scoresheet.llm.secret_examples import generate_example_findings
from scoresheet.llm.tables import load_table
from scoresheet.sources.storage import job_folder, write_table

# The JVM and its Python workers each buffer several Arrow batches and do not release that memory.
ARROW_BATCH_BYTES = 4 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the whole session, because stages are evaluated lazily."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all toxic documents.

    Rows are classified independently. Empty texts are kept; with no labels, all rows are kept.
    """
    _limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(
        docs, toxicity.fit_chain(docs, load_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Rows with the same id are deduplicated. Empty texts and rows with a null id are not clustered.
    """
    _limit_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Rows are checked independently. Empty texts are kept; with no items, all rows are kept.
    """
    return decontamination.drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``. No rows are dropped."""
    redacted = secret_scan.redact_secrets(
        docs, secret_scan.Forest.fit(generate_example_findings(spark))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and flag whether the round trip is lossless.

    Returns one row per input row. Empty text encodes to just the end-of-sequence id.
    """
    _limit_arrow_batch_size(spark)
    return sentence_pieces.encode(docs, round_trip=True).select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's result is written as Parquet and read back from a subfolder named after the stage,
    under ``output`` or a new folder on shared storage. Existing results are never overwritten.
    """
    output_dir = job_folder(spark, output, "corpus_pipeline")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, docs, sf_dir), f"{output_dir}/{name}", replace=False
        )
    return docs
