"""Corpus table schemas and loaders, and shared helpers for reading document ids and text."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Represents a null id in NumPy arrays and binary files, and sorts after every other id.
NULL_ID_SENTINEL = 2**63 - 1


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_query(name: str) -> str:
    """Load ``sql/<name>.sql``, the brute-force DuckDB query for a job's expected result."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and ``text`` with nulls filled, plus any ``extra_cols``.

    Other columns are dropped to avoid name collisions with an operator's own columns.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return docs.select(
        doc_id.alias("doc_id"), sanitize_text().alias("text"), *extra_cols
    )


def restore_null_ids(df: DataFrame) -> DataFrame:
    """Convert the sentinel ids set by ``select_id_and_text`` back to null."""
    return df.withColumn("doc_id", F.nullif("doc_id", F.lit(NULL_ID_SENTINEL)))


def _stashed_column_names(docs: DataFrame) -> list[str]:
    return [f"_aside{index}" for index in range(len(docs.columns))]


def stashed_column_name(docs: DataFrame, name: str) -> str:
    """Return the temporary name that ``stash_columns`` assigns to a column of ``docs``."""
    return _stashed_column_names(docs)[docs.columns.index(name)]


def stash_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add working ``columns`` and give the existing ones temporary names to avoid collisions."""
    return docs.select("*", *columns.values()).toDF(
        *_stashed_column_names(docs), *columns
    )


def restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Select only the ``docs`` columns renamed by ``stash_columns`` and restore their names."""
    return df.select(*_stashed_column_names(docs)).toDF(*docs.columns)
