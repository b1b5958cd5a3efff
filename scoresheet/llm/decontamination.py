"""Detect benchmark contamination with size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity with it, so no single MinHash
threshold finds it. As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), the items are
therefore partitioned by size, and each partition is searched with its own parameters.

Signatures are bottom-k MinHash: a set's k smallest shingle hashes. An item and a document form a
candidate pair if their signatures share a value. An item's signature is long enough to include at
least one shared shingle. A document's signature is sized to do the same for the partition's
smallest qualifying overlap, so it grows with document size and shrinks with item size.
Candidates are verified by computing exact containment against all of the document's shingles.

Only built-in Spark functions are used. Shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.llm.tables import (
    stashed_column_name,
    restore_columns,
    load_table,
    stash_columns,
    sanitize_text,
)
from scoresheet.operators.lookup import join_lookup
from scoresheet.operators.projection import with_columns_no_pushdown
from scoresheet.sources.storage import materialize_with_metrics


@dataclass(frozen=True)
class ContainmentSearch:
    """Search parameters for flagging documents with at least ``min_percent`` of an item's shingles.

    The item and document signatures each have a false negative rate of at most
    ``miss_probability``.
    """

    shingle_words: int = 5
    min_percent: int = 75
    miss_probability: float = 1e-6

    def with_shingles(self, df: DataFrame, text: Column) -> DataFrame:
        """Add a ``shingles`` column with the text's distinct shingle hashes in ascending order."""
        words = F.array_remove(
            F.split(F.lower(sanitize_text(text)), r"[^\p{L}\p{N}\p{M}]+"), ""
        )
        n_words = F.size("words")
        width = self.shingle_words
        hashes = F.transform(
            F.sequence(F.lit(0), F.greatest(n_words - width, F.lit(0))),
            lambda start: F.xxhash64(
                *(F.get("words", start + offset) for offset in range(width))
            ),
        )
        shingles = F.when(
            n_words > 0, F.sort_array(F.array_distinct(hashes))
        ).otherwise(F.array())
        tokenized_df = with_columns_no_pushdown(df, words=words)
        return with_columns_no_pushdown(tokenized_df, shingles=shingles).drop("words")

    @property
    def item_signature_length(self) -> int:
        """Number of hashes an item signature needs to meet ``miss_probability``.

        Each hash is absent from a contaminated document with probability ``1 - containment``.
        """
        p_absent = 1 - self.min_percent / 100
        return (
            math.ceil(math.log(self.miss_probability) / math.log(p_absent))
            if p_absent
            else 1
        )

    def document_share(self, partition: Column) -> Column:
        """Return the fraction of a document's hashes in its signature for an item partition."""
        min_overlap = F.ceil(F.pow(F.lit(2), partition) * self.min_percent / 100)
        return 1 - F.pow(F.lit(self.miss_probability), 1 / min_overlap)


def _candidates(
    docs: DataFrame, benchmark: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Return each candidate text's hash ``key`` and the benchmark ``items`` it may contain."""
    n_shingles = F.size("shingles")
    items_df = search.with_shingles(benchmark.select("item_id", "text"), F.col("text"))
    items_df = (
        items_df.filter(n_shingles > 0)
        .groupBy("shingles")
        .agg(F.min("item_id").alias("item_id"), F.count("*").alias("copies"))
        .withColumn("share", search.document_share(F.floor(F.log2(n_shingles))))
        .withColumn("item", F.monotonically_increasing_id())
    )
    items_df, metrics = materialize_with_metrics(
        items_df, share=F.zeroifnull(F.max("share"))
    )
    index_df = items_df.select(
        "item",
        "share",
        F.ceil(n_shingles * (search.min_percent / 100) - 1e-9).alias("needed"),
        F.explode(F.slice("shingles", 1, search.item_signature_length)).alias("value"),
    )

    signature = F.slice(
        "shingles", 1, F.ceil(n_shingles * metrics["share"]).cast("int")
    )
    keyed_df = docs.select("text", F.xxhash64("text").alias("key"))
    probes_df = search.with_shingles(keyed_df, F.col("text"))
    probes_df = probes_df.select(
        "key", n_shingles.alias("size"), signature.alias("signature")
    ).select("key", "size", F.posexplode("signature").alias("place", "value"))
    pairs_df = (
        join_lookup(probes_df, index_df, "value", "inner")
        .filter(F.col("place") < F.col("share") * F.col("size"))
        .filter(F.col("size") >= F.col("needed"))
        .select("key", "item")
        .distinct()
    )
    candidate_items = F.collect_list(F.struct("item_id", "copies", "shingles")).alias(
        "items"
    )
    return (
        join_lookup(pairs_df, items_df, "item", "inner")
        .groupBy("key")
        .agg(candidate_items)
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Stash the input columns and add verified ``leaks``, sorted by descending containment."""
    text = F.col(stashed_column_name(docs, "text"))
    df = stash_columns(docs, key=F.xxhash64("text"))
    df = join_lookup(df, _candidates(docs, benchmark, search), "key")
    df = search.with_shingles(df, F.when(F.col("items").isNotNull(), text))

    def score_candidate(item: Column) -> Column:
        overlap = F.size(F.array_intersect("shingles", item["shingles"]))
        return F.struct(
            (overlap / F.size(item["shingles"])).alias("containment"),
            item["item_id"].alias("item_id"),
            item["copies"].alias("copies"),
        )

    leaks = F.filter(
        F.transform("items", score_candidate),
        lambda leak: leak["containment"] >= search.min_percent / 100,
    )
    leaks = F.coalesce(F.sort_array(leaks, asc=False), F.array())
    return with_columns_no_pushdown(df, leaks=leaks)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) contained in each document.

    Text is tokenized into lowercase alphanumeric words, so punctuation and formatting do not
    affect matching. Returns one row per input row with ``doc_id``, ``contaminated`` and ``leaks``,
    which lists each matched item's ``containment`` and ``item_id``. Items with identical shingles
    are deduplicated, keeping the smallest id and recording their count in ``copies``.

    Documents and items with null text or no words never match, and long texts are not truncated.
    A text shorter than the shingle width forms a single shingle, so such an item matches only a
    document with exactly the same word sequence. Null ids are preserved, and duplicate rows are
    each checked using their own text. An empty benchmark yields no leaks, and empty input yields
    empty output. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    doc_id = F.col(stashed_column_name(docs, "doc_id"))
    is_contaminated = F.size("leaks") > 0
    return _with_leaks(docs, benchmark, search).select(
        doc_id.alias("doc_id"), is_contaminated.alias("contaminated"), "leaks"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` flags, preserving all input columns."""
    return restore_columns(
        _with_leaks(docs, benchmark, search).filter(F.size("leaks") == 0), docs
    )


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 75% of a benchmark item's five-word shingles."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.zeroifnull(F.array_max("leaks.containment")).alias("containment"),
        F.array_join(F.sort_array("leaks.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )
