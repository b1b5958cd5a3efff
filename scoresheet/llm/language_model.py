"""Score documents with an n-gram model smoothed by deleted interpolation.

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates
of each order (Jelinek and Mercer, 1980). The weights depend on a *bucket*, defined by the token's
longest context seen in training and the octave (log2 bin) of that context's count. To fit them, a
fraction of the training documents (the *deleted* split) is held out from the counts, and
expectation-maximisation maximises its likelihood under the remaining counts (the *retained*
split). Scoring then uses the counts from all training documents.

All n-grams are counted, with no pruning. Counts stay distributed across the cluster (see
``blocks``), and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.llm.blocks import (
    BLOCK_BYTES,
    Arrays,
    exchange_messages,
    factorize_keys,
    map_blocks,
    pack,
)
from scoresheet.llm.tables import (
    select_id_and_text,
    load_table,
    restore_null_ids,
    sanitize_text,
)
from scoresheet.llm.words import (
    hash_words,
    mix64,
    rebatch,
    run_starts,
    sizes_to_offsets,
)
from scoresheet.sources.storage import materialize_with_metrics

MAX_ORDER = 4

# Dataset splits (the "role" column). Each block holds one split, given by block id % _NUM_SPLITS.
_NUM_SPLITS = 3
_SCORED_ONLY, _RETAINED, _DELETED = range(_NUM_SPLITS)
_START, _END = 1, 2
_OCTAVES = 64
# Estimates are quantized to quarter octaves, which bounds the number of distinct held-out events
# regardless of corpus size. The last level represents an estimate of zero.
_LEVELS_PER_OCTAVE = 4
_ZERO_LEVEL = 255
_WEIGHT_TOLERANCE = 1e-7


@dataclass(frozen=True)
class _CorpusStats:
    """Token and document counts for a set of documents, plus the training vocabulary size."""

    tokens: int
    documents: int
    vocabulary: int


def _make_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-split blocks of document ids, token counts and dictionary-encoded token hashes."""
    for batch in rebatch(batches, block_bytes):
        splits = batch["role"].to_numpy()
        for split in np.unique(splits).tolist():
            docs = batch.filter(splits == split)
            word_hashes, offsets = hash_words(docs["text"])
            tokens = pa.array(
                np.insert(word_hashes, offsets[1:], _END)
            ).dictionary_encode()
            doc_lengths = np.diff(offsets) + 1
            arrays = [
                [split],
                docs["doc_id"],
                doc_lengths,
                tokens.dictionary,
                tokens.indices,
            ]
            row = {"role": split, "tokens": len(tokens), "documents": len(docs)}
            yield pa.RecordBatch.from_pylist(
                [row | {"data": pack(list(map(np.asarray, arrays)))}]
            )


def _ngram_keys(block: Arrays, order: int) -> np.ndarray:
    """Hash the n-gram of length ``order`` ending at each token, padding at document starts."""
    _, _, doc_lengths, hashes, indices = block
    keys = tokens = hashes[indices]
    for _ in range(1, order):
        context_keys = np.roll(keys, 1)
        context_keys[sizes_to_offsets(doc_lengths)[:-1]] = _START
        keys = mix64(context_keys) + tokens
    return keys


def _count_block_ngrams(block: Arrays, order: int) -> Iterator[Arrays]:
    keys = np.sort(_ngram_keys(block, order))
    split = block[0][0]
    starts = np.flatnonzero(run_starts(keys))
    counts = np.diff(starts, append=len(keys)).astype(np.uint32)
    yield keys[starts], counts * (split == _RETAINED), counts * (split == _DELETED)


def _aggregate_ngram_counts(
    keys: np.ndarray, retained: np.ndarray, deleted: np.ndarray
) -> Arrays:
    """Sum n-gram counts across blocks.

    Returns the training counts, the retained counts for deleted blocks, and a mask that selects
    one entry per distinct training n-gram.
    """
    group_ids, unique_indices = factorize_keys(keys)
    retained_counts = np.bincount(group_ids, retained).astype(np.int64)
    train_counts = retained_counts + np.bincount(group_ids, deleted).astype(np.int64)
    distinct_mask = np.zeros(len(keys), bool)
    distinct_mask[unique_indices] = train_counts > 0
    return (
        train_counts[group_ids],
        retained_counts[group_ids] * (deleted > 0),
        distinct_mask,
    )


def _estimate_probabilities(
    block: Arrays, counts_by_order: Sequence[np.ndarray], totals: _CorpusStats
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute each token's bucket and per-order probabilities from counts per distinct n-gram."""
    offsets = sizes_to_offsets(block[2])
    buckets = np.zeros(offsets[-1], np.int16)
    estimates = []
    context_counts = np.full(offsets[-1], totals.tokens)
    for order, counts in enumerate(counts_by_order, 1):
        ngram_counts = counts[factorize_keys(_ngram_keys(block, order))[0]]
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
        octaves = np.frexp(context_counts)[1] if order > 1 else 0
        np.copyto(buckets, order * _OCTAVES + octaves, where=context_counts > 0)
        # Within a document every n-gram is followed by a token, so its count is its context count.
        context_counts = np.roll(ngram_counts, 1)
        context_counts[offsets[:-1]] = totals.documents
    return buckets, estimates


def _count_held_out_events(
    _: int, block: Arrays, *replies: Arrays, totals: _CorpusStats
) -> dict:
    """Count each combination of bucket and quantized estimates in a block of the deleted split."""
    buckets, estimates = _estimate_probabilities(
        block, [reply[1] for reply in replies], totals
    )
    events = buckets.astype(np.int64) << 8 * MAX_ORDER
    for byte_index, estimate in enumerate(estimates):
        with np.errstate(divide="ignore"):
            levels = np.minimum(
                np.rint(-_LEVELS_PER_OCTAVE * np.log2(estimate)), _ZERO_LEVEL
            )
        events |= levels.astype(np.int64) << 8 * byte_index
    events, counts = np.unique(events, return_counts=True)
    return {"bucket": events >> 8 * MAX_ORDER, "event": events, "tokens": counts}


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation, weighting events by ``counts``.

    ``estimates`` has one row per event and one column per component. Each component gets a
    pseudocount of one, which keeps its weight positive and the optimum unique.
    """
    n_components = estimates.shape[1]
    weights = np.full(n_components, 1 / n_components)
    max_delta = 1.0
    while max_delta > _WEIGHT_TOLERANCE:
        expected_counts = weights * ((counts / (estimates @ weights)) @ estimates) + 1
        max_delta = np.abs(expected_counts / expected_counts.sum() - weights).max()
        weights = expected_counts / expected_counts.sum()
    return weights


def _fit_bucket_weights(
    block_dfs: Sequence[DataFrame], retained: _CorpusStats
) -> np.ndarray:
    """Fit one row of interpolation weights per bucket.

    A bucket with no events falls back to the nearest lower-count bucket of the same order, or to
    uniform weights if there is none.
    """
    order = len(block_dfs) - 1

    def fit_bucket(events: pa.Table) -> pa.Table:
        events = events.sort_by("event")
        bucket = events["bucket"][0].as_py()
        levels = (
            events["event"].to_numpy()[:, None] >> 8 * np.arange(bucket // _OCTAVES)
        ) & 0xFF
        estimates = np.where(
            levels == _ZERO_LEVEL, 0, np.exp2(-levels / _LEVELS_PER_OCTAVE)
        )
        estimates = np.insert(estimates, 0, 1 / (retained.vocabulary + 1), axis=1)
        weights = fit_mixture_weights(estimates, events["tokens"].to_numpy())
        return pa.table({"bucket": [bucket], "weights": [weights]})

    events_df = map_blocks(
        [df.filter(F.col("block") % _NUM_SPLITS == _DELETED) for df in block_dfs],
        partial(_count_held_out_events, totals=retained),
        "bucket bigint, event bigint, tokens bigint",
    )
    events_df = events_df.groupBy("bucket", "event").agg(
        F.sum("tokens").alias("tokens")
    )
    weights_df = events_df.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    )
    fitted_weights = dict(weights_df.collect())

    weight_matrix = np.zeros(((order + 1) * _OCTAVES, order + 1))
    for top_order in range(order + 1):
        weights = [1 / (top_order + 1)] * (top_order + 1)
        for bucket in range(top_order * _OCTAVES, (top_order + 1) * _OCTAVES):
            weight_matrix[bucket, : top_order + 1] = weights = fitted_weights.get(
                bucket, weights
            )
    return weight_matrix


def _score_block(
    _: int, block: Arrays, *replies: Arrays, totals: _CorpusStats, weights: np.ndarray
) -> dict:
    (split,), doc_ids, doc_lengths = block[:3]
    buckets, estimates = _estimate_probabilities(
        block, [reply[0] for reply in replies], totals
    )
    interpolated_probs = weights[buckets, 0] / (totals.vocabulary + 1)
    for order, estimate in enumerate(estimates, 1):
        interpolated_probs += weights[buckets, order] * estimate
    unigram_counts = np.rint(estimates[0] * totals.tokens)
    unigram_probs = (unigram_counts + 0.5) / (
        totals.tokens + 0.5 * (totals.vocabulary + 1)
    )
    doc_starts = sizes_to_offsets(doc_lengths)[:-1]
    return {
        "doc_id": doc_ids,
        "held_out": np.full(len(doc_lengths), split == _SCORED_ONLY),
        "n_tokens": doc_lengths,
        "n_known": np.add.reduceat(unigram_counts > 0, doc_starts, dtype=np.int64),
        "train_tokens": np.full(len(doc_lengths), totals.tokens),
        "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
        "score": np.add.reduceat(np.log10(interpolated_probs), doc_starts),
    }


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    delete_one_in: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where ``trains`` is true, then score all documents.

    Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended. One in
    ``delete_one_in`` training texts, selected by hash, is used to fit the interpolation weights.

    Returns one row per input row with these columns:

    - ``doc_id``: the document id.
    - ``held_out``: whether the document was excluded from training.
    - ``n_tokens``: the number of tokens in the document.
    - ``n_known``: the number of those tokens seen in training.
    - ``train_tokens``: the total number of training tokens.
    - ``base_score``: the log10 probability under a unigram model with add-0.5 smoothing.
    - ``score``: the log10 probability under the interpolated model.
    - ``perplexity``: the perplexity under the interpolated model.

    Null or empty text has only the end token, and long texts are not truncated. Null ids are
    preserved, and a null ``trains`` is treated as false. Duplicate rows are each counted and
    scored. With no training documents every score is 0, and empty input yields empty output.
    Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {MAX_ORDER}, but is {order}")
    is_deleted = F.pmod(F.xxhash64(sanitize_text()), F.lit(delete_one_in)) == 0
    split = (
        F.when(trains & is_deleted, _DELETED)
        .when(trains, _RETAINED)
        .otherwise(_SCORED_ONLY)
    )
    blocks_df = select_id_and_text(docs, split.alias("role")).mapInArrow(
        partial(_make_blocks, block_bytes=block_bytes),
        "role bigint, tokens bigint, documents bigint, data binary",
    )

    def sum_split_sizes(*splits: int) -> Column:
        in_split = F.col("role").isin(*splits).cast("int")
        return F.array(
            *(F.zeroifnull(F.sum(in_split * F.col(c))) for c in ("tokens", "documents"))
        )

    blocks_df, sizes = materialize_with_metrics(
        blocks_df.withColumn(
            "block", F.monotonically_increasing_id() * _NUM_SPLITS + F.col("role")
        ),
        corpus=sum_split_sizes(_SCORED_ONLY, _RETAINED, _DELETED),
        training=sum_split_sizes(_RETAINED, _DELETED),
        retained=sum_split_sizes(_RETAINED),
    )
    # Size each shard to hold about as many keys as a block.
    n_shards = sizes["corpus"][0] * 8 // block_bytes
    count_dfs = [
        exchange_messages(
            [blocks_df],
            partial(_count_block_ngrams, order=n),
            _aggregate_ngram_counts,
            n_shards,
        )
        for n in range(1, order + 1)
    ]
    vocab_counts_df = map_blocks(
        count_dfs[:1], lambda _, reply: {"words": [reply[2].sum()]}, "words bigint"
    )
    vocab_size = vocab_counts_df.agg(F.zeroifnull(F.sum("words"))).first()[0]

    weights = _fit_bucket_weights(
        [blocks_df, *count_dfs], _CorpusStats(*sizes["retained"], vocab_size)
    )
    scores_df = map_blocks(
        [blocks_df, *count_dfs],
        partial(
            _score_block,
            totals=_CorpusStats(*sizes["training"], vocab_size),
            weights=weights,
        ),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double",
    )
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return restore_null_ids(scores_df).withColumn("perplexity", perplexity)


def run_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the documents."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    return score_documents(load_table(spark, data_dir, "documents"), trains=fold != 1)
