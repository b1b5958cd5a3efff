"""Tests for the deleted interpolation language model against a dictionary-based reference."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoresheet.llm import language_model
from scoresheet.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.support import EDGE_CASE_TEXTS, lowercase_words, random_text, table
from tests.support import assert_same_rows, read_rows

BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def tokens(text):
    return [*lowercase_words(text), " end"]


def expected_base_rows(docs, is_training):
    counts = Counter(
        token for doc_id, text in docs if is_training(doc_id) for token in tokens(text)
    )
    total = counts.total()
    return [
        (
            doc_id,
            not is_training(doc_id),
            len(frequencies := [counts[token] for token in tokens(text)]),
            sum(map(bool, frequencies)),
            total,
            sum(
                math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for count in frequencies
            ),
        )
        for doc_id, text in docs
    ]


def markov_text(seed, length=150):
    """Generate text from a noisy second-order Markov chain."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(length):
        next_word = (words[-1] * 7 + words[-2] * 3) % 31
        words.append(next_word if rng.random() < 0.7 else rng.randrange(40))
    return " ".join(f"w{word}" for word in words)


def trigrams(text):
    padded = [" start", " start", *tokens(text)]
    return list(zip(padded, padded[1:], padded[2:]))


def build_reference_estimator(texts, vocabulary):
    ngram_counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in trigrams(text)
        for start in range(3)
    )
    context_counts = Counter()
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count

    def estimate(ngram):
        suffixes = [
            ngram[start:] for start in (2, 1, 0) if context_counts[ngram[start:-1]]
        ]
        bucket = len(suffixes), context_counts[suffixes[-1][:-1]].bit_length() * (
            len(suffixes) > 1
        )
        return bucket, [
            1 / (vocabulary + 1),
            *(
                ngram_counts[suffix] / context_counts[suffix[:-1]]
                for suffix in suffixes
            ),
        ]

    return estimate


def test_base_columns_match_reference_and_model_beats_baseline(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    scores = language_model.run_language_model_scores(spark, str(data_dir)).toArrow()
    expected = expected_base_rows(
        docs, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 != 1
    )
    assert_same_rows(scores.select(BASE_COLUMNS), expected)
    held_out = scores.filter(scores["held_out"]).to_pydict()
    assert sum(held_out["score"]) > sum(held_out["base_score"])


def test_scores_match_reference_deleted_interpolation(spark):
    docs_df = table(spark, [(n, markov_text(n)) for n in range(400)])
    split_rows = docs_df.select(
        "doc_id", "text", F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    ).collect()
    training = [(text, deleted) for doc_id, text, deleted in split_rows if doc_id >= 40]
    vocab_size = len({token for text, _ in training for token in tokens(text)})

    retained_estimator = build_reference_estimator(
        [text for text, deleted in training if not deleted], vocab_size
    )
    estimates_by_bucket = defaultdict(list)
    for ngram in (
        ngram for text, deleted in training if deleted for ngram in trigrams(text)
    ):
        bucket, estimates = retained_estimator(ngram)
        estimates_by_bucket[bucket].append(estimates)
    bucket_weights = {
        bucket: fit_mixture_weights(np.array(probs), np.ones(len(probs)))
        for bucket, probs in estimates_by_bucket.items()
    }

    def log_probability(bucket, estimates):
        candidates = [
            key for key in bucket_weights if key[0] == bucket[0] and key <= bucket
        ]
        return math.log10(
            np.average(
                estimates,
                weights=bucket_weights[max(candidates)] if candidates else None,
            )
        )

    full_estimator = build_reference_estimator(
        [text for text, _ in training], vocab_size
    )
    expected = [
        (
            doc_id,
            sum(log_probability(*full_estimator(ngram)) for ngram in trigrams(text)),
        )
        for doc_id, text, _ in split_rows
    ]
    scores = score_documents(
        docs_df, F.col("doc_id") >= 40, delete_one_in=4, block_bytes=30_000
    )
    scores = scores.toArrow()
    assert_same_rows(scores.select(["doc_id", "score"]), expected, tolerance=0.005)
    held_out = scores.filter(scores["held_out"]).to_pydict()
    assert sum(held_out["score"]) > 0.65 * sum(held_out["base_score"])


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    counts = 1e6 * components @ [0.25, 0.75]
    assert fit_mixture_weights(components, counts) == pytest.approx(
        [0.25, 0.75], abs=1e-4
    )


def test_edge_case_rows(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one two"),
        (50, random_text(0, 200_000)),
        (4, "one"),
        (4, "b"),
    ]
    scores = score_documents(
        table(spark, docs), F.col("doc_id") % 2 == 0, order=2
    ).toArrow()
    expected = expected_base_rows(
        docs, lambda doc_id: doc_id is not None and doc_id % 2 == 0
    )
    assert_same_rows(scores.select(BASE_COLUMNS), expected)
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_empty_training_set_and_empty_input(spark):
    scores = score_documents(table(spark, [(1, "a b")]), F.lit(False), order=1)
    assert_same_rows(scores, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert score_documents(table(spark, []), F.lit(True), order=1).isEmpty()
