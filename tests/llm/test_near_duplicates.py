"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from scoresheet.llm.near_duplicates import (
    MinMaxHash,
    drop_near_duplicates,
    near_duplicates,
    run_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    lowercase_words,
    random_text,
    reference_connected_components,
    table,
)
from tests.support import assert_same_rows


def shingles(text):
    words = lowercase_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(docs):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in docs]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in itertools.combinations(shingle_sets, 2)
        if None not in (a, b)
        and set_a
        and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
    ]
    cluster_ids = reference_connected_components([doc_id for doc_id, _ in docs], edges)
    return [
        (n, len(shingle_set), cluster_ids[n], cluster_ids[n] == n)
        for n, shingle_set in shingle_sets
    ]


def test_similarity_estimates_are_unbiased_with_lower_variance_than_minhash():
    words = random_text(0, 10).split()
    texts = pa.array([" ".join(words[:8]), " ".join(words[2:])])
    shingle_sets = MinMaxHash().shingle_sets(texts)
    similarity = 2 / 6
    estimates = [
        np.equal(*MinMaxHash(bands=4, seed=seed).signatures(shingle_sets)).mean()
        for seed in range(4000)
    ]
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
    assert np.var(estimates) < 0.9 * similarity * (1 - similarity) / 20


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    docs = []
    for group in range(40):
        words = random_text(group, 104).split()
        docs += [" ".join(words), " ".join(words[: 79 - group % 2])]
    words = random_text("chain", 400).split()
    docs += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    docs = [(1000 - 7 * n, text) for n, text in enumerate(docs)]
    expected = brute_force_clusters(docs)
    assert sum(is_canonical for *_, is_canonical in expected) == 61
    assert_same_rows(near_duplicates(table(spark, docs)), expected)


@pytest.mark.usefixtures("small_tiles", "no_broadcasts")
def test_skewed_buckets_match_brute_force(spark):
    original = random_text("original", 150)
    passage = random_text("passage", 90)
    variants = [replace_random_words(original, n, n % 9) for n in range(90)]
    texts = [
        *variants,
        *(
            replace_random_words(text, 100 + n, 2)
            for n, text in enumerate(variants[::2])
        ),
        *(f"{passage} {random_text(n // 2, 25)} {n}" for n in range(60)),
        *[passage] * 70,
    ]
    docs = list(enumerate(reversed(texts)))
    assert_same_rows(near_duplicates(table(spark, docs)), brute_force_clusters(docs))


def test_edge_case_rows(spark):
    long_text = random_text(0, 150_000)
    text_a = random_text(1, 30)
    text_b = random_text(2, 30)
    docs = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *[
            (100, long_text),
            (101, replace_random_words(long_text, 0, 500)),
            (102, f"{long_text[:9000]} {random_text(3, 2000)}"),
        ],
        *[
            (200, text_a),
            (201, text_b),
            (202, text_a),
            (202, text_b),
            (None, text_a),
            (None, text_a),
        ],
        *[
            (300, random_text(4, 9)),
            (300, random_text(4, 9)),
            (301, random_text(5, 9)),
            (301, None),
        ],
        *[(400, random_text(6, 9)), (401, random_text(6, 9)), (401, None)],
    ]
    docs_df = table(spark, docs)
    expected = brute_force_clusters(docs)
    assert_same_rows(near_duplicates(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    canonical_ids = {
        doc_id for doc_id, *_, is_canonical in expected if is_canonical
    } - {None}
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(n,) for n in [*canonical_ids, None, None]]
    )


def test_empty_input(spark):
    assert near_duplicates(table(spark, [])).isEmpty()


def test_job_matches_sql(spark, data_root, by_sql):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        run_near_duplicates(spark, data_dir), by_sql("near_duplicates", data_dir)
    )
