"""Tests for spherical cap filters and embedding similarity search against brute force."""

import itertools
import math

import duckdb
import numpy as np
import pytest

from scoresheet.llm.cap_filters import CapFilters
from scoresheet.llm.similar_embeddings import run_similar_embeddings, similar_embeddings
from scoresheet.llm.tables import load_reference_query
from tests.llm.support import table
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_similar_embeddings(embeddings_df):
    with duckdb.connect() as connection:
        connection.register("embeddings", embeddings_df.toArrow())
        return connection.sql(load_reference_query("similar_embeddings")).fetchall()


def test_decode_returns_exactly_the_filters_meeting_height_threshold():
    filters = CapFilters(blocks=3, codewords=9, height=0.25, codes=1, seed=0)
    scores = filters.block_scores(
        np.random.default_rng(0).standard_normal((3, 50, 16)), 0
    )
    expected = {
        (point, filter_id)
        for point in range(50)
        for filter_id, codewords in enumerate(itertools.product(range(9), repeat=3))
        if scores[range(3), point, codewords].mean() >= 0.25
    }
    assert len(expected) > 500 and set(zip(*filters.decode(scores))) == expected


@pytest.mark.parametrize(
    ("vectors", "dimensions"), [(1000, 3), (10**5, 64), (10**10, 300)]
)
def test_tuned_filters_maintain_recall_across_dataset_sizes(vectors, dimensions):
    rng = np.random.default_rng(1)
    filters = CapFilters.tuned(vectors, 0.9, recall=0.995)
    anchors = l2_normalize(rng.standard_normal((1000, dimensions)))
    passed = [
        set(zip(*filters.passed(batch)))
        for batch in (anchors, random_vectors_at_cosine(anchors, 0.9, rng))
    ]
    assert len({row for row, _ in passed[0] & passed[1]}) >= 985


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.standard_normal((800, 64)))
    neighbours = [
        random_vectors_at_cosine(anchors[:400], 0.9001, rng),
        random_vectors_at_cosine(anchors[400:], 0.8999, rng),
    ]
    embeddings_df = table(
        spark, enumerate(np.vstack([anchors, *neighbours]).tolist()), SCHEMA
    )
    matched_ids = {
        row.vec_id
        for row in similar_embeddings(embeddings_df).filter("n_links > 0").collect()
    }
    assert (
        matched_ids <= {*range(400), *range(800, 1200)}
        and len(matched_ids) >= 0.98 * 800
    )


@pytest.mark.usefixtures("small_tiles", "no_broadcasts")
def test_dense_clusters_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = l2_normalize(rng.standard_normal((4, 24)))
    cluster_specs = [
        (0, 0.999, 60),
        (0, 0.95, 15),
        (1, 0.96, 40),
        (2, 0.985, 30),
        (2, 0.91, 10),
    ]
    clusters = [
        random_vectors_at_cosine(centres[[n] * size], cosine, rng)
        for n, cosine, size in cluster_specs
    ]
    vectors = np.vstack(
        [*clusters, clusters[1], 3 * clusters[2][:9], centres[[3] * 50]]
    )
    embeddings_df = table(spark, enumerate(rng.permutation(vectors).tolist()), SCHEMA)
    assert_same_rows(
        similar_embeddings(embeddings_df, recall=1 - 1e-7),
        brute_force_similar_embeddings(embeddings_df),
    )


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_embeddings * 2),
        *[
            (20, [3e38, 3e38]),
            (21, [1e-40, 1e-40]),
            (22, [1.0, 1.0, 0.0]),
            (23, [-1.0, -1.0]),
        ],
        *[
            (30, [5.0]),
            (30, [5.0]),
            (30, None),
            (31, [2.0]),
            (None, [2.0]),
            (None, [2.0]),
        ],
    ]
    assert_same_rows(
        similar_embeddings(table(spark, rows, SCHEMA)),
        [
            *((n, 0, n, True) for n in (*range(12), 22, 23, None)),
            *[
                (20, 1, 20, True),
                (21, 1, 20, False),
                (30, 1, 30, True),
                (31, 1, 30, False),
            ],
        ],
    )


def test_empty_input(spark):
    assert similar_embeddings(table(spark, [], SCHEMA)).isEmpty()


def test_job_matches_sql(spark, data_root, by_sql):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        run_similar_embeddings(spark, data_dir), by_sql("similar_embeddings", data_dir)
    )
