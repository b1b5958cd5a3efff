"""Find near-duplicate embeddings: join on spherical-cap filters, then verify cosine similarity.

Identical vectors are deduplicated first. The distinct vectors are bucketed by the filters they
pass (``cap_filters``) and compared in tiles (``neighbourhoods``). Each tile returns link counts
and a spanning forest rather than pairs. Vectors within half the threshold angle of a common
centroid form a *core*. They are all linked by the triangle inequality, so links within a dense
cluster are counted without pairwise comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.llm import neighbourhoods
from scoresheet.llm.cap_filters import CapFilters
from scoresheet.llm.neighbourhoods import local_connected_components
from scoresheet.llm.tables import load_table
from scoresheet.operators.lookup import join_lookup
from scoresheet.sources.storage import materialize, materialize_with_metrics

_DECODE_BATCH_SIZE = 2048
# Prevents floating-point error from wrongly assigning a vector to a core.
_CORE_MARGIN = 1e-9


def _dot(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _assign_filters(
    batches: Iterator[pa.RecordBatch], filters: CapFilters
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            same_dim_batch = batch.filter(dims == dim)
            for start in range(0, len(same_dim_batch), _DECODE_BATCH_SIZE):
                chunk = same_dim_batch.slice(start, _DECODE_BATCH_SIZE)
                row_indices, bucket_keys = filters.passed(_to_matrix(chunk["vector"]))
                order = np.argsort(row_indices, kind="stable")
                offsets = np.searchsorted(row_indices[order], np.arange(len(chunk) + 1))
                buckets = pa.ListArray.from_arrays(offsets, bucket_keys[order])
                yield pa.record_batch({"id": chunk["id"], "buckets": buckets})


def _verify_tile_pairs(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the link count and local component root of each vector with links in this tile."""
    tile = tile.sort_by("id").combine_chunks().to_batches()[0]
    ids, copies, norms, is_lead, left, right = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("id", "copies", "norm", "lead", "left", "right")
    )
    left = np.flatnonzero(left)
    right = np.flatnonzero(right)
    vectors = _to_matrix(tile["vector"])
    linked = (
        vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
        >= min_cosine
    )

    # Count each pair once: in its shared core if it has one, otherwise in its first shared cell,
    # from the first of its vectors flagged as ``lead``.
    linked &= ~is_lead[right] | (left[:, None] < right)
    home_cells = tile["home"].to_numpy()
    in_core = tile["in_core"].to_numpy(zero_copy_only=False)
    linked &= ~(
        in_core[left, None]
        & in_core[right]
        & (home_cells[left, None] == home_cells[right])
    )
    cells = tile["cells"].flatten().to_numpy()
    parent_indices = tile["cells"].value_parent_indices()
    earlier_cells, counts = np.unique(
        cells[cells < tile["cell"][0].as_py()], return_counts=True
    )
    for cell in earlier_cells[counts > 1]:
        members = parent_indices.to_numpy()[cells == cell]
        linked[np.ix_(np.isin(left, members), np.isin(right, members))] = False

    src, dst = np.nonzero(linked)
    src, dst = left[src], right[dst]
    degrees = np.bincount(np.append(src, dst), copies[np.append(dst, src)], len(ids))
    roots = ids[local_connected_components(len(ids), src, dst)]
    return pa.table(
        {"id": ids, "root": roots, "links": degrees.astype(np.int64)}
    ).filter(degrees > 0)


def _with_core_flag(members: DataFrame, min_cosine: float) -> DataFrame:
    """Add ``in_core``, true within half the threshold angle of the ``home`` cell's centroid."""
    unit_vector = F.transform("vector", lambda value: value / F.col("norm"))
    centroid = vector_to_array(Summarizer.mean(array_to_vector(unit_vector)))
    centroids = members.groupBy("home").agg(centroid.alias("centre"))
    core_cosine = math.cos(math.acos(min_cosine) / 2) + _CORE_MARGIN
    in_core = _dot("vector", "centre") > core_cosine * F.col("norm") * F.sqrt(
        _dot("centre", "centre")
    )
    return (
        join_lookup(members, centroids, "home")
        .withColumn("in_core", in_core)
        .drop("centre")
    )


def _find_similarity_edges(
    distinct_vectors: DataFrame, filters: CapFilters, min_cosine: float
) -> DataFrame:
    """Return edges from ``id`` to a connected ``root``, with a partial link count in ``links``."""
    bucketed = distinct_vectors.select("id", "vector").mapInArrow(
        partial(_assign_filters, filters=filters), "id bigint, buckets array<bigint>"
    )
    members = join_lookup(
        distinct_vectors, neighbourhoods.cells(materialize(bucketed)), "id", "inner"
    )
    members = materialize(_with_core_flag(members, min_cosine))

    core_members = members.filter("in_core").select("id", "home", "copies")
    cores = core_members.groupBy("home").agg(
        F.min("id").alias("root"), F.sum("copies").alias("size")
    )
    core_edges = join_lookup(core_members, cores, "home").select(
        "id", "root", (F.col("size") - F.col("copies")).alias("links")
    )
    cell_assignments = members.withColumn("cell", F.explode("cells")).withColumns(
        {
            "lead": ~F.col("in_core") | (F.col("cell") != F.col("home")),
            "load": F.lit(1 / neighbourhoods.TILE_ITEMS),
        }
    )
    tile_edges = neighbourhoods.group_into_tiles(cell_assignments).applyInArrow(
        lambda tile: _verify_tile_pairs(tile, min_cosine),
        "id bigint, root bigint, links bigint",
    )
    return materialize(core_edges.union(tile_edges))


def similar_embeddings(
    embeddings: DataFrame, min_cosine: float = 0.9, recall: float = 0.995, seed: int = 0
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` whose cosine similarity is at least ``min_cosine``.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. Returns one row per id:
    ``vec_id``; ``n_links``, the number of other vectors directly linked to it; ``component_id``,
    the smallest id in its connected component; and ``kept``, true when that equals ``vec_id``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Duplicate ids are deduplicated, keeping the
    vector that sorts last. Null ids collapse into one row with no links, a null component and
    ``kept`` set to true. Empty input produces empty output. Other columns are ignored.
    """
    vectors = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(F.col("embedding").cast("array<double>")).alias("vector")
    )
    vectors = materialize(vectors.withColumn("norm", F.sqrt(_dot("vector", "vector"))))
    is_valid = (
        F.col("vec_id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < math.inf)
    )
    vectors = vectors.withColumn(
        "digest", F.when(is_valid, F.md5(F.col("vector").cast("string")))
    )
    distinct_vectors, metrics = materialize_with_metrics(
        vectors.filter(is_valid)
        .groupBy("digest", "vector", "norm")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        vectors=F.count("id"),
    )
    filters = CapFilters.tuned(metrics["vectors"], min_cosine, recall, seed)
    edges = _find_similarity_edges(distinct_vectors.drop("digest"), filters, min_cosine)

    duplicates = distinct_vectors.filter(F.col("copies") > 1).select(
        "digest", "id", "copies"
    )
    df = join_lookup(vectors.select("vec_id", "digest"), duplicates, "digest")
    df = df.withColumn("id", F.coalesce("id", "vec_id"))
    df = join_lookup(df, edges.groupBy("id").agg(F.sum("links").alias("links")), "id")
    df = join_lookup(
        df, neighbourhoods.assign_component_ids(edges.select("id", "root")), "id"
    )
    component_id = F.coalesce("component_id", "id")
    return df.select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def run_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings table using a cosine similarity threshold of 0.9."""
    return similar_embeddings(load_table(spark, data_dir, "embeddings"))
