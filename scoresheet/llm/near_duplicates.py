"""Near-duplicate document detection with min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

The probability that two sets have the same minimum under a random permutation equals their Jaccard
similarity, and the same holds for the maximum. Using both halves the hashing cost and gives an
unbiased estimate with slightly lower variance. Documents whose signatures match in an LSH band
are compared on their full shingle sets, with each shingle represented by a 64-bit hash.

Identical sets are deduplicated before banding. Comparisons run in the tiles built by
``neighbourhoods``; each tile returns a spanning forest of its edges instead of every pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.llm import neighbourhoods
from scoresheet.llm.blocks import factorize_keys
from scoresheet.llm.neighbourhoods import local_connected_components
from scoresheet.llm.tables import (
    restore_columns,
    load_table,
    stash_columns,
    sanitize_text,
)
from scoresheet.llm.words import (
    SLICE_BYTES,
    hash_words,
    mix64,
    ragged_indices,
    rebatch,
    run_starts,
    sizes_to_offsets,
)
from scoresheet.operators.lookup import join_lookup
from scoresheet.operators.ranking import max_row_per_key
from scoresheet.sources.storage import materialize, materialize_with_metrics

# Target bytes of text per tile side.
_TILE_BYTES = 4 << 20
_MATRIX_CELLS = 1 << 22
_EDGE_SCHEMA = "a bigint, b bigint"


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and min-max hash signatures for near-duplicate detection.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** band_size) ** bands``. With
    the defaults that is one in 50,000 at the threshold and one in 7 million at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_size: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bands % 2:
            raise ValueError("bands come in pairs, one of minima and one of maxima")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        word_hashes, bounds = hash_words(texts)
        doc_indices, positions = ragged_indices(np.diff(bounds))
        remaining = np.diff(bounds)[doc_indices] - positions
        shingles = word_hashes
        for offset in range(1, self.shingle_words):
            shingles = mix64(shingles) + np.roll(word_hashes, -offset) * (
                remaining > offset
            )
        sets = []
        for start, end in itertools.pairwise(bounds.tolist()):
            hashes = np.sort(
                shingles[start:end][: max(end - start - self.shingle_words + 1, 1)]
            )
            sets.append(hashes[run_starts(hashes)])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each non-empty set's signature: per-permutation minima followed by maxima."""
        n_permutations = self.bands * self.band_size // 2
        factors = np.random.default_rng(self.seed).integers(
            2**64, size=n_permutations, dtype="u8"
        )
        extrema = np.empty((2 * n_permutations, len(sets)), np.uint64)
        if sets:
            shingles = np.concatenate(sets)
            starts = sizes_to_offsets(list(map(len, sets)))[:-1]
            permuted = np.empty_like(shingles)
            for index, factor in enumerate(factors | 1):
                np.multiply(shingles, factor, out=permuted)
                extrema[index] = np.minimum.reduceat(permuted, starts)
                extrema[n_permutations + index] = np.maximum.reduceat(permuted, starts)
        return extrema.T

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's shingle count, 128-bit set digest and one bucket key per band."""
        for batch in rebatch(batches, SLICE_BYTES // 4):
            sets = self.shingle_sets(batch["text"])
            sizes = np.array(list(map(len, sets)))
            signatures = self.signatures(
                [shingles for shingles in sets if len(shingles)]
            )
            keys = np.arange(self.bands, dtype=np.uint64)
            for row in range(self.band_size):
                keys = mix64(keys + signatures[:, row :: self.band_size])
            bounds = sizes_to_offsets((sizes > 0) * self.bands)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_hexdigest(shingles) for shingles in sets
                    ],
                    "buckets": pa.ListArray.from_arrays(
                        bounds, keys.ravel().view(np.int64)
                    ),
                }
            )

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each document's ``id`` and ``shingles``."""
        for batch in rebatch(batches, SLICE_BYTES):
            sets = [
                shingles.view(np.int64) for shingles in self.shingle_sets(batch["text"])
            ]
            yield pa.record_batch({"id": batch["id"], "shingles": sets})

    def link(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's two sides and link each document to its component's smallest id."""
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        sets = self.shingle_sets(tile["text"].combine_chunks())
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right")
        )
        sizes = np.array(list(map(len, sets)))
        overlaps = _intersections(sets, left, right)
        unions = sizes[left, None] + sizes[right] - overlaps
        src, dst = np.nonzero(
            (overlaps > 0) & (100 * overlaps >= self.min_percent * unions)
        )
        roots = ids[local_connected_components(len(ids), left[src], right[dst])]
        return pa.table({"a": ids[roots != ids], "b": roots[roots != ids]})


def _intersections(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying incidence matrices."""
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    ranks, _ = factorize_keys(np.concatenate(sets))
    shared = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    shared = shared[np.argsort(ranks[shared])]
    set_ids = set_ids[shared]
    columns = np.cumsum(run_starts(ranks[shared])) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    width = _MATRIX_CELLS // len(sets)
    chunk_bounds = [*np.flatnonzero(run_starts(columns // width)), len(columns)]
    for start, end in itertools.pairwise(chunk_bounds):
        incidence = np.zeros((len(sets), columns[end - 1] % width + 1), np.float32)
        incidence[set_ids[start:end], columns[start:end] % width] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _find_similarity_edges(members: DataFrame, hasher: MinMaxHash) -> DataFrame:
    tiles = neighbourhoods.group_into_tiles(
        members.select("cell", "id", "text", "lead", "load")
    )
    return tiles.applyInArrow(lambda tile: hasher.link(tile), _EDGE_SCHEMA)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = join_lookup(df, components, "id")
    return labelled.withColumn("component_id", F.coalesce("component_id", "id"))


def _find_cross_component_edges(members: DataFrame, hasher: MinMaxHash) -> DataFrame:
    """Find edges in oversized cells that would merge two of the components found so far.

    Both endpoints must share ``min_percent`` of their shingles with other components, which
    prunes documents that only quote a common passage. One endpoint must also be outside the cell's
    largest component, so members of that component need not be compared with each other.
    """
    sets = (
        members.select("id", "text")
        .distinct()
        .mapInArrow(hasher.list_shingles, "id bigint, shingles array<bigint>")
    )
    sets = materialize(sets.join(members.select("id", "component_id").distinct(), "id"))
    shingles = sets.select(
        "id",
        "component_id",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("key"),
    )
    is_shared = F.min("component_id") < F.max("component_id")
    shared_keys = (
        shingles.groupBy("key")
        .agg(is_shared.alias("apart"))
        .filter("apart")
        .select("key")
    )
    candidates = (
        join_lookup(shingles, shared_keys, "key", "left_semi")
        .groupBy("id", "size")
        .count()
        .filter(100 * F.col("count") >= hasher.min_percent * F.col("size").cast("long"))
    )
    members = join_lookup(members, candidates.select("id"), "id", "left_semi")
    sizes = members.groupBy("cell", "component_id").count()
    largest = sizes.groupBy("cell").agg(
        F.max(F.struct("count", "component_id")).alias("largest")
    )
    outside_largest = F.col("component_id") != F.col("largest.component_id")
    return _find_similarity_edges(
        join_lookup(members, largest, "cell").withColumn("lead", outside_largest),
        hasher,
    )


def _find_components(
    texts: DataFrame,
    distinct_signatures: DataFrame,
    alias_edges: DataFrame,
    hasher: MinMaxHash,
) -> DataFrame:
    """Return ``id`` and ``component_id`` for each distinct shingle set connected to another.

    The first pass compares every member of a cell with a tile-sized sample of that cell. This
    covers a typical cell completely and connects most of an oversized cell at linear cost.
    """
    cells = neighbourhoods.cells(distinct_signatures).select("id", "cells")
    load = F.greatest(
        F.octet_length("text") / _TILE_BYTES, F.lit(1 / neighbourhoods.TILE_ITEMS)
    )
    members = materialize(join_lookup(texts, cells, "id", "inner").distinct()).select(
        "id",
        "text",
        F.least(load, F.lit(1.0)).alias("load"),
        F.explode("cells").alias("cell"),
    )
    cell_sizes = members.groupBy("cell").agg(F.ceil(F.sum("load")).alias("sides"))
    oversized_cells, metrics = materialize_with_metrics(
        cell_sizes.filter(F.col("sides") > 1), cells=F.count("cell")
    )
    members = join_lookup(members, oversized_cells, "cell").fillna(1, ["sides"])
    is_sampled = F.pmod(F.xxhash64("id"), "sides") == 0
    edges = _find_similarity_edges(members.withColumn("lead", is_sampled), hasher)
    components = neighbourhoods.assign_component_ids(edges.union(alias_edges))
    if not metrics["cells"]:
        return components
    oversized_cell_members = _with_component(
        members.filter(F.col("sides") > 1), components
    )
    return neighbourhoods.assign_component_ids(
        components.union(_find_cross_component_edges(oversized_cell_members, hasher))
    )


def near_duplicates(docs: DataFrame, hasher: MinMaxHash = MinMaxHash()) -> DataFrame:
    """Group documents into connected components by the similarity of their word shingles.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated
    as a single shingle. Returns one row per input row: ``doc_id``; ``n_shingles``;
    ``component_id``, the smallest id in its component; and ``kept``, whether the two ids are equal.

    Null texts and texts without words never match, and long texts are not truncated. Rows with the
    same id count as one document, with the edges of all its texts. A row with a null id never
    matches: it has a null component and is kept. Empty input produces empty output. Other columns
    are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    signatures = materialize(
        texts.mapInArrow(
            hasher.sign,
            "id bigint, n_shingles bigint, digest string, buckets array<bigint>",
        )
    )
    is_matchable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    duplicate_digests = (
        signatures.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    canonical_id = F.coalesce(F.when(is_matchable, F.col("original")), "id")
    signatures = join_lookup(signatures, duplicate_digests, "digest").withColumns(
        {"doc_id": F.col("id"), "id": canonical_id}
    )
    # When an id has several texts, their shingle sets belong to the same component.
    aliases = (
        signatures.groupBy("doc_id")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .filter(F.col("first") < F.col("last"))
    )
    aliases = join_lookup(signatures.select("doc_id", "id"), aliases, "doc_id", "inner")
    distinct_signatures = signatures.filter(F.col("id") == F.col("doc_id"))
    components = _find_components(
        texts, distinct_signatures, aliases.select("id", "first"), hasher
    )
    is_kept = F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept")
    return _with_component(signatures.drop("buckets"), components).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` keeps, preserving all columns.

    If several rows share a kept id, only the row whose text sorts last is retained.
    """
    decisions = near_duplicates(docs, hasher).dropna(subset="doc_id").groupBy("doc_id")
    decisions = decisions.agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize(decisions.filter(~F.col("kept") | (F.col("rows") > 1)))
    df = stash_columns(docs, doc_id=F.col("doc_id").cast("long"), text=F.col("text"))
    unique_rows = join_lookup(
        df.drop("text"), duplicate_ids.select("doc_id"), "doc_id", "left_anti"
    )
    repeated = join_lookup(
        df, duplicate_ids.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated = max_row_per_key(
        repeated, ["doc_id"], "text", F.to_json(F.struct(*df.columns))
    )
    return restore_columns(unique_rows, docs).union(restore_columns(deduplicated, docs))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return near_duplicates(load_table(spark, data_dir, "documents"))
