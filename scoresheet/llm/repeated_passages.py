"""Exact substring deduplication: remove passages seen in earlier documents using suffix arrays.

A *window* is any ``min_bytes`` consecutive bytes of a document. A single suffix array over the
whole corpus would require a cluster-wide sort, so the corpus is partitioned in a way that
co-locates identical windows:

1. A window's *anchor* (minimizer) is the smallest hash of its substrings of about half its length.
   Identical windows have the same anchor. Consecutive windows sharing an anchor form a *segment*.
2. Anchors are counted across the corpus. A segment with a unique anchor has no duplicates.
3. The remaining segments are shuffled by anchor, each with the smallest id that contains it. To
   avoid skew, the windows of a hot anchor (one with very many distinct segments) are instead
   partitioned individually by their own hash.
4. Each shard sorts the suffixes of its distinct segments (``suffix_sort``). Adjacent suffixes with
   a common prefix of ``min_bytes`` are identical windows, and all are marked as duplicates except
   those with the smallest id.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.llm.blocks import (
    BLOCK_BYTES,
    Arrays,
    exchange_messages,
    factorize_keys,
    map_blocks,
    pack,
)
from scoresheet.llm.suffix_sort import (
    build_lcp_array,
    uint64_windows,
    build_suffix_array,
)
from scoresheet.llm.tables import select_id_and_text, load_table, restore_null_ids
from scoresheet.llm.words import (
    bounded_slices,
    from_bytes,
    mix64,
    ragged_indices,
    raw_bytes,
    rebatch,
    run_starts,
    sizes_to_offsets,
)
from scoresheet.sources.storage import materialize_with_metrics

# An anchor is hot if it has more distinct segments than this, excluding one per block.
HOT_SEGMENTS = 4096

_UNIQUE, _SHARED, _HOT = range(3)
_MASK_BITS = 32
_HASH_BATCH_SIZE = 1 << 15
_GATHER_BATCH_SIZE = 1 << 18
_SORT_BATCH_SIZE = 1 << 13


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    words = rows.view(np.uint64)
    return mix64(words @ (mix64(np.arange(1, words.shape[1] + 1, dtype=np.uint64)) | 1))


def _deduplicate_rows(
    keys: np.ndarray, rows: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, Arrays]:
    """Return inverse indices and the distinct rows, sorted by key, each with its smallest id."""
    order = np.argsort(keys)
    words = rows.view(np.uint64)[order]
    is_first = np.append(True, (words[1:] != words[:-1]).any(axis=1))
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    first_indices = order[is_first]
    min_ids = np.minimum.reduceat(ids[order], np.flatnonzero(is_first))
    return inverse, (keys[first_indices], rows[first_indices], min_ids)


@dataclass(frozen=True)
class _PassageSearch:
    """Executor-side steps of the search. A block holds its documents' ids, offsets and bytes.

    A key stores a segment's anchor in its top ``anchor_bits`` bits; the remaining bits make
    duplicate segments sort together. A segment is serialized as a zero-padded row of bytes whose
    last byte is its window count.
    """

    min_bytes: int
    anchor_bits: int
    hot_segments: int

    @property
    def _anchor_bytes(self) -> int:
        return self.min_bytes // 16 * 8

    @property
    def _most_windows(self) -> int:
        return min(self.min_bytes - self._anchor_bytes + 1, _MASK_BITS)

    def _anchors_of(self, keys: np.ndarray) -> np.ndarray:
        return keys >> (64 - self.anchor_bits) << (64 - self.anchor_bits)

    def _keys(self, anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return anchors | _hash_rows(rows) >> self.anchor_bits

    def _smallest_hashes(self, text: np.ndarray) -> np.ndarray:
        """Compute each window's minimum substring hash, doubling the covered span at each step."""
        words = uint64_windows(text, 0).copy()
        count = len(text) - self._anchor_bytes + 1
        hashes = np.zeros(count, np.uint64)
        for offset in range(0, self._anchor_bytes, 8):
            hashes ^= hashes >> 29
            hashes += words[offset : offset + count]
            hashes *= 0x9E3779B97F4A7C15
        covered = 1
        span = self.min_bytes - self._anchor_bytes + 1
        while step := min(covered, span - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def _segments(self, block: Arrays) -> Arrays:
        """Return the start offset, window count and anchor of each segment in a block."""
        _, bounds, text = block
        limits = np.maximum(bounds[1:] - self.min_bytes + 1, bounds[:-1])
        splits = np.zeros(len(text) + 1, bool)
        hashes = [np.empty(0, np.uint64)]
        splits[bounds] = splits[limits] = True
        for start in range(0, len(text) - self.min_bytes + 1, _HASH_BATCH_SIZE):
            minima = self._smallest_hashes(
                text[start:][: _HASH_BATCH_SIZE + self.min_bytes - 1]
            )
            batch_splits = splits[start : start + len(minima)]
            batch_splits |= run_starts(minima)
            hashes.append(minima[np.flatnonzero(batch_splits)])
        anchors = self._anchors_of(mix64(np.concatenate(hashes)))
        splits = np.flatnonzero(splits)
        starts = splits[: len(anchors)]
        n_windows = np.diff(splits)[: len(anchors)]
        n_windows[starts >= limits[np.searchsorted(bounds, starts, "right") - 1]] = 0
        segment_idx, chunk_idx = ragged_indices(-(-n_windows // self._most_windows))
        offsets = chunk_idx * self._most_windows
        n_windows = np.minimum(n_windows[segment_idx] - offsets, self._most_windows)
        return starts[segment_idx] + offsets, n_windows, anchors[segment_idx]

    def _rows(
        self, text: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
    ) -> np.ndarray:
        width = (self.min_bytes + self._most_windows + 7) // 8 * 8
        masks = (
            np.arange(width)
            < np.arange(self._most_windows + 1)[:, None] + self.min_bytes - 1
        )
        padded = np.append(
            text[starts[0] : starts[-1] + width], np.zeros(width, np.uint8)
        )
        rows = sliding_window_view(padded, width)[starts - starts[0]]
        rows *= masks.view(np.uint8)[n_windows]
        rows[:, -1] = n_windows
        return rows

    def count_anchors(self, block: Arrays) -> Iterator[Arrays]:
        """Yield a block's anchors with their total and distinct segment counts."""
        starts, n_windows, keys = self._segments(block)
        for part in bounded_slices(np.ones(len(keys), bool), _GATHER_BATCH_SIZE):
            keys[part] = self._keys(
                keys[part], self._rows(block[2], starts[part], n_windows[part])
            )
        keys.sort()
        anchors = self._anchors_of(keys)
        offsets = np.flatnonzero(run_starts(anchors))
        n_distinct = np.add.reduceat(run_starts(keys), offsets, dtype=np.uint32)
        yield anchors[offsets], np.diff(offsets, append=len(keys)).astype(
            np.uint32
        ), n_distinct

    def classify_anchors(
        self, anchors: np.ndarray, n_segments: np.ndarray, n_distinct: np.ndarray
    ) -> Arrays:
        """Classify each anchor as unique, shared or hot across the corpus."""
        ranks, _ = factorize_keys(anchors)
        kinds = np.where(np.bincount(ranks, n_segments) > 1, _SHARED, _UNIQUE).astype(
            np.uint8
        )
        kinds[np.bincount(ranks, n_distinct - 1) > self.hot_segments] = _HOT
        return [kinds[ranks]]

    def _candidates(
        self, block: Arrays, replies: Arrays
    ) -> Iterator[tuple[Arrays, Arrays]]:
        """Yield batches of distinct candidate segments with the location of each occurrence."""
        doc_ids, bounds, text = block
        starts, n_windows, anchors = self._segments(block)
        kinds = replies[0][factorize_keys(anchors)[0]] if replies else np.empty(0)
        row_counts = np.where(kinds == _HOT, n_windows, kinds == _SHARED)
        for part in bounded_slices(row_counts, _GATHER_BATCH_SIZE):
            segment_idx, offsets = ragged_indices(row_counts[part])
            if len(segment_idx):
                segment_idx += part.start
                is_hot = kinds[segment_idx] == _HOT
                positions = starts[segment_idx] + offsets
                rows = self._rows(
                    text, positions, np.where(is_hot, 1, n_windows[segment_idx])
                )
                keys = np.where(
                    is_hot, _hash_rows(rows), self._keys(anchors[segment_idx], rows)
                )
                ids = doc_ids[np.searchsorted(bounds, positions, "right") - 1]
                inverse, distinct = _deduplicate_rows(keys, rows, ids)
                yield distinct, (inverse, positions, ids)

    def send_segments(self, block: Arrays, kinds: Arrays) -> Iterator[Arrays]:
        """Yield a block's distinct candidate segments."""
        for (keys, rows, ids), _ in self._candidates(block, kinds):
            yield self._anchors_of(keys), rows, ids

    def _later_windows(self, rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return a bitmask per segment of the windows also found in ``rows`` with a smaller id."""
        n_windows = rows[:, -1].astype(np.int64)
        sizes = n_windows + self.min_bytes - 1
        text = rows[np.arange(rows.shape[1]) < sizes[:, None]]
        segment_idx, offsets = ragged_indices(n_windows)
        window_at = np.full(len(text), -1, np.int32)
        window_at[sizes_to_offsets(sizes)[segment_idx] + offsets] = np.arange(
            len(segment_idx)
        )

        suffixes = build_suffix_array(text, self.min_bytes)
        suffixes = suffixes[window_at[suffixes] >= 0]
        groups = np.flatnonzero(
            build_lcp_array(text, suffixes, self.min_bytes) < self.min_bytes
        )
        doc_ids = ids[segment_idx[window_at[suffixes]]]
        min_ids = np.repeat(
            np.minimum.reduceat(doc_ids, groups), np.diff(groups, append=len(doc_ids))
        )
        duplicates = window_at[suffixes[doc_ids > min_ids]]
        return np.bincount(
            segment_idx[duplicates], 1 << offsets[duplicates], len(rows)
        ).astype(np.uint32)

    @staticmethod
    def _unfold(
        masks: np.ndarray, distinct: Arrays, inverse: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Expand masks to all segment occurrences, marking every window if the id is larger."""
        _, rows, min_ids = distinct
        full_masks = ((1 << rows[:, -1].astype(np.int64)) - 1).astype(np.uint32)
        return np.where(ids > min_ids[inverse], full_masks[inverse], masks[inverse])

    def mark_windows(
        self, anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray
    ) -> Arrays:
        """Mark duplicate windows in a shard's segments, sorting a few anchors at a time."""
        inverse, distinct = _deduplicate_rows(self._keys(anchors, rows), rows, ids)
        keys, rows, min_ids = distinct
        bounds = np.append(
            np.flatnonzero(run_starts(self._anchors_of(keys))), len(keys)
        )
        splits = [
            bounds[part.start]
            for part in bounded_slices(np.diff(bounds), _SORT_BATCH_SIZE)
        ]
        masks = [
            self._later_windows(rows[start:end], min_ids[start:end])
            for start, end in itertools.pairwise([*splits, len(keys)])
        ]
        return [self._unfold(np.concatenate(masks), distinct, inverse, ids)]

    def cut(self, _: int, block: Arrays, kinds: Arrays, replies: Arrays) -> dict:
        """Return each document in a block with its removed spans and remaining bytes."""
        doc_ids, bounds, text = block
        is_duplicate = np.zeros(len(text), bool)
        reply_offset = 0
        for distinct, (inverse, positions, ids) in self._candidates(block, kinds):
            masks = self._unfold(replies[0][reply_offset:], distinct, inverse, ids)
            reply_offset += len(distinct[0])
            for offset in range(self._most_windows):
                is_duplicate[positions[masks & (1 << offset) != 0] + offset] = True

        transitions = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = transitions[::2]
        ends = transitions[1::2] + self.min_bytes - 1
        doc_idx = np.searchsorted(bounds, starts, "right") - 1
        new_span = run_starts(doc_idx) | (starts > np.roll(ends, 1))
        starts = starts[new_span]
        ends = ends[np.roll(new_span, -1)]
        doc_idx = doc_idx[new_span]

        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(text)
        )
        kept_bytes = text[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        n_removed = np.bincount(doc_idx, ends - starts, len(doc_ids)).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - bounds[doc_idx], ends - bounds[doc_idx]], ["start", "end"]
        )
        return {
            "doc_id": doc_ids,
            "n_bytes": np.diff(bounds),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(doc_idx, np.arange(len(bounds))), spans
            ),
            "kept": from_bytes(kept_bytes, bounds - sizes_to_offsets(n_removed)),
        }


def _make_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, block_bytes):
        text, bounds = raw_bytes(batch["text"])
        data = pack([batch["doc_id"].to_numpy(), bounds, text])
        yield pa.record_batch({"n_bytes": [len(text)], "data": [data]})


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove passages of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns one row per input row: ``doc_id``; ``n_bytes``; ``spans``, the maximal removed ranges as
    byte offsets ``start`` and ``end``; and ``kept``, the remaining bytes. A span boundary may split
    a character, so ``kept`` is binary. Matches never cross document boundaries and are evaluated
    against the original input.

    Null text is treated as empty, and long texts are not truncated. Null ids stay null and sort
    last. Repeats within a text, or between rows with the same id (such as duplicate rows), are not
    removed. Empty input produces empty output. Other columns are ignored.
    """
    if min_bytes < 16:
        raise ValueError(f"a passage must have at least 16 bytes, not {min_bytes}")
    blocks = select_id_and_text(docs).mapInArrow(
        partial(_make_blocks, block_bytes=block_bytes), "n_bytes bigint, data binary"
    )
    blocks, metrics = materialize_with_metrics(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        n_bytes=F.zeroifnull(F.sum("n_bytes")),
    )
    # Truncate anchors as far as possible while keeping the collision rate below 1 in 200.
    anchor_bits = min(max(metrics["n_bytes"].bit_length() + 4, 24), 52)
    search = _PassageSearch(min_bytes, anchor_bits, HOT_SEGMENTS)
    n_shards = metrics["n_bytes"] // block_bytes
    kinds = exchange_messages(
        [blocks], search.count_anchors, search.classify_anchors, n_shards
    )
    masks = exchange_messages(
        [blocks, kinds], search.send_segments, search.mark_windows, 2 * n_shards
    )
    deduplicated = map_blocks(
        [blocks, kinds, masks],
        search.cut,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, "
        "kept binary",
    )
    return restore_null_ids(deduplicated)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages of 50+ bytes seen in earlier documents."""
    return remove_repeated_passages(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
