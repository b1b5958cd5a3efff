"""Utilities for splitting Arrow text batches into size-limited chunks and words within a task.

A ragged array is stored as flat ``values`` and ``offsets``, where row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SLICE_BYTES = 2 << 20


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert row sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within that row, given the row sizes."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return rows, np.arange(len(rows)) - sizes_to_offsets(sizes)[rows]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield balanced slices of consecutive rows, each exceeding size ``limit`` by at most one row."""
    if len(sizes):
        offsets = sizes_to_offsets(sizes)
        num_slices = int(offsets[-1]) // limit + 1
        starts = np.searchsorted(
            offsets, np.arange(num_slices) * (offsets[-1] / num_slices)
        )
        boundaries = sorted({*starts.tolist(), len(sizes)})
        yield from itertools.starmap(slice, itertools.pairwise(boundaries))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string or binary array, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets; the inverse of ``raw_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Group whole texts into chunks of about ``limit`` bytes. The default fits in a CPU cache."""
    sizes = np.diff(raw_bytes(texts)[1]) + 1
    return (texts[rows] for rows in bounded_slices(sizes, limit))


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` in their ``text`` column."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = np.diff(raw_bytes(batch["text"])[1]) + 8
        for rows in bounded_slices(sizes, target_bytes // 16 + 1):
            buffer.append(batch[rows])
            buffered_bytes += sizes[rows].sum()
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII ``separators`` and lowercase A-Z, returning words and per-text offsets."""
    data, offsets = raw_bytes(texts)
    data = data.tobytes()
    in_word = np.frombuffer(
        data.translate(bytes(c not in separators for c in range(256))), bool
    )
    # True at each byte boundary where both adjacent bytes belong to the same word.
    same_word = np.zeros(len(data) + 1, bool)
    same_word[1:-1] = in_word[1:] & in_word[:-1]
    same_word[offsets] = False
    starts = np.flatnonzero(in_word & ~same_word[:-1])
    ends = np.flatnonzero(in_word & ~same_word[1:])
    word_bytes = data.translate(bytes(range(256)).lower(), separators)
    return from_bytes(word_bytes, sizes_to_offsets(ends - starts + 1)), np.searchsorted(
        starts, offsets
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each whitespace-delimited word, and per-text offsets."""
    hashes, sizes = [], []
    for chunk in text_slices(texts):
        words, offsets = split_words(chunk, WHITESPACE)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        hashes.append(digests[words.indices.to_numpy()])
        sizes.append(np.diff(offsets))
    return np.concatenate(hashes), sizes_to_offsets(np.concatenate(sizes))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values, using the SplitMix64 finaliser constants."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
