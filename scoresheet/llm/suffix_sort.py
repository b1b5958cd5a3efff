"""Two-stage suffix sorting for inputs of about 1 MB (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes (those smaller than their successor) are sorted directly. The remaining
L-type suffixes are placed by induced sorting, in a single scan over the first-byte buckets.
"""

from __future__ import annotations

import numpy as np

from scoresheet.llm.words import run_starts, sizes_to_offsets


def uint64_windows(text: np.ndarray, padding: int) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, followed by ``padding`` zeros."""
    padded = np.concatenate([text, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(text) + padding, "<u8", padded, strides=1)


def _is_s_type_suffix(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. The next distinct byte determines the type of each run."""
    starts = np.flatnonzero(run_starts(text))
    run_bytes = text[starts]
    return np.repeat(
        np.append(run_bytes[:-1] < run_bytes[1:], False),
        np.diff(starts, append=len(text)),
    )


def _sort_by_prefix(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort ``suffixes`` in place a few bytes per pass, refining only those that are still tied."""
    windows, offset = uint64_windows(text, depth), 0
    positions = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    while len(positions) and offset < depth:
        # Pack the group id, next bytes and index into one key, since plain integers sort fastest.
        index_bits = len(positions).bit_length()
        prefix_bits = (64 - index_bits - int(group_ids[-1]).bit_length()) // 8 * 8
        tied = suffixes[positions]
        keys = (
            group_ids << prefix_bits
            | windows[tied + offset].byteswap() >> (64 - prefix_bits)
        ) << index_bits
        keys |= np.arange(len(tied), dtype=np.uint64)
        keys.sort()
        suffixes[positions] = tied[(keys & ((1 << index_bits) - 1)).view(np.int64)]
        starts = run_starts(keys >> index_bits)
        still_tied = np.flatnonzero(~(starts & np.append(starts[1:], True)))
        positions = positions[still_tied]
        group_ids = np.cumsum(starts[still_tied], dtype=np.uint64)
        offset += prefix_bits // 8
    return suffixes


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of non-empty ``text``, sorted by their first ``depth`` bytes.

    Suffixes shorter than ``depth`` are zero-padded.
    """
    is_s_type = _is_s_type_suffix(text)
    s_suffixes = _sort_by_prefix(text, np.flatnonzero(is_s_type), depth)

    # S-type suffixes go at the end of each bucket.
    bucket_offsets = sizes_to_offsets(np.bincount(text, minlength=256))
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    shifts = bucket_offsets[1:] - np.cumsum(s_counts)
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[np.arange(len(s_suffixes)) + np.repeat(shifts, s_counts)] = s_suffixes

    next_free = bucket_offsets[:-1].copy()
    prev_is_l_type = np.append(False, ~is_s_type)

    def induce_predecessors(suffixes: np.ndarray) -> None:
        induced = suffixes[prev_is_l_type[suffixes]] - 1
        first_bytes = text[induced]
        counts = np.bincount(first_bytes, minlength=256)
        positions = np.arange(len(induced)) + np.repeat(
            next_free - sizes_to_offsets(counts)[:-1], counts
        )
        suffix_array[positions] = induced[np.argsort(first_bytes, kind="stable")]
        next_free[:] += counts

    induce_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_end := next_free[byte]):
            induce_predecessors(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce_predecessors(suffix_array[scan_start : bucket_offsets[byte + 1]])
    return suffix_array


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous entry, up to ``depth`` bytes."""
    windows = uint64_windows(text, depth)
    lcp = np.zeros(len(suffixes), np.int64)
    matching = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        diff_bits = (
            windows[suffixes[matching] + offset]
            ^ windows[suffixes[matching - 1] + offset]
        )
        lcp[matching] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        matching = matching[diff_bits == 0]
    return np.minimum(lcp, depth)
