"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, least significant first. Level 0 stores the first chunk of every
value, level 1 the second chunk of those that have one, and so on. Each level's continuation bitmap
marks the values with more chunks. The number of set bits before a value, its *rank*, is its index
in the next level. A rank directory makes this lookup constant time, allowing random access.

The encoding is an array of little-endian 64-bit words::

    number of levels
    per level: chunk width, number of chunks
    per level: chunks, bit-packed from the low bits without crossing word boundaries
               except on the last level: the bitmap, in groups of eight words,
                                         and the rank at the start of each group
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD = np.dtype("<u8")

_GROUP_WORDS = 8
_GROUP_BITS = 64 * _GROUP_WORDS


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise encoded size, by dynamic programming from the top bit."""
    bits = max(int(values.max(initial=0)).bit_length(), 1)
    level_sizes = [
        len(values),
        *(np.count_nonzero(values >= 1 << low) for low in range(1, bits)),
    ]
    best = {bits: (0.0, [])}
    for low in reversed(range(bits)):
        candidates = []
        for high in range(low + 1, bits + 1):
            chunk_cost = 64 / (64 // (high - low)) + (high < bits) * (
                1 + 1 / _GROUP_WORDS
            )
            candidates.append(
                (
                    level_sizes[low] * chunk_cost + best[high][0],
                    [high - low, *best[high][1]],
                )
            )
        best[low] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit ``values`` as an array of 64-bit words."""
    values = values.astype(np.uint32)
    widths = optimal_chunk_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        chunks_per_word = 64 // width
        words = np.zeros(-(-len(values) // chunks_per_word), WORD)
        for slot in range(chunks_per_word):
            chunks = values[slot::chunks_per_word].astype(WORD) & ((1 << width) - 1)
            words[: len(chunks)] |= chunks << slot * width
        sections.append(words)
        if level < len(widths):
            has_next = values >= 1 << width
            padded = np.pad(has_next, (0, -len(values) % _GROUP_BITS))
            bitmap = np.packbits(padded, bitorder="little").view(WORD)
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _GROUP_WORDS)
                .sum(axis=1, dtype=WORD)
            )
            sections += [bitmap, np.cumsum(popcounts) - popcounts]
            values = values[np.flatnonzero(has_next)] >> width
    return np.concatenate([np.array(header, WORD), *sections])


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    words: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word_idx, slots = np.divmod(indices, 64 // self.width)
        return (self.words[word_idx] >> (slots * self.width).astype(WORD)) & (
            (1 << self.width) - 1
        )

    def all_chunks(self) -> np.ndarray:
        chunks = np.empty((len(self.words), 64 // self.width), np.uint32)
        for slot in range(chunks.shape[1]):
            chunks[:, slot] = (self.words >> slot * self.width) & (
                (1 << self.width) - 1
            )
        return chunks.ravel()[: self.count]

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices // 64] >> (indices % 64).astype(WORD)) & 1 == 1

    def ranks(self, indices: np.ndarray) -> np.ndarray:
        groups, offsets = np.divmod(indices, _GROUP_BITS)
        mask_widths = np.clip(
            offsets[:, None] - np.arange(0, _GROUP_BITS, 64), 0, 64
        ).astype(WORD)
        masked = self.bitmap.reshape(-1, _GROUP_WORDS)[groups] & (
            (np.uint64(1) << mask_widths) - 1
        )
        return (self.directory[groups] + np.bitwise_count(masked).sum(axis=1)).astype(
            np.int64
        )


class AddressableCodes:
    """A zero-copy view of encoded values, so ``words`` may be backed by a memory-mapped file."""

    def __init__(self, words: np.ndarray) -> None:
        num_levels = int(words[0])
        self._levels, offset = [], 1 + 2 * num_levels
        for level, (width, count) in enumerate(
            words[1:offset].reshape(-1, 2).tolist(), 1
        ):
            num_groups = -(-count // _GROUP_BITS) if level < num_levels else 0
            sections = []
            for size in (
                -(-count // (64 // width)),
                num_groups * _GROUP_WORDS,
                num_groups,
            ):
                sections.append(words[offset : offset + size])
                offset += size
            self._levels.append(_Level(width, count, *sections))
        if offset != len(words):
            raise ValueError(
                f"the code should have {offset} words, but has {len(words)}"
            )

    def __len__(self) -> int:
        return self._levels[0].count

    def take(self, positions: np.ndarray | list[int]) -> np.ndarray:
        """Decode the values at ``positions``, reading only a few words per level for each."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"positions must lie between 0 and {len(self) - 1}")
        values = np.zeros(len(indices), WORD)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << shift
            if level is not self._levels[-1]:
                has_next = level.goes_on(indices)
                shift = shift + level.width
                pending = pending[has_next]
                indices = level.ranks(indices[has_next])
        return values.astype("<u4")

    def to_numpy(self) -> np.ndarray:
        """Decode all values in order, without rank lookups."""
        values = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            high_bits, values = values, level.all_chunks()
            has_next = np.unpackbits(
                level.bitmap.view(np.uint8), bitorder="little"
            ).view(bool)
            values[np.flatnonzero(has_next)] |= high_bits << level.width
        return values.astype("<u4", copy=False)
