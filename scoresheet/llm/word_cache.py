"""Word-level caching of token ids, so that each common word is tokenized only once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from scoresheet.llm.words import from_bytes, raw_bytes, text_slices, sizes_to_offsets

_Built = TypeVar("_Built")


def once_per_worker(
    spark: SparkSession, factory: Callable[[], _Built]
) -> Callable[[], _Built]:
    """Return a getter for tasks that calls ``factory`` once per Python worker and caches the result.

    A worker keeps its copy of a broadcast between the tasks of a job, and drops it afterwards.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> _Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def find_safe_byte_splits(tokens: Iterable[bytes]) -> np.ndarray:
    """Build a lookup table of safe split points, indexed by ``[byte, next byte]``.

    A split is safe if no token contains the byte pair and it falls on a UTF-8 character boundary.
    """
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for token in tokens for pair in zip(token, token[1:])}:
        can_split[pair] = False
    return can_split


class WordCache:
    """Splits texts where ``split_table[byte, next byte]`` is true and caches each word's token ids.

    The table must only allow splits that leave the tokenizer's output unchanged. The cache holds
    up to ``room`` bytes of words and ids. It is rehashed on every call, so each call should pass
    at least a quarter as much text to amortize that cost.
    """

    def __init__(
        self,
        split_table: np.ndarray,
        encode_words: Callable[[list[str]], Iterable[list[int]]],
        room: int,
    ) -> None:
        self._room = room
        self._cuts = split_table.ravel()
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more texts, returning concatenated token ids and per-text offsets."""
        chunks = [self._cut(chunk) for chunk in text_slices(texts)]
        encoded = self._look_up([words.dictionary for words, _ in chunks])
        ids = []
        sizes = []
        for words, offsets in chunks:
            id_bytes, word_offsets = raw_bytes(encoded.take(words.indices))
            ids.append(id_bytes.view(np.int32))
            sizes.append(np.diff(word_offsets[offsets]) // 4)
            encoded = encoded[len(words.dictionary) :]
        # Release unused memory, or a reused worker would retain its peak allocation across jobs.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))

    def _look_up(self, words: list[pa.Array]) -> pa.Array:
        """Return the packed token ids of each word in the given arrays, and update the cache."""
        # Cached words come first, so new words get the next indices in order of first occurrence.
        indexed = pa.concat_arrays([self._words, *words]).dictionary_encode()
        distinct = indexed.dictionary
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._ids, self._encode_new(distinct[num_cached:])])

        # Common words tend to appear early, so evict the newest entries first.
        cumulative_bytes = (
            raw_bytes(distinct)[1]
            + raw_bytes(encoded)[1]
            + 16 * np.arange(len(distinct) + 1)
        )
        max_bytes = (
            self._room if cumulative_bytes[-1] <= self._room else self._room * 3 // 4
        )
        num_retained = np.searchsorted(cumulative_bytes, max_bytes, "right") - 1
        self._words, self._ids = distinct[:num_retained], encoded[:num_retained]
        return encoded.take(indexed.indices[num_cached:])

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts, returning dictionary-encoded words and per-text offsets."""
        data, offsets = raw_bytes(texts)
        splits = np.zeros(len(data) + 1, bool)
        splits[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        return from_bytes(data, splits).dictionary_encode(), np.searchsorted(
            splits, offsets
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        word_strings = (
            words.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = array("i"), [0]
        for token_ids in self._encode_words(word_strings):
            ids.fromlist(token_ids)
            offsets.append(len(ids))
        return from_bytes(ids.tobytes(), np.array(offsets) * ids.itemsize)


def framed(
    ids: np.ndarray, offsets: np.ndarray, bos_id: int | None, eos_id: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``bos_id`` and append ``eos_id`` to each text's token ids, skipping either if None."""
    for token_id, positions in ((bos_id, slice(None, -1)), (eos_id, slice(1, None))):
        if token_id is not None:
            ids = np.insert(ids, offsets[positions], token_id)
            offsets = offsets + np.arange(len(offsets))
    return ids, offsets
