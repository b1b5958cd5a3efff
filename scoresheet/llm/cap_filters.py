"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that matches vectors whose cosine similarity with it exceeds a threshold,
the cap height. Similar vectors share filters far more often than unrelated ones. With hundreds of
filters per vector, a brute-force scan is too expensive, so each direction concatenates one short
codeword per coordinate block. A vector's matching filters can then be enumerated in time
proportional to the number of matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from scoresheet.llm.words import mix64

_BLOCK_DIMENSIONS = 16
_MAX_CODEWORDS = 256
_FILTERS_PER_VECTOR = 2048
# Average number of filters a vector matches per code.
_PASSED_PER_CODE = 2
_TRIALS = 4096


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)).astype(
        np.float32
    )


@dataclass(frozen=True)
class CapFilters:
    """A family of ``codes`` independent product codes, each with ``codewords ** blocks`` filters.

    Each code applies its own random orthogonal projection, so the collision probability of two
    vectors depends on their cosine similarity, only weakly on their dimension, and not on their
    absolute orientation.
    """

    blocks: int
    codewords: int
    height: float
    codes: int
    seed: int

    @classmethod
    def tuned(
        cls, n_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> CapFilters:
        """Build filters that achieve ``recall`` at ``min_cosine``, and higher recall above it.

        Code size scales with ``n_vectors`` to keep false positives per vector low and constant.
        The cap height and number of codes are calibrated on random pairs.
        """
        n_filters = _FILTERS_PER_VECTOR * max(n_vectors, 64)
        n_blocks = math.ceil(math.log(n_filters, _MAX_CODEWORDS))
        family = cls(n_blocks, math.ceil(n_filters ** (1 / n_blocks)), 1.0, 1, seed)
        shape = (2, n_blocks, _TRIALS, _BLOCK_DIMENSIONS)
        points, noise = np.random.default_rng(seed).standard_normal(shape)
        scores = family.block_scores(points, 0)
        # Start at the height where 10% of points match at least one filter, then lower it.
        family = replace(
            family, height=float(np.quantile(scores.max(axis=2).mean(axis=0), 0.9))
        )
        while len(family.decode(scores)[0]) < _PASSED_PER_CODE * _TRIALS:
            family = replace(family, height=family.height - 0.005)
        neighbors = min_cosine * points + math.sqrt(1 - min_cosine**2) * noise
        hits = [
            set(zip(*family.decode(s)))
            for s in (scores, family.block_scores(neighbors, 0))
        ]
        collision_rate = len({row for row, _ in hits[0] & hits[1]}) / (_TRIALS + 1)
        if not collision_rate:
            raise ValueError(f"a cosine of {min_cosine} is too low for filters to find")
        return replace(
            family, codes=math.ceil(math.log(1 - recall) / math.log(1 - collision_rate))
        )

    def block_scores(self, points: np.ndarray, code: int) -> np.ndarray:
        """Return block-to-codeword cosine similarities, with shape (blocks, points, codewords)."""
        shape = (self.blocks, self.codewords, _BLOCK_DIMENSIONS)
        codebook = np.random.default_rng([self.seed, code, 0, 1]).standard_normal(shape)
        return _l2_normalize(points) @ _l2_normalize(codebook).transpose(0, 2, 1)

    def decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the point indices and filter ids whose mean block score is at least ``height``.

        A codeword prefix is pruned if it cannot reach the threshold even with the best codewords
        of the remaining blocks.
        """
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.blocks * self.height
        rows = np.flatnonzero(slack >= 0)
        slack = slack[rows]
        filter_ids = np.zeros(len(rows), np.int64)
        for block in range(self.blocks):
            remaining_slack = slack[:, None] - (
                max_scores[block, rows, None] - scores[block, rows]
            )
            prefixes, codeword_ids = np.nonzero(remaining_slack >= 0)
            rows = rows[prefixes]
            slack = remaining_slack[prefixes, codeword_ids]
            filter_ids = filter_ids[prefixes] * self.codewords + codeword_ids
        return rows, filter_ids

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter key of every filter match in ``vectors``."""
        input_dim, rows, keys = vectors.shape[1], [], []
        vectors = _l2_normalize(vectors)
        output_dim = self.blocks * _BLOCK_DIMENSIONS
        for code in range(self.codes):
            rng = np.random.default_rng([self.seed, code, input_dim])
            basis = np.linalg.qr(
                rng.standard_normal(sorted([input_dim, output_dim])[::-1])
            ).Q
            points = vectors @ (basis if input_dim >= output_dim else basis.T).astype(
                np.float32
            )
            points = points.reshape(len(vectors), self.blocks, -1).transpose(1, 0, 2)
            points, filter_ids = self.decode(self.block_scores(points, code))
            rows.append(points)
            keys.append(
                mix64(filter_ids.view(np.uint64) + rng.integers(2**64, dtype=np.uint64))
            )
        return np.concatenate(rows), np.concatenate(keys).view(np.int64)
