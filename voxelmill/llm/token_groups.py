"""Represent documents as sets of shingle hashes, and search groups of similar sets through their union."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voxelmill.llm.ragged import (
    Ragged,
    splitmix64,
    concat_ranges,
    is_run_start,
    split_words,
)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    A text with fewer than `shingle_size` words yields a single shingle, and a text with no words yields none.
    """
    words, bounds = split_words(Ragged.from_arrow(pc.ascii_lower(texts)))
    vocab, word_ids = words.distinct()
    hashes = vocab.digests()[:, 0].view(np.uint64)[word_ids]
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = concat_ranges(bounds[:-1], n_shingles)
    stops = np.repeat(bounds[1:], n_shingles)

    tokens = hashes[starts]
    for step in range(1, shingle_size):
        tokens = splitmix64(tokens) + hashes.take(starts + step, mode="clip") * (
            starts + step < stops
        )
    shingles = Ragged.from_lengths(tokens.view(np.int64), n_shingles)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = is_run_start(shingles.values)
    is_first[shingles.bounds[:-1][n_shingles > 0]] = True
    unique_indices = np.flatnonzero(is_first)
    return Ragged(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.bounds),
    )


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, in `percent`, and the bounds it implies. Uses only integer arithmetic."""

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be from 1 to 100 percent")

    def links(self, overlap, size, other_size):
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def min_overlap(self, size):
        """Return the minimum number of tokens that a set of this size shares with any matching set."""
        return -(-self.percent * size // 100)

    def n_leading(self, size):
        """Return the prefix length for prefix filtering, assuming that all sets use the same token order."""
        return np.minimum(size - self.min_overlap(size) + self._spare(size), size)

    def min_hits(self, size):
        """Return the minimum prefix overlap between a set and any matching set (Wang, Li and Feng, 2012)."""
        return self._spare(self.min_overlap(size))

    @staticmethod
    def _spare(size):
        """Return the prefix extension. One token suffices, but more filter out candidates that overlap by chance."""
        return np.minimum(size // 40 + 2, size)


class TokenGroup:
    """A group of similar sets, stored as the `union` of their tokens and one bitmap over that union per member."""

    def __init__(self, members: Sequence[np.ndarray], threshold: JaccardThreshold):
        self._threshold = threshold
        self._sizes = np.array([len(tokens) for tokens in members])
        tokens = np.sort(np.concatenate(members))
        self.union = tokens[is_run_start(tokens)]
        self._rows = np.array([self._bits(self._shared(tokens)) for tokens in members])

    def partners(self, query: np.ndarray) -> np.ndarray:
        """Return the indices of members that match `query`, skipping the scan if the union rules out a match."""
        shared = self._shared(query)
        if not self._threshold.links(
            len(shared), len(query), max(len(shared), self._sizes.min())
        ):
            return np.zeros(0, np.int64)
        return self._open(shared, len(query))

    def _open(self, shared: np.ndarray, query_size: int) -> np.ndarray:
        overlaps = np.bitwise_count(self._rows & self._bits(shared)).sum(
            axis=1, dtype=np.int64
        )
        return np.flatnonzero(self._threshold.links(overlaps, query_size, self._sizes))

    def _shared(self, tokens: np.ndarray) -> np.ndarray:
        """Return the indices in `union` of the given tokens, omitting tokens that it does not contain."""
        indices = np.searchsorted(self.union, tokens)
        return indices[self.union.take(indices, mode="clip") == tokens]

    def _bits(self, indices: np.ndarray) -> np.ndarray:
        mask = np.zeros(-(-len(self.union) // 64) * 64, bool)
        mask[indices] = True
        return np.packbits(mask).view(np.uint64)
