"""A minimal perfect hash function over 128-bit keys (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

from __future__ import annotations

import numpy as np

from voxelmill.llm.ragged import prefix_sums

BITS_PER_KEY_AND_LEVEL = 2


class PerfectHash:
    """Maps n distinct keys to indices 0 to n - 1 using about 3.3 bits per key, without storing the keys.

    Each level is a bitset. A key is assigned to the first level where it hashes without a collision, and its index
    is the rank of its bit (the number of set bits before it). Each key is a row of two 64-bit integers.
    """

    def __init__(self, words: np.ndarray, level_sizes: np.ndarray):
        self.words = words
        self.level_sizes = level_sizes
        self._bits_before = prefix_sums(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = -(-len(keys) * BITS_PER_KEY_AND_LEVEL // 64) * 64
            positions = _bit_position(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        words = np.packbits(np.concatenate(levels), bitorder="little").view(np.uint64)
        return cls(words, np.array([len(level) for level in levels], np.int64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. An unknown key maps to -1 or to the index of another key."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            if not len(pending):
                break
            word, bit = np.divmod(
                offset + _bit_position(keys[pending], level, size), 64
            )
            shifted_words = self.words[word] << (63 - bit).astype(np.uint64)
            found = (shifted_words >> 63).astype(bool)
            indices[pending[found]] = (
                self._bits_before[word] + np.bitwise_count(shifted_words) - 1
            )[found]
            pending = pending[~found]
            offset += size
        return indices


def _bit_position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    high, low = keys.astype(np.uint64).T
    return (
        _splitmix64_finalize(high ^ _splitmix64_finalize(low + level)) % size
    ).astype(np.int64)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
