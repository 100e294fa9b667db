"""Fuzzy hashing of 64-bit fingerprints with the perfect (23, 12, 7) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. Two words that differ in one bit either decode
to the same codeword, or each is at distance 4 from the other's codeword. They therefore share a codeword within
distance 4, of which each word has at most six, so the 12-bit codeword index is a hash key that tolerates one bit error.
"""

from __future__ import annotations

from itertools import combinations, permutations, product

import numpy as np

GENERATOR_POLYNOMIAL = 0b1100_0111_0101
WORD_BITS, CHECK_BITS = 23, 11
MAX_DISTANCE = 3

# The (bit offset, width) of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainders of 23-bit words modulo the generator polynomial, which are zero for codewords."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a table of error patterns of up to four bits per syndrome, sorted by Hamming weight and padded with -1."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    patterns = [[] for _ in range(1 << CHECK_BITS)]
    for error, syndrome in zip(errors, syndromes(np.array(errors))):
        patterns[syndrome].append(error)
    return np.array([row + [-1] * (6 - len(row)) for row in patterns], np.int32)


def _build_key_layouts() -> list[tuple[tuple[int, int], int]]:
    """Build pairs of a segment that tolerates one bit error and a mask of other bits that must match exactly.

    With three errors across three segments, either one segment has none and another at most one, or each has exactly
    one, in which case half of the second and half of the third are error-free. Every key thus covers at least 32 bits.
    """

    def bit_mask(offset: int, width: int) -> int:
        return ((1 << width) - 1) << offset

    def half_masks(offset: int, width: int) -> tuple[int, int]:
        return bit_mask(offset, width // 2), bit_mask(
            offset + width // 2, width - width // 2
        )

    full_segment_layouts = [
        (fuzzy, bit_mask(*exact)) for fuzzy, exact in permutations(SEGMENTS, 2)
    ]
    return full_segment_layouts + [
        (SEGMENTS[0], a | b)
        for a, b in product(half_masks(*SEGMENTS[1]), half_masks(*SEGMENTS[2]))
    ]


_ERROR_PATTERNS = _build_error_patterns()
_KEY_LAYOUTS = _build_key_layouts()


def nearby_codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word positions and codeword indices, such that words one bit apart share an index.

    Two such words are each within distance 4 of both nearest codewords, so only the smaller index is needed: each
    word omits indices greater than that of its nearest codeword.
    """
    errors = _ERROR_PATTERNS[syndromes(words)]
    indices = (words[:, None] ^ errors) >> CHECK_BITS
    positions, pattern_idx = np.nonzero((errors >= 0) & (indices <= indices[:, :1]))
    return positions, indices[positions, pattern_idx]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return about 32 keys per fingerprint, and each key's fingerprint. Fingerprints within three bits share a key."""
    bits = fingerprints.astype(np.uint64)
    keys, key_fingerprints = [], []
    for layout_idx, ((offset, width), exact_mask) in enumerate(_KEY_LAYOUTS):
        positions, indices = nearby_codeword_indices(
            (fingerprints >> offset & (1 << width) - 1) << (WORD_BITS - width)
        )
        label = (layout_idx << (WORD_BITS - CHECK_BITS) | indices).astype(np.uint64)
        keys.append(bits[positions] & exact_mask | label << offset)
        key_fingerprints.append(fingerprints[positions])
    return np.concatenate(keys).astype(np.int64), np.concatenate(key_fingerprints)
