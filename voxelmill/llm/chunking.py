"""Content-defined chunking with a gear rolling hash (Xia et al., 2014)."""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np

from voxelmill.llm.ragged import Ragged, is_utf8_char_start

WINDOW = 16
CANDIDATES_PER_MIN_SIZE = 2
MAX_TO_MIN_SIZE = 8

_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(512), "<u2")
_BLOCK_SIZE = 1 << 16


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash `h = (h << 1) + gear[byte]` at each byte, covering the last `WINDOW` bytes.

    The recurrence is unrolled by doubling the window. Data is processed in blocks that fit in the CPU cache.
    """
    hashes = np.empty(len(data), np.uint16)
    for start in range(0, len(data), _BLOCK_SIZE):
        overlap = min(start, WINDOW)
        block = _GEAR_TABLE.take(data[start - overlap : start + _BLOCK_SIZE])
        for width in (1, 2, 4, 8):
            block[width:] += block[:-width] << width
        hashes[start : start + _BLOCK_SIZE] = block[overlap:]
    return hashes


def split_chunks(texts: Ragged, min_size: int) -> tuple[Ragged, np.ndarray]:
    """Split texts into chunks and return them with each text's chunk offsets. An empty text has no chunks.

    A cut point is a position whose hash is below a threshold and is the local minimum within `min_size` bytes. Cuts
    therefore depend only on nearby bytes, and an insertion does not affect distant ones. The average chunk is a
    little over twice `min_size`; chunks longer than `MAX_TO_MIN_SIZE * min_size` get fallback cuts. Cuts never
    split a UTF-8 character.
    """
    if min_size < WINDOW:
        raise ValueError(f"chunks must have at least {WINDOW} bytes")
    data = texts.values
    hashes = gear_hashes(data)
    cuts = (
        np.flatnonzero(hashes[:-1] <= (CANDIDATES_PER_MIN_SIZE << 16) // min_size) + 1
    )
    text_end_idx = np.searchsorted(texts.bounds, cuts, "right")
    is_interior = (cuts - texts.bounds[text_end_idx - 1] >= min_size) & (
        texts.bounds[text_end_idx] - cuts >= min_size
    )
    cuts = cuts[is_interior & is_utf8_char_start(data[cuts])]
    bounds = _merge_cuts(
        texts.bounds, cuts[_is_local_minimum(cuts, hashes[cuts - 1], min_size)]
    )
    bounds = _merge_cuts(bounds, _find_fallback_cuts(data, hashes, bounds, min_size))
    return Ragged(data, bounds), np.searchsorted(bounds, texts.bounds)


def _is_local_minimum(
    positions: np.ndarray, values: np.ndarray, radius: int
) -> np.ndarray:
    is_minimum = np.ones(len(positions), bool)
    for step in count(1):
        in_range = positions[step:] - positions[:-step] < radius
        if not in_range.any():
            return is_minimum
        right_is_smaller = values[step:] < values[:-step]
        is_minimum[:-step] &= ~(in_range & right_is_smaller)
        is_minimum[step:] &= ~(in_range & ~right_is_smaller)


def _find_fallback_cuts(
    data: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, min_size: int
) -> np.ndarray:
    """Repeatedly split oversized chunks at the minimum hash between `min_size` and `2 * min_size` bytes ahead.

    Most oversized chunks are periodic text, with too few distinct hashes to produce a regular cut. The minimum
    falls at the same offset in every period, so such text yields identical chunks regardless of where it starts,
    which fixed-size splitting would not.
    """
    cuts = []
    for chunk_idx in np.flatnonzero(np.diff(bounds) > min_size * MAX_TO_MIN_SIZE):
        start, stop = bounds[chunk_idx : chunk_idx + 2].tolist()
        masked_hashes = np.where(
            is_utf8_char_start(data[start + 1 : stop]),
            hashes[start : stop - 1],
            np.int32(1 << 16),
        )
        cut = 0
        while stop - start - cut >= 3 * min_size:
            cut += min_size + int(
                masked_hashes[cut + min_size - 1 : cut + 2 * min_size - 1].argmin()
            )
            cuts.append(start + cut)
    return np.array(cuts, np.int64)


def _merge_cuts(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    positions = np.sort(np.concatenate([first, second]), kind="stable")
    return positions[np.diff(positions, prepend=-1) > 0]
