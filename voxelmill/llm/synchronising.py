"""Find runs (maximal repetitions) in a sequence using string synchronising sets (Kempa and Kociumaka, 2019).

At scale t, a position is *synchronising* if the first or last of the t + 1 consecutive length-t windows starting there
has the minimum hash. This depends only on the position's *context* of 2t symbols, so the same positions are selected
in every period of a run. A context at least as long as the period recurs only a full period later. Consecutive
positions with equal contexts therefore give candidates for all periods in (t, 2t], using about 2 / t of the positions.

Windows in highly periodic text would all tie, so they are never selected. Those regions are detected first: the
shortest periods by comparing the sequence with a shifted copy of itself, and the rest at smaller scales.
"""

from __future__ import annotations

import numpy as np

from voxelmill.llm.ragged import Ragged, splitmix64, concat_ranges, is_run_start

# To be detected, a run must contain two periods plus a context of up to two more.
MIN_REPEATS = 4
INITIAL_SCALE = 8

_SENTINEL_HASH = np.iinfo(np.uint64).max


def find_runs(sequences: Ragged) -> tuple[np.ndarray, ...]:
    """Return the sequence index, start, length and smallest period of every run of at least `MIN_REPEATS` periods.

    Symbols must be non-negative integers. Runs are sorted by sequence, start and period. Hashes are only used to
    generate candidates; each run is verified and measured against the actual symbols.
    """
    # Sort by descending length so that the sequences long enough for each scale form a prefix of the array.
    order = np.argsort(-sequences.lengths, kind="stable")
    by_length = sequences.take(order)
    sentinels = -1 - np.arange(len(order))
    symbols = np.insert(
        by_length.values.astype(np.int64), by_length.bounds[1:], sentinels
    )
    offsets = by_length.bounds + np.arange(len(order) + 1)

    runs = np.hstack(
        [
            _find_short_period_runs(symbols, period)
            for period in range(1, INITIAL_SCALE + 1)
        ]
    )
    scale = 1
    window_hashes = splitmix64(symbols.view(np.uint64))
    while n_eligible := np.count_nonzero(by_length.lengths > MIN_REPEATS * scale):
        window_hashes = window_hashes[: offsets[n_eligible]]
        context_hashes = splitmix64(
            window_hashes[:-scale] * np.uint64(3) + window_hashes[scale:]
        )
        if scale >= INITIAL_SCALE:
            positions = find_synchronising_positions(
                window_hashes, scale, _find_periodic_windows(runs, scale)
            )
            runs = np.hstack(
                [
                    runs,
                    _verify_run_candidates(
                        symbols,
                        *_find_run_candidates(
                            positions, context_hashes[positions], scale
                        ),
                        scale,
                    ),
                ]
            )
        scale, window_hashes = 2 * scale, context_hashes

    # Deduplicate: a short-period run is also detected at multiples of its period.
    runs = runs[:, np.lexsort(runs[::-1])]
    starts, lengths, periods = runs[:, is_run_start(runs[0]) | is_run_start(runs[1])]
    rank = np.searchsorted(offsets, starts, "right") - 1
    result = np.array([order[rank], starts - offsets[rank], lengths, periods])
    return tuple(result[:, np.lexsort(result[[3, 1, 0]])])


def find_synchronising_positions(
    window_hashes: np.ndarray, scale: int, periodic: np.ndarray
) -> np.ndarray:
    """Return the synchronising set, given the window hash at each position and the positions of `periodic` windows."""
    ranks = window_hashes.copy()
    ranks[periodic[periodic < len(ranks)]] = _SENTINEL_HASH
    rolling_min, width = ranks, 1
    while width < scale:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= rolling_min[:-1]) & (endpoint_min != _SENTINEL_HASH)
    )


def _find_periodic_windows(runs: np.ndarray, scale: int) -> np.ndarray:
    """Return the starts of length-`scale` windows that lie within a known run and span at least `MIN_REPEATS` periods."""
    starts, lengths, _ = runs[:, (runs[1] >= scale) & (runs[2] * MIN_REPEATS <= scale)]
    return concat_ranges(starts, lengths - scale + 1)


def _find_short_period_runs(symbols: np.ndarray, period: int) -> np.ndarray:
    starts, lengths = _find_true_spans(symbols[period:] == symbols[:-period])
    return _spans_to_runs(starts, lengths, np.full(len(starts), period))


def _find_run_candidates(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose context recurs at a distance in (scale, 2 * scale], and those distances."""
    sort_order = np.argsort(context_hashes, kind="stable")
    positions = positions[sort_order]
    same_context = ~is_run_start(context_hashes[sort_order])[1:]
    periods = np.diff(positions)
    is_candidate = same_context & (scale < periods) & (periods <= 2 * scale)
    return positions[:-1][is_candidate], periods[is_candidate]


def _verify_run_candidates(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray, scale: int
) -> np.ndarray:
    """Expand candidates into verified runs. A run's candidates overlap and reach to within a period of both its ends."""
    sort_order = np.lexsort((positions, periods))
    positions = positions[sort_order]
    periods = periods[sort_order]
    is_first = is_run_start(periods) | (np.diff(positions, prepend=0) > 2 * scale)
    first = positions[is_first]
    last = positions[np.roll(is_first, -1)]
    periods = periods[is_first]
    low = np.maximum(first - periods, 0)
    high = np.minimum(last + 2 * scale + periods, len(symbols) - periods)

    indices = concat_ranges(low, high - low)
    shifts = np.repeat(periods, high - low)
    matches = symbols[indices] == symbols[indices + shifts]
    matches[np.cumsum(high - low) - 1] = False
    starts, lengths = _find_true_spans(matches)
    return _spans_to_runs(indices[starts], lengths, shifts[starts])


def _find_true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each contiguous span of true values."""
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return bounds[::2], bounds[1::2] - bounds[::2]


def _spans_to_runs(
    starts: np.ndarray, n_matches: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Convert spans of symbols that recur one period later to rows of start, length and period, dropping short runs."""
    runs = np.array([starts, n_matches + periods, periods], np.int64)
    return runs[:, runs[1] >= MIN_REPEATS * periods]
