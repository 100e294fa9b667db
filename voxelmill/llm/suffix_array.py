"""A suffix array over integer symbols, with vectorized search for many patterns at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from voxelmill.llm.ragged import concat_ranges, is_run_start


class SuffixMatches(NamedTuple):
    """The query suffixes at `starts` match the first `length` symbols of the suffixes in `order[low:high]`."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class QueryPrefixTrie:
    """Trie over the first `depth` symbols of each query suffix, so that common prefixes are searched only once.

    `starts[level]` holds one representative suffix per node at that level, and `starts[-1]` holds all suffixes. The
    children of node i range from `children[level][i]` up to `children[level][i + 1]`. Suffixes listed in `apart`
    never share a node.
    """

    def __init__(self, query: np.ndarray, depth: int, apart: Sequence[int] = ()):
        order = np.flatnonzero(query >= 0).astype(np.int32)
        is_isolated = np.zeros(len(query), bool)
        is_isolated[np.asarray(apart, np.int64)] = True
        node_ids = np.zeros(len(order), np.int64)
        node_starts = []
        for level in range(depth):
            keys = node_ids << 32 | query.take(order + level, mode="clip") + 1
            sort_order = np.argsort(keys)
            order = order[sort_order]
            sorted_isolated = is_isolated[order]
            is_node_start = (
                is_run_start(keys[sort_order])
                | sorted_isolated
                | np.roll(sorted_isolated, 1)
            )
            node_ids = np.cumsum(is_node_start)
            node_starts.append(np.flatnonzero(is_node_start))
        node_starts.append(np.arange(len(order)))
        self.starts = [order[level_starts] for level_starts in node_starts]
        self.children = [
            np.searchsorted(child_starts, np.append(parent_starts, len(order))).astype(
                np.int32
            )
            for parent_starts, child_starts in pairwise(node_starts)
        ]


class SuffixArray:
    """Suffix array whose `order` lists the suffixes of `symbols` in sorted order. The last symbol must be unique."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []

    def search(
        self,
        query: np.ndarray,
        complete_up_to: int,
        trie: QueryPrefixTrie | None = None,
    ) -> Iterator[SuffixMatches]:
        """Binary-search every suffix of `query`, extending by one symbol per step until no matches remain.

        Negative symbols never match, and the query must end with one. For lengths above `complete_up_to`, a suffix
        is pruned once all its matches are continuations of the previous suffix's matches. For lengths less than the
        depth of `trie`, one suffix represents all suffixes in its node. The trie may have been built before the
        query's symbols were remapped.
        """
        trie = trie or QueryPrefixTrie(query, 0)
        nodes = np.arange(len(trie.starts[0]))
        low = np.zeros_like(nodes)
        high = np.full_like(nodes, len(self.order))
        for depth, children in enumerate(trie.children):
            starts = trie.starts[depth][nodes]
            matched, low, high = self._narrowed(depth, low, query[starts + depth])
            if not len(matched):
                return
            if depth + 1 < len(trie.children):
                yield SuffixMatches(depth + 1, starts[matched], low, high)
            nodes = nodes[matched]
            n_children = children[nodes + 1] - children[nodes]
            nodes = concat_ranges(children[nodes], n_children)
            low = low.repeat(n_children)
            high = high.repeat(n_children)

        starts = trie.starts[-1][nodes]
        sort_order = np.argsort(starts)
        prefix_matches = SuffixMatches(
            len(trie.children), starts[sort_order], low[sort_order], high[sort_order]
        )
        if prefix_matches.length:
            yield prefix_matches
        yield from self._extended(query, prefix_matches, complete_up_to)

    def _narrowed(
        self, depth: int, low: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return which ranges starting at `low` continue with their target symbol, and the matching subrange bounds."""
        keys, bounds = self._level(depth)
        search_keys = low.astype(np.int64) << 32 | targets
        indices = np.searchsorted(keys, search_keys)
        matched = np.flatnonzero(keys.take(indices, mode="clip") == search_keys)
        return matched, bounds[indices[matched]], bounds[indices[matched] + 1]

    def _level(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and bounds of the suffix ranges that share a prefix of `depth + 1` symbols.

        Each key packs the start of the parent range followed by the last symbol, so the keys are also sorted.
        """
        if depth == len(self._levels):
            parent_bounds = (
                self._levels[-1][1] if depth else np.array([0, len(self.order)])
            )
            keys = np.repeat(
                parent_bounds[:-1].astype(np.int64) << 32, np.diff(parent_bounds)
            )
            keys |= self.symbols.take(self.order + depth, mode="clip")
            range_starts = np.flatnonzero(is_run_start(keys))
            self._levels.append(
                (
                    keys[range_starts],
                    np.append(range_starts, len(keys)).astype(np.int32),
                )
            )
        return self._levels[depth]

    def _extended(
        self, query: np.ndarray, matches: SuffixMatches, complete_up_to: int
    ) -> Iterator[SuffixMatches]:
        starts, low, high = (array.astype(np.int64) for array in matches[1:])
        for depth in count(matches.length):
            prev_counts = high - low
            targets = query[starts + depth]
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            active = low < high
            if depth >= complete_up_to:
                active[1:] &= (np.diff(starts) > 1) | (
                    (high - low)[:-1] < prev_counts[1:]
                )
            if not active.any():
                return
            starts = starts[active]
            low = low[active]
            high = high[active]
            yield SuffixMatches(depth + 1, starts, low, high)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            too_small = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[too_small]] = middle[too_small] + 1
            high[active[~too_small]] = middle[~too_small]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only groups that are still tied (Larsson and Sadakane, 2007)."""
    order = np.arange(len(symbols))
    rank = np.append(symbols, 0).astype(np.int64)
    tied, prefix_length = order.copy(), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank[suffixes + prefix_length]
        sort_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_order]
        is_group_start = is_run_start(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return order
