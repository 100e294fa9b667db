"""Compute the BPE token count of every prefix of a piece of text using dynamic programming.

Dropping the last token from the encoding of a prefix gives the encoding of a shorter prefix. Therefore
`count[i] = count[i - size of last[i]] + 1`, and only the last token of each prefix has to be found. That token starts
as the last byte and is extended leftwards by merges. The text to its left is a shorter prefix, whose own last token
was built from a chain of increasingly long right children. The token merges with the first of these whose merge with
it ranks ahead of the next merge in the chain.
"""

from __future__ import annotations

from itertools import accumulate, pairwise

import numpy as np
import pandas as pd

from voxelmill.llm.ragged import Ragged
from voxelmill.llm.vocabularies import byte_alphabet

MIN_PIECES_TO_VECTORIZE = 48


class Merges:
    """The merge table of a byte-level BPE model. Token ids are assigned in merge rank order, after the base tokens."""

    def __init__(self, model: dict):
        suffix = model["end_of_word_suffix"] or ""
        base_tokens = byte_alphabet() + (
            [token + suffix for token in byte_alphabet()] if suffix else []
        )
        token_to_id = {token: token_id for token_id, token in enumerate(base_tokens)}
        self.final_offset = len(base_tokens) - 256
        self.sizes = [1] * len(base_tokens)
        self.right_parts = [-1] * len(base_tokens)
        pairs = [-1 - token_id for token_id in range(len(base_tokens))]
        for left, right in (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ):
            if (
                left + right in token_to_id
                or left not in token_to_id
                or right not in token_to_id
            ):
                raise ValueError(
                    "each token must be made by one merge of earlier tokens"
                )
            token_to_id[left + right] = len(pairs)
            pairs.append(token_to_id[left] << 32 | token_to_id[right])
            self.sizes.append(
                self.sizes[token_to_id[left]] + self.sizes[token_to_id[right]]
            )
            self.right_parts.append(token_to_id[right])
        self.longest = max(self.sizes)
        self.token_of_pair = {pair: token for token, pair in enumerate(pairs)}
        self._pair_index = pd.Index(np.array(pairs, np.int64))
        self._sizes, self._right_parts = np.array(self.sizes), np.array(
            self.right_parts
        )

    def prefix_counts(self, pieces: Ragged) -> np.ndarray:
        """For each byte, return the token count of its piece if it ended there. Vectorized across pieces."""
        last, nonfinal_counts, counts = np.zeros((3, len(pieces.values)), np.int64)
        longest_first = np.argsort(-pieces.lengths, kind="stable")
        long_pieces, short_pieces = np.split(longest_first, [MIN_PIECES_TO_VECTORIZE])
        n_vectorized_steps = pieces.lengths[short_pieces[0]] if len(short_pieces) else 0

        negated_lengths = -pieces.lengths[longest_first]
        for step in range(n_vectorized_steps):
            positions = (
                pieces.bounds[longest_first[: np.searchsorted(negated_lengths, -step)]]
                + step
            )
            for offset, target in ((self.final_offset, counts), (0, nonfinal_counts)):
                tokens = self._grow(
                    pieces.values[positions].astype(np.int64) + offset,
                    last,
                    positions,
                    step,
                )
                sizes = self._sizes[tokens]
                target[positions] = 1 + nonfinal_counts[positions - sizes] * (
                    sizes <= step
                )
            last[positions] = tokens

        for start, stop in zip(
            pieces.bounds[long_pieces].tolist(), pieces.bounds[long_pieces + 1].tolist()
        ):
            if (resume := start + n_vectorized_steps) < stop:
                prefix = PrefixTable(
                    self,
                    last[start:resume].tolist(),
                    nonfinal_counts[start:resume].tolist(),
                )
                counts[resume:stop] = [
                    prefix.advance(byte)
                    for byte in pieces.values[resume:stop].tobytes()
                ]
        return counts

    def _grow(
        self,
        tokens: np.ndarray,
        last: np.ndarray,
        positions: np.ndarray,
        prefix_length: int,
    ) -> np.ndarray:
        """Vectorized `PrefixTable.grown`, for pieces that each have `prefix_length` bytes before their position."""
        active = np.arange(len(tokens) if prefix_length else 0)
        while len(active):
            previous_tokens = tokens[active]
            rows, right = active, previous_tokens
            left = last[positions[rows] - self._sizes[right]]
            rank_limit = np.full(len(rows), len(self.sizes))
            while len(rows):
                merged = self._pair_index.get_indexer(left << 32 | right)
                mergeable = np.flatnonzero((merged >= 0) & (merged < rank_limit))
                tokens[rows[mergeable]] = merged[mergeable]
                to_descend = np.flatnonzero(
                    (left > right) & (self._right_parts[left] >= 0)
                )
                rows = rows[to_descend]
                right = right[to_descend]
                rank_limit = left[to_descend]
                left = self._right_parts[rank_limit]
            active = active[tokens[active] != previous_tokens]
            active = active[self._sizes[tokens[active]] <= prefix_length]
        return tokens


class PrefixTable:
    """Incremental DP table for one piece: the last token and token count of each prefix, assuming more bytes follow."""

    def __init__(self, merges: Merges, last: list[int] = (), counts: list[int] = ()):
        self.merges = merges
        self.last = [*last]
        self.counts = [0, *counts]

    def grown(self, token: int) -> int:
        """Return the last token that would result from appending the single-byte `token` to the piece."""
        sizes = self.merges.sizes
        right_parts = self.merges.right_parts
        token_of_pair = self.merges.token_of_pair
        right = None
        while token != right and sizes[token] <= len(self.last):
            right = token
            left = self.last[-sizes[token]]
            rank_limit = len(sizes)
            while left >= 0 and rank_limit > right:
                if (
                    merged := token_of_pair.get(left << 32 | right, rank_limit)
                ) < rank_limit:
                    token = merged
                rank_limit, left = left, right_parts[left]
        return token

    def extend(self, data: bytes) -> None:
        for byte in data:
            self.last.append(self.grown(byte))
            self.counts.append(self.counts[-self.merges.sizes[self.last[-1]]] + 1)

    def count_with(self, suffix: bytes) -> int:
        """Return the token count of the piece if it ended with `suffix` appended. The table is left unchanged."""
        length = len(self.last)
        self.extend(suffix[:-1])
        count = (
            self.counts[
                -self.merges.sizes[self.grown(suffix[-1] + self.merges.final_offset)]
            ]
            + 1
        )
        del self.last[length:], self.counts[length + 1 :]
        return count

    def advance(self, byte: int) -> int:
        """Append a byte and return the token count of the piece if it ended there."""
        count = self.count_with(bytes([byte]))
        self.extend(bytes([byte]))
        return count


class EditableSuffixTable:
    """DP table for a piece that supports insertions anywhere in the suffix following a given `PrefixTable`.

    Counts are delta-encoded, so after an insertion, entries are recomputed only until they have matched their
    previous values for the length of the longest token.
    """

    def __init__(self, prefix: PrefixTable, suffix: bytes):
        self._merges = prefix.merges
        lookback = prefix.merges.longest
        self._data = bytearray()
        self._last = prefix.last[-lookback:]
        self._total = prefix.counts[-1]
        self._steps = [
            curr - prev for prev, curr in pairwise(prefix.counts[-lookback - 1 :])
        ]
        self.insert(suffix, 0)

    def insert(self, data: bytes, n_after: int) -> None:
        """Insert `data` before the last `n_after` bytes."""
        index = len(self._last) - n_after
        byte_offset = len(self._data) - n_after
        table = self._table_before(index)
        n_context = len(table.last)
        table.extend(data)
        n_recomputed = n_matching = 0
        while n_recomputed < n_after and n_matching < self._merges.longest:
            table.extend(
                self._data[byte_offset + n_recomputed : byte_offset + n_recomputed + 1]
            )
            old_entry = (
                self._last[index + n_recomputed],
                self._steps[index + n_recomputed],
            )
            n_matching = (
                n_matching + 1
                if old_entry == (table.last[-1], table.counts[-1] - table.counts[-2])
                else 0
            )
            n_recomputed += 1
        changed = slice(index, index + n_recomputed)
        self._total += (
            table.counts[-1] - table.counts[n_context] - sum(self._steps[changed])
        )
        self._steps[changed] = [
            curr - prev for prev, curr in pairwise(table.counts[n_context:])
        ]
        self._last[changed], self._data[byte_offset:byte_offset] = (
            table.last[n_context:],
            data,
        )

    def count(self) -> int:
        """Return the current token count of the piece."""
        table = self._table_before(len(self._last) - 1)
        return (
            self._total
            - self._steps[-1]
            - table.counts[-1]
            + table.count_with(self._data[-1:])
        )

    def _table_before(self, index: int) -> PrefixTable:
        window = slice(max(index - self._merges.longest, 0), index)
        return PrefixTable(
            self._merges, self._last[window], accumulate(self._steps[window])
        )
