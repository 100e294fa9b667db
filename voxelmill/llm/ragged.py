"""Ragged arrays: variable-length sequences stored as flat values and offsets for vectorized NumPy batch processing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash


class Ragged:
    """A ragged array where sequence i is `values[bounds[i]:bounds[i + 1]]`. Text is stored as UTF-8 bytes."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values = values
        self.bounds = bounds

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, prefix_sums(lengths))

    @classmethod
    def from_bytes(cls, items: Sequence[bytes], dtype=np.uint8) -> Ragged:
        lengths = (
            np.fromiter(map(len, items), np.int64, len(items))
            // np.dtype(dtype).itemsize
        )
        return cls.from_lengths(np.frombuffer(b"".join(items), dtype), lengths)

    @classmethod
    def from_arrow(cls, array: pa.Array, dtype=np.uint8) -> Ragged:
        """Return a view of a string or binary column as values of `dtype`. Nulls become empty sequences."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.bounds[number] : self.bounds[number + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the parent sequence for each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        return self.to_binary().view(pa.large_string())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), pa.array(self.values)
        )

    def to_bytes(self) -> list[bytes]:
        return self.to_binary().to_numpy(zero_copy_only=False).tolist()

    def take(self, indices: np.ndarray) -> Ragged:
        return Ragged.from_arrow(self.to_binary().take(indices), self.values.dtype)

    def followed_by(self, other: Ragged) -> Ragged:
        return Ragged(
            np.append(self.values, other.values),
            np.append(self.bounds, self.bounds[-1] + other.bounds[1:]),
        )

    def distinct(self) -> tuple[Ragged, np.ndarray]:
        """Dictionary-encode the sequences, returning the distinct ones and each sequence's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            Ragged.from_arrow(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def joined(self, group_bounds: np.ndarray) -> Ragged:
        """Concatenate adjacent sequences: output i combines sequences `group_bounds[i]:group_bounds[i + 1]`."""
        return Ragged(self.values, self.bounds[group_bounds])

    def reduce(self, operation: np.ufunc, dtype=np.int64, fill_value=0) -> np.ndarray:
        """Reduce each sequence with `operation`, such as `np.add`. Empty sequences yield `fill_value`."""
        non_empty = self.lengths > 0
        result = np.full((len(self), *self.values.shape[1:]), fill_value, dtype)
        result[non_empty] = operation.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return result

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each sequence, as a row of two signed 64-bit integers."""
        return np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, self.to_bytes())), np.int64
        ).reshape(-1, 2)


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `counts`, with a leading 0."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    bounds = prefix_sums(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value in each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers bijectively using the SplitMix64 increment and finalizer."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ values >> np.uint64(31)


def is_any_of(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a mask of the bytes that are in `members`."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


WHITESPACE = b" \t\n\v\f\r"


def split_words(
    texts: Ragged, separators: bytes = WHITESPACE
) -> tuple[Ragged, np.ndarray]:
    """Split texts on `separators`, returning all words and each text's offsets into them."""
    in_word = ~is_any_of(texts.values, separators)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(
        texts.values.tobytes().translate(None, separators), np.uint8
    )
    return Ragged.from_lengths(
        word_bytes, word_ends + 1 - word_starts
    ), np.searchsorted(word_starts, texts.bounds)
