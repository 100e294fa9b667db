"""Tokenize texts for the string kernel into words, windows over long words, and concatenated word n-grams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voxelmill.llm.ragged import (
    WHITESPACE,
    Ragged,
    is_any_of,
    concat_ranges,
    prefix_sums,
    split_words,
)
from voxelmill.llm.string_kernel import MAX_GAPS

WINDOW_CHARS = 24
PHRASE_WORDS = 4

_SEPARATORS = WHITESPACE + b',;:!?()[]{}<>"/'
_IGNORED_BYTES = bytes(
    byte for byte in range(0x80) if not chr(byte).isalpha() and byte not in _SEPARATORS
)


def tokenize_words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the vocabulary of distinct words and the token IDs of each text.

    Text is lowercased, digits and symbols inside a word are stripped, and consecutive single letters are merged,
    so `I.d.i.o.t`, `id*iot` and `i d i o t` all normalize to `idiot`. A long word, such as unspaced text, is split
    into windows with 50% overlap that cover the whole word.
    """
    lowercased = Ragged.from_arrow(pc.utf8_lower(texts))
    ignored_idx = np.flatnonzero(is_any_of(lowercased.values, _IGNORED_BYTES))
    cleaned = np.frombuffer(
        lowercased.values.tobytes().translate(None, _IGNORED_BYTES), np.uint8
    )
    words, text_bounds = split_words(
        Ragged(
            cleaned, lowercased.bounds - np.searchsorted(ignored_idx, lowercased.bounds)
        ),
        _SEPARATORS,
    )
    is_single_char = _char_lengths(words) == 1
    is_word_start = np.ones(len(words) + 1, bool)
    is_word_start[1:-1] = ~(is_single_char[1:] & is_single_char[:-1])
    is_word_start[text_bounds] = True
    word_starts = np.flatnonzero(is_word_start)
    vocab, token_ids = words.joined(word_starts).distinct()
    return _split_long_words(
        vocab, Ragged(token_ids, np.searchsorted(word_starts, text_bounds))
    )


def tokenize_pieces(texts: pa.Array, cues: Sequence[str]) -> tuple[Ragged, Ragged]:
    """Tokenize like `tokenize_words`, adding a token for each word n-gram that matches the signature of a cue.

    A signature is the first two letters, the last two letters and a length within the kernel's gap tolerance. Matching
    n-grams are concatenated and inserted after their first word, so `block head` also yields `blockhead`.
    """
    vocab, token_ids = tokenize_words(texts)
    if not cues:
        return vocab, token_ids
    vocab_strings = vocab.to_strings()
    cue_array = pa.array(cues, pa.large_string())

    def lookup_affix_ids(strings: pa.Array, *slice_bounds: int) -> np.ndarray:
        affixes, cue_affixes = (
            pc.utf8_slice_codeunits(array, *slice_bounds)
            for array in (strings, cue_array)
        )
        return (
            pc.index_in(affixes, cue_affixes.unique())
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    prefix_ids = lookup_affix_ids(vocab_strings, 0, 2)
    suffix_ids = lookup_affix_ids(vocab_strings, -2)
    lengths = _char_lengths(vocab)
    signatures = (
        lookup_affix_ids(cue_array, 0, 2) << 40
        | lookup_affix_ids(cue_array, -2) << 16
        | pc.utf8_length(cue_array).to_numpy()
    )
    signatures = np.add.outer(signatures, np.arange(-1, MAX_GAPS + 1))

    first_idx = np.flatnonzero(prefix_ids[token_ids.values] >= 0)
    char_offsets = prefix_sums(lengths[token_ids.values])
    text_ends = token_ids.bounds[np.searchsorted(token_ids.bounds, first_idx, "right")]
    n_candidates = np.minimum(text_ends - first_idx, PHRASE_WORDS) - 1
    first_idx, last_idx = np.repeat(first_idx, n_candidates), concat_ranges(
        first_idx + 1, n_candidates
    )
    affix_keys = (
        prefix_ids[token_ids.values[first_idx]] << 40
        | suffix_ids[token_ids.values[last_idx]] << 16
    )
    is_match = np.isin(
        affix_keys | (char_offsets[last_idx + 1] - char_offsets[first_idx]), signatures
    )
    first_idx, ngram_sizes = first_idx[is_match], (last_idx + 1 - first_idx)[is_match]

    ngrams = vocab.take(token_ids.values[concat_ranges(first_idx, ngram_sizes)]).joined(
        prefix_sums(ngram_sizes)
    )
    merged_ids = np.insert(
        token_ids.values, first_idx + 1, len(vocab) + np.arange(len(ngrams))
    )
    return _merge_vocabularies(
        vocab,
        ngrams,
        Ragged(
            merged_ids, token_ids.bounds + np.searchsorted(first_idx, token_ids.bounds)
        ),
    )


def _split_long_words(vocab: Ragged, token_ids: Ragged) -> tuple[Ragged, Ragged]:
    stride = WINDOW_CHARS // 2
    n_chars = _char_lengths(vocab)
    if not len(long_ids := np.flatnonzero(n_chars > WINDOW_CHARS)):
        return vocab, token_ids
    short_ids = np.flatnonzero(n_chars <= WINDOW_CHARS)
    windows = [
        word[start : start + WINDOW_CHARS].encode()
        for word in vocab.take(long_ids).to_strings().to_pylist()
        for start in range(0, len(word) - stride, stride)
    ]
    n_windows = np.maximum((n_chars - 1) // stride, 1)
    start_ids = np.empty(len(vocab), np.int64)
    start_ids[short_ids], start_ids[long_ids] = (
        np.arange(len(short_ids)),
        len(short_ids) + prefix_sums(n_windows[long_ids])[:-1],
    )
    counts = n_windows[token_ids.values]
    expanded_ids = Ragged(
        concat_ranges(start_ids[token_ids.values], counts),
        prefix_sums(counts)[token_ids.bounds],
    )
    return _merge_vocabularies(
        vocab.take(short_ids), Ragged.from_bytes(windows), expanded_ids
    )


def _merge_vocabularies(
    vocab: Ragged, extra_vocab: Ragged, token_ids: Ragged
) -> tuple[Ragged, Ragged]:
    """Merge and deduplicate two vocabularies, remapping `token_ids`, which index into their concatenation."""
    merged_vocab, id_map = Ragged.from_arrow(
        pa.concat_arrays([vocab.to_binary(), extra_vocab.to_binary()])
    ).distinct()
    return merged_vocab, Ragged(id_map[token_ids.values], token_ids.bounds)


def _char_lengths(words: Ragged) -> np.ndarray:
    return pc.utf8_length(words.to_strings()).to_numpy()
