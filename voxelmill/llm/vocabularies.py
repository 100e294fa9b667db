"""Loaders for public tokenizer files, and batch encoders that produce the same token IDs as the original libraries."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from voxelmill.llm.ragged import Ragged, is_any_of

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

MAX_FILE_BYTES = 64 << 20

# Split pattern used by the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_PREFIX_BYTES = bytes([0xC2, 0x80, 0x81, 0x9A, 0xA0])


def read_tokenizer_file(file: str) -> bytes:
    """Read a tokenizer file. A bare filename is resolved against the `TOKENIZER_DIR` environment variable."""
    path = (
        Path(file)
        if os.path.dirname(file)
        else Path(os.environ.get("TOKENIZER_DIR", ""), file)
    )
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor")
    return path.read_bytes()


def byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets where a text starts or ends, or where a space or newline follows a visible character.

    No token spans these boundaries, so the text on each side can be tokenized independently.
    """
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[
            is_any_of(data[after_multibyte - 2], _UNICODE_SPACE_PREFIX_BYTES)
        ]
    ] = False
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Cache the results of `compute` for up to `size` words.

    Frequent words tend to appear early, so a full cache keeps its existing entries. It is cleared every `lifetime`
    calls to adapt to changes in the corpus.
    """

    MAX_WORD_BYTES = 64

    def __init__(
        self,
        compute: Callable[[list[bytes]], list],
        size: int = 300_000,
        lifetime: int = 200,
    ):
        self.compute = compute
        self.size = size
        self.lifetime = lifetime
        self.known, self.calls = {}, 0

    def __call__(self, words: list[bytes]) -> list:
        self.calls += 1
        if self.calls % self.lifetime == 0:
            self.known.clear()
        results = list(map(self.known.get, words))
        misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            misses, self.compute([words[i] for i in misses]) if misses else ()
        ):
            results[i] = result
        to_cache = misses[: self.size - len(self.known)]
        self.known.update(
            (words[i], results[i])
            for i in to_cache
            if len(words[i]) <= self.MAX_WORD_BYTES
        )
        return results


class ByteLevelVocabulary:
    """A byte-level BPE vocabulary loaded from a `tokenizers` file. `tokens` maps each token ID to its bytes.

    Special token strings in the input are encoded as their special IDs unless `special_as_text` is set.
    """

    _SEPARATOR = "\U0010ffff"
    _MAX_QUICK_BYTES = 256

    def __init__(self, definition: bytes, special_as_text: bool = False):
        spec = self.checked(definition)
        self._library = Tokenizer.from_buffer(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.encode_special_tokens = special_as_text

        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        special = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        ordinary = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in spec["model"]["vocab"].items()
            if token_id not in special
        }
        tokens = ordinary | special
        self.tokens = Ragged.from_bytes(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        )

        # tiktoken is several times faster, so use it as a fast path for short words in scripts up to Cyrillic. Their
        # character classes are the same in every Unicode version that either library may have been built with.
        merged = ("".join(pair).replace(" ", "") for pair in spec["model"]["merges"])
        self._id_of_rank = np.array(
            [spec["model"]["vocab"][token] for token in (*byte_alphabet(), *merged)],
            np.int32,
        )
        ranks = {
            ordinary[token_id]: rank
            for rank, token_id in enumerate(self._id_of_rank.tolist())
        }
        separator = {self._SEPARATOR: len(self._id_of_rank)}
        self._quick = tiktoken.Encoding(
            "",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=separator,
        )
        self._needs_library = re.compile(
            b"|".join([rb"[\xd5-\xff]", *map(re.escape, special.values())])
        ).search
        self._memo = WordCache(self._encode_new)

    @staticmethod
    def checked(definition: bytes) -> dict:
        """Parse and validate a tokenizer file. Raises `ValueError` unless it is a lossless byte-level BPE tokenizer."""
        spec = json.loads(definition)
        pretok = spec["pre_tokenizer"] or {}
        is_standard = (
            pretok.get("type") == "ByteLevel"
            and pretok["use_regex"]
            and not pretok["add_prefix_space"]
        )
        spans_spaces = any(
            tok["lstrip"] or tok["rstrip"] or " " in tok["content"]
            for tok in spec["added_tokens"]
        )
        if (
            spec["model"]["type"] != "BPE"
            or spec["normalizer"]
            or spans_spaces
            or not is_standard
        ):
            raise ValueError(
                "need a byte-level BPE tokenizer that neither normalizes nor adds or strips spaces"
            )
        return spec

    def encode(self, texts: Ragged) -> Ragged:
        bounds = find_word_boundaries(texts)
        words, word_indices = Ragged(texts.values, bounds).distinct()
        ids = Ragged.from_bytes(self._memo(words.to_bytes()), np.int32)
        return ids.take(word_indices).joined(np.searchsorted(bounds, texts.bounds))

    def encode_words(self, words: list[bytes]) -> Ragged:
        """Return the token IDs of each word as it appears mid-sentence, with a leading space."""
        return Ragged.from_bytes(
            self._encode_new([b" " + word for word in words]), np.int32
        )

    def decode(self, ids: Ragged) -> Ragged:
        return self.tokens.take(ids.values).joined(ids.bounds)

    def fallback_ids(self) -> np.ndarray:
        """Return a boolean mask of the token IDs that contain a partial UTF-8 character."""
        return np.array(
            [
                token.decode(errors="ignore").encode() != token
                for token in self.tokens.to_bytes()
            ]
        )

    def _encode_new(self, words: list[bytes]) -> list[bytes]:
        slow_words = {
            i: w
            for i, w in enumerate(words)
            if len(w) > self._MAX_QUICK_BYTES or self._needs_library(w)
        }
        fast_words = [*words, b""]
        for i in slow_words:
            fast_words[i] = b""
        text = self._SEPARATOR.encode().join(fast_words).decode()
        ranks = self._quick.encode_to_numpy(text, allowed_special="all")
        is_separator = ranks == len(self._id_of_rank)
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        results = Ragged.from_lengths(
            self._id_of_rank[ranks[~is_separator]], lengths
        ).to_bytes()
        for i, word in slow_words.items():
            ids = self._library.encode(word.decode(), add_special_tokens=False).ids
            results[i] = np.array(ids, np.int32).tobytes()
        return results


class SentencePieceVocabulary:
    """A vocabulary loaded from a SentencePiece model file."""

    def __init__(self, definition: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=definition)

    def encode_words(self, words: list[bytes]) -> Ragged:
        """Return the token IDs of each word as it appears mid-sentence, with a leading space."""
        encoded = self._library.encode(words, num_threads=1)
        ids = np.array(
            [token_id for token_ids in encoded for token_id in token_ids], np.int32
        )
        return Ragged.from_lengths(ids, list(map(len, encoded)))

    def fallback_ids(self) -> np.ndarray:
        """Return a boolean mask of the token IDs that represent a raw byte or an unknown character."""
        ids = list(range(len(self._library)))
        return np.array(self._library.is_byte(ids)) | np.array(
            self._library.is_unknown(ids)
        )


class TokenIdCache:
    """Encode words with several vocabularies, caching up to `size` words with the same policy as `WordCache`.

    Entries are stored in a few flat arrays, which use a fifth of the memory of Python objects.
    """

    _WORDS_PER_CALL = 20_000

    def __init__(
        self, vocabularies: Sequence, size: int = 500_000, lifetime: int = 200
    ):
        self._vocabularies = vocabularies
        self._size = size
        self._lifetime = lifetime
        self._calls = 0
        self._forget()

    def __len__(self) -> int:
        return len(self._words)

    def __call__(self, words: Ragged) -> list[Ragged]:
        """Return the token IDs of `words` in each vocabulary. The words must be distinct."""
        self._calls += 1
        if self._calls % self._lifetime == 0:
            self._forget()
        input_indices = (
            pc.index_in(self._words.to_binary(), words.to_binary())
            .fill_null(-1)
            .to_numpy()
        )
        rows = np.full(len(words), -1)
        rows[input_indices[input_indices >= 0]] = np.flatnonzero(input_indices >= 0)
        misses = words.take(np.flatnonzero(rows < 0))
        rows[rows < 0] = len(self) + np.arange(len(misses))

        all_ids = self._ids
        for batch in batched(misses.to_bytes(), self._WORDS_PER_CALL):
            all_ids = [
                ids.followed_by(vocab.encode_words(list(batch)))
                for ids, vocab in zip(all_ids, self._vocabularies)
            ]
        all_words = self._words.followed_by(misses)
        to_cache = np.flatnonzero(all_words.lengths <= WordCache.MAX_WORD_BYTES)[
            : self._size
        ]
        if len(to_cache) > len(self):
            self._words, self._ids = all_words.take(to_cache), [
                ids.take(to_cache) for ids in all_ids
            ]
        return [ids.take(rows) for ids in all_ids]

    def _forget(self) -> None:
        self._words = Ragged.from_bytes([])
        self._ids = [Ragged.from_bytes([], np.int32) for _ in self._vocabularies]


def load_vocabulary(definition: bytes) -> ByteLevelVocabulary | SentencePieceVocabulary:
    return (
        ByteLevelVocabulary(definition, True)
        if definition.startswith(b"{")
        else SentencePieceVocabulary(definition)
    )
