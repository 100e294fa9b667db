"""Precompute the exact token count of every text prefix, so that length queries need no re-tokenization."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, left, lit, substring
from tokenizers import Tokenizer

from voxelmill.llm.frames import add_columns, cache_per_worker
from voxelmill.llm.prefix_bpe import Merges, EditableSuffixTable, PrefixTable
from voxelmill.llm.ragged import Ragged, code_points, prefix_sums, is_utf8_char_start
from voxelmill.llm.vocabularies import (
    WORD_BPE,
    ByteLevelVocabulary,
    WordCache,
    read_tokenizer_file,
)

# Pre-tokenizer split pattern used by tokenizers with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_DELTA_DTYPE = np.dtype("<i2")
_CONTEXT_CHARS = 3
_LONG_CLUSTER_THRESHOLD = 8

# The only mark in the highest combining class, so normalization reorders every other mark before it.
_HIGHEST_COMBINING_MARK = "\u0345"

# One example of each character class the split patterns distinguish, then the ids of the special-cased classes.
_CHAR_CLASS_EXAMPLES = "a1! \n"
_SPACE = 3
_OTHER_SPACE = 4
_IRREGULAR = 5
_UNSEEN = 6


def with_prefix_counts(docs: DataFrame, tokenizer: str = WORD_BPE) -> DataFrame:
    """Add `n_tokens` and `token_steps`, the delta-encoded prefix counts used by the other functions in this module.

    For each character, `token_steps` stores the 16-bit change in token count when that character is appended. Each
    prefix is counted as the tokenizers library would encode it on its own, without adding special tokens, so the count
    can decrease when a word is completed. The tokenizer must be a byte-level BPE, with or without an end-of-word suffix.

    Null and empty texts have zero tokens and empty `token_steps`. Very long texts are counted in full, even a single
    word or one letter's combining marks. Rows are processed independently, so ids and duplicates have no effect.
    Other columns are preserved unless they share a name with an output column; empty input produces empty output.
    """
    definition = read_tokenizer_file(tokenizer)
    if json.dumps(_WORD_PATTERN) not in json.dumps(
        json.loads(definition)["pre_tokenizer"]
    ):
        ByteLevelVocabulary.checked(definition)
    get_counter = cache_per_worker(docs.sparkSession, PrefixTokenCounter, definition)

    def count_batch(texts: pa.Array) -> tuple:
        deltas = get_counter().steps(texts)
        return deltas.reduce(np.add), deltas.to_binary()

    return add_columns(docs, count_batch, "n_tokens long, token_steps binary", "text")


def count_prefix_tokens(
    docs_with_counts: DataFrame, n_chars: Column | int
) -> DataFrame:
    """Add `prefix_tokens`, the token count of the first `n_chars` characters. Null or negative lengths count as 0."""

    def count_batch(token_steps: pa.Array, lengths: pa.Array) -> tuple:
        deltas = Ragged.from_arrow(token_steps, _DELTA_DTYPE)
        totals = prefix_sums(deltas.values)
        starts = deltas.bounds[:-1]
        return (
            totals[starts + np.clip(lengths.fill_null(0).to_numpy(), 0, deltas.lengths)]
            - totals[starts],
        )

    return add_columns(
        docs_with_counts,
        count_batch,
        "prefix_tokens long",
        "token_steps",
        lit(n_chars).cast("long"),
    )


def fit_token_budget(docs_with_counts: DataFrame, budget: Column | int) -> DataFrame:
    """Add `fit_chars` and `fit_tokens`, the size of the longest prefix that has at most `budget` tokens.

    A null or negative budget counts as 0.
    """

    def fit_batch(token_steps: pa.Array, budgets: pa.Array) -> tuple:
        deltas = Ragged.from_arrow(token_steps, _DELTA_DTYPE)
        budgets = np.maximum(budgets.fill_null(0).to_numpy(), 0)
        n_chars = deltas.lengths
        n_tokens = deltas.reduce(np.add)
        for row in np.flatnonzero(n_tokens > budgets):
            counts = prefix_sums(deltas[row])
            n_chars[row] = np.flatnonzero(counts <= budgets[row])[-1]
            n_tokens[row] = counts[n_chars[row]]
        return n_chars, n_tokens

    return add_columns(
        docs_with_counts,
        fit_batch,
        "fit_chars long, fit_tokens long",
        "token_steps",
        lit(budget).cast("long"),
    )


def truncate_to_budget(docs_with_counts: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate `text` to its longest prefix within the budget, and update `n_tokens` and `token_steps` to match."""
    n_chars = col("fit_chars").cast("int")
    truncated_cols = {
        "text": left("text", n_chars),
        "n_tokens": col("fit_tokens"),
        "token_steps": substring("token_steps", 1, n_chars * _DELTA_DTYPE.itemsize),
    }
    return fit_token_budget(docs_with_counts, budget).withColumns(truncated_cols)


class PrefixTokenCounter:
    """Count prefix tokens by normalizing and pre-tokenizing texts into pieces, which `Merges` then counts.

    Most characters are normalized and split based only on their own class, so a prefix has the same pieces as the
    full text with the last one truncated; these are vectorized over the batch. Combining marks, apostrophes and
    special tokens affect the preceding text, so the short segments around them are processed one character at a time.
    """

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        tokenizer = Tokenizer.from_buffer(definition)
        self.merges = Merges(spec["model"])
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._splitter = tokenizer.pre_tokenizer
        self._specials = [token["content"] for token in spec["added_tokens"]]
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._normal = np.arange(0x110000, dtype=np.uint32)
        self._drops_spaces = not self._split(" ")
        self._splits_between = np.zeros((8, 8), bool)
        self._splits_between[:5, :5] = [
            [self._split(a + b) != [(0, 2)] for b in _CHAR_CLASS_EXAMPLES]
            for a in _CHAR_CLASS_EXAMPLES
        ]
        self._irregular = WordCache(
            lambda segments: [
                self._stretch_steps(segment.decode()) for segment in segments
            ]
        )

    def steps(self, texts: pa.Array) -> Ragged:
        """Return the token count delta for each character of each text."""
        text = Ragged.from_arrow(texts).values.tobytes().decode()
        bounds = prefix_sums(pc.utf8_length(texts).fill_null(0).to_numpy())
        codes = code_points(text)
        char_classes = self._kinds_of(text, codes)

        is_boundary = np.zeros(len(codes) + 1, bool)
        is_boundary[1:-1] = self._splits_between.take(
            char_classes[:-1] * 8 + char_classes[1:]
        )
        is_boundary[bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        irregular_segments = np.unique(
            np.searchsorted(
                segment_bounds, np.flatnonzero(char_classes == _IRREGULAR), "right"
            )
            - 1
        )
        is_regular = char_classes[segment_bounds[:-1]] < (
            _SPACE if self._drops_spaces else _IRREGULAR
        )
        is_regular[irregular_segments] = False

        deltas = np.zeros(len(codes), _DELTA_DTYPE)
        pieces = Ragged(self._normal.take(codes), segment_bounds).take(
            np.flatnonzero(is_regular)
        )
        deltas[np.repeat(is_regular, np.diff(segment_bounds))] = self._piece_steps(
            pieces
        )
        spans = list(
            map(
                slice,
                segment_bounds[irregular_segments].tolist(),
                segment_bounds[irregular_segments + 1].tolist(),
            )
        )
        for span, span_deltas in zip(
            spans, self._irregular([text[span].encode() for span in spans])
        ):
            deltas[span] = span_deltas
        return Ragged(deltas, bounds)

    def _split(self, text: str) -> list[tuple[int, int]]:
        return [span for _, span in self._splitter.pre_tokenize_str(text)]

    def _kinds_of(self, text: str, codes: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(codes)
        if len(unseen := np.unique(codes[char_classes == _UNSEEN])):
            for code in unseen.tolist():
                self._learn(code)
            char_classes = self._kinds.take(codes)
        if not self._drops_spaces:
            # How a whitespace run is split depends on the character that follows it.
            is_whitespace = (char_classes == _SPACE) | (char_classes == _OTHER_SPACE)
            char_classes[1:][is_whitespace[:-1] & is_whitespace[1:]] = _IRREGULAR
        for special_token in self._specials:
            for match in re.finditer(re.escape(special_token), text):
                char_classes[match.start() : match.end()] = _IRREGULAR
        char_classes[:-1][char_classes[1:] == _IRREGULAR] = _IRREGULAR
        return char_classes

    def _learn(self, code: int) -> None:
        """Classify and cache a code point by probing the tokenizer, so that the library's own Unicode tables apply."""
        normalized = self._normalize(chr(code))
        if len(normalized) != 1 or normalized == "'" or _may_combine(chr(code)):
            self._kinds[code] = _IRREGULAR
            return
        self._normal[code] = ord(normalized)
        matching_classes = (
            class_id
            for class_id, example in enumerate(_CHAR_CLASS_EXAMPLES[:_SPACE])
            if self._split(example + normalized) == [(0, 2)]
        )
        self._kinds[code] = next(
            matching_classes,
            (
                _SPACE
                if normalized == " "
                else _OTHER_SPACE if normalized.isspace() else 1
            ),
        )

    def _piece_steps(self, pieces: Ragged) -> np.ndarray:
        distinct, inverse = pieces.distinct()
        utf8_bytes = np.frombuffer(
            distinct.values.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        byte_offsets = np.append(
            np.flatnonzero(is_utf8_char_start(utf8_bytes)), len(utf8_bytes)
        )
        counts = self.merges.prefix_counts(
            Ragged(utf8_bytes, byte_offsets[distinct.bounds])
        )[byte_offsets[1:] - 1]
        deltas = np.diff(counts, prepend=0)
        deltas[distinct.bounds[:-1]] = counts[distinct.bounds[:-1]]
        return Ragged(deltas.astype(_DELTA_DTYPE), distinct.bounds).take(inverse).values

    def _stretch_steps(self, segment: str) -> np.ndarray:
        counts, start = [0], 0
        special_matches = (
            re.finditer("|".join(map(re.escape, self._specials)), segment)
            if self._specials
            else ()
        )
        for match in special_matches:
            counts += self._follow(segment[start : match.end() - 1], counts[-1])
            counts.append(counts[match.start()] + 1)
            start = match.end()
        counts += self._follow(segment[start:], counts[-1])
        return np.diff(counts).astype(_DELTA_DTYPE)

    def _follow(self, text: str, n_committed: int) -> Iterator[int]:
        """Yield the token count after each character, in linear time.

        `n_committed` counts the tokens in completed pieces. `head` is the prefix table for the start of the first
        incomplete piece, `tail` is the normalized text after that, and `cluster` is the last character and its
        combining marks, not yet normalized. For long clusters, `mark_run` adds most further marks incrementally
        instead of recounting.
        """
        head, tail, cluster, pending_text, mark_run = (
            PrefixTable(self.merges),
            "",
            "",
            "",
            None,
        )
        for character in text:
            if not self._attaches(character, pending_text[-1:]):
                tail = tail + self._normalize(cluster)
                cluster = ""
                mark_run = None
                consumed = 0
                for start, stop in self._split(tail):
                    if stop > len(tail) - _CONTEXT_CHARS:
                        consumed = max(start, stop - _CONTEXT_CHARS)
                        head.extend(tail[start:consumed].encode())
                        break
                    n_committed += head.count_with(tail[start:stop].encode())
                    head, consumed = PrefixTable(self.merges), stop
                tail = tail[consumed:]
            cluster += character
            if mark_run and mark_run.takes(self._normalize(character)):
                yield mark_run.count()
                continue
            pending_text = tail + self._normalize(cluster)
            pieces = [
                pending_text[start:stop].encode()
                for start, stop in self._split(pending_text)
            ]
            tables = [head, *(PrefixTable(self.merges) for _ in pieces[1:])]
            counts = [table.count_with(piece) for table, piece in zip(tables, pieces)]
            if len(cluster) > _LONG_CLUSTER_THRESHOLD:
                # Lowercasing can expand the first character into a letter and a mark; that mark is not reordered.
                mark_run = _CombiningMarkRun(
                    n_committed + sum(counts[:-1]),
                    EditableSuffixTable(tables[-1], pieces[-1]),
                    pending_text[len(tail) + 2 :],
                )
            yield n_committed + sum(counts)

    def _attaches(self, character: str, previous: str) -> bool:
        """Return whether normalization reorders `character` among preceding marks or composes it with `previous`."""
        if not _may_combine(character):
            return False
        normalized = self._normalize(character)
        changes = (
            self._normalize(prefix + character) != prefix + normalized
            for prefix in (_HIGHEST_COMBINING_MARK, previous)
        )
        return normalized == _HIGHEST_COMBINING_MARK or any(changes)


class _CombiningMarkRun:
    """Incremental token count for a final piece that ends in many `marks`, sorted by combining class by normalization.

    A new mark whose class is already present cannot compose with the base letter, so it is simply inserted after the
    last mark of that class.
    """

    def __init__(self, tokens_before: int, piece: EditableSuffixTable, marks: str):
        self._tokens_before = tokens_before
        self._piece = piece
        self._bytes_by_class = Counter()
        for mark in filter(unicodedata.combining, marks):
            self._bytes_by_class[unicodedata.combining(mark)] += len(mark.encode())

    def takes(self, marks: str) -> bool:
        """Insert the normalized marks and return True, or return False without inserting if any has a new class."""
        classes = list(map(unicodedata.combining, marks))
        if not self._bytes_by_class.keys() >= set(classes):
            return False
        for mark, mark_class in zip(map(str.encode, marks), classes):
            self._piece.insert(
                mark,
                sum(
                    size
                    for other_class, size in self._bytes_by_class.items()
                    if other_class > mark_class
                ),
            )
            self._bytes_by_class[mark_class] += len(mark)
        return True

    def count(self) -> int:
        return self._tokens_before + self._piece.count()


def _may_combine(character: str) -> bool:
    """Return whether a character may compose with the previous one: a mark, Hangul jamo or unassigned code point."""
    return (
        unicodedata.category(character) in ("Mn", "Mc", "Me", "Cn")
        or 0x1160 <= ord(character) <= 0x11FF
    )
