"""Filter low-quality documents using word-level heuristics and fertility metrics from public tokenizers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    log2,
    map_from_arrays,
    try_divide,
    try_element_at,
    when,
)

from voxelmill.llm.frames import add_columns, apply_preserving_columns, cache_per_worker
from voxelmill.llm.ragged import (
    Ragged,
    code_points,
    is_any_of,
    is_run_start,
    prefix_sums,
    split_words,
)
from voxelmill.llm.vocabularies import (
    BYTE_BPE,
    PIECE_BPE,
    TokenIdCache,
    load_vocabulary,
    read_tokenizer_file,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

# Approximate upper bound on the occurrences per distinct token in short prose.
SHORT_TEXT_REUSE = 2.0


class QualityBand(NamedTuple):
    """Tokenizer metric thresholds for prose. Characters exclude whitespace; entropy is in bits, for a long text."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float


# Keyed by language code or script. The vocabularies are mostly English, so other scripts fall back to byte tokens.
QUALITY_BANDS = {
    "en": QualityBand(1.5, 7.0, 0.1, 6.5),
    "de": QualityBand(1.3, 6.0, 0.1, 6.4),
    "es": QualityBand(1.3, 6.0, 0.1, 6.4),
    "fr": QualityBand(1.3, 6.0, 0.1, 6.3),
    "Latin": QualityBand(1.0, 7.0, 0.4, 6.0),
    "Greek": QualityBand(0.5, 3.0, 0.6, 4.0),
    "Cyrillic": QualityBand(0.7, 4.0, 0.5, 4.5),
    "Hebrew and Arabic": QualityBand(0.4, 3.0, 0.7, 4.0),
    "South Asian": QualityBand(0.25, 3.0, 1.0, 3.0),
    "East Asian": QualityBand(0.3, 3.0, 0.95, 5.0),
    "Other": QualityBand(0.2, 7.0, 1.0, 3.0),
}

# Maps the first code point of each range to its script. Digits, punctuation and symbols have no script.
_SCRIPT_STARTS = {
    0x0000: None,
    0x0041: "Latin",
    0x005B: None,
    0x0061: "Latin",
    0x007B: None,
    0x00C0: "Latin",
    0x02B0: None,
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Other",
    0x0590: "Hebrew and Arabic",
    0x0900: "South Asian",
    0x10A0: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: None,
    0x2C00: "Other",
    0x2E80: "East Asian",
    0xE000: None,
    0x20000: "East Asian",
    0x40000: None,
}
_SCRIPTS = list(dict.fromkeys(_SCRIPT_STARTS.values()))

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string,
    mean_tokens double, chars_per_token double, fallback_share double, token_entropy double"""


def evaluate_quality(
    docs: DataFrame,
    tokenizers: Sequence[str] = (PIECE_BPE, BYTE_BPE),
    bands: Mapping[str, QualityBand] = QUALITY_BANDS,
) -> DataFrame:
    """Add the `measure_quality` columns plus `base_failed`, `band`, `reason` and `kept`, without a shuffle.

    `base_failed` flags texts with fewer than 10 words, or with more than 20% of their words in repeated 5-grams.
    The rest are checked against the `band` for their `lang`, falling back to their script if that column is missing,
    null or not in `bands`. Texts with no matching band are kept. Short texts cannot reach the entropy of long ones,
    so the minimum entropy is adjusted for length. Band thresholds are inclusive. `reason` names the first failed
    rule, and is null if the document is `kept`.

    Null and empty texts fail the minimum word count, and very long texts are measured in full. Rows are evaluated
    independently, so ids and duplicates have no effect. Other columns pass through unless they share a name with an
    output column. Empty input produces empty output.
    """
    language = (
        col("lang").cast("string")
        if "lang" in docs.columns
        else lit(None).cast("string")
    )
    band = when(language.isin(*bands), language).when(
        col("script").isin(*bands), col("script")
    )

    def get_threshold(name: str) -> Column:
        thresholds = map_from_arrays(
            lit(list(bands)),
            lit([float(getattr(limits, name)) for limits in bands.values()]),
        )
        return try_element_at(thresholds.cast("map<string, double>"), col("band"))

    too_short = col("n_words") < MIN_WORDS
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    entropy_floor = -log2(
        F.pow(2, -get_threshold("min_entropy"))
        + try_divide(lit(SHORT_TEXT_REUSE), "mean_tokens")
    )
    reason = (
        when(too_short, "too few words")
        .when(repetitive, "repeated words")
        .when(
            col("fallback_share") > get_threshold("max_fallback_share"), "byte fallback"
        )
        .when(
            col("chars_per_token") < get_threshold("min_chars_per_token"),
            "short tokens",
        )
        .when(
            col("chars_per_token") > get_threshold("max_chars_per_token"), "long tokens"
        )
        .when(col("token_entropy") < entropy_floor, "low entropy")
    )
    metrics_df = measure_quality(docs, tokenizers).withColumns(
        {"base_failed": too_short | repetitive, "band": band}
    )
    return metrics_df.withColumn("reason", reason).withColumn("kept", isnull("reason"))


def drop_low_quality(
    docs: DataFrame,
    tokenizers: Sequence[str] = (PIECE_BPE, BYTE_BPE),
    bands: Mapping[str, QualityBand] = QUALITY_BANDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns unchanged."""
    return apply_preserving_columns(
        docs, lambda df: evaluate_quality(df, tokenizers, bands).where("kept")
    )


def measure_quality(
    docs: DataFrame, tokenizers: Sequence[str] = (PIECE_BPE, BYTE_BPE)
) -> DataFrame:
    """Add word-level and token-level metrics for each text. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (characters in words) and `n_symbols` (characters in `#*$%&|<>`).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by any word 5-gram that occurs more than once.
    - `script`: the dominant script of the words by character count, defaulting to Latin.
    - `mean_tokens`, `chars_per_token`, `fallback_share` (share of tokens that are partial characters or raw bytes)
      and `token_entropy` (of the text's own token frequencies), all based on averages across `tokenizers`, which are
      SentencePiece models or byte-level BPE files. The ratios are null for a text without words.
    """
    get_tokenizers = cache_per_worker(
        docs.sparkSession,
        _load_tokenizers,
        [read_tokenizer_file(file) for file in tokenizers],
    )

    def compute_metrics(texts: pa.Array) -> tuple:
        words, bounds = split_words(Ragged.from_arrow(texts))
        unique_words, word_ids = words.distinct()
        word_ids = Ragged(word_ids, bounds)
        n_chars = pc.utf8_length(unique_words.to_strings()).to_numpy()
        n_symbols = Ragged(
            is_any_of(unique_words.values, SYMBOLS), unique_words.bounds
        ).reduce(np.add)
        word_chars = _total(n_chars, word_ids)
        repeat_counts = _count_duplicate_lines(texts), _count_repeated_words(word_ids)
        counts = (
            word_ids.lengths,
            word_chars,
            _total(n_symbols, word_ids),
            *repeat_counts,
        )

        tokenize, fallback_masks = get_tokenizers()
        per_tokenizer = [
            _compute_token_metrics(ids, mask, word_ids)
            for ids, mask in zip(tokenize(unique_words), fallback_masks)
        ]
        n_tokens, n_fallbacks, entropy = np.mean(per_tokenizer, axis=0)
        ratios = (
            pa.array(count / np.maximum(n_tokens, 1e-9), mask=n_tokens == 0)
            for count in (word_chars, n_fallbacks)
        )
        return (
            *counts,
            _detect_dominant_scripts(unique_words, n_chars, word_ids),
            n_tokens,
            *ratios,
            entropy,
        )

    return add_columns(docs, compute_metrics, _METRICS_SCHEMA, "text")


def _load_tokenizers(definitions: list[bytes]) -> tuple[TokenIdCache, list[np.ndarray]]:
    vocabularies = list(map(load_vocabulary, definitions))
    return TokenIdCache(vocabularies), [
        vocabulary.fallback_ids() for vocabulary in vocabularies
    ]


def _total(per_word: np.ndarray, word_ids: Ragged) -> np.ndarray:
    return Ragged(per_word[word_ids.values], word_ids.bounds).reduce(np.add)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten().dictionary_encode()
    line_ids = lines.indices.to_numpy()
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy()[
            line_ids
        ]
        > 0
    )
    keys = np.sort(
        pc.list_parent_indices(lines_by_text).to_numpy()[non_blank] << 32
        | line_ids[non_blank]
    )
    return np.bincount(keys[~is_run_start(keys)] >> 32, minlength=len(texts))


def _count_repeated_words(word_ids: Ragged) -> np.ndarray:
    """Count words in repeated n-grams, extending n-grams one word at a time and pruning those unique in their text."""
    rows = word_ids.owners()
    starts = np.flatnonzero(
        np.arange(len(rows)) + REPEAT_WINDOW <= word_ids.bounds[rows + 1]
    )
    ngram_ids = rows[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(ngram_ids << 32 | word_ids.values[starts + offset])
        repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[repeated]
        ngram_ids = ngram_ids[repeated]
    newly_covered = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    return np.bincount(rows[starts], newly_covered, len(word_ids)).astype(np.int64)


def _compute_token_metrics(
    tokens_by_word: Ragged, is_fallback: np.ndarray, word_ids: Ragged
) -> tuple:
    token_ids = tokens_by_word.take(word_ids.values).joined(word_ids.bounds)
    keys = np.sort(token_ids.owners() << 32 | token_ids.values)
    run_starts = np.flatnonzero(is_run_start(keys))
    counts = np.diff(run_starts, append=len(keys))
    rows = keys[run_starts] >> 32
    tokens = keys[run_starts] & 0xFFFFFFFF
    probabilities = counts / token_ids.lengths[rows]
    entropy = np.bincount(
        rows, probabilities * np.log2(1 / probabilities), len(token_ids)
    )
    return (
        token_ids.lengths,
        np.bincount(rows, counts * is_fallback[tokens], len(token_ids)),
        entropy,
    )


def _detect_dominant_scripts(
    unique_words: Ragged, n_chars: np.ndarray, word_ids: Ragged
) -> pa.Array:
    """Return each text's dominant script. Words are classified by their middle character and weighted by length."""
    middle_chars = code_points(unique_words.values.tobytes().decode())[
        prefix_sums(n_chars)[:-1] + (n_chars - 1) // 2
    ]
    script_by_range = np.array(
        [_SCRIPTS.index(name) for name in _SCRIPT_STARTS.values()]
    )
    scripts = script_by_range[
        np.searchsorted(list(_SCRIPT_STARTS), middle_chars, "right") - 1
    ]
    flat_indices = word_ids.owners() * len(_SCRIPTS) + scripts[word_ids.values]
    votes = np.bincount(
        flat_indices, n_chars[word_ids.values], len(word_ids) * len(_SCRIPTS)
    ).reshape(-1, len(_SCRIPTS))
    return pa.array(_SCRIPTS[1:]).take(votes[:, 1:].argmax(axis=1))
