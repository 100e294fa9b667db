"""Detect and collapse consecutively repeated word sequences, as found in spam, broken scrapes and generation loops."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from voxelmill.llm.frames import add_columns
from voxelmill.llm.ragged import (
    WHITESPACE,
    Ragged,
    is_any_of,
    concat_ranges,
    prefix_sums,
    split_words,
)
from voxelmill.llm.synchronising import MIN_REPEATS, find_runs

_RUNS_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


def with_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = 6
) -> DataFrame:
    """Add `n_words`, `runs` (sorted by start and period) and `collapsed` (the text with each run cut to one period).

    A run is a maximal span of words in which words `period` positions apart are identical, where `period` is the
    smallest such distance. It must contain at least `min_repeats` periods and `min_words` words. Runs of any period
    are detected, including overlapping and nested ones. Words are split on ASCII whitespace and indexed from 0.
    `collapsed` drops every word after the first period of a run and joins the remaining words with spaces.

    Null and blank texts have no words or runs, and collapse to "". Texts of any length are searched in full, in
    near-linear time. Rows are processed independently with no shuffle, so ids and duplicates have no effect.
    Other columns pass through unless they share a name with an output column. Empty input produces empty output.
    """
    return add_columns(
        docs,
        partial(_find_runs_batch, _validate_min_repeats(min_repeats), min_words),
        _RUNS_SCHEMA,
        "text",
    )


def remove_repetitions(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = 6
) -> DataFrame:
    """Remove the words that `with_runs` collapses from `text`, and add their count as `n_cut_words`.

    Each word is removed along with its preceding whitespace. All other line breaks and indentation are preserved, so
    texts without runs are byte-for-byte unchanged, including blank and null ones. Rows, long texts and other columns
    are handled as in `with_runs`.
    """
    return add_columns(
        docs,
        partial(
            _remove_repetitions_batch, _validate_min_repeats(min_repeats), min_words
        ),
        "text string, n_cut_words long",
        "text",
    )


def most_repeated_run(runs: Column | str = "runs") -> Column:
    """Return the run with the highest length-to-period ratio (the first on ties), or null if there are no runs."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)


def _validate_min_repeats(min_repeats: int) -> int:
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"a run must hold at least {MIN_REPEATS} periods")
    return min_repeats


def _find_long_runs(
    words: Ragged, bounds: np.ndarray, min_repeats: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row, start, length and period of each run that meets the thresholds, and a mask of words to keep."""
    runs = np.array(find_runs(Ragged(words.distinct()[1], bounds)))
    rows, starts, lengths, periods = runs = runs[
        :, runs[2] >= np.maximum(min_words, min_repeats * runs[3])
    ]
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(bounds[rows] + starts + periods, lengths - periods)] = False
    return runs, keep_mask


def _remove_repetitions_batch(
    min_repeats: int, min_words: int, texts: pa.Array
) -> tuple:
    text_bytes = Ragged.from_arrow(texts)
    words, bounds = split_words(text_bytes)
    removed = np.flatnonzero(~_find_long_runs(words, bounds, min_repeats, min_words)[1])
    word_ends = (
        np.flatnonzero(~is_any_of(text_bytes.values, WHITESPACE))[words.bounds[1:] - 1]
        + 1
    )
    # The first period of a run is kept, so a removed word always has a preceding word in the same text.
    removed_sizes = word_ends[removed] - word_ends[removed - 1]
    removed_bounds = np.searchsorted(removed, bounds)
    remaining_bytes = np.delete(
        text_bytes.values, concat_ranges(word_ends[removed - 1], removed_sizes)
    )
    cleaned_texts = Ragged(
        remaining_bytes, text_bytes.bounds - prefix_sums(removed_sizes)[removed_bounds]
    ).to_strings()
    return pc.if_else(texts.is_valid(), cleaned_texts, None), np.diff(removed_bounds)


def _find_runs_batch(min_repeats: int, min_words: int, texts: pa.Array) -> tuple:
    words, bounds = split_words(Ragged.from_arrow(texts))
    (rows, *fields), keep_mask = _find_long_runs(words, bounds, min_repeats, min_words)
    runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    keep_indices = np.flatnonzero(keep_mask)
    words_by_text = pa.LargeListArray.from_arrays(
        np.searchsorted(keep_indices, bounds), words.to_strings().take(keep_indices)
    )
    return (
        np.diff(bounds),
        pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(len(bounds))), runs),
        pc.binary_join(words_by_text, pa.scalar(" ", pa.large_string())),
    )
