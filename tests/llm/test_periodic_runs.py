import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm import brute
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    make_prose,
    has_same_rows,
)
from voxelmill.llm import jobs, synchronising
from voxelmill.llm.periodic_runs import remove_repetitions, with_runs
from voxelmill.llm.ragged import Ragged


def actual_runs(sequences: list[list[int]]) -> list[tuple]:
    values = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int32
    )
    run_columns = synchronising.find_runs(
        Ragged.from_lengths(values, [len(sequence) for sequence in sequences])
    )
    return list(zip(*(column.tolist() for column in run_columns)))


def reference_runs(sequences: list[list[int]]) -> list[tuple]:
    return [
        (row, *run)
        for row, sequence in enumerate(sequences)
        for run in brute.runs(sequence, min_length=1)
    ]


def nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate nested repeats over a three-symbol alphabet, often truncated just under or over four periods."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 12))
    pattern = [
        symbol
        for _ in range(rng.randint(1, 3))
        for symbol in nested_repeats(rng, rng.randrange(depth))
    ]
    return (pattern * 7)[
        : max(rng.choice([1, 3, 4, 4, 6]) * len(pattern) + rng.randint(-2, 2), 1)
    ]


@settings(max_examples=300, deadline=None)
@given(st.integers())
def test_nested_and_overlapping_runs_match_brute_force(seed):
    rng = random.Random(seed)
    sequences = [
        nested_repeats(rng, 2) + nested_repeats(rng, 3) + nested_repeats(rng, 1),
        [],
        nested_repeats(rng, 3),
        nested_repeats(rng, 0),
    ]
    assert actual_runs(sequences) == reference_runs(sequences)


def test_runs_require_four_full_repeats_within_one_sequence():
    exact, truncated = (
        [(list(range(period)) * 4)[offset:] for period in range(1, 300)]
        for offset in (0, 1)
    )
    assert actual_runs(exact) == [
        (period - 1, 0, 4 * period, period) for period in range(1, 300)
    ]
    assert (
        actual_runs(truncated)
        == actual_runs([list(range(20))] * 9)
        == actual_runs([])
        == []
    )


def test_synchronising_positions_are_sparse_local_and_avoid_periodic_windows():
    window_hashes = (
        np.random.default_rng(0).integers(0, 2**63, 50_000).astype(np.uint64)
    )
    no_periodic_windows = np.zeros(0, int)
    positions = synchronising.find_synchronising_positions(
        window_hashes, 64, no_periodic_windows
    )
    assert (
        len(positions) < 2.2 * len(window_hashes) / 64
        and np.diff(positions).max() <= 64
    )
    shifted = (
        synchronising.find_synchronising_positions(
            window_hashes[777:], 64, no_periodic_windows
        )
        + 777
    )
    assert shifted.tolist() == positions[positions >= 777].tolist()
    assert not len(
        synchronising.find_synchronising_positions(
            np.ones(500, np.uint64), 64, np.arange(500)
        )
    )


def test_handles_long_constant_run_and_long_period():
    assert actual_runs([[5] * 1_000_000, list(range(70_000)) * 4]) == [
        (0, 0, 1_000_000, 1),
        (1, 0, 280_000, 70_000),
    ]


def test_run_report_handles_edge_cases_and_ties(spark):
    rows = make_edge_case_rows() + [
        (1, "a b a b a b a b x c d\tc d\nc d c d"),
        (2, "go Go go go go go"),
        (
            3,
            f"{make_prose(1, 9)} {(make_prose(2, 37) + ' no no no no no no ') * 5}{make_prose(3, 4)}",
        ),
        (4, "é\xa0é " * 6),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {"runs": lit(1), "top": lit(2), "start": lit(3)}
    )
    assert has_same_rows(
        jobs.run_report(docs),
        [brute.run_report(doc_id, brute.words(text)) for doc_id, text in rows],
    )


def test_remove_repetitions_preserves_surrounding_text_and_whitespace(spark):
    def reference_remove_repetitions(text: str | None) -> tuple:
        runs = brute.runs(brute.words(text))
        dropped = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        spaced_words = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
        return text and "".join(
            word for i, word in enumerate(spaced_words) if i not in dropped
        ), len(dropped)

    rng = random.Random(0)
    separators = [" ", "\n", "\t ", "\r\n\n"]
    rows = [
        (
            i,
            "".join(
                f"{'aéx'[symbol]}{rng.choice(separators)}"
                for symbol in nested_repeats(rng, 2)
            ),
        )
        for i in range(60)
    ]
    rows += [
        *make_edge_case_rows(),
        (61, "Title\n\n  " + "buy now\n" * 5 + "\n\tThe end\n"),
    ]
    assert reference_remove_repetitions(rows[-1][1]) == (
        "Title\n\n  buy now\n\n\tThe end\n",
        8,
    )
    docs = make_documents_df(spark, rows).withColumn("n_cut_words", lit("old"))
    assert has_same_rows(
        remove_repetitions(docs),
        [(doc_id, *reference_remove_repetitions(text)) for doc_id, text in rows],
    )
    assert (
        remove_repetitions(make_documents_df(spark, [(1, None)])).collect()
        == [(1, None, 0)]
        and remove_repetitions(docs.limit(0)).isEmpty()
    )


def test_with_runs_applies_custom_thresholds_and_preserves_columns(spark):
    docs = spark.range(1).select(
        lit("x " * 7 + "a b " * 4 + "c d " * 5).alias("text"), lit(3).alias("a.b")
    )
    result = with_runs(docs, min_repeats=5, min_words=8)
    assert result.first()[1:] == (3, 25, [(15, 10, 2)], "x " * 7 + "a b " * 4 + "c d")
    assert "Exchange" not in get_executed_plan(result)
    with pytest.raises(ValueError, match="at least 4"):
        with_runs(docs, min_repeats=3)


def test_handles_empty_input_and_null_text(spark):
    assert jobs.run_report(make_documents_df(spark, [])).count() == 0
    assert with_runs(make_documents_df(spark, [(1, None)])).first() == (
        1,
        None,
        0,
        [],
        "",
    )
