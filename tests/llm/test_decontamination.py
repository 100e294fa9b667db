from functools import partial

import numpy as np
import pyarrow as pa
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
from voxelmill.cluster import materialize
from voxelmill.llm import decontamination
from voxelmill.llm.suffix_array import QueryPrefixTrie, SuffixArray

QUESTION_WORDS = make_prose(70, 40).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS[25:] + ["and", "more"])),
    (10, " ".join(QUESTION_WORDS[25:] + ["and", "more"])),
    (11, "Short, É-item!"),
    (12, "ha " * 14),
    (13, "?!"),
    (14, None),
    (None, make_prose(71, 12)),
]
DOCUMENT_ROWS = [
    (1, f"{make_prose(6, 30)} {' '.join(QUESTION_WORDS).upper()} {make_prose(7, 5)}"),
    (2, ", ".join(QUESTION_WORDS[3:13])),
    (3, " ".join(QUESTION_WORDS[3:12])),
    (4, " ".join(QUESTION_WORDS[12:19])),
    (5, " ".join(QUESTION_WORDS[:15] + ["other"] + QUESTION_WORDS[15:])),
    (6, "a SHORT É item, not a short é item"),
    (7, make_prose(71, 12)),
    (8, "_".join(QUESTION_WORDS)),
    *make_edge_case_rows(),
]


@pytest.fixture(
    params=[
        "one block",
        "three blocks",
        "three passes",
        "three passes and a shuffle join",
    ]
)
def benchmark(request, spark, monkeypatch):
    if "three" in request.param:
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
        monkeypatch.setattr(decontamination, "SMALL_BENCHMARK_BYTES", 0)
    if "passes" in request.param:
        monkeypatch.setattr(decontamination, "BLOCKS_PER_PASS", 1)
    if "join" in request.param:
        request.getfixturevalue("nothing_fits")
    return make_documents_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


def phrase_lists(words: str, max_words: int) -> st.SearchStrategy:
    return st.lists(
        st.lists(st.sampled_from(words), max_size=max_words).map(" ".join),
        min_size=1,
        max_size=6,
    )


@settings(deadline=None, max_examples=300)
@given(
    phrase_lists("abcx", 25),
    phrase_lists("abcy", 9),
    st.integers(1, 7),
    st.integers(0, 4),
    st.integers(1, 3),
)
def test_prefix_trie_search_finds_all_windows_and_longest_matches(
    texts, item_texts, window, depth, n_blocks
):
    items = list(enumerate(item_texts))
    table = pa.Table.from_pylist(
        [{"item_id": str(n), "text": text, "block": n % n_blocks} for n, text in items]
    )
    build_indexes = partial(
        decontamination._build_block_indexes, table, window, min(depth, window)
    )
    (results,) = decontamination._check_shard_contamination(
        build_indexes, pa.array(texts)
    )
    for text, result in zip(texts, results.to_pylist(), strict=True):
        matches = [
            (-length, start)
            for item in item_texts
            for length, start, _ in brute.find_matches(text, item)
        ]
        neg_length, start = min(matches, default=(0, None))
        assert tuple(result.values()) == (
            *brute.contamination(text, items, window),
            -neg_length,
            start,
        )

    columns = decontamination._longest_matches_in_shard(
        build_indexes, pa.array(range(len(texts))), pa.array(texts)
    )
    longest = list(zip(*(column.to_pylist() for column in columns)))
    for item_id, item in items:
        all_matches = [
            (-n, doc, *starts)
            for doc, text in enumerate(texts)
            for n, *starts in brute.find_matches(text, item)
        ]
        expected = min(
            (
                match
                for match in all_matches
                if -match[0] >= min(window, len(item.split()))
            ),
            default=None,
        )
        assert (
            min(
                (
                    (-n, *rest)
                    for matched_id, n, *rest in longest
                    if matched_id == str(item_id)
                ),
                default=None,
            )
            == expected
        )


def test_suffixes_with_shared_prefix_are_searched_once():
    query = np.array([0, 1, 2, 5, -1] * 1000)
    results = list(
        SuffixArray(np.array([0, 1, 2, 3, 9])).search(
            query, 10, QueryPrefixTrie(query, 4)
        )
    )
    assert [(matches.length, len(matches.starts)) for matches in results] == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=40), st.lists(st.integers(-1, 2), max_size=12)
)
def test_suffix_array_search_finds_all_maximal_matches(symbols, query):
    symbols, query = [*symbols, 3], [*query, -1]
    suffix_array = SuffixArray(np.array(symbols))
    assert suffix_array.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    actual = {
        (length, start, position)
        for length, *rest in suffix_array.search(np.array(query), complete_up_to=2)
        for start, low, high in zip(*rest)
        for position in suffix_array.order[low:high]
    }
    all_matches = {
        (length, start, position)
        for start in range(len(query))
        for length in range(1, len(query) - start)
        for position in range(len(symbols))
        if symbols[position : position + length] == query[start : start + length]
    }
    assert actual <= all_matches
    assert all(
        length > 2 and (length + 1, start - 1, position - 1) in all_matches
        for length, start, position in all_matches - actual
    )


def test_find_and_drop_contamination_match_brute_force(spark, benchmark):
    docs = make_documents_df(spark, DOCUMENT_ROWS).withColumn("n_words", lit("old"))
    expected = []
    for doc_id, text in DOCUMENT_ROWS:
        matches = [
            (-length, start)
            for _, item in BENCHMARK_ITEMS
            for length, start, _ in brute.find_matches(text, item)
        ]
        neg_length, start = min(matches, default=(0, None))
        expected.append(
            (doc_id, *brute.contamination(text, BENCHMARK_ITEMS), -neg_length, start)
        )
    contamination_df = decontamination.find_contamination(docs, benchmark)
    columns = (
        "doc_id",
        "n_words",
        "hit_words",
        "item_ids",
        "longest_match",
        "match_start",
    )
    assert has_same_rows(contamination_df.select(*columns), expected)

    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert ("Join" in get_executed_plan(clean_df)) == (
        decontamination.BLOCKS_PER_PASS == 1
    )
    assert has_same_rows(
        clean_df,
        [
            (*row, "old")
            for row in DOCUMENT_ROWS
            if not brute.contamination(row[1], BENCHMARK_ITEMS)[1]
        ],
    )


def test_returns_longest_corpus_match_per_item(spark, benchmark):
    expected = [("2", 40, 8, 0, 0), ("10", 15, 5, 26, 0), ("11", 3, 6, 1, 0)]
    expected += [("12", 14, 907, 0, 0), (None, 12, 7, 0, 0)]
    assert has_same_rows(
        decontamination.longest_matches(
            make_documents_df(spark, DOCUMENT_ROWS[1:]), benchmark
        ),
        expected,
    )


def test_text_is_not_materialized_for_any_benchmark_size(spark, benchmark, monkeypatch):
    materialized_columns = []

    def spy_materialize(df, name):
        materialized_columns.append(df.columns)
        return materialize(df, name)

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    docs = make_documents_df(spark, DOCUMENT_ROWS).withColumns(
        {"finding": lit(1), "text_hash": lit("old")}
    )
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns
    assert bool(materialized_columns) == (decontamination.BLOCKS_PER_PASS == 1)
    assert all(
        columns[:-1] == ["doc_id", "text_hash"] for columns in materialized_columns
    )
    assert decontamination.find_contamination(docs.limit(0), benchmark).count() == 0


def test_handles_empty_input_and_null_text(spark):
    docs = make_documents_df(spark, DOCUMENT_ROWS[:3])
    items = make_documents_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    assert decontamination.find_contamination(docs.limit(0), items).count() == 0
    assert has_same_rows(
        decontamination.drop_contaminated(docs, items.limit(0)), DOCUMENT_ROWS[:3]
    )
    assert decontamination.longest_matches(docs, items.limit(0)).count() == 0
    assert has_same_rows(
        decontamination.drop_contaminated(make_documents_df(spark, [(1, None)]), items),
        [(1, None)],
    )
