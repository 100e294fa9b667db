import random
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    get_executed_plan,
    make_prose,
    has_same_rows,
    make_edge_case_text,
    edge_case_texts,
)
from voxelmill.llm import prefix_bpe, token_counts
from voxelmill.llm.vocabularies import BYTE_BPE, WORD_BPE, read_tokenizer_file

parametrize_tokenizers = pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])


@cache
def counter(name: str) -> token_counts.PrefixTokenCounter:
    return token_counts.PrefixTokenCounter(read_tokenizer_file(name))


def prefix_counts(name: str, text: str | None) -> list[int]:
    return [
        len(reference_token_ids(name, (text or "")[:stop]))
        for stop in range(len(text or "") + 1)
    ]


def assert_prefix_counts_match(name: str, texts: list) -> None:
    deltas = counter(name).steps(pa.array(texts, pa.string()))
    for row, text in enumerate(texts):
        assert [0, *np.cumsum(deltas[row])] == prefix_counts(name, text), repr(text)


@parametrize_tokenizers
@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.none() | edge_case_texts | st.text(max_size=20), min_size=1, max_size=4
    )
)
def test_prefix_counts_match_reference_on_edge_cases(name, texts):
    assert_prefix_counts_match(name, texts)


@parametrize_tokenizers
def test_prefix_counts_match_reference_on_large_batch(name):
    runs = [
        "a" * 200,
        "ab" * 90,
        "!" * 150,
        "é" * 60,
        "'" * 30 + "s",
        " " * 40 + "x",
        "<|endo",
        "ftext|>",
    ]
    texts = [make_prose(i, 15) for i in range(60)] + [
        make_edge_case_text(i, 40) for i in range(150)
    ]
    assert_prefix_counts_match(
        name, [*runs, make_prose(0, 80).replace(" ", "") + "'ve", *texts]
    )


@parametrize_tokenizers
def test_token_counts_match_reference_across_unicode_ranges(name):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAC80),
        *range(0xF900, 0x11A00),
        *range(0x1D000, 0x1FB00, 7),
    ]
    texts = [
        "".join(f"a{char}1{char}!{char} " for char in characters)
        for characters in batched(map(chr, code_points), 50)
    ]
    totals = counter(name).steps(pa.array(texts)).reduce(np.add)
    assert totals.tolist() == [len(reference_token_ids(name, text)) for text in texts]


# Unicode normalization cases: marks from several combining classes, decomposable marks, marks that are never
# reordered, and the base letters and Hangul jamo they compose with.
COMBINING_MARKS = "\u0301\u0301\u0308\u0307\u0323\u0327\u0334\u0344\u0345\u093c\u094d\u0e38\u0e48\u0f73\u064e\U0001e944"
STARTERS = "aA!İ α\u0958\u0b47\u0b3e\u1100\u1161\u11a8\ufe0f\U0010ffff"


@parametrize_tokenizers
def test_prefix_counts_match_reference_on_long_combining_sequences(name):
    rng = random.Random(0)
    texts = [
        f"ab{starter}{''.join(rng.choices(rng.sample(COMBINING_MARKS, 4), k=70))}'s"
        for starter in STARTERS
    ]
    texts += [
        "".join(rng.choices(COMBINING_MARKS * weight + STARTERS, k=90))
        for weight in (0, 0, 1, 1, 12, 12, 12, 12)
    ]
    assert_prefix_counts_match(name, texts)


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [("\u0301", 100_000), ("\u1161\u11a8", 30_000), (COMBINING_MARKS[:-1], 10_000)],
)
def test_counting_scales_linearly_with_combining_sequence_length(
    alphabet, length, monkeypatch
):
    original_grown = prefix_bpe.PrefixTable.grown
    calls = []
    monkeypatch.setattr(
        prefix_bpe.PrefixTable,
        "grown",
        lambda self, token: calls.append(0) or original_grown(self, token),
    )
    text = "a" + "".join(random.Random(1).choices(alphabet, k=length))
    assert counter(WORD_BPE).steps(pa.array([text])).values.sum() == len(
        reference_token_ids(WORD_BPE, text)
    )
    assert len(calls) < 60 * length


def test_total_token_counts_match_reference_on_edge_cases(spark):
    docs = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "n_tokens", lit("old")
    )
    expected = [
        (doc_id, len(reference_token_ids(WORD_BPE, text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert has_same_rows(
        token_counts.with_prefix_counts(docs).select("doc_id", "n_tokens"), expected
    )
    assert (
        token_counts.truncate_to_budget(
            token_counts.with_prefix_counts(docs.limit(0)), 5
        ).count()
        == 0
    )


def test_persisted_prefix_counts_can_be_queried_without_text_column(spark, out):
    rows = [
        (1, make_prose(1, 30), 17),
        (2, make_edge_case_text(2, 60), 9),
        (3, None, 4),
        (4, "short", 99),
        (5, "some words", None),
    ]
    token_counts.with_prefix_counts(
        make_documents_df(spark, rows, "doc_id long, text string, n int")
    ).write.parquet(out)
    stored_df = spark.read.parquet(out)
    result_df = token_counts.count_prefix_tokens(
        token_counts.fit_token_budget(stored_df.drop("text"), col("n")), col("n")
    )
    assert "Exchange" not in get_executed_plan(result_df)

    expected, expected_truncated = [], []
    for doc_id, text, n in rows:
        counts = prefix_counts(WORD_BPE, text)
        fit_chars = max(stop for stop, count in enumerate(counts) if count <= (n or 0))
        expected.append(
            (doc_id, fit_chars, counts[fit_chars], counts[: (n or 0) + 1][-1])
        )
        expected_truncated.append(
            (text and text[:fit_chars], counts[fit_chars], 2 * fit_chars)
        )
    assert has_same_rows(
        result_df.select("doc_id", "fit_chars", "fit_tokens", "prefix_tokens"), expected
    )
    truncated_df = token_counts.truncate_to_budget(stored_df, col("n"))
    assert has_same_rows(
        truncated_df.select("text", "n_tokens", F.length("token_steps")),
        expected_truncated,
    )
