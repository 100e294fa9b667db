import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    make_documents_df,
    library,
    reference_token_ids,
    make_edge_case_rows,
    make_prose,
    to_ragged,
    has_same_rows,
    make_edge_case_text,
    edge_case_texts,
)
from voxelmill.llm import bpe
from voxelmill.llm.ragged import prefix_sums
from voxelmill.llm.vocabularies import (
    BYTE_BPE,
    WORD_BPE,
    ByteLevelVocabulary,
    read_tokenizer_file,
)

texts_with_cuts = st.tuples(
    edge_case_texts.filter(bool), st.sets(st.integers(1, 90), max_size=8)
)


@pytest.fixture(scope="module")
def vocabulary() -> ByteLevelVocabulary:
    return ByteLevelVocabulary(read_tokenizer_file(BYTE_BPE))


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.none() | edge_case_texts | st.text(max_size=20), max_size=4))
def test_batch_encoding_matches_reference(vocabulary, texts):
    assert vocabulary.encode(to_ragged(texts)).to_lists().to_pylist() == [
        reference_token_ids(BYTE_BPE, text) for text in texts
    ]


def test_pretokenization_matches_reference_for_low_code_points(vocabulary):
    texts = [f"a{c}s 1{c}2 !{c}? {c} {c}  {c}'s" for c in map(chr, range(0x3100))]
    assert vocabulary.encode(to_ragged(texts)).to_lists().to_pylist() == [
        reference_token_ids(BYTE_BPE, text) for text in texts
    ]


@settings(deadline=None, max_examples=400)
@given(docs=st.lists(texts_with_cuts, min_size=1, max_size=3))
def test_merged_chunks_match_reference_for_any_split_points(vocabulary, docs):
    boundaries = [
        [0, *sorted(point for point in split_points if point < len(text)), len(text)]
        for text, split_points in docs
    ]
    chunks = [
        text[start:stop]
        for (text, _), offsets in zip(docs, boundaries)
        for start, stop in zip(offsets, offsets[1:])
    ]
    doc_offsets = prefix_sums(np.array([len(offsets) - 1 for offsets in boundaries]))
    merged = bpe.merge_chunk_encodings(
        vocabulary, vocabulary.encode(to_ragged(chunks)), doc_offsets
    )
    assert merged.to_lists().to_pylist() == [
        reference_token_ids(BYTE_BPE, text) for text, _ in docs
    ]


def test_documents_with_shared_chunks_match_reference_and_round_trip(
    spark, either_plan
):
    shared_text = make_prose(50, 300) + make_edge_case_text(51, 400)
    rows = (
        [
            (i, make_prose(i, i) + shared_text + make_edge_case_text(i, i))
            for i in range(10, 30)
        ]
        + [(30, make_prose(30, 200))]
        + make_edge_case_rows()
    )
    docs = make_documents_df(spark, rows).withColumns(
        {"ids": lit(1), "digest": lit(2), "row_no": lit(3)}
    )
    result_df = bpe.decode(bpe.encode(docs, round_trip=True, min_chunk=32)).cache()
    expected = [
        (doc_id, reference_token_ids(BYTE_BPE, text), text or "", text or "")
        for doc_id, text in rows
    ]
    assert has_same_rows(result_df.select("doc_id", "ids", "decoded", "text"), expected)
    n_chunks = dict(result_df.select("doc_id", "n_chunks").collect())
    assert n_chunks[30] == 0 and all(n_chunks[i] > 20 for i in range(10, 30))


def test_undersized_prefilter_does_not_change_token_ids(spark):
    rows = [
        (i, make_prose(i % 10, 200) if i < 20 else make_prose(i, 200))
        for i in range(25)
    ]
    result_df = bpe.encode(make_documents_df(spark, rows), min_chunk=32, sieve_words=1)
    expected = [(doc_id, reference_token_ids(BYTE_BPE, text)) for doc_id, text in rows]
    assert has_same_rows(result_df.filter("n_chunks > 0").drop("n_chunks"), expected)


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(bpe.encode(make_documents_df(spark, []))).count() == 0


def test_decoding_malformed_token_ids_matches_reference(spark):
    id_lists = [
        [],
        [50256, 64],
        reference_token_ids(BYTE_BPE, "😀中")[:-1],
        [64, 99_999, 65],
        list(range(100, 256)),
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [64, None, -3]]], "ids array<int>"
    )
    expected = [
        (library(BYTE_BPE).decode(ids, skip_special_tokens=False),) for ids in id_lists
    ]
    assert has_same_rows(bpe.decode(ids_df).select("text"), [*expected, ("",), ("a",)])


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents_df(spark, []), WORD_BPE)
