from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    has_same_rows,
    tokenizer_path,
)
from voxelmill.llm import packing
from voxelmill.llm.vocabularies import BYTE_BPE

EOS_TOKEN_ID = 50256


@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_pack_selects_bin_with_least_sufficient_space(sizes):
    free_space = []
    for size, bin_index in zip(sizes, packing.best_fit_pack(sizes, 16)):
        candidates = [space for space in free_space if space >= size]
        assert (
            free_space[bin_index] == min(candidates)
            if candidates
            else bin_index == len(free_space)
        )
        free_space += [] if candidates else [16]
        free_space[bin_index] -= size


def test_written_sequences_contain_each_token_exactly_once(spark, out):
    rows = (
        [(i, make_prose(i, 3 * i)) for i in range(80)]
        + [(81, " a" * 127), (82, " a" * 128)]
        + make_edge_case_rows()
    )
    docs = make_documents_df(spark, rows).withColumns(
        {"shard": lit("old"), "size": lit(0)}
    )
    sequences_df = packing.write_sequences(
        packing.pack_documents(docs, 128, shard_bytes=100_000), out
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    tokenizer.encode_special_tokens = True
    encoded_docs = [
        (
            doc_id,
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID],
        )
        for doc_id, text in rows
    ]
    expected_chunks = [
        (doc_id, i // 128, ids[i : i + 128])
        for doc_id, ids in encoded_docs
        for i in range(0, len(ids), 128)
    ]
    assert has_same_rows(packing.unpack_pieces(sequences_df), expected_chunks)

    batch = pq.read_table(out).combine_chunks().to_batches()[0]
    ids, positions = packing.to_matrices(batch)
    assert (
        ids.shape
        == positions.shape
        == (sequences_df.select("shard", "sequence_no").distinct().count(), 128)
    )
    assert len(set(batch["shard"])) > 3
    assert sum(len(token_ids) for _, token_ids in encoded_docs) > 0.99 * ids.size
    for row, offsets in enumerate(batch["cu_seqlens"].to_pylist()):
        assert positions[row].tolist() == [
            position for size in np.diff([*offsets, 128]) for position in range(size)
        ]
        assert (ids[row, offsets[-1] :] == EOS_TOKEN_ID).all()
        assert (np.diff(offsets, 2) <= 0).all()


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs = make_documents_df(spark, [(i, make_prose(i % 4, 10)) for i in range(60)])
    first, second = (
        packing.pack_documents(docs.repartition(n), 64, shard_bytes=1_000)
        for n in (1, 5)
    )
    assert has_same_rows(first, map(tuple, second.collect()))


def reference_best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    bins_by_free_space = Counter()
    for size in sorted(sizes, reverse=True):
        space = min(
            (space for space in +bins_by_free_space if space >= size), default=capacity
        )
        bins_by_free_space.update({space: -(space < capacity), space - size: 1})
    return sorted(capacity - space for space in bins_by_free_space.elements())


def test_small_and_duplicate_documents_shard_evenly_and_pack_deterministically(spark):
    exprs = (
        "IF(id % 3 = 0, NULL, id) AS doc_id",
        "repeat(' a', IF(id % 3 = 0, 6, int(id % 23))) AS text",
    )
    input_dfs = (spark.range(0, 60_000, 1, n).selectExpr(*exprs) for n in (1, 5))
    first, second = (
        sorted(packing.pack_documents(df, 32, shard_bytes=500_000).collect())
        for df in input_dfs
    )
    assert first == second
    assert Counter(doc_id for row in first for doc_id in row.doc_ids) == Counter(
        i if i % 3 else None for i in range(60_000)
    )
    for _, shard in groupby(first, lambda row: row.shard):
        sequence_offsets = [row.cu_seqlens for row in shard]
        sizes = [
            size for offsets in sequence_offsets for size in np.diff(offsets).tolist()
        ]
        assert len(sizes) < 500_000 / packing.ROW_BYTES
        assert sorted(
            offsets[-1] for offsets in sequence_offsets
        ) == reference_best_fit_decreasing(sizes, 32)


def test_handles_empty_input(spark, out):
    assert (
        packing.write_sequences(
            packing.pack_documents(make_documents_df(spark, [])), out
        ).count()
        == 0
    )
