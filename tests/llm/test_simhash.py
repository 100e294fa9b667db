import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm import brute
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    has_same_rows,
)
from voxelmill.llm import golay, simhash


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def make_near_duplicates() -> list[tuple]:
    words = make_prose(60, 500).split()
    edited = [
        " ".join(words[: 9 * i] + ["edit"] * (i % 7) + words[9 * i + 1 :])
        for i in range(50)
    ]
    unrelated = [(i, make_prose(i, 60)) for i in range(100, 130)]
    return [*enumerate(edited), *unrelated, (200, "Two  WORDS"), (201, "two words")]


@pytest.mark.parametrize("seed", range(3))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    original = to_signed_int64(random.Random(seed).getrandbits(64)) if seed else 0
    error_masks = [
        to_signed_int64(sum(1 << bit for bit in bits))
        for n in range(1, 4)
        for bits in combinations(range(64), n)
    ]
    original_keys, _ = golay.fuzzy_keys(np.array([original]))
    keys, row_indices = golay.fuzzy_keys(original ^ np.array(error_masks))
    assert len(np.unique(row_indices[np.isin(keys, original_keys)])) == len(error_masks)


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = golay.fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) < 35 * 20_000
    assert len(keys) - len(np.unique(keys)) < 20


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(3, 1024), (3, 16), (1, 40)])
def test_dense_cluster_components_match_brute_force(spark, max_distance, max_bucket):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    bit_flips = (rng.sample([*range(0, 64, 3)], rng.randint(1, 7)) for _ in range(400))
    fingerprints = {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints_df = make_documents_df(
        spark, [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
    )
    edges_df = simhash.spanning_links(fingerprints_df, max_distance, max_bucket)
    edges = {frozenset((a % 2**64, b % 2**64)) for a, b in edges_df.collect()}
    expected = brute.components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    assert brute.components(fingerprints, lambda a, b: {a, b} in edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_grouping_and_deduplication_match_brute_force(spark, either_plan):
    rows = make_near_duplicates() + make_edge_case_rows()
    docs = make_documents_df(spark, rows).withColumns(
        {"fingerprint": lit("old"), "text_hash": lit("old")}
    )
    expected = brute.near_duplicate_groups(rows)
    groups = simhash.near_duplicate_groups(docs)
    assert has_same_rows(
        groups,
        [
            (doc_id, to_signed_int64(fingerprint), group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 0}) > 5
    )

    representatives = {
        row for row, (doc_id, _, group_id) in zip(rows, expected) if doc_id == group_id
    }
    assert has_same_rows(
        simhash.drop_near_duplicates(docs),
        [(*row, "old", "old") for row in representatives],
    )


def test_handles_graph_exceeding_per_task_edge_limit(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_EDGES_PER_TASK", 3)
    groups = simhash.near_duplicate_groups(
        make_documents_df(spark, make_near_duplicates())
    ).drop("fingerprint")
    assert has_same_rows(
        groups,
        [
            (doc_id, group_id)
            for doc_id, _, group_id in brute.near_duplicate_groups(
                make_near_duplicates()
            )
        ],
    )


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        simhash.spanning_links(
            make_documents_df(spark, [], "fingerprint long"), max_distance=4
        )
