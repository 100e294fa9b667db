import random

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
from voxelmill.llm import jaccard_join
from voxelmill.llm.jaccard_join import drop_similar, jaccard_components, jaccard_links
from voxelmill.llm.token_groups import JaccardThreshold, TokenGroup


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [
            f"new{rng.randrange(40)}"
        ] * rng.randint(0, 1)
    return words


def make_near_threshold_texts(seed: int) -> list[tuple]:
    """Generate texts by slightly editing earlier ones, so many pairs fall just above or below the Jaccard threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id, n_words in enumerate([8, 25, 40, 70, 70, 150, 400]):
        variants = [make_prose(seed + cluster_id, n_words).split()]
        for _ in range(45):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants) or ["x"],
                    rng.randint(1, 1 + n_words // 40),
                )
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [1, 50, 80, 90, 100])
def test_similar_pairs_pass_prefix_filter_when_all_differing_tokens_sort_first(percent):
    threshold = JaccardThreshold(percent)
    size, other_size, overlap = np.mgrid[1:140, 1:140, 1:140]
    is_similar = threshold.links(overlap, size, other_size) & (
        overlap <= np.minimum(size, other_size)
    )
    prefix_overlap = np.minimum(
        *(threshold.n_leading(n) - (n - overlap) for n in (size, other_size))
    )
    assert (prefix_overlap >= threshold.min_hits(size))[
        is_similar
    ].all() and threshold.min_hits(size).min() >= 1


def test_group_is_pruned_when_token_union_rules_out_a_match(monkeypatch):
    group = TokenGroup(
        [np.arange(0, 20), np.arange(1, 21), np.arange(15, 35)], JaccardThreshold(90)
    )
    assert group.union.tolist() == list(range(35))
    assert group.partners(np.arange(1, 19)).tolist() == [0, 1]
    assert group.partners(np.arange(8, 28)).tolist() == []
    monkeypatch.setattr(group, "_open", None)
    assert (
        group.partners(np.arange(18, 38)).tolist()
        == group.partners(np.arange(17)).tolist()
        == []
    )


@pytest.mark.parametrize(("shingle", "percent"), [(3, 90), (5, 80)])
def test_near_threshold_components_match_brute_force(spark, shingle, percent):
    rows = make_near_threshold_texts(1)
    expected = brute.jaccard_components(rows, shingle, percent)
    assert 20 < len({row[2] for row in expected}) < len(rows) - 50
    assert has_same_rows(
        jaccard_components(make_documents_df(spark, rows), shingle, percent), expected
    )


def test_components_are_exact_with_small_groups_and_colliding_token_counts(
    spark, monkeypatch
):
    for name, value in {
        "GROUP_SETS": 3,
        "GROUP_TOKENS": 500,
        "QUERIES_PER_TASK": 4,
        "COUNT_CELLS": 1,
    }.items():
        monkeypatch.setattr(jaccard_join, name, value)
    rows = make_near_threshold_texts(2)
    assert has_same_rows(
        jaccard_components(make_documents_df(spark, rows), 3, 90),
        brute.jaccard_components(rows),
    )


def test_links_are_counted_once_across_groups_tasks_and_duplicates(spark, monkeypatch):
    for name, value in {"GROUP_SETS": 3, "QUERIES_PER_TASK": 4}.items():
        monkeypatch.setattr(jaccard_join, name, value)
    rows = make_near_threshold_texts(3)
    rows += (
        rows[:60]
        + [(1_000 + doc_id, text) for doc_id, text in rows[40:90]]
        + [(None, rows[0][1])]
        + make_edge_case_rows()
    )
    expected = brute.jaccard_links(rows, 3, 80)
    assert len({row[3] for row in expected}) > 15
    docs = make_documents_df(spark, rows).withColumns(
        {name: lit(1) for name in ("copies", "partners", "n_links")}
    )
    assert has_same_rows(jaccard_links(docs, 3, 80), expected)


def test_candidate_search_scales_linearly_with_near_duplicates_and_shared_passage(
    spark, monkeypatch
):
    words = make_prose(1, 200).split()
    input_row_counts = []
    near_duplicates = [
        (i, " ".join([*words[: i % 200], f"own{i}", *words[i % 200 + 1 :]]))
        for i in range(3_000)
    ]
    shared_passage_rows = [
        (i, f"{make_prose(2, 160)} {make_prose(i, 40)}") for i in range(3_000, 4_000)
    ]
    original_links = jaccard_join._CandidateSearch._links

    def spy_links(self, indexed_df, probes_df):
        input_row_counts.append(indexed_df.count() + probes_df.count())
        return original_links(self, indexed_df, probes_df)

    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 32)
    monkeypatch.setattr(jaccard_join._CandidateSearch, "_links", spy_links)
    components_df = jaccard_components(
        make_documents_df(spark, near_duplicates + shared_passage_rows), 3, 90
    ).select("doc_id", "component_id")
    assert has_same_rows(
        components_df, [(i, 0 if i < 3_000 else i) for i in range(4_000)]
    )
    assert sum(input_row_counts) < 4 * len(near_duplicates)


def test_near_duplicates_with_shared_edits_form_few_clusters(spark, monkeypatch):
    words = make_prose(1, 300).split()
    cluster_counts = []
    edits = [
        {2 + i // 2 % 140: f"shared{i // 2}", 150 + i % 140: f"own{i}"}
        for i in range(1_000)
    ]
    rows = [
        (
            i,
            " ".join(
                doc_edits.get(position, word) for position, word in enumerate(words)
            ),
        )
        for i, doc_edits in enumerate(edits)
    ]
    original_qualifying = jaccard_join._qualifying

    def spy_qualifying(members, *args):
        cluster_counts.append(members.select("family").distinct().count())
        return original_qualifying(members, *args)

    monkeypatch.setattr(jaccard_join, "_qualifying", spy_qualifying)
    assert has_same_rows(
        jaccard_components(make_documents_df(spark, rows), 3, 90)
        .select("component_id")
        .distinct(),
        [(0,)],
    )
    assert cluster_counts[0] < 10


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    words = make_prose(9, 22).split()
    rows = make_edge_case_rows() + [
        (10 + n_removed, " ".join(words[: len(words) - n_removed]))
        for n_removed in (0, 2, 4)
    ]
    rows += [
        (20, "ONE"),
        (21, "one one"),
        (22, "É a"),
        (23, "é A"),
        (24, "é\ta"),
        (25, make_prose(4, 59_000)),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {name: lit(1) for name in ("tokens", "set_no", "component_id")}
    )
    expected = brute.jaccard_components(rows)
    assert {(12, 18, 10), (14, 16, 14), (902, 1, 20), (24, 1, 23), (900, 0, 900)} < set(
        expected
    )
    assert has_same_rows(jaccard_components(docs, 3, 90), expected)


def test_drop_similar_keeps_first_row_per_component_and_all_blank_texts(spark):
    rows = make_near_threshold_texts(4)
    blank_rows = [(900, None), (901, " "), (901, " "), (None, "")]
    component_ids = {
        component_id for *_, component_id in brute.jaccard_components(rows, 5, 80)
    }
    null_id_rows = [(None, make_prose(77, 30))]
    docs = make_documents_df(
        spark, rows + rows[:9] + [(None, rows[0][1])] + 2 * null_id_rows + blank_rows
    ).select("doc_id", "text")
    deduplicated_df = drop_similar(
        docs.withColumns({name: lit(1) for name in ("leader", "root")})
    )
    assert has_same_rows(
        deduplicated_df,
        [
            (*row, 1, 1)
            for row in [row for row in rows if row[0] in component_ids]
            + null_id_rows
            + blank_rows
        ],
    )


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert drop_similar(make_documents_df(spark, [])).count() == 0
    assert (
        jaccard_components(make_documents_df(spark, [])).count()
        == jaccard_links(make_documents_df(spark, [])).count()
        == 0
    )
    for arguments in ((0, 90), (3, 0), (3, 101)):
        with pytest.raises(ValueError):
            jaccard_components(make_documents_df(spark, []), *arguments)
