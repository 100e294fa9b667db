"""Integration tests that run the text jobs on the sample tables."""

from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm import brute
from tests.llm.corpus import reference_token_ids, has_same_rows, sha256
from voxelmill import cli
from voxelmill.llm import jobs, jobs_sql
from voxelmill.llm.vocabularies import BYTE_BPE, WORD_BPE


@pytest.fixture(scope="module")
def tables(sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "labels"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        yield connection


@pytest.fixture(scope="module")
def texts(tables) -> list[tuple]:
    return tables.sql("SELECT doc_id, text FROM documents").fetchall()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.dedup_lines, jobs_sql.DEDUPLICATED_LINES),
        (jobs.find_contamination, jobs_sql.BENCHMARK_HITS),
        (jobs.filter_urls, jobs_sql.LONGEST_URL_RULES),
        (jobs.judge_quality, jobs_sql.WORD_COUNTS),
    ],
    ids=["lines", "contamination", "urls", "quality"],
)
def test_job_matches_reference_sql(spark, sample_dir, tables, job, statement):
    result = job(spark, sample_dir)
    expected = tables.sql(statement)
    assert result.columns[: len(expected.columns)] == expected.columns
    assert has_same_rows(result.select(expected.columns), expected.fetchall())


def test_token_jobs_match_reference_tokenizer(spark, sample_dir, texts):
    counts = [
        (doc_id, len(text.encode()), len(reference_token_ids(WORD_BPE, text)))
        for doc_id, text in texts
    ]
    counts_df = jobs.count_tokens(spark, sample_dir).drop("fit_chars", "fit_tokens")
    assert has_same_rows(counts_df, [(*row, row[2] > 2048) for row in counts])

    ids_by_doc = {doc_id: reference_token_ids(BYTE_BPE, text) for doc_id, text in texts}
    digests = [
        (
            doc_id,
            len(ids_by_doc[doc_id]),
            sha256(",".join(map(str, ids_by_doc[doc_id]))),
            sha256(text),
        )
        for doc_id, text in texts
    ]
    assert has_same_rows(jobs.encode_and_decode(spark, sample_dir), digests)

    packed_counts = Counter()
    sequences = jobs.pack_sequences(spark, sample_dir).collect()
    for row in sequences:
        for doc_id, start, stop in zip(row.doc_ids, row.cu_seqlens, row.cu_seqlens[1:]):
            packed_counts[doc_id] += stop - start
    assert packed_counts == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids_by_doc.items()
    }
    assert packed_counts.total() > 0.99 * 2048 * len(sequences)


def test_near_duplicate_groups_match_brute_force(spark, sample_dir, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute.near_duplicate_groups(texts)
    ]
    assert has_same_rows(jobs.group_near_duplicates(spark, sample_dir), expected)


def test_similarity_join_matches_brute_force(spark, sample_dir, texts):
    assert has_same_rows(
        jobs.join_similar(spark, sample_dir), brute.jaccard_components(texts)
    )


def test_periodic_runs_match_brute_force(spark, sample_dir, texts):
    expected = [brute.run_report(doc_id, brute.words(text)) for doc_id, text in texts]
    assert has_same_rows(jobs.find_periodic_runs(spark, sample_dir), expected)


def test_whitened_embeddings_have_unit_covariance(spark, sample_dir):
    whitened = np.array(
        [row.whitened for row in jobs.whiten_embeddings(spark, sample_dir).collect()]
    )
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(32), abs=1e-12)


def test_dedup_passages_flags_only_documents_with_long_repeats(
    spark, sample_dir, texts
):
    def find_docs_sharing_ngram(n_words: int) -> set[int]:
        first_doc_by_hash, doc_ids = {}, set()
        for doc_id, text in texts:
            words = text.split()
            for ngram in zip(*(words[i:] for i in range(n_words))):
                if first_doc_by_hash.setdefault(hash(ngram), doc_id) != doc_id:
                    doc_ids |= {doc_id, first_doc_by_hash[hash(ngram)]}
        return doc_ids

    flagged = {
        row.doc_id
        for row in jobs.dedup_passages(spark, sample_dir)
        .filter("has_repeated_passage")
        .collect()
    }
    assert set() < find_docs_sharing_ngram(51) <= flagged <= find_docs_sharing_ngram(15)


def test_toxicity_and_quality_predictions_meet_accuracy_thresholds(spark, sample_dir):
    labels = jobs.read_table(spark, sample_dir, "labels")
    toxicity_df = (
        jobs.score_toxicity(spark, sample_dir).filter("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(toxicity_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.75 and positive_rates[0] <= 0.02

    quality_df = (
        jobs.judge_quality(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        quality_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.3


def test_cli_discovers_all_jobs():
    assert len(cli.discover_jobs([jobs])) == 14
