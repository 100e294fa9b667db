"""Jobs that run each text operator on a directory of tables with standard settings, returning digests instead of text.

The directory contains `documents` (doc_id, text, lang), `pages` (page_id, url, html), `benchmark` (item_id, text),
`labels` (doc_id, toxic) and `embeddings` (vec_id, embedding), each as `<name>.parquet`. A job reads only what it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    element_at,
    expr,
    format_string,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from voxelmill.cluster import new_scratch_path
from voxelmill.llm import (
    bpe,
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    periodic_runs,
    quality,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
    whitening,
)
from voxelmill.llm.tables import read_documents, read_table

CONTEXT_LENGTH = 2048
TOXIC_FROM = 0.7
ALLOWED = ("com/", "www.example.com/en/")
BLOCKED = ("example.com/en/", "net/es/", "net/fr/")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document because they occur in five or more documents."""
    cleaned = line_dedup.drop_common_lines(
        read_documents(spark, data_dir), min_docs=5, min_chars=40
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and report how much of it fits in one context window."""
    counted = token_counts.with_prefix_counts(read_documents(spark, data_dir))
    return token_counts.fit_token_budget(counted, CONTEXT_LENGTH).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
        "fit_chars",
        "fit_tokens",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on two thirds of the labels; the rest are `held_out` for testing."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = toxicity.train(read_table(spark, data_dir, "documents"), train_labels)
    scored = toxicity.score_toxicity(read_documents(spark, data_dir), model)
    predicted = (col("score") >= TOXIC_FROM).cast("int")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "worst_word",
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, using ten-word windows."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "match_start",
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    return bpe.encode(read_documents(spark, data_dir), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, data_dir), shingle=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def pack_sequences(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all documents as packed training sequences to the new directory `out`, and summarize each sequence."""
    sequences = packing.pack_documents(read_documents(spark, data_dir), CONTEXT_LENGTH)
    return packing.write_sequences(
        sequences, out or new_scratch_path(spark, "sequences")
    ).select(
        "shard",
        "sequence_no",
        element_at("cu_seqlens", -1).cast("long").alias("n_tokens"),
        "cu_seqlens",
        "doc_ids",
        "piece_nos",
        _sha256("input_ids").alias("ids_sha256"),
        _sha256("position_ids").alias("positions_sha256"),
    )


def filter_urls(
    spark: SparkSession, data_dir: str, redirects: str | None = None
) -> DataFrame:
    """Classify pages using `ALLOWED` and `BLOCKED`. `redirects` optionally names a (source, target) table to follow."""
    rules = url_filter.build_rule_table(spark, ALLOWED, BLOCKED)
    redirects_df = read_table(spark, data_dir, redirects) if redirects else None
    return url_filter.classify_pages(
        read_table(spark, data_dir, "pages"), rules, redirects_df
    )


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passages each document shares with others, and those removed as duplicates of an earlier one."""
    return substring_dedup.remove_duplicate_passages(
        read_documents(spark, data_dir)
    ).select(
        "doc_id",
        (col("n_shared_bytes") > 0).alias("has_repeated_passage"),
        "n_shared_bytes",
        "n_removed_bytes",
        "removed_spans",
        _sha256(coalesce("text", lit(""))).alias("kept_sha256"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, tokenizer fertility and whether it passes the quality filter."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    fertility_cols = "band", "chars_per_token", "fallback_share", "token_entropy"
    evaluated = quality.evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", *fertility_cols
    )


def join_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 90% Jaccard similarity on three-word shingles."""
    return jaccard_join.jaccard_components(
        read_documents(spark, data_dir), shingle=3, min_percent=90
    )


def count_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count at 80% Jaccard similarity on five-word shingles."""
    return jaccard_join.jaccard_links(read_documents(spark, data_dir))


def whiten_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 32
) -> DataFrame:
    """Project each embedding onto the dataset's top principal components, scaled to unit variance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(embeddings, n_components=n_components)
    return whitening.whiten(embeddings, model).select("vec_id", "whitened")


def find_periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the substrings of each document that repeat four or more times consecutively."""
    return run_report(read_documents(spark, data_dir))


def run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and digests of all runs and of the collapsed text."""
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        periodic_runs.with_runs(docs)
        .withColumn("top", periodic_runs.most_repeated_run())
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "top.*",
            expr("1000 * top.length div top.period").alias("exponent_milli"),
            _sha256(array_join(lines, "")).alias("runs_sha256"),
            _sha256("collapsed").alias("collapsed_sha256"),
        )
    )


def _sha256(content: Column | str) -> Column:
    return sha2(content, 256)
