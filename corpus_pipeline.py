"""Corpus pipeline from raw documents to token ids: filter, deduplicate lines and documents, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output documents, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from voxelmill.cluster import PARQUET_OPTIONS, new_scratch_path, scratch_scope
from voxelmill.llm import bpe, decontamination, line_dedup, quality, simhash
from voxelmill.llm.frames import apply_preserving_columns
from voxelmill.llm.tables import read_documents, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Each row is evaluated independently on its full text, without truncation. All columns are preserved regardless of
    name, and empty input produces empty output.
    """
    return quality.drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in five or more documents, keeping them only in the last document.

    No rows are dropped, even if their text becomes empty. Null text becomes "", and long text is not truncated.
    Duplicate rows count as one document. `n_chars` is recomputed if present; other columns are preserved regardless
    of name. Empty input produces empty output.
    """
    cleaned_df = apply_preserving_columns(
        docs, lambda df: line_dedup.drop_common_lines(df, min_docs=5, min_chars=40)
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form one cluster, as do duplicate rows.

    Fingerprints cover the full text, without truncation. All columns are preserved regardless of name, and empty
    input produces empty output.
    """
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item. Rows with null or empty text are kept.

    Each row is evaluated independently on its full text, without truncation. All columns are preserved regardless of
    name, and empty input produces empty output.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token count, token ids and the SHA-256 digest of the decoded text.

    Null or empty text produces no tokens, and long text is not truncated. Duplicate rows each produce an output row.
    Other columns are dropped regardless of name, and empty input produces empty output.
    """
    encoded_df = bpe.encode(docs, round_trip=True)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", n_tokens, "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to `<output_dir>/<stage_name>` and reading it back.

    `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for stage_name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.options(**PARQUET_OPTIONS).parquet(
                f"{output_dir}/{stage_name}"
            )
        docs = spark.read.parquet(f"{output_dir}/{stage_name}")
    return docs
