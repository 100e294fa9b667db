import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.llm import brute
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    to_ragged,
    has_same_rows,
    edge_case_texts,
)
from voxelmill.llm.frames import (
    add_columns,
    apply_preserving_columns,
    skew_aware_join,
    map_batches,
    filter_duplicate_keys,
)
from voxelmill.llm.ragged import split_words
from voxelmill.llm.vocabularies import (
    BYTE_BPE,
    PIECE_BPE,
    WordCache,
    TokenIdCache,
    load_vocabulary,
    read_tokenizer_file,
)


def with_size(docs):
    return add_columns(
        docs, lambda texts: (pc.utf8_length(texts),), "size long", "text"
    )


@settings(deadline=None)
@given(st.lists(st.none() | edge_case_texts, max_size=5))
def test_split_words_respects_text_boundaries(texts):
    words, offsets = split_words(to_ragged(texts))
    decoded = [word.decode() for word in words.to_bytes()]
    assert [decoded[start:stop] for start, stop in zip(offsets, offsets[1:])] == list(
        map(brute.words, texts)
    )


def test_add_columns_replaces_conflicting_columns_and_preserves_special_names(spark):
    docs = make_documents_df(spark, [(1, "abc")]).withColumns(
        {"SIZE": lit("old"), "a.`b": lit(7)}
    )
    assert with_size(docs).first().asDict() == {
        "doc_id": 1,
        "text": "abc",
        "a.`b": 7,
        "size": 3,
    }
    assert (
        apply_preserving_columns(
            docs, lambda df: with_size(df).filter("size = 3")
        ).collect()
        == docs.collect()
    )


def test_filter_on_udf_output_evaluates_udf_once(spark):
    assert (
        get_executed_plan(
            with_size(make_documents_df(spark, [(1, "abc")])).filter("size > 1")
        ).count("ArrowEvalPython")
        == 1
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, nothing_fits):
    df = spark.range(600).select(
        "id", when(col("id") < 400, 0).otherwise(col("id")).alias("key")
    )
    lookup_df = (
        df.filter("key % 2 = 0")
        .groupBy("key")
        .agg(count("*").alias("uses"), F.max("id").alias("last"))
    )
    joined_df = skew_aware_join(df, lookup_df, "key", col("id"))
    assert has_same_rows(
        joined_df,
        [(0, i, 399) if i < 400 else (i, i, None if i % 2 else i) for i in range(600)],
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_counts = (
            joined_df.filter("key = 0").groupBy(spark_partition_id()).count()
        )
        assert max(row["count"] for row in partition_counts.collect()) < 150
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_word_cache_returns_all_results_when_full():
    cache = WordCache(lambda words: [len(word) for word in words], size=2, lifetime=3)
    for _ in range(4):
        assert cache([b"a", b"bb", b"ccc", b""]) == [1, 2, 3, 0]
        assert len(cache.known) == 2


def test_token_id_cache_is_consistent_when_empty_partial_full_or_reset():
    vocabularies = [
        load_vocabulary(read_tokenizer_file(file)) for file in (PIECE_BPE, BYTE_BPE)
    ]
    cache = TokenIdCache(vocabularies, size=4, lifetime=5)
    sizes = []
    for words in (
        [],
        ["a", "x" * 99, "naïve"],
        ["中文", "a", "b", "c"],
        ["c", "naïve", "x" * 99],
        ["b"],
        ["b"],
    ):
        expected = [
            vocab.encode_words([word.encode() for word in words]).to_bytes()
            for vocab in vocabularies
        ]
        assert [ids.to_bytes() for ids in cache(to_ragged(words))] == expected
        sizes.append(len(cache))
    assert sizes == [0, 2, 4, 4, 1, 1]


def test_batches_are_coalesced_up_to_byte_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)

    def with_batch_size(ids):
        return ids, [len(ids)] * len(ids)

    for apply in (add_columns, map_batches):
        result = apply(
            session.range(0, 700, 1, 1),
            with_batch_size,
            "same long, n long",
            "id",
            batch_bytes=2_600,
        )
        assert has_same_rows(
            result.select("same", "n"),
            [(i, 300 if i < 600 else 100) for i in range(700)],
        )


def test_finds_duplicate_keys_across_batches_and_spreads_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(9_000).selectExpr("id", "IF(id < 3000, -1, id % 4000) AS key")
    duplicates = (
        filter_duplicate_keys(df, "key")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in duplicates) == [*range(5_000), *range(7_000, 9_000)]
    assert len({row.task for row in duplicates if row.key == -1}) == 8
