import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm import brute
from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    has_same_rows,
    sha256,
)
from voxelmill.llm.vocabularies import BYTE_BPE


def read(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet").slice(0, 400),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/benchmark.parquet"), tmp_path / "benchmark.parquet"
    )
    data_dir = str(tmp_path)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    filtered = list(
        map(
            tuple,
            corpus_pipeline.filter_quality(spark, docs, data_dir)
            .select("doc_id", "text")
            .collect(),
        )
    )
    trimmed = [row[:2] for row in brute.drop_common_lines(filtered)]
    deduplicated = [
        row
        for row, (doc_id, _, group_id) in zip(
            trimmed, brute.near_duplicate_groups(trimmed)
        )
        if doc_id == group_id
    ]
    items = read(data_dir, "benchmark", "item_id", "text")
    decontaminated = [
        row for row in deduplicated if not brute.contamination(row[1], items)[1]
    ]
    assert (
        400 > len(filtered) > len(deduplicated) > len(decontaminated) > 250
        and trimmed != filtered
    )

    encoded = [
        (doc_id, reference_token_ids(BYTE_BPE, text), sha256(text))
        for doc_id, text in decontaminated
    ]
    assert has_same_rows(corpus_pipeline.run(spark, data_dir).drop("n_tokens"), encoded)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, tmp_path, name, stage
):
    pq.write_table(
        pa.table({"item_id": [1], "text": ["ha ha"]}), tmp_path / "benchmark.parquet"
    )
    conflicting_columns = dict.fromkeys(
        ["kept", "n_lines", "n_words", "fingerprint", "ids", "uses", "finding"],
        lit("mine"),
    )
    standard_columns = {"lang": lit(None).cast("string"), "n_chars": length("text")}
    docs = make_documents_df(spark, make_edge_case_rows()).withColumns(
        standard_columns | conflicting_columns
    )
    result = stage(spark, docs, str(tmp_path))
    rows = result.collect()
    assert len(rows) == {
        "quality_rules": 7,
        "simhash_near_dedup": 9,
        "decontamination": 13,
    }.get(name, len(make_edge_case_rows()))
    if name != "bpe_encoding":
        assert result.dtypes == docs.dtypes
        assert all(
            row[column] == "mine" for row in rows for column in conflicting_columns
        )
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
