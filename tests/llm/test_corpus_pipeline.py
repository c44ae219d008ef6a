"""Tests that each pipeline stage is applied to the previous stage's output. The credential used here is fake."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    generate_text,
    table,
    create_documents_with_ids,
)

pytestmark = pytest.mark.usefixtures("tokenizer")

LEAKED_TEXT = generate_text(50, 15)


def write_input_data(spark, data_dir, rows: list[tuple]) -> str:
    docs_df = create_documents_with_ids(spark, rows).withColumns(
        {"n_chars": length("text").cast("bigint"), "a.b": lit(1)}
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(
        spark, [(1, LEAKED_TEXT)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path, output, plain_ids):
    texts = [
        generate_text(0),
        None,
        "spam " * 99,
        generate_text(0) + " end",
        f"{generate_text(4)} {LEAKED_TEXT}",
        generate_text(5) + " token=madeUpValue1",
    ]
    data_dir = write_input_data(
        spark, tmp_path / "data", [*enumerate(texts), (0, texts[0])]
    )
    packed_df = corpus_pipeline.run(spark, data_dir, output)
    stage_dfs = [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [collect_column(df, "doc_id") for df in stage_dfs] == [
        [0, 0, 3, 4, 5],
        [0, 4, 5],
        [0, 5],
        [0, 5],
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    expected_texts = [texts[0], generate_text(5) + " [ASSIGN]"]
    assert collect_sorted_rows(
        stage_dfs[-1], "doc_id", "text", "n_chars", "secrets"
    ) == [
        (doc_id, text, len(text), "extra")
        for doc_id, text in zip((0, 5), expected_texts)
    ]
    assert collect_column(packed_df, "doc_tokens") == [
        len(plain_ids(text)) + 1 for text in expected_texts
    ]


@pytest.mark.parametrize(
    ("name", "n_ids"),
    [
        ("quality_rules", 2),
        ("near_dedup", 10),
        ("decontamination", 11),
        ("secret_scan", 11),
        ("packing", 11),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, n_ids):
    data_dir = write_input_data(
        spark,
        tmp_path,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (4, EDGE_CASE_TEXTS[4]),
            (None, generate_text(1)),
        ],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert len({row.doc_id for row in result_df.collect()}) == n_ids


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_data(spark, tmp_path, [])).count() == 0
    )
