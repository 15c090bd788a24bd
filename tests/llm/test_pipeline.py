"""Test the five pipeline stages on a synthetic corpus with toxic, duplicate and contaminated text."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import length, lit, raise_error

import corpus_pipeline
from darkhours.llm.jobs import read_table, tokenize_documents
from tests.llm.corpora import (
    make_documents,
    insulting,
    edge_case_rows,
    prose,
    table,
    row_multiset,
)

CLEAN_DOCS = {i: prose(1000 + i) for i in range(200)}
TOXIC_DOCS = {200 + i: insulting(2000 + i) for i in range(60)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 301: CLEAN_DOCS[1].replace(" ", "\n")}
SHARED_SUBSTRING_DOCS = {
    400: f"{prose(400)}<{prose(3000, 60)}",
    401: f"{prose(3000, 60)}>{prose(401)}",
}
BENCHMARK_ITEM = prose(4000, 20)
CONTAMINATED_DOCS = {500: f"{prose(500)} {BENCHMARK_ITEM}"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer_dir) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents(
        spark,
        (
            CLEAN_DOCS
            | TOXIC_DOCS
            | DUPLICATE_DOCS
            | SHARED_SUBSTRING_DOCS
            | CONTAMINATED_DOCS
        ).items(),
    )
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
        if doc_id % 4
    ]
    tables = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("bigint")),
        "labels": table(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": table(spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def iter_stage_outputs(spark, docs_df, data_dir, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{output_dir}/{name}")
        docs_df = spark.read.parquet(f"{output_dir}/{name}")
        yield docs_df


def test_each_stage_removes_only_targeted_content(spark, folder, tmp_path):
    docs_df = read_table(spark, folder, "documents")
    *filtered_dfs, packed_df = iter_stage_outputs(spark, docs_df, folder, tmp_path)
    trimmed_docs = {400: f"{prose(400)}<", 401: f">{prose(401)}"}
    remaining_by_stage = [
        DUPLICATE_DOCS | SHARED_SUBSTRING_DOCS | CONTAMINATED_DOCS,
        SHARED_SUBSTRING_DOCS | CONTAMINATED_DOCS,
        trimmed_docs | CONTAMINATED_DOCS,
        trimmed_docs,
    ]
    for stage_df, remaining_docs in zip(filtered_dfs, remaining_by_stage, strict=True):
        assert row_multiset(stage_df) == row_multiset(
            (doc_id, text, len(text))
            for doc_id, text in (CLEAN_DOCS | remaining_docs).items()
        )
    assert row_multiset(packed_df.drop("sequence_id", "offset")) == row_multiset(
        tokenize_documents(filtered_dfs[-1])
    )
    assert row_multiset(corpus_pipeline.run(spark, folder)) == row_multiset(packed_df)


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def filter_stage(spark, docs_df, data_dir):
        return docs_df.filter("doc_id < 100")

    def failing_stage(spark, docs_df, data_dir):
        return docs_df.withColumn("text", raise_error(lit("stopped")).cast("string"))

    def run_pipeline(data_dir, *stages):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(("first", "second"), stages))
        )
        return corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))

    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_pipeline(folder, filter_stage, failing_stage)
    assert run_pipeline(folder, failing_stage, filter_stage).count() == 100
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(ValueError, match="was made from"):
        run_pipeline(tmp_path, filter_stage, filter_stage)


def test_edge_case_rows_pass_through_with_schema_preserved(
    spark, odd, folder, tmp_path
):
    *filtered_dfs, packed_df = iter_stage_outputs(spark, odd, folder, tmp_path)
    assert all(df.dtypes == odd.dtypes for df in filtered_dfs)
    expected = set(edge_case_rows()) - {(2, ""), (3, " \t\n")}
    assert row_multiset(filtered_dfs[-1].select("doc_id", "text")) == row_multiset(
        expected
    )
    assert packed_df.filter("start = 0").count() == len(expected)


def test_empty_input_returns_no_rows_at_any_stage(spark, nothing, folder, tmp_path):
    assert all(
        df.isEmpty() for df in iter_stage_outputs(spark, nothing, folder, tmp_path)
    )
