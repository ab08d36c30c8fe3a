"""End-to-end tests for the corpus pipeline, and edge-case tests for each stage."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpus import (
    collect_column,
    documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
)

BENCHMARK_ITEM = generate_text(1000, 25)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write 40 clean documents and five that each exercise a pipeline stage. The IP address is synthetic."""
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [generate_text(seed, 200) for seed in range(40)]
    dirty_texts = [
        "12 --",
        clean_texts[0],
        replace_words(clean_texts[1], [70]),
        f"{generate_text(41, 99)} {BENCHMARK_ITEM}",
        f"{generate_text(42, 199)} 192.0.2.7",
    ]
    docs = documents(
        spark, clean_texts + dirty_texts, source=["books", "web", "web"] * 15
    )
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, corpus_dir, tmp_path):
    mixed_pdf = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).toPandas()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    remaining_dirty_ids = [41, 42, 43, 44], [43, 44], [44], [44]
    assert [collect_column(df, "doc_id") for df in stage_dfs] == [
        [*range(40), *dirty_ids] for dirty_ids in remaining_dirty_ids
    ]
    before = collect_column(stage_dfs[2], "text")
    after = collect_column(stage_dfs[3], "text")
    assert before[:-1] == after[:-1] and "192.0.2.7" not in after[-1]
    assert mixed_pdf.source.value_counts().to_dict() == {"books": 29, "web": 12}
    assert not mixed_pdf.duplicated(["doc_id", "copy"]).any()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    docs = make_edge_case_documents(spark).withColumn("n_chars", lit(None).cast("long"))
    result = stage(spark, docs, corpus_dir).toArrow()
    assert sorted(result.column_names) == sorted(docs.columns)
    assert (
        set(result["key"].to_pylist()) == set(result["size"].to_pylist()) == {"extra"}
    )
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []
