"""Tests for multiset fingerprints: order invariance, content sensitivity and incremental updates."""

import pytest
from pyspark.sql.functions import col, lit

from beatcast.llm.fingerprints import fingerprint, estimate_similarity, update
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    make_edge_case_documents,
    generate_text,
)


def compute_fingerprints(spark, texts):
    return collect_column(
        documents(spark, texts).withColumn("found", fingerprint()), "found"
    )


def make_paragraphs(seeds):
    return "\n".join(generate_text(seed, 8) for seed in seeds)


def test_fingerprint_ignores_paragraph_order(spark):
    assert (
        len(
            set(
                compute_fingerprints(
                    spark, ["a\nb b\nc", "c\r\na\r\n\r\nb b\n", "b b\n\nc\na"]
                )
            )
        )
        == 1
    )


def test_fingerprint_depends_on_paragraph_content_and_count(spark):
    texts = [
        "",
        "a",
        "a\na",
        "a\n" * 2**16,
        "a b",
        "a\nb",
        "A",
        "a ",
        EDGE_CASE_TEXTS[-1],
        EDGE_CASE_TEXTS[-1] + ".",
    ]
    assert len(set(compute_fingerprints(spark, texts))) == len(texts)


def test_incremental_update_matches_recomputed_fingerprint(spark):
    rows = [
        ("a\nb\nb", "c\nd", "b", "d\nc\nb\na"),
        ("a", None, "a", ""),
        (None, "a", None, "a"),
    ]
    edits_df = spark.createDataFrame(
        rows, "old string, plus string, minus string, new string"
    )
    updated = update(fingerprint("old"), col("plus"), col("minus"))
    assert [
        row[0] for row in edits_df.select(updated == fingerprint("new")).collect()
    ] == [True] * 3


@pytest.mark.parametrize("size", [4, 2000])
def test_similarity_approximates_paragraph_jaccard_for_short_and_long_texts(
    spark, size
):
    texts = [
        make_paragraphs(range(start, start + size)) for start in (0, size // 2, size)
    ]
    similarity = estimate_similarity(
        fingerprint("text", 1024), fingerprint(lit(texts[0]), 1024)
    )
    estimates = collect_column(
        documents(spark, texts).withColumn("found", similarity), "found"
    )
    assert estimates[0] == 1 and estimates[1:] == pytest.approx([1 / 3, 0], abs=0.07)


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs = make_edge_case_documents(spark).withColumn(
        "found", estimate_similarity(fingerprint(), fingerprint(lit("")))
    )
    assert collect_column(docs, "found") == [1] * 3 + [0] * 8
    assert compute_fingerprints(spark, []) == []
    assert (
        docs.select(
            estimate_similarity(fingerprint(), lit(None).cast("string"))
        ).first()[0]
        is None
    )
