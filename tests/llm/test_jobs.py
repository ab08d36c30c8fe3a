"""Integration tests that run the corpus jobs on the sample tables."""

import zlib

import pytest
from pyspark.sql.functions import col, when

from beatcast.llm import jobs
from beatcast.llm.__main__ import main
from beatcast.llm.jobs_sql import SOURCE_SIZES, URL_VERDICTS
from tests.comparing import assert_tables_equal
from tests.llm.corpus import run_sql


@pytest.mark.parametrize(
    ("job", "label", "fold", "accuracy"),
    [
        (jobs.quality_scores, "quality", (3, 1), 0.97),
        (jobs.toxicity_scores, "toxic", (5, 0), 0.95),
    ],
)
def test_classifiers_meet_held_out_accuracy_threshold(
    spark, larger_sample_dir, tmp_path, job, label, fold, accuracy
):
    labels_df = jobs.read(spark, larger_sample_dir, "labels")
    flipped_label = when(jobs.held_out(*fold), 1 - col(label)).otherwise(col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    jobs.read(spark, larger_sample_dir).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = job(spark, str(tmp_path)).join(labels_df, "doc_id").toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % fold[0] == fold[1] for doc_id in scores.doc_id
    ]
    assert (scores.predicted == scores[label])[scores.held_out].mean() >= accuracy


def test_language_id_meets_held_out_accuracy_threshold(spark, larger_sample_dir):
    predictions_df = jobs.document_languages(spark, larger_sample_dir).join(
        jobs.read(spark, larger_sample_dir), "doc_id"
    )
    held_out = predictions_df.where("held_out").toPandas()
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() >= 0.99 and held_out.rejected.mean() <= 0.01


def test_language_model_beats_unigram_baseline_on_held_out_text(
    spark, larger_sample_dir
):
    held_out = (
        jobs.language_model_scores(spark, larger_sample_dir)
        .where("held_out")
        .toPandas()
    )
    assert held_out.score.sum() > held_out.base_score.sum()


def test_url_verdicts_match_reference_sql(spark, larger_sample_dir):
    expected = run_sql(URL_VERDICTS, pages=jobs.read(spark, larger_sample_dir, "pages"))
    assert_tables_equal(jobs.url_verdicts(spark, larger_sample_dir), expected)


def test_source_mix_matches_reference_sql_sizes_and_allocates_full_budget(
    spark, sample_dir
):
    mixed = jobs.source_mix(spark, sample_dir).toArrow()
    expected = run_sql(SOURCE_SIZES, documents=jobs.read(spark, sample_dir))
    assert_tables_equal(mixed.select(expected.column_names), expected)
    aggregations = {
        "target": "first",
        "source_size": "first",
        "taken": "sum",
        "size": "max",
    }
    sources = mixed.to_pandas().groupby("source").agg(aggregations)
    assert sources.target.sum() == pytest.approx(sources.source_size.sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2 + 1).all()


def test_contamination_job_flags_all_verbatim_matches_and_few_others(
    spark, larger_sample_dir
):
    def contains_passage(text, item):
        return any(
            " ".join(item[start : start + 13]) in text
            for start in range(len(item) - 12)
        )

    items = [
        row.text.split()
        for row in jobs.read(spark, larger_sample_dir, "benchmark").collect()
    ]
    flagged_df = jobs.benchmark_contamination(spark, larger_sample_dir).join(
        jobs.read(spark, larger_sample_dir), "doc_id"
    )
    results = [
        (row.contaminated, " ".join(row.text.split())) for row in flagged_df.collect()
    ]
    verbatim_flags = [
        contaminated
        for contaminated, text in results
        if any(contains_passage(text, item) for item in items)
    ]
    assert verbatim_flags and all(verbatim_flags)
    assert sum(contaminated for contaminated, _ in results) <= 1.2 * len(verbatim_flags)


def test_pseudonyms_depend_on_configured_secret(spark, sample_dir):
    default_result = jobs.pseudonymized_documents(spark, sample_dir).toPandas()
    spark.conf.set(jobs.SECRET_CONFIG_KEY, "a secret made up for this test")
    try:
        configured_result = jobs.pseudonymized_documents(spark, sample_dir).toPandas()
    finally:
        spark.conf.unset(jobs.SECRET_CONFIG_KEY)
    assert default_result.n_replaced.sum() > 0
    assert (
        (default_result.text != configured_result.text)
        == (default_result.n_replaced > 0)
    ).all()


def test_cli_writes_same_fingerprint_for_duplicate_texts(spark, sample_dir, tmp_path):
    main(
        [
            "document_fingerprints",
            "--input",
            sample_dir,
            "--result",
            f"{tmp_path}/result",
        ]
    )
    rows = (
        spark.read.parquet(f"{tmp_path}/result")
        .join(jobs.read(spark, sample_dir), "doc_id")
        .toPandas()
    )
    assert len(rows) > rows.text.nunique() == rows.fingerprint.nunique()
