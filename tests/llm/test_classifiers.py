"""Tests for the quality and toxicity classifiers: gradients, held-out accuracy, sampling and edge cases."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from beatcast.llm import quality, toxicity
from beatcast.llm.training import collect_training_sample
from tests.llm.corpus import (
    collect_column,
    documents,
    labels,
    make_edge_case_documents,
    generate_text,
)

SCORERS = {
    "quality": lambda docs, labels_df: quality.fit_quality_model(
        docs, labels_df, steps=20
    ).judge()["score"],
    "toxicity": lambda docs, labels_df: toxicity.fit_toxicity_model(
        docs, labels_df, steps=20
    ).score(),
}


def assert_matches_numerical_gradient(
    gradients, logits_fn, parameters, targets, weights
):
    def loss(name, step):
        logits = logits_fn(parameters | {name: parameters[name] + step})
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    for name, value in parameters.items():
        step = np.random.default_rng(1).normal(0, 1e-6, value.shape)
        assert (gradients[name] * step).sum() == pytest.approx(
            (loss(name, step) - loss(name, -step)) / 2, rel=1e-4
        ), name


def test_attention_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: rng.normal(0, 0.3, value.shape)
        for name, value in quality.init_parameters(4, 0).items()
    }
    bags = rng.normal(0, 0.2, (9, quality.N_FEATURES)), np.array([1, 5, 3])
    loss_args = np.array([1.0, 0, 1]), np.array([1.0, 2, 0.5])
    gradients = quality.compute_gradient(parameters, *bags, *loss_args)
    assert_matches_numerical_gradient(
        gradients,
        lambda params: quality.forward(params, *bags).logits,
        parameters,
        *loss_args,
    )


def test_factorization_machine_logits_and_gradient_match_reference():
    rng = np.random.default_rng(0)
    parameters = {
        "bias": rng.normal(size=1),
        "weights": rng.normal(size=5),
        "vectors": rng.normal(size=(3, 5)),
    }
    term_ids = pa.array([[0, 2, 4], [], [1]])
    loss_args = (np.array([1.0, 0, 1]), np.array([1.0, 2, 0.5]))
    products = parameters["vectors"].T @ parameters["vectors"]
    interaction = (products[0, 2] + products[0, 4] + products[2, 4]) / 3
    expected = parameters["bias"] + [
        parameters["weights"][::2].sum() + interaction,
        0,
        parameters["weights"][1],
    ]
    assert toxicity.logits(parameters, term_ids) == pytest.approx(expected)
    gradients = toxicity.gradient(parameters, term_ids, *loss_args)
    assert_matches_numerical_gradient(
        gradients,
        lambda params: toxicity.logits(params, term_ids),
        parameters,
        *loss_args,
    )


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    def make_text(seed, n_passages, bad_index):
        passages = [
            generate_text(1000 * seed + i, quality.PASSAGE_WORDS)
            for i in range(n_passages)
        ]
        return " ".join(
            passage.upper() if i == bad_index else passage
            for i, passage in enumerate(passages)
        )

    bad_indices = [seed % 11 if seed % 2 else None for seed in range(200)] + [None, 199]
    docs = documents(
        spark,
        [
            make_text(seed, 12 if seed < 200 else 200, bad_index)
            for seed, bad_index in enumerate(bad_indices)
        ],
    )
    model = quality.fit_quality_model(
        docs,
        labels(spark, [int(bad_index is None) for bad_index in bad_indices[:150]]),
        steps=300,
    )
    for prediction, bad_index in zip(
        collect_column(docs.withColumn("found", model.judge()), "found")[150:],
        bad_indices[150:],
    ):
        assert sum(prediction["attention"]) == pytest.approx(1, abs=1e-4)
        assert (prediction["score"] >= 0.5) == (bad_index is None)
        assert bad_index is None or np.argmax(prediction["attention"]) == bad_index


def test_toxicity_model_learns_term_interactions_that_linear_model_cannot(spark):
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(800)]
    insults = ("Vermin,", "dolts!")
    groups = ("zorblings", "quaxians")
    docs = documents(
        spark,
        [
            f"{insults[a]} {generate_text(seed, 5)} {groups[b]}"
            for seed, (a, b) in enumerate(pairs)
        ],
    )
    targets = [int(a == b) for a, b in pairs]

    def compute_accuracy(factors):
        model = toxicity.fit_toxicity_model(
            docs, labels(spark, targets[:600]), factors=factors
        )
        return np.mean(
            (
                np.array(
                    collect_column(docs.withColumn("score", model.score()), "score")
                )
                >= 0.5
            )[600:]
            == targets[600:]
        )

    assert compute_accuracy(factors=8) > 0.95
    assert compute_accuracy(factors=0) < 0.8


@pytest.mark.parametrize(("n_labelled", "every"), [(600, 1), (3000, 10)])
def test_toxicity_model_learns_term_interactions_in_large_vocabulary(
    spark, n_labelled, every
):
    # The insults and groups are made up for the test.
    rng = random.Random(0)
    insults = ("Vermin,", "dolts!")
    groups = ("zorblings", "quaxians")
    texts = [generate_text(seed, 300) for seed in range(n_labelled + 200)]
    targets = [0] * (n_labelled + 200)
    for i in [*range(0, n_labelled, every), *range(n_labelled, len(texts))]:
        a, b = rng.randrange(2), rng.randrange(2)
        texts[i], targets[i] = f"{insults[a]} {texts[i]} {groups[b]}", int(a == b)
    docs = documents(spark, texts)
    model = toxicity.fit_toxicity_model(docs, labels(spark, targets[:n_labelled]))
    predictions = (
        np.array(collect_column(docs.withColumn("score", model.score()), "score"))
        >= 0.5
    )
    assert np.mean((predictions == targets)[n_labelled:]) > 0.95


def test_toxicity_model_detects_insult_at_end_of_long_text(spark):
    texts = [
        generate_text(seed, 40) + " dolts" * (seed % 4 == 0) for seed in range(200)
    ]
    docs = documents(
        spark, [*texts, generate_text(1, 50_000), generate_text(1, 50_000) + " (DOLTS)"]
    )
    model = toxicity.fit_toxicity_model(
        docs, labels(spark, [int(seed % 4 == 0) for seed in range(200)])
    )
    clean_score, toxic_score = collect_column(
        docs.withColumn("score", model.score()), "score"
    )[-2:]
    assert clean_score < 0.5 < toxic_score


def test_training_sample_is_bounded_balanced_weighted_and_deterministic(spark):
    docs = documents(spark, ["ten bytes."] * 1000)
    labels_df = labels(spark, [int(i % 10 == 0) for i in range(1000)])
    sample = collect_training_sample(
        docs, labels_df, col("text"), max_documents=100, max_bytes=10**6, seed=0
    )
    assert len(sample) == 100 and 35 < Counter(sample["label"].to_pylist())[1] < 65
    assert np.average(sample["label"], weights=sample["weight"]) == pytest.approx(0.1)
    assert sample == collect_training_sample(
        docs.union(docs).repartition(7), labels_df, col("text"), 100, 10**6, 0
    )
    assert (
        len(
            collect_training_sample(
                docs, labels_df, col("text"), max_documents=100, max_bytes=305, seed=0
            )
        )
        == 30
    )


@pytest.mark.parametrize("name", SCORERS)
def test_edge_case_rows_get_valid_probabilities(spark, name):
    docs = make_edge_case_documents(spark)
    labels_df = labels(spark, [0, 0, None, 1, 0, 1, 0]).union(
        spark.createDataFrame([(3, 0), (None, 1)])
    )
    scores = collect_column(
        docs.select("doc_id", SCORERS[name](docs, labels_df).alias("score")), "score"
    )
    assert len(scores) == 11 and all(0 <= score <= 1 for score in scores)
    assert scores[:2] + scores[8:9] == pytest.approx(
        scores[1:3] + scores[9:10], rel=1e-4
    )


@pytest.mark.parametrize("name", SCORERS)
def test_empty_training_set_gives_neutral_scores(spark, name):
    score = SCORERS[name](documents(spark, []), labels(spark, [])).alias("score")
    assert documents(spark, []).select(score).collect() == []
    assert collect_column(
        documents(spark, [None, "word"]).select("doc_id", score), "score"
    ) == [0.5, 0.5]


@pytest.mark.parametrize("name", SCORERS)
def test_training_on_empty_texts_learns_class_prior(spark, name):
    docs = documents(spark, [None, "", ""])
    assert (
        min(
            collect_column(
                docs.withColumn("score", SCORERS[name](docs, labels(spark, [1, 1, 1]))),
                "score",
            )
        )
        > 0.5
    )
