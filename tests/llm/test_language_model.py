"""Tests for the Pitman-Yor model, checked against exact distributions, a brute-force posterior and reference counts."""

import math
import random
from collections import Counter
from functools import partial
from itertools import pairwise, product
from types import SimpleNamespace

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit

from beatcast.llm import blocks, packing
from beatcast.llm import language_model as lm
from beatcast.llm.hashing import salted
from beatcast.llm.language_model import PitmanYorConfig, score_documents
from beatcast.llm.seating import (
    ROOT_DISCOUNT,
    sample_root_mass,
    sample_table_counts,
    log_stirling,
)
from tests.comparing import assert_tables_equal
from tests.llm.corpus import (
    collect_column,
    documents,
    make_edge_case_documents,
    generate_text,
)

KEYS = salted(np.arange(20_000, dtype=np.uint64), "test")
SHORT_CHAIN_MODEL = PitmanYorConfig(burn_in=1, samples=2)
END = b""


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


def unpack_block(block):
    return [packing.unpack(packed) for packed in block["arrays"][0].as_py()]


def posterior_probabilities(texts, config):
    """Return each in-vocabulary bigram's predictive probability as a weighted average over all seating arrangements."""
    bigrams = Counter(pair for text in texts for pair in pairwise([END, *tokens(text)]))
    counts = Counter(token for text in texts for token in tokens(text))
    base_prob, total_weight, weighted_sums = 1 / (len(counts) + 1), 0, Counter()
    stirling = np.exp(log_stirling(config.discount, 20))
    root_stirling = np.exp(log_stirling(ROOT_DISCOUNT, 20))
    for seating in product(*(range(1, n + 1) for n in bigrams.values())):
        tables = Counter(dict(zip(bigrams, seating)))
        context_tables, root_customers = (
            Counter(pair[side] for pair in tables.elements()) for side in (0, 1)
        )
        seating_weight = math.prod(
            stirling[bigrams[pair], t] for pair, t in tables.items()
        )
        seating_weight *= math.prod(
            config.strength + config.discount * k
            for n in context_tables.values()
            for k in range(n)
        )
        seating_weight /= math.prod(
            config.root_strength + k for k in range(root_customers.total())
        )
        for root_tables in product(*(range(1, n + 1) for n in root_customers.values())):
            weight = seating_weight * math.prod(
                root_stirling[n, t] * base_prob**t
                for n, t in zip(root_customers.values(), root_tables)
            )
            weight *= math.prod(
                config.root_strength + ROOT_DISCOUNT * k
                for k in range(sum(root_tables))
            )
            total_weight += weight
            for context, (word, t) in product(counts, zip(root_customers, root_tables)):
                parent_prob = (
                    root_customers[word]
                    - ROOT_DISCOUNT * t
                    + (config.root_strength + ROOT_DISCOUNT * sum(root_tables))
                    * base_prob
                )
                parent_prob /= config.root_strength + root_customers.total()
                discounted_count = (
                    bigrams[context, word] - config.discount * tables[context, word]
                )
                smoothed_count = (
                    discounted_count
                    + (config.strength + config.discount * context_tables[context])
                    * parent_prob
                )
                weighted_sums[context, word] += (
                    weight * smoothed_count / (config.strength + counts[context])
                )
    return {pair: value / total_weight for pair, value in weighted_sums.items()}


@pytest.mark.parametrize(
    ("customers", "rate"),
    [(2, 0.3), (40, 5), (256, 300), (257, 0.01), (2000, 9), (2000, 900)],
)
def test_sampled_table_counts_match_conditional_distribution(customers, rate):
    log_weights = log_stirling(0.8, customers)[customers] + np.log(rate) * np.arange(
        customers + 1
    )
    expected = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    samples = sample_table_counts(
        KEYS, np.full(len(KEYS), customers), np.full(len(KEYS), rate), 0.8
    )
    assert (
        np.abs(
            np.cumsum(
                np.bincount(samples, minlength=customers + 1) / len(KEYS) - expected
            )
        ).max()
        < 0.03
    )


def test_sampled_root_distribution_matches_predictive_mean():
    customers = np.array([7, 1, 0])
    tables = np.array([2, 1, 0])
    strength = 1.5
    rates = (
        ROOT_DISCOUNT
        * np.random.default_rng(0).gamma(strength / ROOT_DISCOUNT + 3, size=3000)
        / 3
    )
    sampler_inputs = zip(KEYS[:9000].reshape(-1, 3), rates)
    masses = np.array(
        [
            sample_root_mass(keys, customers, tables, rate)
            for keys, rate in sampler_inputs
        ]
    )
    expected = (
        customers - ROOT_DISCOUNT * tables + (strength + ROOT_DISCOUNT * 3) / 3
    ) / (strength + 8)
    assert (masses / masses.sum(axis=1, keepdims=True)).mean(axis=0) == pytest.approx(
        expected, abs=0.01
    )


def test_long_chain_converges_to_exact_posterior(spark, monkeypatch):
    train_texts = ["a a a a a a a b a b", "b a"]
    test_texts = ["", "b b", "a b a"]
    config = PitmanYorConfig(discount=0.6, strength=3, root_strength=1, samples=600)
    exact_probs = posterior_probabilities(train_texts, config)
    expected = [
        sum(math.log10(exact_probs[pair]) for pair in pairwise([END, *tokens(text)]))
        for text in test_texts
    ]

    # This many sweeps would be too slow as Spark jobs. With a single block, its partial sums are the global sums.
    def send_offers_locally(responses, offer):
        return offer(
            None,
            block_counts,
            {name: columns for name, (columns, _) in responses.items()},
        )

    monkeypatch.setattr(
        blocks,
        "sum_by_key",
        lambda partial_sums, finish: finish(
            partial_sums[0], np.int64(partial_sums[1:])
        ),
    )
    monkeypatch.setattr(blocks, "grand_totals", lambda responses, _: responses[1])
    docs = documents(spark, train_texts + test_texts).select(
        "doc_id", (col("doc_id") < 2).alias("trained"), "text"
    )
    block = blocks.build_word_blocks(docs.coalesce(1), pc.ascii_lower).toArrow()
    customers = lm._count_bigrams(block, unpack_block(block), {})[1]
    responses = {"bigrams": [customers, np.ones_like(customers)]}
    block_counts = unpack_block(
        lm._build_block_counts(block, unpack_block(block), responses)
    )
    sweeps, seatings = lm._run_sampler(
        send_offers_locally,
        3,
        config,
        SimpleNamespace(store=lambda result: result, release=id),
    )
    responses["tables"] = send_offers_locally(
        seatings, partial(lm._sum_sampled_tables, config, sweeps[:-1])
    )[1:]
    keys, *word_samples = send_offers_locally(
        seatings, partial(lm._emit_word_samples, sweeps[1:])
    )
    responses["words"] = list(
        word_samples @ (keys[:, None] == lm.BlockCounts(*block_counts).words())
    )
    scores = lm._score_block(
        config, sweeps[1:], 14, 3, block, unpack_block(block), responses
    )["score"].to_pylist()
    assert scores[2:] == pytest.approx(expected, abs=0.015)


def test_learns_word_order_regardless_of_partitioning_and_sharding(spark, monkeypatch):
    rng = random.Random(0)
    phrases = [generate_text(seed, 4) for seed in range(30)]
    texts = [" ".join(rng.choices(phrases, k=200)) for _ in range(60)]
    docs = documents(spark, [*texts, " ".join(rng.sample(texts[-1].split(), 800))])
    scores = score_documents(docs.coalesce(1), col("doc_id") < 59, SHORT_CHAIN_MODEL)
    (ordered_score, shuffled_score), base_score = (
        collect_column(scores, "score")[-2:],
        collect_column(scores, "base_score")[-1],
    )
    assert shuffled_score < base_score < 2 * ordered_score
    monkeypatch.setattr(blocks, "SHARD_KEYS", 10_000)
    assert_tables_equal(
        score_documents(docs.repartition(6), col("doc_id") < 59, SHORT_CHAIN_MODEL),
        scores,
    )


def test_counts_and_base_scores_match_reference_for_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).repartition(4)
    scores = (
        score_documents(docs, col("doc_id") % 3 != 0, SHORT_CHAIN_MODEL)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    texts = collect_column(docs, "text")
    assert [row["trained"] for row in scores] == [False, True, True] * 3 + [True, False]
    counts = Counter(
        token
        for row, text in zip(scores, texts)
        if row["trained"]
        for token in tokens(text)
    )
    n_tokens = counts.total()
    for row, text in zip(scores, texts, strict=True):
        frequencies = np.array([counts[token] for token in tokens(text)])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(frequencies),
            (frequencies > 0).sum(),
            n_tokens,
        )
        assert row["base_score"] == pytest.approx(
            np.log10((frequencies + 1) / (n_tokens + len(counts) + 1)).sum()
        )
        assert 1 < row["perplexity"] < math.inf


def test_scores_match_when_all_bigrams_are_owned_by_another_block(spark):
    scores = score_documents(
        documents(spark, ["the same text"] * 600).repartition(4),
        lit(True),
        SHORT_CHAIN_MODEL,
    )
    (perplexity,) = set(collect_column(scores, "perplexity"))
    assert 1 < perplexity < 1.2


def test_handles_empty_training_set_and_empty_table(spark):
    untrained_df = score_documents(
        documents(spark, ["a b", None]), lit(False), SHORT_CHAIN_MODEL
    )
    assert (
        collect_column(untrained_df, "score")
        == collect_column(untrained_df, "base_score")
        == [0, 0]
    )
    assert (
        score_documents(documents(spark, []), lit(True), SHORT_CHAIN_MODEL).collect()
        == []
    )
