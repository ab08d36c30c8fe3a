"""Tests for near-duplicate clustering, checked against a brute-force comparison of all pairs."""

import math
import random
from collections import Counter
from itertools import combinations, groupby
from statistics import geometric_mean

import numpy as np
import pytest

from beatcast.llm import blocks, near_duplicates, skew
from beatcast.llm.components import EDGE_SCHEMA, connected_components
from beatcast.llm.hashing import salted
from beatcast.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_vectors,
    near_duplicate_classes,
)
from beatcast.llm.scratch import ScratchDirectory
from beatcast.llm.weighted_minhash import (
    VECTOR_SCHEMA,
    SimilarityConfig,
    minhash_signature,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    collect_column,
    documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
)


def build_tfidf_vector(counts, doc_freq, n_texts):
    def idf(n):
        return max(
            1 + math.log((1 + n_texts) / (1 + n)), (1 + math.log((1 + n_texts) / 2)) / 2
        )

    sorted_freqs = sorted(doc_freq[shingle] for shingle in counts)
    group_size = round(
        geometric_mean(sorted_freqs[len(counts) // 4 : (len(counts) + 1) // 2])
    )
    runs = [
        (is_edit, list(run))
        for is_edit, run in groupby(
            counts, lambda shingle: 2 * doc_freq[shingle] < group_size
        )
    ]
    vector = Counter()
    for i, (is_edit, run) in enumerate(runs):
        n_new_words = len(run) if i in (0, len(runs) - 1) else max(len(run) - 4, 1)
        for shingle in run:
            edit_scale = max(n_new_words / len(run), 2 * doc_freq[shingle] / group_size)
            vector[shingle] = (1 + math.log(counts[shingle])) * (
                edit_scale * idf(group_size) if is_edit else idf(doc_freq[shingle])
            )
    return vector


def cluster_brute_force(texts):
    unique_texts = list(dict.fromkeys(texts))
    tokenized = (text.lower().split() for text in unique_texts)
    counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized
    ]
    doc_freq = Counter(
        shingle for shingle_counts in counts for shingle in shingle_counts
    )
    vectors = [
        build_tfidf_vector(shingle_counts, doc_freq, len(unique_texts))
        for shingle_counts in counts
    ]
    labels = [texts.index(text) for text in unique_texts]
    for a, b in combinations(range(len(unique_texts)), 2):
        if (vectors[a] & vectors[b]).total() >= 0.8 * (vectors[a] | vectors[b]).total():
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [labels[unique_texts.index(text)] for text in texts]


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    keys = salted(np.arange(300, dtype=np.uint64))
    weights_a = rng.exponential(3, 300)
    for weights_b in (
        weights_a * 2,
        weights_a * rng.uniform(0.6, 1.4, 300),
        rng.exponential(0.3, 300),
    ):
        matches = minhash_signature(keys, weights_a, 4000, 0) == minhash_signature(
            keys[::-1], weights_b[::-1], 4000, 0
        )
        similarity = (
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
        assert matches.mean() == pytest.approx(similarity, abs=0.025)


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks, "SHARD_KEYS", 5000)
    monkeypatch.setattr(near_duplicates, "TILE_BYTES", 20_000)
    monkeypatch.setattr(skew, "PART_ROWS", 1)
    rng = random.Random(0)
    texts = [
        f"{generate_text(seed, 90)} {generate_text(99, 30)} " + "again " * seed
        for seed in range(12)
    ]
    for edit in range(150):
        texts.append(
            replace_words(
                rng.choice(texts),
                rng.sample(range(120), rng.randint(0, 3)),
                f"edit{edit % 3}-",
            )
        )
    rng.shuffle(texts)
    expected = cluster_brute_force(texts)
    assert 21 == len(set(expected)) < len(set(texts)) - 30
    assert (
        collect_column(
            near_duplicate_classes(documents(spark, texts).repartition(4)), "class_id"
        )
        == expected
    )


def test_clusters_of_heavily_edited_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_BYTES", 20_000)
    rng = random.Random(1)
    texts = [f"{generate_text(seed, 90)} {generate_text(99, 30)}" for seed in range(3)]
    for edit in range(200):
        texts.append(
            replace_words(
                rng.choice(texts),
                rng.sample(range(120), rng.randint(1, 6)),
                f"edit{edit % 3}-",
            )
        )
    expected = cluster_brute_force(texts)
    assert 30 < len(set(expected)) < len(set(texts)) - 30
    assert (
        collect_column(
            near_duplicate_classes(documents(spark, texts).repartition(4)), "class_id"
        )
        == expected
    )


def test_links_matching_bucket_members_that_are_dissimilar_to_hub(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_BYTES", 10_000)
    rows = [
        (node, 1.0, 1.0, [7], np.uint64(node % 20).tobytes(), np.float32(1).tobytes())
        for node in range(60)
    ]
    with ScratchDirectory(spark) as scratch:
        actual = collect_sorted_rows(
            cluster_vectors(
                spark.createDataFrame(rows, VECTOR_SCHEMA), SimilarityConfig(), scratch
            )
        )
    assert actual == [(node, node % 20) for node in range(20, 60)]


def test_large_groups_of_exact_and_near_duplicates_form_one_cluster_each(spark):
    base = generate_text(0, 600)
    variants = [replace_words(base, [i % 600], f"copy{i}-") for i in range(1000)]
    texts = [
        base,
        *variants,
        *[generate_text(1, 50)] * 1000,
        *(generate_text(seed, 50) for seed in range(2, 1002)),
    ]
    class_ids = collect_column(
        near_duplicate_classes(documents(spark, texts)), "class_id"
    )
    assert class_ids == [0] * 1001 + [1001] * 1000 + list(range(2001, 3001))


def test_short_near_duplicates_covering_a_third_of_corpus_form_one_cluster(spark):
    base = generate_text(0, 100)
    footer = generate_text(1, 60)
    variants = [replace_words(base, [i % 100], f"copy{i}-") for i in range(999)]
    unrelated = [f"{generate_text(seed, 40)} {footer}" for seed in range(2, 2002)]
    class_ids = collect_column(
        near_duplicate_classes(documents(spark, [base, *variants, *unrelated])),
        "class_id",
    )
    assert len(set(class_ids[:1000])) == 1
    assert class_ids[1000:] == list(range(1000, 3000))


@pytest.mark.parametrize("n_copies", [1, 5, 300])
@pytest.mark.parametrize(
    "places", [range(0, 120, 30), range(16)], ids=["scattered", "passage"]
)
def test_detects_near_duplicates_regardless_of_cluster_size(spark, places, n_copies):
    base = generate_text(0, 200)
    shifts = [5 + 37 * i % (190 - places[-1]) for i in range(n_copies)]
    variants = [
        replace_words(base, [shift + position for position in places], f"copy{i}-")
        for i, shift in enumerate(shifts)
    ]
    texts = [base, *variants, *(generate_text(seed, 50) for seed in range(1, 1001))]
    class_ids = collect_column(
        near_duplicate_classes(documents(spark, texts)), "class_id"
    )
    assert class_ids == [0] * (1 + n_copies) + list(range(1 + n_copies, len(texts)))


def test_edits_shared_by_a_few_copies_do_not_split_cluster(spark):
    base = generate_text(0, 200)
    rng = random.Random(0)
    variants = [
        replace_words(base, range(rng.randrange(5, 40), 195, rng.randrange(32, 40)))
        for _ in range(300)
    ]
    rewritten = [
        replace_words(base, range(start, start + 70), f"new{start}-")
        for start in range(0, 130, 13)
    ]
    class_ids = collect_column(
        near_duplicate_classes(documents(spark, [base, *variants, *rewritten])),
        "class_id",
    )
    assert class_ids == [0] * 301 + list(range(301, 311))


def test_boilerplate_neither_merges_distinct_texts_nor_splits_duplicates(spark):
    header = generate_text(0, 50)
    footer = generate_text(1, 50)
    pages = [
        f"{header} {generate_text(n_words, n_words)} {footer}"
        for n_words in range(30, 130)
    ]
    texts = [
        text
        for page in pages
        for text in (page, replace_words(page, [20], f"copy{len(page)}-"))
    ]
    class_ids = collect_column(
        near_duplicate_classes(documents(spark, texts)), "class_id"
    )
    assert class_ids == [i - i % 2 for i in range(200)]


def test_long_chains_are_connected_across_batches(spark, monkeypatch):
    monkeypatch.setattr(skew, "PART_ROWS", 1)
    nodes = random.Random(0).sample(range(200), 200)
    chains = nodes[:150], nodes[150:]
    edges_df = spark.createDataFrame(
        [pair for chain in chains for pair in zip(chain, chain[1:])], EDGE_SCHEMA
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    try:
        with ScratchDirectory(spark) as scratch:
            actual = collect_sorted_rows(connected_components(edges_df, scratch))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    class_ids = collect_column(near_duplicate_classes(docs), "class_id")
    assert class_ids[:-1] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 8] and class_ids[-1] >= 2**62
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_column(deduplicated_df, "doc_id") == [0, 3, 4, 5, 6, 7, 8, None]


def test_drops_duplicate_but_keeps_distinct_texts_with_same_id(spark):
    texts = [
        generate_text(0, 50),
        generate_text(0, 50),
        generate_text(1, 50),
        generate_text(2, 50),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, texts, doc_id=[1, 5, 5, 5]))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sorted(
        [(1, texts[0]), (5, texts[2]), (5, texts[3])]
    )


def test_empty_table_has_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
