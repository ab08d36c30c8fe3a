"""Tests that token routing matches a brute-force optimum and that the source mix meets its targets."""

import random
from collections import Counter
from itertools import combinations, combinations_with_replacement, product

import pytest
from pyspark.sql.functions import array, col

from beatcast.llm import mixing
from beatcast.llm.flow import allocate_capped_shares, route_tokens
from beatcast.llm.mixing import mix_sources, explode_copies
from beatcast.llm.text import word_count
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.llm.corpus import collect_column, documents, make_edge_case_documents


def run_mix(spark, rows, weights, partitions=2, **kwargs):
    docs = spark.createDataFrame(
        rows, "doc_id long, sources array<string>, n long"
    ).repartition(partitions)
    return mix_sources(docs, col("sources"), col("n"), weights, **kwargs)


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    weights = {"a": 5, "b": 2, "c": 1, None: 1}
    caps = {"a": 10, "b": 30, "c": 500, None: 500, "unweighted": 9}
    assert allocate_capped_shares(100, weights, caps) == {
        "a": 10,
        "b": 30,
        "c": 30,
        None: 30,
        "unweighted": 0,
    }


@pytest.mark.parametrize("seed", range(40))
def test_route_tokens_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [pattern for n in (1, 2, 3) for pattern in combinations("abc", n)], 4
    )
    supplies = {pattern: rng.choice([1, 2, 4]) for pattern in patterns}
    quotas = {source: rng.randint(0, 5) for source in "abc"}

    def compute_objective(allocation):
        """Return (total flow, negated cost), where a pattern's k-th token costs k divided by its supply."""
        return allocation.total(), -sum(
            n * (n + 1) / 2 / supplies[pattern] for pattern, n in allocation.items()
        )

    choices = [
        combinations_with_replacement(
            [None, *(pattern for pattern in patterns if source in pattern)], quota
        )
        for source, quota in quotas.items()
    ]
    allocations = (
        Counter(filter(None, sum(choice, ()))) for choice in product(*choices)
    )
    optimum = max(
        compute_objective(allocation)
        for allocation in allocations
        if all(n <= 2 * supplies[pattern] for pattern, n in allocation.items())
    )
    flows = route_tokens(supplies, quotas, max_repeats=2)
    for source, source_flows in flows.items():
        assert sum(source_flows.values()) <= quotas[source] and all(
            source in pattern for pattern in source_flows
        )
    assert compute_objective(sum(map(Counter, flows.values()), Counter())) == optimum


def test_shared_documents_are_assigned_to_avoid_repeats(spark):
    rows = [
        (doc_id, ["web", "books"] if doc_id < 50 else ["web"], 10)
        for doc_id in range(100)
    ]
    mixed = explode_copies(run_mix(spark, rows, {"web": 1, "books": 1}))
    expected = [(doc_id, "books" if doc_id < 50 else "web", 1) for doc_id in range(100)]
    assert collect_sorted_rows(mixed, "doc_id", "mix_source", "copy") == expected


def test_mix_meets_targets_evenly_and_deterministically_with_skewed_source(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "SLICE_DOCUMENTS", 50)
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            rng.choices(["hot", "middle", "rare"], [80, 18, 2]),
            rng.randint(1, 100),
        )
        for doc_id in range(2000)
    ]
    weights = {"hot": 2, "middle": 1, "rare": 5}
    mixed = run_mix(spark, rows, weights).toArrow()
    rows_by_source = dict(list(mixed.to_pandas().groupby("mix_source")))
    for source_rows in rows_by_source.values():
        assert abs(source_rows.taken.sum() - source_rows.target.iloc[0]) <= 51
    assert {name: set(rows.copies) for name, rows in rows_by_source.items()} == {
        "hot": {0, 1},
        "middle": {1, 2},
        "rare": {3},
    }
    assert_tables_equal(run_mix(spark, rows, weights, partitions=7), mixed)
    assert (
        collect_column(run_mix(spark, rows, weights, seed=1), "copies")
        != mixed.sort_by("doc_id")["copies"].to_pylist()
    )


def test_handles_missing_sources_and_sizes(spark):
    rows = [
        (0, None, 4),
        (1, [], 4),
        (2, [None, None], 4),
        (3, ["a"], None),
        (4, ["a"], 0),
    ]
    expected = [(None, 12, 4)] * 3 + [("a", 0, 0)] * 2
    actual = collect_sorted_rows(
        run_mix(spark, rows, {None: 1, "a": 1}),
        "doc_id",
        "mix_source",
        "target",
        "taken",
    )
    assert [row[1:] for row in actual] == expected


def test_handles_edge_case_rows_and_empty_tables(spark):
    def mix_documents(docs):
        return mix_sources(
            docs, array("source"), word_count(), {"web": 1, None: 1}, share=3
        )

    mixed = mix_documents(make_edge_case_documents(spark)).drop("text")
    assert collect_column(mixed, "taken") == [
        3 * size for size in (0, 0, 0, 1, 2, 3, 1, 400_000, 4, 4, 5)
    ]
    assert set(collect_column(mixed, "pattern")) == {"extra"}
    assert mix_documents(documents(spark, [])).collect() == []


def test_raises_when_max_patterns_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        run_mix(
            spark,
            [(doc_id, [str(doc_id)], 1) for doc_id in range(3)],
            {},
            max_patterns=2,
        )
