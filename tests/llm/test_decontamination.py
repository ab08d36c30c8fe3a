"""Tests for benchmark overlap detection, checked against a brute-force search of every alignment."""

import random
from itertools import combinations

import pytest

from beatcast.llm import decontamination, skew
from beatcast.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
)


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def find_overlap_offsets(text, item):
    text, item = text.split(), item.split()
    for shift in range(-len(item), len(text)):
        matches = [
            0 <= shift + i < len(text) and text[shift + i] == word
            for i, word in enumerate(item)
        ]
        if any(
            sum(matches[start : start + 13]) >= min(11, len(item))
            for start in range(len(item))
        ):
            yield shift


@pytest.mark.parametrize(
    "broadcast_seeds", [decontamination.BROADCAST_SEEDS, 0], ids=["broadcast", "salted"]
)
def test_overlaps_match_brute_force(spark, monkeypatch, broadcast_seeds):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", broadcast_seeds)
    monkeypatch.setattr(skew, "PART_ROWS", 2)
    rng = random.Random(0)
    texts, items = (
        [" ".join(rng.choices("abc", k=rng.randint(7, 40))) for _ in range(n)]
        for n in (200, 30)
    )
    expected = [
        (doc_id, item_id, shift)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for shift in find_overlap_offsets(text, item)
    ]
    assert len(expected) > 50
    overlaps_df = find_overlaps(documents(spark, texts), benchmark(spark, items))
    assert collect_sorted_rows(overlaps_df, "doc_id", "item_id", "shift") == expected


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    item = generate_text(0, 13)
    substitutions = [*combinations(range(13), 2), (0, 6, 12), (3, 4, 5)]
    texts = [
        f"{generate_text(1, 9)}\n{replace_words(item, positions).upper().replace(' ', ', ')}."
        for positions in substitutions
    ]
    flagged_df = flag_contaminated(documents(spark, texts), benchmark(spark, [item]))
    assert collect_column(flagged_df, "contaminated") == [
        len(positions) == 2 for positions in substitutions
    ]


def test_reports_span_of_full_item_match(spark):
    item = generate_text(0, 30)
    overlaps_df = find_overlaps(
        documents(spark, [f"{generate_text(1, 100)} {item} {generate_text(2, 5)}"]),
        benchmark(spark, [item]),
    )
    assert collect_sorted_rows(overlaps_df) == [(0, 0, 100, 100, 129, 13)]


def test_flags_overlap_at_end_of_long_text_but_no_other_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    suffix = " ".join(EDGE_CASE_TEXTS[-1].split()[-15:])
    items = benchmark(spark, [None, "", "one", "twice the same row", suffix, suffix])
    assert (
        collect_column(flag_contaminated(docs, items), "n_items")
        == [0] * 7 + [2] + [0] * 3
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert collect_column(clean_df, "doc_id") == [0, 1, 2, 3, 4, 5, 6, 8, 8, None]


def test_documents_with_null_ids_are_checked_independently(spark):
    docs = documents(
        spark, [generate_text(0, 20), generate_text(1, 20)], doc_id=[None, None]
    )
    assert collect_column(
        drop_contaminated(docs, benchmark(spark, [generate_text(0, 20)])), "text"
    ) == [generate_text(1, 20)]


def test_empty_tables_have_no_overlaps(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [generate_text(0, 20)])
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        flag_contaminated(
            documents(spark, [generate_text(0, 20)]), benchmark(spark, [])
        )
    ) == [(0, False, 0, 0)]


def test_query_plan_has_no_python_udfs(spark, capsys):
    flag_contaminated(documents(spark, ["text"]), benchmark(spark, ["text"])).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )


def test_config_rejects_masks_that_could_miss_an_overlap():
    OverlapConfig(13, 3, ("111011", "1001111", "110001011"))
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(13, 3)
