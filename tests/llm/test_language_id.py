"""Tests for language identification: n-gram counts, held-out accuracy, multiple centroids, rejection and edge cases."""

import re
from collections import Counter

import pytest

from beatcast.llm import language_id
from beatcast.llm.language_id import NgramCounter, fit_language_identifier
from tests.llm.corpus import (
    SYLLABLES,
    collect_column,
    documents,
    make_edge_case_documents,
    generate_text,
)

CYRILLIC = str.maketrans("kaiutomrnsh", "каиутомрнсх")


@pytest.fixture(scope="module")
def model(spark):
    """Fit an identifier on three languages, one of which is also written in a second script."""
    languages = [*SYLLABLES] * 30 + ["aa"] * 10
    texts = [
        generate_text(seed, 80, language) for seed, language in enumerate(languages)
    ]
    texts[90:] = [text.translate(CYRILLIC) for text in texts[90:]]
    return fit_language_identifier(documents(spark, texts, lang=languages))


def identify(spark, model, texts):
    return collect_column(
        documents(spark, texts).withColumn("found", model.identify()), "found"
    )


def test_ngram_counts_are_independent_of_window_size(monkeypatch):
    text = "Abra, cadabra -- 12 ÄBRA!"
    normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
    expected = Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    del expected[" "]
    single_window = NgramCounter()(text)
    assert sorted(single_window[1]) == sorted(expected.values())
    monkeypatch.setattr(language_id, "WINDOW_CHARS", 4)
    assert [array.tolist() for array in NgramCounter()(text)] == [
        array.tolist() for array in single_window
    ]


def test_identifies_and_accepts_unseen_texts_of_varying_length(spark, model):
    cases = [
        (language, length) for language in SYLLABLES for length in (3, 10, 100, 20_000)
    ]
    predictions = identify(
        spark,
        model,
        [generate_text(500 + length, length, language) for language, length in cases],
    )
    assert [(row["lang"], row["rejected"]) for row in predictions] == [
        (language, False) for language, _ in cases
    ]


def test_second_script_gets_separate_centroid(spark, model):
    (prediction,) = identify(
        spark, model, [generate_text(777, 300).translate(CYRILLIC)]
    )
    assert prediction["lang"] == "aa" and prediction["score"] > 0.9


def test_text_far_from_all_centroids_is_rejected_but_assigned_a_language(spark, model):
    for prediction in identify(
        spark,
        model,
        ["το γρήγορο καφέ ζώο πηδά πάνω από τον σκύλο", "wyjdź z dżdżu wbij gwóźdź"],
    ):
        assert prediction["rejected"] and prediction["lang"] in SYLLABLES


def test_long_text_is_not_truncated(spark, model):
    assert (
        identify(
            spark,
            model,
            [generate_text(1, 2000, "aa") + " " + generate_text(2, 20_000, "bb")],
        )[0]["lang"]
        == "bb"
    )


def test_edge_case_rows_without_letters_are_undetermined(spark):
    docs = make_edge_case_documents(spark)
    predictions = collect_column(
        docs.select("doc_id", fit_language_identifier(docs).identify().alias("found")),
        "found",
    )
    assert [row["lang"] for row in predictions] == [
        "und",
        "und",
        "und",
        "aa",
        "und",
    ] + ["aa"] * 6
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert predictions[0] == {"lang": "und", "score": 0, "rejected": True}


def test_untrained_model_rejects_only_texts_without_letters(spark):
    predictions = identify(
        spark, fit_language_identifier(documents(spark, [])), ["word", "42"]
    )
    assert [(row["lang"], row["rejected"]) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
