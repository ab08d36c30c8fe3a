"""Tests that pseudonymization is format-preserving, consistent and reversible. All keys and PII are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from beatcast.llm.feistel import FeistelCipher
from beatcast.llm.pseudonyms import pseudonymize, replace_pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    make_edge_case_documents,
)

KEY = b"made-up key"
FORWARD = FeistelCipher(KEY)
BACKWARD = FeistelCipher(KEY, backward=True)
PII_EXAMPLES = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "219-09-9999": "ssn",
    "+1 (136) 555-7479": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "+442079460958": "phone",
    "192.0.2.41": "ip",
    "1984-02-29": "date",
    "03/04/1999": "date",
    "31.12.2001": "date",
    "Ada.Byron-15@mail.example.com": "email",
    "éauxç.07@example.fr": "email",
}
NON_PII_EXAMPLES = [
    "4111111111111112",
    "DE89 3704 0044 0532 0130 01",
    "666-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-29",
    "1066-10-14",
    "version 2.0, page 31 of 1200",
    "pi is 3.4111111111111111",
    "a4111111111111111f",
    "@home",
]


def shape(value):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in value
    )


@pytest.mark.parametrize("size", [2, 10, 17, 256])
def test_cipher_is_permutation_without_fixed_points(size):
    ciphertexts = [FORWARD.permute(value, size, "tweak") for value in range(size)]
    assert sorted(ciphertexts) == list(range(size)) and all(
        ciphertext != value for value, ciphertext in enumerate(ciphertexts)
    )
    assert [
        BACKWARD.permute(ciphertext, size, "tweak") for ciphertext in ciphertexts
    ] == list(range(size))


@pytest.mark.parametrize(("value", "kind"), PII_EXAMPLES.items())
def test_pseudonym_is_valid_and_preserves_format(value, kind):
    text = f"see ({value}). End"
    replaced, spans = replace_pii(text, FORWARD)
    assert spans == [(kind, 5, 5 + len(value))]
    assert value not in replaced and shape(replaced) == shape(text)
    assert replace_pii(replaced, BACKWARD) == (text, spans)
    assert replace_pii(text, FeistelCipher(b"another key"))[0] != replaced


@pytest.mark.parametrize("text", NON_PII_EXAMPLES)
def test_values_failing_validation_are_unchanged(text):
    assert replace_pii(text, FORWARD) == (text, [])


@given(
    st.lists(st.sampled_from([*PII_EXAMPLES]), max_size=4),
    st.sampled_from([" ", "\n", "!! ", "; "]),
)
def test_adjacent_values_are_replaced_independently(values, separator):
    expected = separator.join(replace_pii(value, FORWARD)[0] for value in values)
    assert replace_pii(separator.join(values), FORWARD)[0] == expected


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym(value):
        return replace_pii(value, FORWARD)[0]

    assert get_pseudonym("4111 1111 1111 1111").replace(" ", "") == get_pseudonym(
        "4111111111111111"
    )
    assert re.sub(r"\D", "", get_pseudonym("+1 (202) 555-0143")) == "1" + get_pseudonym(
        "202.555.0143"
    ).replace(".", "")
    assert get_pseudonym("ADA@Example.com").lower() == get_pseudonym("ada@example.com")
    year, month, day = get_pseudonym("1999-12-25").split("-")
    assert get_pseudonym("25/12/1999") == f"{day}/{month}/{year}"
    assert get_pseudonym("December 25, 1999").endswith(f" {int(day)}, {year}")


def test_pseudonymize_is_reversible_and_consistent_across_documents(spark):
    texts = [f"{EDGE_CASE_TEXTS[-1]} 192.0.2.41", "192.0.2.41", ", ".join(PII_EXAMPLES)]
    pseudonymized_df = (
        documents(spark, texts)
        .repartition(3)
        .withColumn("text", pseudonymize("text", KEY)["text"])
    )
    long_text, short_text, _ = collect_column(pseudonymized_df, "text")
    assert short_text != "192.0.2.41" and long_text.endswith(f" {short_text}")
    assert (
        collect_column(
            pseudonymized_df.withColumn(
                "text", pseudonymize("text", KEY, restore=True)["text"]
            ),
            "text",
        )
        == texts
    )


def test_edge_cases_and_empty_input_are_unchanged(spark):
    for docs in (make_edge_case_documents(spark), documents(spark, [])):
        actual = collect_column(
            docs.withColumn("new", pseudonymize("text", KEY)), "new"
        )
        assert actual == [
            {"text": text, "spans": []} for text in collect_column(docs, "text")
        ]
