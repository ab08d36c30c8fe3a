"""Tests for grouping by key, hash-based sampling and aggregation by key across blocks."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from beatcast.llm import blocks, hashing, packing
from beatcast.llm.scratch import SHUFFLE_CLEANUP_CONFIG_KEY, ScratchDirectory
from beatcast.llm.text import split_words
from tests.llm.corpus import documents, generate_text

KEYS = hashing.salted(np.arange(200_000, dtype=np.uint64), "test")
keys = st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1)).map(
    lambda values: np.array(values, np.uint64)
)


@given(keys)
def test_stable_sort_matches_numpy(values):
    sorted_values, order = hashing.stable_sort(values)
    assert sorted_values.tolist() == sorted(values)
    assert order.tolist() == np.argsort(values, kind="stable").tolist()


@given(keys)
def test_packed_keys_round_trip(values):
    assert (
        packing.delta_decode(
            packing.unpack(packing.pack(packing.delta_encode(values)))
        ).tolist()
        == values.tolist()
    )


@given(
    st.lists(
        st.tuples(
            st.integers(0, 63),
            st.lists(st.integers(1, 2 * packing.MIN_COMPRESS_LENGTH)),
        ),
        min_size=1,
    )
)
def test_parts_of_mixed_lengths_and_widths_round_trip(batch_specs):
    batches = [
        (np.sort(KEYS[: sum(sizes)] >> np.uint64(shift)), np.array(sizes, np.int64))
        for shift, sizes in batch_specs
    ]
    for pack, unpack in (
        (packing.pack_parts, packing.unpack_parts),
        (packing.pack_keys, packing.unpack_keys),
    ):
        values, lengths = unpack(pa.concat_arrays([pack(*batch) for batch in batches]))
        assert [values.view(np.uint64).tolist(), lengths.tolist()] == [
            np.hstack(arrays).tolist() for arrays in zip(*batches)
        ]


@given(st.lists(st.text("ab \t\n\x0b\x1c ")))
def test_words_are_split_on_ascii_whitespace_only(texts):
    vocabulary, tokens, lengths = split_words(pa.array(texts, pa.string()))
    expected = [text.encode().split() for text in texts]
    assert lengths.tolist() == list(map(len, expected))
    assert vocabulary.take(tokens).to_pylist() == [
        word.decode() for words in expected for word in words
    ]


@pytest.mark.parametrize("shape", [0.5, 3, 1e6])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = hashing.gamma(KEYS, np.full(len(KEYS), shape))
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.03)


def test_inverse_gaussian_samples_have_expected_mean_and_variance():
    samples = hashing.sample_inverse_gaussian(KEYS, mean=2, shape=5)
    assert (samples.mean(), samples.var()) == pytest.approx((2, 8 / 5), rel=0.03)


@pytest.mark.parametrize("shards", [7, 30], ids=["long messages", "short messages"])
def test_blocks_receive_global_counts_and_hot_key_is_shuffled_once_per_block(
    spark, shards
):
    texts = ["hot " * 100 + generate_text(seed, 200) for seed in range(40)]

    def emit_partial_counts(_, arrays, __):
        return packing.delta_decode(arrays[0]), np.bincount(arrays[1])

    def emit_global_counts(_, arrays, responses):
        return pa.table(
            [packing.delta_decode(arrays[0]).view(np.int64), *responses["counts"]],
            ["key", "n", "first"],
        )

    with ScratchDirectory(spark) as scratch:
        blocks_df = scratch.store(
            blocks.build_word_blocks(
                documents(spark, texts).repartition(5), pc.ascii_lower
            )
        )
        responses_df = scratch.store(
            blocks.sum_by_key(
                blocks.send_offers(blocks_df, {}, emit_partial_counts, shards),
                mark_first=True,
            )
        )
        assert responses_df.count() == 5 * shards
        rows = blocks.map_blocks(
            blocks_df,
            {"counts": responses_df},
            emit_global_counts,
            "key long, n long, first long",
        ).collect()
    counts = Counter(" ".join(texts).split())
    expected = dict(
        zip(
            hashing.hash_strings(pa.array(counts.keys())).view(np.int64).tolist(),
            counts.values(),
        )
    )
    assert all(row.n == expected[row.key] for row in rows)
    assert sorted(row.key for row in rows if row.first) == sorted(expected)


def test_scratch_directory_deletes_tables_and_restores_config_on_error(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
    with pytest.raises(InterruptedError), ScratchDirectory(spark) as scratch:
        file = Path(urlparse(scratch.store(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
        raise InterruptedError
    assert not file.exists()
    assert spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY) == original_value
