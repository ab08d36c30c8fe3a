"""TF-IDF vectors of word shingles and their MinHash signatures, using improved consistent weighted sampling (Ioffe, 2010)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatcast.llm.blocks import (
    Answers,
    Arrays,
    map_blocks,
    count_texts_and_shards,
    send_offers,
    sum_by_key,
)
from beatcast.llm.hashing import GOLDEN_RATIO, mix, run_starts, salted, stable_sort
from beatcast.llm.packing import delta_decode
from beatcast.llm.scratch import ScratchDirectory
from beatcast.llm.text import offsets, parent_indices

VECTOR_SCHEMA = "node long, total double, shared double, buckets array<long>, keys binary, weights binary"
VECTOR_ARROW_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "total": pa.float64(),
        "shared": pa.float64(),
        "buckets": pa.list_(pa.int64()),
        "keys": pa.binary(),
        "weights": pa.binary(),
    }
)
# Number of shingles sampled per chunk, small enough for their random draws to stay in the CPU cache.
SAMPLING_ROWS = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings: shingle size (``words``) and weighted Jaccard ``threshold``.

    Two texts are a candidate pair if all ``rows`` samples match in any of the ``bands`` LSH bands. With the defaults, the
    false negative rate is 1 in 14,000 at the threshold and 1 in two billion at a similarity of 0.9.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 5
    seed: int = 0

    def reached(
        self, intersection: np.ndarray | float, combined_weight: np.ndarray | float
    ) -> np.ndarray | bool:
        """Check the threshold, with rounding tolerance, given two vectors' sum of minima and their combined weight."""
        return intersection >= (self.threshold - 1e-9) * (
            combined_weight - intersection
        )


def minhash_signature(
    keys: np.ndarray, weights: np.ndarray, n_samples: int, seed: int
) -> np.ndarray:
    """Compute a signature whose hashes each collide with probability equal to the weighted Jaccard similarity."""
    stream_seeds = salted(
        np.arange(-(-5 * n_samples // 4), dtype=np.uint64), "samples", seed
    )
    min_scores = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    columns = np.arange(n_samples)
    for start in range(0, len(keys), SAMPLING_ROWS):
        chunk = slice(start, start + SAMPLING_ROWS)
        bits = mix(keys[chunk, None] ^ stream_seeds).view(np.uint16)[:, : 5 * n_samples]
        uniforms = np.split((bits.astype(np.float32) + 0.5) * 2.0**-16, 5, axis=1)
        gamma_r = -np.log(uniforms[0] * uniforms[1])
        gamma_c = -np.log(uniforms[2] * uniforms[3])
        beta = uniforms[4]
        level = np.floor(
            np.log(weights[chunk, None], dtype=np.float32) / gamma_r + beta
        )
        scores = np.log(gamma_c) - gamma_r * (level - beta + 1)
        min_idx = scores.argmin(axis=0)
        is_new_min = scores[min_idx, columns] < min_scores
        min_scores[is_new_min] = scores[min_idx, columns][is_new_min]
        signature[is_new_min] = mix(
            keys[chunk][min_idx]
            + level[min_idx, columns].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return signature


def clipped_idf(doc_freq: np.ndarray, n_texts: int) -> np.ndarray:
    """Compute the IDF ``1 + ln((1 + n_texts) / (1 + doc_freq))``, floored at half the IDF of a shingle seen in one text."""
    return np.maximum(
        1 + np.log((1 + n_texts) / (1 + doc_freq)), (1 + np.log((1 + n_texts) / 2)) / 2
    )


def group_adjusted_idf(
    doc_freq: np.ndarray, text_idx: np.ndarray, n_texts: int, shingle_size: int
) -> np.ndarray:
    """Compute ``clipped_idf`` for the shingles of whole texts, in text order, down-weighting edits in near duplicates.

    Each duplicate raises the document frequency of its group's shingles while its edits stay rare, so plain IDF would
    split a group as it grows. An edit is a run of shingles with document frequency below half the group size. Their weight
    is capped at that of the group's common shingles, and the lower their support, the closer the run gets to counting once
    per new word. A long passage unique to a text thus counts almost in full, and one at either end of the text in full.
    """
    is_text_start = run_starts(text_idx)
    group_sizes = _estimate_group_sizes(doc_freq, np.cumsum(is_text_start) - 1)
    support = 2 * doc_freq / group_sizes
    run_idx = np.cumsum(is_text_start | run_starts(support < 1)) - 1
    run_lengths = np.bincount(run_idx)
    at_boundary = np.bincount(run_idx, is_text_start | np.roll(is_text_start, -1)) > 0
    n_new_words = np.where(
        at_boundary, run_lengths, np.maximum(run_lengths - shingle_size + 1, 1)
    )
    edit_idf = np.maximum(support, (n_new_words / run_lengths)[run_idx]) * clipped_idf(
        group_sizes, n_texts
    )
    return np.where(support < 1, edit_idf, clipped_idf(doc_freq, n_texts))


def build_shingle_vectors(
    blocks: DataFrame, config: SimilarityConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Build the TF-IDF vector and LSH buckets for each text in ``blocks`` that could have a near duplicate.

    A shingle's weight is ``1 + ln(count)`` times its ``group_adjusted_idf``. Shingles unique to one text cannot match,
    so they are sampled as a single shingle with their combined weight and are not stored. A text is dropped if that
    weight is too high for any similarity to reach the threshold. Neither optimisation changes any similarity.
    """
    n_texts, shards = count_texts_and_shards(blocks)

    def count_doc_frequencies(_: pa.Table, arrays: Arrays, __: Answers) -> Arrays:
        keys = _extract_shingles(arrays, config.words)[0]
        starts = np.flatnonzero(run_starts(keys))
        return [keys[starts], np.diff(starts, append=len(keys))]

    def vectorize(block: pa.Table, arrays: Arrays, lookups: Answers) -> pa.Table:
        nodes = block["rows"][0].values.field("node").to_numpy()
        keys, text_idx, term_freq, positions = _extract_shingles(arrays, config.words)
        doc_freq = lookups["frequencies"][0][np.cumsum(run_starts(keys)) - 1]
        weights = clipped_idf(doc_freq, n_texts)
        # A text can only contain an edit if most of its shingles occur in at least three texts.
        grouped_idx = np.flatnonzero(
            (2 * np.bincount(text_idx, doc_freq > 2) > np.bincount(text_idx))[text_idx]
        )
        grouped_idx = grouped_idx[np.argsort(positions[grouped_idx])]
        weights[grouped_idx] = group_adjusted_idf(
            doc_freq[grouped_idx], text_idx[grouped_idx], n_texts, config.words
        )
        weights = ((1 + np.log(term_freq)) * weights).astype(np.float32)
        total_weight = np.bincount(text_idx, weights)
        shared_weight = np.bincount(text_idx, weights * (doc_freq > 1))
        candidate_idx = np.flatnonzero(
            config.reached(shared_weight, total_weight + shared_weight)[text_idx]
            & (doc_freq > 1)
        )
        candidate_idx = candidate_idx[
            np.argsort(text_idx[candidate_idx], kind="stable")
        ]
        rows = []
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(text_idx[candidate_idx])), len(candidate_idx)]
        ):
            indices = candidate_idx[start:stop]
            i = text_idx[candidate_idx[start]]
            buckets = _lsh_buckets(
                keys[indices],
                weights[indices],
                nodes[i],
                total_weight[i] - shared_weight[i],
                config,
            )
            rows.append(
                (
                    nodes[i],
                    total_weight[i],
                    shared_weight[i],
                    buckets,
                    keys[indices].tobytes(),
                    weights[indices].tobytes(),
                )
            )
        return pa.Table.from_struct_array(pa.array(rows, VECTOR_ARROW_TYPE))

    doc_frequencies = scratch.store(
        sum_by_key(send_offers(blocks.drop("rows"), {}, count_doc_frequencies, shards))
    )
    return map_blocks(
        blocks, {"frequencies": doc_frequencies}, vectorize, VECTOR_SCHEMA
    )


def _estimate_group_sizes(doc_freq: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Estimate each shingle's group size as the geometric mean of the second quartile of its text's document frequencies.

    The estimate is robust to edits in a quarter of a text and to boilerplate in half of it. Unlike the median, it does not
    jump between the two, which would give similar texts very different weights.
    """
    lengths = np.bincount(text_idx)
    rank = np.arange(len(text_idx)) - offsets(lengths)[text_idx]
    in_quartile = (rank >= (lengths // 4)[text_idx]) & (2 * rank < lengths[text_idx])
    log_freq = np.log(doc_freq[np.lexsort((doc_freq, text_idx))][in_quartile])
    return np.rint(
        np.exp(
            np.bincount(text_idx[in_quartile], log_freq)
            / np.bincount(text_idx[in_quartile])
        )
    )[text_idx]


def _extract_shingles(
    arrays: Arrays, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, text index, count and first position of each text's distinct shingles, sorted by key.

    Texts shorter than ``shingle_size`` are padded to one shingle.
    """
    hash_deltas, tokens, lengths = arrays
    padding = np.maximum(shingle_size - lengths, 0)
    hashes = np.insert(
        delta_decode(hash_deltas)[tokens], np.repeat(np.cumsum(lengths), padding), 0
    )
    text_idx = parent_indices(lengths + padding)
    keys = np.zeros(len(hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        keys = keys * GOLDEN_RATIO + hashes[shift : shift + len(keys)]
    valid_idx = np.flatnonzero(text_idx[: len(keys)] == text_idx[shingle_size - 1 :])
    keys, order = stable_sort(keys[valid_idx])
    text_idx = text_idx[valid_idx][order]
    starts = np.flatnonzero(run_starts(keys) | run_starts(text_idx))
    return (
        keys[starts],
        text_idx[starts],
        np.diff(starts, append=len(keys)),
        order[starts],
    )


def _lsh_buckets(
    keys: np.ndarray,
    weights: np.ndarray,
    node: int,
    unshared_weight: float,
    config: SimilarityConfig,
) -> np.ndarray:
    if unshared_weight > 0:
        keys = np.append(keys, salted(np.array([node]).view(np.uint64), "unshared"))
        weights = np.append(weights, np.float32(unshared_weight))
    signature = minhash_signature(
        keys, weights, config.bands * config.rows, config.seed
    )
    positional_hashes = mix(signature + np.arange(len(signature), dtype=np.uint64))
    return (
        positional_hashes.reshape(config.bands, config.rows).sum(axis=1).view(np.int64)
    )
