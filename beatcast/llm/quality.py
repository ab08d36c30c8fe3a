"""Quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. The model encodes each passage, pools the
encodings with gated attention and scores the result. The attention weights show which passages drove the score.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from beatcast.llm.hashing import (
    GOLDEN_RATIO,
    hash_strings,
    mix,
    run_starts,
    stable_sort,
)
from beatcast.llm.text import (
    to_list_array,
    offsets,
    map_text_chunks,
    parent_indices,
    split_words,
)
from beatcast.llm.training import (
    Parameters,
    minimise_with_adam,
    sigmoid,
    collect_training_sample,
)

PASSAGE_WORDS = 48
# Passage features: histograms of word shapes, lengths and hashes, histograms of the distance to the previous
# occurrence of each unigram and bigram, and the passage length.
SHAPE_BINS = 128
LENGTH_BINS = 16
WORD_BINS = 128
REPEAT_BINS = 8
N_FEATURES = SHAPE_BINS + LENGTH_BINS + WORD_BINS + 2 * REPEAT_BINS + 1


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights for the encoder, attention and scoring layers."""

    parameters: Parameters

    def judge(self, text: Column | str = "text") -> Column:
        """Return a struct of ``score`` (the probability of label 1) and ``attention`` (one weight per passage).

        Null or empty text is treated as a bag with one empty passage. Text is never truncated.
        """

        def score_chunk(texts: pa.Array) -> pa.Array:
            counts, bag_sizes = featurize_passages(texts)
            outputs = forward(self.parameters, features(counts), bag_sizes)
            columns = [
                sigmoid(outputs.logits.astype(float)),
                to_list_array(outputs.attention.astype(float), bag_sizes),
            ]
            return pa.StructArray.from_arrays(columns, ["score", "attention"])

        return map_text_chunks(
            text, score_chunk, "struct<score: double, attention: array<double>>"
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 10_000,
    max_bytes: int = 2**25,
    width: int = 32,
    steps: int = 1000,
    weight_decay: float = 2e-4,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    Trains on a sample of at most ``max_documents`` documents and ``max_bytes`` of text; see
    ``collect_training_sample``. Other columns are ignored. With no labelled rows, every score is 0.5.
    """

    def featurize_chunk(texts: pa.Array) -> pa.Array:
        counts, bag_sizes = featurize_passages(texts)
        return to_list_array(counts.ravel(), bag_sizes * N_FEATURES)

    features_col = map_text_chunks("text", featurize_chunk, "array<tinyint>")
    sample = collect_training_sample(
        docs, labels, features_col, max_documents, max_bytes, seed
    )
    bags = [bag.values.to_numpy().reshape(-1, N_FEATURES) for bag in sample["features"]]
    targets, sample_weights = (
        sample[name].to_numpy().astype(np.float32) for name in ("label", "weight")
    )

    def compute_batch_gradient(parameters: Parameters, batch: np.ndarray) -> Parameters:
        batch_bags = [bags[index] for index in batch]
        passages = features(np.concatenate(batch_bags))
        bag_sizes = np.array([len(bag) for bag in batch_bags])
        grads = compute_gradient(
            parameters,
            passages,
            bag_sizes,
            targets[batch],
            sample_weights[batch] / len(batch),
        )
        return {
            name: grad + weight_decay * parameters[name] for name, grad in grads.items()
        }

    initial = init_parameters(width, seed)
    return QualityModel(
        minimise_with_adam(
            initial,
            compute_batch_gradient,
            len(bags),
            steps=steps,
            batch_size=48,
            rate=0.01,
            seed=seed,
        )
    )


def featurize_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages, and return the passage histograms and the passage count per text."""
    vocabulary, tokens, lengths = split_words(texts)
    bag_sizes = np.maximum(-(-lengths // PASSAGE_WORDS), 1)
    doc_idx = parent_indices(lengths)
    passage_idx = (
        offsets(bag_sizes)[doc_idx]
        + (np.arange(len(doc_idx)) - offsets(lengths)[doc_idx])
        * bag_sizes[doc_idx]
        // lengths[doc_idx]
    )

    def build_histogram(bins: np.ndarray, n_bins: int) -> np.ndarray:
        flat_idx = passage_idx * n_bins + bins.astype(np.int64)
        return (
            np.bincount(flat_idx, minlength=bag_sizes.sum() * n_bins)
            .reshape(-1, n_bins)
            .astype(np.int8)
        )

    shapes = vocabulary
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{N}+", "9"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes = hash_strings(pc.utf8_lower(vocabulary))[tokens]
    doc_word_keys = mix(word_hashes + doc_idx.astype(np.uint64))
    histograms = [
        build_histogram((hash_strings(shapes) % SHAPE_BINS)[tokens], SHAPE_BINS),
        build_histogram(
            np.minimum(pc.utf8_length(vocabulary).to_numpy(), LENGTH_BINS - 1)[tokens],
            LENGTH_BINS,
        ),
        build_histogram(word_hashes % WORD_BINS, WORD_BINS),
        build_histogram(_repeat_bins(doc_word_keys), REPEAT_BINS),
        build_histogram(
            _repeat_bins(
                doc_word_keys
                + np.roll(word_hashes, 1) * GOLDEN_RATIO * ~run_starts(doc_idx)
            ),
            REPEAT_BINS,
        ),
        build_histogram(np.zeros_like(tokens), 1),
    ]
    return np.hstack(histograms), bag_sizes


def features(counts: np.ndarray) -> np.ndarray:
    """Normalize counts by passage length, and passage length by ``PASSAGE_WORDS``, then take square roots."""
    normalized = counts.astype(np.float32)
    normalized[:, :-1] /= np.maximum(normalized[:, -1:], 1)
    normalized[:, -1] /= PASSAGE_WORDS
    return np.sqrt(normalized)


def _repeat_bins(keys: np.ndarray) -> np.ndarray:
    """Return the log2 bin of the distance to each key's previous occurrence, or 0 for a first occurrence."""
    sorted_keys, order = stable_sort(keys)
    distance = np.empty(len(keys))
    distance[order] = np.diff(order, prepend=0) * ~run_starts(sorted_keys)
    return np.minimum(np.frexp(distance)[1], REPEAT_BINS - 1)


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per passage and the rest are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def init_parameters(width: int, seed: int) -> Parameters:
    """Initialize matrices randomly and vectors to zero, so attention starts uniform and scores start at 0.5."""
    rng = np.random.default_rng(seed)
    input_sizes = {"encoder": N_FEATURES, "content": width, "gate": width}
    vector_sizes = {
        "encoder_bias": width,
        "attention": width,
        "scorer": width,
        "bias": 1,
    }
    matrices = {
        name: rng.normal(0, fan_in**-0.5, (fan_in, width)).astype(np.float32)
        for name, fan_in in input_sizes.items()
    }
    return matrices | {
        name: np.zeros(size, np.float32) for name, size in vector_sizes.items()
    }


def forward(
    parameters: Parameters, passages: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass on passages grouped into consecutive bags of ``bag_sizes``."""
    starts = offsets(bag_sizes)[:-1]
    bag_idx = parent_indices(bag_sizes)
    encoded = np.tanh(passages @ parameters["encoder"] + parameters["encoder_bias"])
    content = np.tanh(encoded @ parameters["content"])
    gate = sigmoid(encoded @ parameters["gate"])
    attention_logits = (content * gate) @ parameters["attention"]
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, starts)[bag_idx]
    )
    attention /= np.add.reduceat(attention, starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    return Activations(
        encoded,
        content,
        gate,
        attention,
        pooled,
        pooled @ parameters["scorer"] + parameters["bias"],
    )


def compute_gradient(
    parameters: Parameters,
    passages: np.ndarray,
    bag_sizes: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> Parameters:
    """Compute the gradient of the weighted cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, logits = forward(
        parameters, passages, bag_sizes
    )
    bag_idx = parent_indices(bag_sizes)
    grad_logits = sample_weights * (sigmoid(logits) - targets)
    grad_passage_logits = grad_logits[bag_idx] * attention
    grad_attention_logits = grad_passage_logits * (
        (encoded - pooled[bag_idx]) @ parameters["scorer"]
    )
    grad_product = np.outer(grad_attention_logits, parameters["attention"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_via_attention = (
        grad_content @ parameters["content"].T + grad_gate @ parameters["gate"].T
    )
    grad_encoded = (
        np.outer(grad_passage_logits, parameters["scorer"]) + grad_via_attention
    ) * (1 - encoded**2)
    return {
        "encoder": passages.T @ grad_encoded,
        "encoder_bias": grad_encoded.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_attention_logits @ (content * gate),
        "scorer": grad_logits @ pooled,
        "bias": grad_logits.sum(keepdims=True),
    }
