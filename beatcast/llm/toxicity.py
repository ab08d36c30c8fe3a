"""Toxicity classifier using a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot product of their
vectors to the score. This captures interactions: an insult and a group name can score higher together than the sum of
their individual contributions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from beatcast.llm.hashing import hash_strings, run_starts
from beatcast.llm.text import (
    to_list_array,
    map_text_chunks,
    parent_indices,
    split_words,
)
from beatcast.llm.training import Parameters, sigmoid, collect_training_sample

# Each word's prefix is also a term, so that inflections and compounds share learned parameters.
STEM_LETTERS = 5
BATCH_SIZE = 512
HEAD_START = 2.0
WEIGHT_RATE, VECTOR_RATE = 0.1, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Term hashes and their fitted parameters. Parameters for all other terms are implicitly zero."""

    terms: np.ndarray
    parameters: Parameters

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1. Null or empty text scores the same as text with no known terms.

        Features are binary: repeated terms count once, and linear weights are not normalized by text length.
        """

        def score_chunk(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    logits(
                        self.parameters,
                        _lookup_term_indices(hash_terms(texts), self.terms),
                    )
                )
            )

        return map_text_chunks(text, score_chunk, "double")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    max_bytes: int = 2**26,
    factors: int = 8,
    steps: int = 500,
    penalty: float = 0.03,
    vector_penalty: float = 1.5,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    Trains on a sample of at most ``max_documents`` documents and ``max_bytes`` of text; see
    ``collect_training_sample``. Every term in the sample gets a weight and a latent vector. ``penalty`` scales the L1
    penalty on the weights, and ``vector_penalty`` is a uniform group lasso penalty on the vectors. ``factors=0`` fits a
    linear model. Other columns are ignored. With no labelled rows, every score is 0.5.
    """
    sample = collect_training_sample(
        docs,
        labels,
        map_text_chunks("text", hash_terms, "array<int>"),
        max_documents,
        max_bytes,
        seed,
    )
    targets = sample["label"].to_numpy().astype(float)
    sample_weights = sample["weight"].to_numpy()
    term_hashes = sample["features"].combine_chunks()
    terms, gains = _term_likelihood_gains(term_hashes, targets > 0)
    texts = _lookup_term_indices(term_hashes, terms)
    # Adaptive lasso (Zou, 2006): terms with a lower individual likelihood gain get a higher L1 penalty.
    gain_threshold = np.log(len(term_hashes.values) + 1)
    weight_penalties = penalty * (1 + (gain_threshold / np.maximum(gains, 1)) ** 2)
    # Terms that are predictive beyond chance are likely to matter in interactions too, so start with larger vectors.
    init_scale_boost = HEAD_START * (gains > gain_threshold)

    def fit(n_factors: int, lr_scales: np.ndarray) -> Parameters:
        vectors = np.random.default_rng(seed).normal(
            0, (0.1 + init_scale_boost) * lr_scales, (n_factors, len(terms))
        )
        fitted = {
            "bias": np.zeros(1),
            "weights": np.zeros(len(terms)),
            "vectors": vectors,
        }
        _run_proximal_rmsprop(
            fitted,
            texts,
            targets,
            sample_weights,
            weight_penalties,
            vector_penalty,
            lr_scales,
            steps,
            seed,
        )
        return fitted

    parameters = fit(0, np.ones(len(terms)))
    if factors:
        parameters = fit(
            factors, _term_learning_rates(parameters, texts, targets, sample_weights)
        )
    # Prune terms whose parameters are all zero: they affect no score, so there is no need to send them to executors.
    active_idx = np.flatnonzero(
        (parameters["weights"] != 0) | parameters["vectors"].any(axis=0)
    )
    return ToxicityModel(
        terms[active_idx], _select_term_parameters(parameters, active_idx)
    )


def hash_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct 32-bit hashes of each text's lowercased alphanumeric tokens and their stems."""
    vocabulary, tokens, lengths = split_words(texts)
    subwords = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(vocabulary), r"[^\p{L}\p{M}\p{N}]+", " "
        )
    )
    stems = pc.utf8_slice_codeunits(subwords.vocabulary, 0, STEM_LETTERS)
    hashes = (
        np.column_stack([hash_strings(subwords.vocabulary), hash_strings(stems)]) >> 32
    )
    token_hashes = to_list_array(
        hashes[subwords.tokens].ravel(), 2 * subwords.lengths
    ).take(tokens)
    doc_idx = np.repeat(
        parent_indices(lengths).astype(np.uint64),
        token_hashes.value_lengths().to_numpy(),
    )
    doc_term_keys = np.sort(doc_idx << 32 | token_hashes.flatten().to_numpy())
    doc_term_keys = doc_term_keys[run_starts(doc_term_keys)].view(np.int64)
    return to_list_array(
        doc_term_keys.astype(np.int32),
        np.bincount(doc_term_keys >> 32, minlength=len(texts)),
    )


def logits(parameters: Parameters, texts: pa.ListArray) -> np.ndarray:
    """Compute each text's logit: bias + term weights + pairwise interactions / number of non-zero vectors."""
    return _forward(parameters, texts)[0]


def gradient(
    parameters: Parameters,
    texts: pa.ListArray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> Parameters:
    """Compute the gradient of the weighted cross-entropy loss over the texts."""
    doc_idx, term_idx = _sparse_indices(texts)
    doc_logits, factor_sums, scale = _forward(parameters, texts)
    grad_logits = sample_weights * (sigmoid(doc_logits) - targets)

    def sum_by_term(doc_values: np.ndarray) -> np.ndarray:
        return np.bincount(term_idx, doc_values[doc_idx], len(parameters["weights"]))

    grad_vectors = -parameters["vectors"] * sum_by_term(grad_logits * scale)
    for grad_factor, factor_sum in zip(grad_vectors, factor_sums):
        grad_factor += sum_by_term(grad_logits * scale * factor_sum)
    return {
        "bias": grad_logits.sum(keepdims=True),
        "weights": sum_by_term(grad_logits),
        "vectors": grad_vectors,
    }


def _forward(
    parameters: Parameters, texts: pa.ListArray
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return each text's logit, per-factor sums and interaction scale."""
    doc_idx, term_idx = _sparse_indices(texts)
    vectors = parameters["vectors"]
    linear = parameters["bias"] + np.bincount(
        doc_idx, parameters["weights"][term_idx], len(texts)
    )
    has_vector = vectors.any(axis=0)[term_idx]
    doc_idx, term_idx = doc_idx[has_vector], term_idx[has_vector]
    scale = 1 / np.maximum(np.bincount(doc_idx, minlength=len(texts)), 1)
    factor_sums = [
        np.bincount(doc_idx, factor[term_idx], len(texts)) for factor in vectors
    ]
    sum_of_squares = np.bincount(
        doc_idx, (vectors**2).sum(axis=0)[term_idx], len(texts)
    )
    return (
        linear
        + scale
        * (sum(factor_sum**2 for factor_sum in factor_sums) - sum_of_squares)
        / 2,
        factor_sums,
        scale,
    )


def _term_learning_rates(
    linear_model: Parameters,
    texts: pa.ListArray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Return the initial learning rate multiplier, from 0 to 1, for each term's vector.

    The multiplier peaks when texts containing the term account for half of the linear model's error. With a uniform
    rate, the many rare terms would overfit the sample before any real interaction is learned.
    """
    term_errors = np.zeros(len(linear_model["weights"]))
    total_error = 0.0
    for start in range(0, len(texts), BATCH_SIZE):
        batch = slice(start, start + BATCH_SIZE)
        doc_idx, term_idx = _sparse_indices(texts[batch])
        doc_errors = (
            sample_weights[batch]
            * (sigmoid(logits(linear_model, texts[batch])) - targets[batch]) ** 2
        )
        np.add.at(term_errors, term_idx, doc_errors[doc_idx])
        total_error += doc_errors.sum()
    error_fraction = term_errors / (total_error + 1)
    return (4 * error_fraction * (1 - error_fraction)) ** 2


def _run_proximal_rmsprop(
    parameters: Parameters,
    texts: pa.ListArray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    weight_penalties: np.ndarray,
    vector_penalty: float,
    lr_scales: np.ndarray,
    steps: int,
    seed: int,
) -> None:
    """Run proximal RMSProp in place, with an L1 penalty on weights and a group lasso penalty on vectors.

    Each batch updates only the terms it contains. The vector penalty ramps up from zero so that interactions can be
    learned first. The ``lr_scales`` multipliers reach 1 halfway through training.
    """
    rng = np.random.default_rng(seed)
    doc_frequency = np.bincount(texts.flatten().to_numpy(), minlength=len(lr_scales))
    mean_squares, n_updates = (
        {name: np.zeros(value.shape[-1]) for name, value in parameters.items()}
        for _ in range(2)
    )

    def apply_update(
        name: str,
        idx: np.ndarray,
        grad: np.ndarray,
        penalty: np.ndarray | float,
        lr: np.ndarray | float,
    ) -> None:
        values = np.atleast_2d(parameters[name])
        grad = np.atleast_2d(grad)
        mean_square = mean_squares[name]
        n_updates[name][idx] += 1
        mean_square[idx] += np.maximum(1 / n_updates[name][idx], 0.05) * (
            (grad**2).sum(axis=0) + penalty**2 - mean_square[idx]
        )
        step_size = lr / (np.sqrt(mean_square[idx]) + 1e-9)
        updated = values.take(idx, axis=1) - step_size * grad
        values[:, idx] = updated * np.maximum(
            1 - step_size * penalty / (np.linalg.norm(updated, axis=0) + 1e-30), 0
        )

    for step in range(1, steps + 1 if len(texts) else 0):
        batch = rng.choice(len(texts), min(BATCH_SIZE, len(texts)), replace=False)
        batch_texts = texts.take(batch)
        encoded = batch_texts.flatten().dictionary_encode()
        batch_terms = encoded.dictionary.to_numpy().astype(np.intp)
        local_idx = encoded.indices.to_numpy()
        batch_texts = to_list_array(local_idx, batch_texts.value_lengths().to_numpy())
        grads = gradient(
            _select_term_parameters(parameters, batch_terms),
            batch_texts,
            targets[batch],
            sample_weights[batch],
        )
        # Split each term's penalty evenly across the texts that contain it.
        penalty_fraction = np.bincount(local_idx) / doc_frequency[batch_terms]
        progress = step / (steps + 1)
        apply_update(
            "bias", np.arange(1), grads["bias"], 0, WEIGHT_RATE * (1 - progress)
        )
        apply_update(
            "weights",
            batch_terms,
            grads["weights"],
            weight_penalties[batch_terms] * penalty_fraction,
            WEIGHT_RATE * (1 - progress),
        )
        vector_lr = (
            VECTOR_RATE
            * (1 - progress)
            * lr_scales[batch_terms] ** max(1 - 2 * progress, 0)
        )
        apply_update(
            "vectors",
            batch_terms,
            grads["vectors"],
            vector_penalty * progress * penalty_fraction,
            vector_lr,
        )


def _sparse_indices(texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return parent_indices(
        texts.value_lengths().to_numpy()
    ), texts.flatten().to_numpy().astype(np.intp)


def _select_term_parameters(parameters: Parameters, term_idx: np.ndarray) -> Parameters:
    return parameters | {
        name: parameters[name].take(term_idx, axis=-1)
        for name in ("weights", "vectors")
    }


def _lookup_term_indices(term_hashes: pa.ListArray, terms: np.ndarray) -> pa.ListArray:
    """Map each text's term hashes to indices into ``terms``, dropping out-of-vocabulary terms."""
    term_idx = pc.index_in(term_hashes.flatten(), pa.array(terms))
    ends = np.searchsorted(
        np.flatnonzero(term_idx.is_valid()), np.cumsum(term_hashes.value_lengths())
    )
    return to_list_array(term_idx.drop_null().to_numpy(), np.diff(ends, prepend=0))


def _term_likelihood_gains(
    term_hashes: pa.ListArray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms and the gain in label log-likelihood from splitting on each term's presence."""

    def log_likelihood(positives: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(trials, 1))
            for n in (positives, trials - positives)
        )

    terms, doc_counts = np.unique(term_hashes.flatten().to_numpy(), return_counts=True)
    toxic_terms, counts = np.unique(
        term_hashes.filter(is_toxic).flatten().to_numpy(), return_counts=True
    )
    toxic_counts = np.zeros_like(doc_counts)
    toxic_counts[np.searchsorted(terms, toxic_terms)] = counts
    split_loglik = log_likelihood(toxic_counts, doc_counts) + log_likelihood(
        is_toxic.sum() - toxic_counts, len(is_toxic) - doc_counts
    )
    return terms, split_loglik - log_likelihood(is_toxic.sum(), len(is_toxic))
