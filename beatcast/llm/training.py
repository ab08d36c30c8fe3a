"""Shared classifier training utilities: bounded sampling of labelled documents and an Adam optimiser."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from beatcast.llm.text import document_key, sanitize_text
from beatcast.workspace import materialize

type Parameters = dict[str, np.ndarray]

MAX_LABELS = 256


def collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    features: Column,
    max_documents: int,
    max_bytes: int,
    seed: int,
) -> pa.Table:
    """Collect ``label``, ``weight`` and ``features`` for a seeded sample of whole documents, encoded on the executors.

    ``labels`` has columns ``doc_id`` and ``label``. Null labels are dropped, rows are deduplicated, and conflicting
    labels for a document resolve to the maximum. The sample is capped at ``max_documents`` documents and ``max_bytes``
    of text. Sampling is stratified evenly across labels so that rare classes are not missed; the sample weights
    average 1 and restore the original class distribution.
    """
    texts = docs.select(document_key().alias("doc_id"), sanitize_text().alias("text"))
    doc_sizes = texts.groupBy("doc_id").agg(F.max(octet_length("text")).alias("bytes"))
    doc_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled = materialize(
        doc_sizes.join(doc_labels, "doc_id").where(col("bytes") <= max_bytes)
    )
    label_counts = labelled.groupBy("label").count().limit(MAX_LABELS + 1).toArrow()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels")

    # The scaled hash approximates a document's rank within its label, so high ranks can be filtered before the sort.
    approx_rank = (xxhash64("doc_id", lit(seed)) / 2.0**64 + 0.5) * col("count")
    ranked = labelled.join(
        broadcast(docs.sparkSession.createDataFrame(label_counts)), "label"
    ).withColumn("turn", approx_rank)
    sample = (
        ranked.where(col("turn") <= max_documents)
        .orderBy("turn", "doc_id")
        .limit(max_documents)
        .toArrow()
    )
    sample = sample.filter(
        np.cumsum(sample["bytes"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    _, label_idx, n_sampled = np.unique(
        sample["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    weights = sample["count"].to_numpy() / n_sampled[label_idx]
    sample = sample.append_column(
        "weight", pa.array(weights * len(weights) / max(weights.sum(), 1))
    )

    sampled_texts = texts.join(
        broadcast(docs.sparkSession.createDataFrame(sample)), "doc_id"
    )
    deduplicated = sampled_texts.groupBy("doc_id", "label", "weight").agg(
        F.max("text").alias("text")
    )
    return (
        deduplicated.select("doc_id", "label", "weight", features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise_with_adam(
    parameters: Parameters,
    gradient_fn: Callable[[Parameters, np.ndarray], Parameters],
    n_examples: int,
    *,
    steps: int,
    batch_size: int,
    rate: float,
    seed: int,
) -> Parameters:
    """Run Adam on random mini-batches of example indices, decaying the learning rate linearly from ``rate`` to zero."""
    rng = np.random.default_rng(seed)
    parameters = {name: value.copy() for name, value in parameters.items()}
    first_moment = {name: np.zeros_like(value) for name, value in parameters.items()}
    second_moment = {name: np.zeros_like(value) for name, value in parameters.items()}
    for step in range(1, steps + 1 if n_examples else 0):
        batch = rng.choice(n_examples, min(batch_size, n_examples), replace=False)
        step_size = (
            rate * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(parameters, batch).items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.01 * (grad**2 - second_moment[name])
            parameters[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return parameters
