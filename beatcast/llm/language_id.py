"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit vector of TF-IDF weighted character n-grams. Spherical k-means fits several
centroids per language, so that different scripts or registers need not be averaged together. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is too low.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beatcast.llm.text import (
    to_list_array,
    document_key,
    map_text_chunks,
    sanitize_text,
)
from beatcast.llm.training import collect_training_sample

UNDETERMINED = "und"
FEATURE_BITS = 16
N_FEATURES = 2**FEATURE_BITS
LONGEST_GRAM = 3
WINDOW_CHARS = 2**20
BLANK = ord(" ")
VERDICT = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

type Sparse = tuple[np.ndarray, np.ndarray]


class NgramCounter:
    """Counts hashed 1- to 3-grams of lowercased letters, collapsing each run of non-letters into one space."""

    def __init__(self):
        self._folded = np.zeros(0x110000, np.uint32)

    def __call__(self, text: str) -> Sparse:
        """Return the text's feature indices and their counts. Long texts are processed in windows."""
        points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        letters = self._fold(points)
        letters = letters[
            np.append(True, (letters[1:] != BLANK) | (letters[:-1] != BLANK))
        ]
        window_counts = [
            self._count(letters[start:])
            for start in range(0, len(letters), WINDOW_CHARS)
        ]
        if len(window_counts) == 1:
            return window_counts[0]
        totals = sum(
            np.bincount(features, counts, N_FEATURES)
            for features, counts in window_counts
        )
        return np.flatnonzero(totals), totals[totals > 0]

    def _fold(self, points: np.ndarray) -> np.ndarray:
        letters = self._folded[points]
        if letters.all():
            return letters
        for code_point in np.unique(points[letters == 0]).tolist():
            is_letter = unicodedata.category(chr(code_point))[0] in "LM"
            self._folded[code_point] = (
                ord(chr(code_point).lower()[0]) if is_letter else BLANK
            )
        return self._folded[points]

    @staticmethod
    def _count(letters: np.ndarray) -> Sparse:
        hashes = np.zeros(min(len(letters), WINDOW_CHARS), np.uint32)
        ngrams = []
        for shift in range(LONGEST_GRAM):
            next_letters = letters[shift : shift + len(hashes)]
            hashes = (hashes[: len(next_letters)] + next_letters) * np.uint32(
                0x9E3779B1
            )
            ngrams.append(hashes if shift else hashes[next_letters != BLANK])
        return np.unique(
            np.concatenate(ngrams) >> (32 - FEATURE_BITS), return_counts=True
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier with one unit centroid per column, each with a language and a noise parameter.

    A text of ``n`` n-grams typically has a cosine similarity of ``sqrt(n / (n + noise))`` to the nearest centroid of
    its language.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    noise: list[float]

    def identify(
        self, text: Column | str = "text", min_closeness: float = 0.35
    ) -> Column:
        """Return a struct of ``lang``, ``score`` (cosine similarity to the nearest centroid) and ``rejected``.

        A text is rejected if its score is below ``min_closeness`` times the expected score for its length; the
        nearest language is still reported. Ties are broken by language name. A text that is null or has no letters is
        ``und``, scores 0 and is rejected. If the model has no languages, other texts are ``und`` but not rejected.
        """

        def predict(value: str, count_ngrams: NgramCounter) -> tuple[str, float, bool]:
            has_letter = any(map(str.isalpha, value))
            if not (has_letter and self.languages):
                return UNDETERMINED, 0.0, not has_letter
            features, counts = count_ngrams(value)
            cosines = normalized_tfidf(
                features, counts, self.idf
            ) @ self.centroids.take(features, axis=0)
            nearest = int(cosines.argmax())
            cosine = min(float(cosines[nearest]), 1.0)
            expected_cosine = (1 + self.noise[nearest] / float(counts.sum())) ** -0.5
            return (
                self.languages[nearest],
                cosine,
                cosine < min_closeness * expected_cosine,
            )

        def predict_batch(texts: pa.Array) -> pa.Array:
            count_ngrams = NgramCounter()
            return pa.array(
                [predict(value, count_ngrams) for value in texts.to_pylist()], VERDICT
            )

        return map_text_chunks(
            text,
            predict_batch,
            "struct<lang: string, score: double, rejected: boolean>",
        )


def fit_language_identifier(
    docs: DataFrame,
    *,
    centroids: int = 4,
    max_documents: int = 4000,
    max_bytes: int = 2**25,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on the rows of ``docs`` (``doc_id``, ``text``, ``lang``) that have a language and at least one letter.

    Document frequencies are computed over all those rows. Up to ``centroids`` centroids per language are fitted on a
    sample of at most ``max_documents`` documents and ``max_bytes`` of text (see ``collect_training_sample``).
    Other columns are ignored.
    """

    def encode_sparse_counts(texts: pa.Array) -> pa.Array:
        flattened = [
            np.concatenate(sparse).astype(np.int32)
            for sparse in map(NgramCounter(), texts.to_pylist())
        ]
        return to_list_array(
            np.concatenate(flattened), [len(entries) for entries in flattened]
        )

    valid_docs = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    idf = _compute_idf(valid_docs)
    labels = valid_docs.select(
        document_key().alias("doc_id"), col("lang").alias("label")
    )
    ngram_counts = map_text_chunks("text", encode_sparse_counts, "array<int>")
    sample = collect_training_sample(
        docs, labels, ngram_counts, max_documents, max_bytes, seed
    )
    counts_by_language: dict[str, list[np.ndarray]] = {}
    for language, entries in zip(sample["label"].to_pylist(), sample["features"]):
        counts_by_language.setdefault(language, []).append(
            entries.values.to_numpy().reshape(2, -1)
        )

    centroid_matrices = [np.zeros((N_FEATURES, 0), np.float32)]
    languages = []
    noise = []
    for language, count_vectors in sorted(counts_by_language.items()):
        vectors = [
            (features, normalized_tfidf(features, counts, idf))
            for features, counts in count_vectors
        ]
        lang_centroids, cosines = spherical_kmeans(vectors, centroids, seed)
        lengths = np.array([counts.sum() for _, counts in count_vectors])
        centroid_matrices.append(lang_centroids)
        languages += [language] * lang_centroids.shape[1]
        noise += [
            max(float(np.median(lengths * (cosines**-2 - 1))), 0.0)
        ] * lang_centroids.shape[1]
    return LanguageIdentifier(
        idf, np.ascontiguousarray(np.hstack(centroid_matrices)), languages, noise
    )


def normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return L2-normalized TF-IDF weights, using the square root of each count as the term frequency."""
    weights = np.sqrt(counts, dtype=np.float32) * idf[features]
    return weights / np.sqrt(weights @ weights)


def spherical_kmeans(
    vectors: list[Sparse], k: int, seed: int, n_iter: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster sparse unit vectors. Return up to ``k`` unit centroids as columns, and each vector's highest cosine."""
    assignments = np.random.default_rng(seed).permutation(len(vectors)) % k
    for _ in range(n_iter):
        sums = np.zeros((k, N_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sums = sums[np.unique(assignments)]
        centroids = np.ascontiguousarray(sums.T / np.linalg.norm(sums, axis=1))
        cosines = np.array(
            [
                weights @ centroids.take(features, axis=0)
                for features, weights in vectors
            ]
        )
        assignments = cosines.argmax(axis=1)
    return centroids, cosines.max(axis=1)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF, ``1 + ln((1 + n_docs) / (1 + doc_freq))``. An extra feature slot counts ``n_docs``."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_ngrams = NgramCounter()
        totals = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            totals[N_FEATURES] += len(batch)
            for text in batch["text"]:
                totals[count_ngrams(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_doc_freqs, "feature long, n long"
    )
    doc_freqs = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    totals = np.bincount(
        doc_freqs["feature"].to_numpy(), doc_freqs["n"].to_numpy(), N_FEATURES + 1
    )
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)
