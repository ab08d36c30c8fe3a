"""Document fingerprinting using a homomorphic multiset hash (Bellare and Micciancio, 1997).

Each paragraph (non-blank line) is hashed to a wide vector of 16-bit integers. A fingerprint is the Base64-encoded
sum of these vectors modulo 2^32. It depends on how often each paragraph occurs but not on their order, and can be
updated incrementally without reading the rest of the text.

The default width protects against accidental collisions. Use at least 1024 lanes for adversarial input.
"""

import base64
import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from beatcast.llm.text import map_text_chunks

LANES = 128


def fingerprint(text: Column | str = "text", lanes: int = LANES) -> Column:
    """Compute the fingerprint of a text. Null and blank texts map to the zero vector."""

    def hash_document(document: str) -> str:
        vector = np.zeros(lanes, np.int64)
        for paragraph, count in Counter(
            filter(bytes.strip, document.encode().splitlines())
        ).items():
            vector += np.frombuffer(
                hashlib.shake_128(paragraph).digest(2 * lanes), "<i2"
            ) * np.int64(count)
        return _encode_vector(vector)

    return map_text_chunks(
        text,
        lambda texts: pa.array(map(hash_document, texts.to_pylist()), pa.string()),
        "string",
    )


def update(
    current_fingerprint: Column,
    inserted_text: Column,
    deleted_text: Column,
    lanes: int = LANES,
) -> Column:
    """Update a fingerprint by adding the paragraphs in ``inserted_text`` and removing those in ``deleted_text``.

    A null text is a no-op, and a null fingerprint stays null.
    """

    @arrow_udf("string")
    def apply_delta(
        current: pa.Array, inserted: pa.Array, deleted: pa.Array
    ) -> pa.Array:
        rows = zip(current.to_pylist(), inserted.to_pylist(), deleted.to_pylist())
        return pa.array(
            [
                a
                and _encode_vector(
                    _decode_vector(a) + _decode_vector(b) - _decode_vector(c)
                )
                for a, b, c in rows
            ],
            pa.string(),
        )

    return apply_delta(
        current_fingerprint,
        fingerprint(inserted_text, lanes),
        fingerprint(deleted_text, lanes),
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs that two texts share, using only their fingerprints.

    Lanes are twice as wide as the values added to them, so a fingerprint is also a random projection of the paragraph
    counts. The result is the Tanimoto coefficient of the two projections, clipped at 0, with a standard error of about
    ``0.6 / sqrt(lanes)``. It is exactly 1 for equal fingerprints and null if either input is null.
    """

    def tanimoto(left_hash: str | None, right_hash: str | None) -> float | None:
        if left_hash is None or right_hash is None:
            return None
        if left_hash == right_hash:
            return 1.0
        a = _decode_vector(left_hash).astype(float)
        b = _decode_vector(right_hash).astype(float)
        return max(a @ b / (a @ a + b @ b - a @ b), 0.0)

    @arrow_udf("double")
    def compare(left_hashes: pa.Array, right_hashes: pa.Array) -> pa.Array:
        return pa.array(
            map(tanimoto, left_hashes.to_pylist(), right_hashes.to_pylist()),
            pa.float64(),
        )

    return compare(left, right)


def _encode_vector(vector: np.ndarray) -> str:
    return base64.b64encode(vector.astype("<i4").tobytes()).decode()


def _decode_vector(encoded: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(encoded), "<i4")
