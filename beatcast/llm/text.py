"""Utilities for tokenizing texts and processing them in size-bounded chunks of whole rows."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2**21
# Per-row overhead, so that chunks of empty texts are also bounded.
ROW_BYTES = 64


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def document_key() -> Column:
    """Return ``doc_id`` or, if it is null, a surrogate key of at least 2^62 hashed from the text."""
    return coalesce(
        col("doc_id"), shiftrightunsigned(xxhash64(sanitize_text()), 2) + 2**62
    )


def chunk_by_bytes(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of consecutive rows, each holding at most ``max_bytes`` excluding its first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // max_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def map_text_chunks(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF. ``func`` never receives nulls."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_by_bytes(texts)])

    return arrow_udf(process_batch, return_type)(sanitize_text(text))


class TokenizedTexts(NamedTuple):
    """The concatenated tokens of several texts, dictionary-encoded as indices into ``vocabulary``."""

    vocabulary: pa.Array
    tokens: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    tokens = encoded.indices.to_numpy()
    is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[tokens]
    lengths = np.bincount(
        parent_indices(word_lists.value_lengths().to_numpy())[is_nonempty],
        minlength=len(texts),
    )
    return TokenizedTexts(encoded.dictionary, tokens[is_nonempty], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in flattened lists of the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of flattened lists of the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)
