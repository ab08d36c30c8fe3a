"""Compact binary encoding of unsigned integer arrays, so a single row can carry many values through a shuffle.

A header byte stores the integer width and whether the payload is compressed. As a corpus grows, each block is split
into more and shorter parts. Short parts do not benefit from compression, so they are stored uncompressed and are
encoded and decoded with vectorized operations instead of one at a time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

MIN_COMPRESS_LENGTH = 64
UNCOMPRESSED_FLAG = 128


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast the values to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def pack(values: np.ndarray) -> bytes:
    """Split unsigned integers into byte planes and compress them, so unused high bytes take almost no space."""
    values = np.ascontiguousarray(downcast_unsigned(values))
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return bytes([values.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into an int64 array."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return planes.T.copy().view(f"u{packed[0]}").ravel().astype(np.int64)


def pack_parts(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split the values into parts of the given lengths and pack each part."""
    is_long = lengths >= MIN_COMPRESS_LENGTH
    ends = np.cumsum(lengths)
    long_ranges = zip((ends - lengths)[is_long], ends[is_long])
    compressed = pa.array(
        [pack(values[start:end]) for start, end in long_ranges], pa.binary()
    )
    if is_long.all():
        return compressed
    short_values = downcast_unsigned(values[(~is_long).repeat(lengths)])
    offsets = np.append(
        0, np.cumsum(lengths * ~is_long) * short_values.itemsize
    ).astype(np.int32)
    payloads = pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(short_values)],
    )
    uncompressed = pc.binary_join_element_wise(
        bytes([UNCOMPRESSED_FLAG + short_values.itemsize]), payloads, b""
    )
    return pc.replace_with_mask(uncompressed, is_long, compressed)


def unpack_parts(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of packed parts and each part's length. Parts may come from different arrays."""
    headers = _view_data_buffer(pc.binary_slice(parts, 0, 1), "u1")
    is_long = headers < UNCOMPRESSED_FLAG
    long_parts = [unpack(packed) for packed in parts.filter(is_long).to_pylist()]
    lengths = (pc.binary_length(parts).to_numpy() - 1) // (headers % UNCOMPRESSED_FLAG)
    lengths[is_long] = [len(part) for part in long_parts]
    long_values = np.concatenate([np.zeros(0, np.int64), *long_parts])
    if is_long.all():
        return long_values, lengths
    values = np.empty(lengths.sum(), np.int64)
    value_headers = headers.repeat(lengths)
    values[value_headers < UNCOMPRESSED_FLAG] = long_values
    for header in np.unique(headers[~is_long]):
        payloads = pc.binary_slice(
            parts.filter(headers == header), 1, 8 * MIN_COMPRESS_LENGTH
        )
        values[value_headers == header] = _view_data_buffer(
            payloads, f"u{header - UNCOMPRESSED_FLAG}"
        )
    return values, lengths


def delta_encode(keys: np.ndarray) -> np.ndarray:
    """Encode ascending keys as consecutive differences, which compress better."""
    return np.diff(keys, prepend=np.uint64(0))


def delta_decode(deltas: np.ndarray) -> np.ndarray:
    """Reconstruct the keys from the output of ``delta_encode``."""
    return np.cumsum(deltas.view(np.uint64))


def pack_keys(keys: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ascending keys into parts of the given positive lengths, and pack each as its first key plus deltas."""
    deltas = delta_encode(keys)
    starts = np.cumsum(lengths) - lengths
    deltas[starts] = keys[starts]
    return pack_parts(deltas, lengths)


def unpack_keys(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_keys`` into the concatenated keys and each part's length."""
    deltas, lengths = unpack_parts(parts)
    starts = np.cumsum(lengths) - lengths
    # A part's deltas sum to its last key. Subtract it from the next part's first delta (mod 2^64) to decode in one pass.
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    return delta_decode(deltas), lengths


def _view_data_buffer(binary_array: pa.Array, dtype: str) -> np.ndarray:
    """View the array's data buffer as integers. The array must not be a slice of another array."""
    n_bytes = pc.sum(pc.binary_length(binary_array), min_count=0).as_py()
    return np.frombuffer(
        binary_array.buffers()[2], dtype, n_bytes // np.dtype(dtype).itemsize
    )
