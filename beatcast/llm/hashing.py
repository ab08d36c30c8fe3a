"""Hashing, grouping and deterministic random sampling with 64-bit keys.

Each sample's randomness comes only from its key, so results are reproducible across tasks, retries and partitionings.
"""

import numpy as np
import pyarrow as pa
import xxhash

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to a 64-bit key."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def mix(keys: np.ndarray) -> np.ndarray:
    """Mix the bits of each key with the bijective SplitMix64 finalizer."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def salted(keys: np.ndarray, *salt: int | str) -> np.ndarray:
    """Derive new keys that are independent of those derived with any other salt."""
    return mix(keys ^ np.uint64(xxhash.xxh3_64_intdigest(repr(salt).encode())))


def stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices, preserving the order of ties. Optimized for hashes.

    Sorting values is vectorized but argsort is not, so the index is packed into each key's low bits.
    A second sort is needed only if some keys differ in those bits alone.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.min_scalar_type(index_mask))
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] >= sorted_keys[:-1]).all():
        return sorted_keys, order
    fallback_order = np.argsort(sorted_keys, kind="stable")
    return sorted_keys[fallback_order], order[fallback_order]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-occurrence indices of the sorted distinct keys and the inverse indices, as in ``np.unique``."""
    sorted_keys, order = stable_sort(keys)
    starts = run_starts(sorted_keys)
    inverse_idx = np.empty(len(keys), np.int32)
    inverse_idx[order] = np.cumsum(starts, dtype=np.int32)
    inverse_idx -= 1
    return order.compress(starts), inverse_idx


def uniform(keys: np.ndarray) -> np.ndarray:
    """Sample uniformly from the open interval (0, 1)."""
    return ((keys >> 12) + 0.5) / 2.0**52


def normal(keys: np.ndarray) -> np.ndarray:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    return np.sqrt(-2 * np.log(uniform(keys))) * np.cos(
        2 * np.pi * uniform(salted(keys, "angle"))
    )


def gamma(keys: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """Sample from a unit-scale gamma distribution using rejection sampling (Marsaglia and Tsang, 2000)."""
    samples = np.empty(len(keys))
    pending, attempt = np.arange(len(keys)), 0
    while len(pending):
        shifted_shape = shape[pending] + 2 / 3
        z = normal(salted(keys[pending], "step", attempt))
        proposal = np.maximum(1 + z / np.sqrt(9 * shifted_shape), 1e-100) ** 3
        log_accept_prob = z**2 / 2 + shifted_shape * (1 - proposal + np.log(proposal))
        samples[pending] = shifted_shape * proposal
        pending = pending[
            np.log(uniform(salted(keys[pending], "accept", attempt))) >= log_accept_prob
        ]
        attempt += 1
    return samples * uniform(salted(keys, "shrink")) ** (1 / shape)


def sample_inverse_gaussian(keys: np.ndarray, mean: float, shape: float) -> np.ndarray:
    """Sample from an inverse Gaussian distribution (Michael, Schucany and Haas, 1976)."""
    scaled_chi2 = mean * normal(keys) ** 2 / (2 * shape)
    factor = 1 + scaled_chi2 + np.sqrt(scaled_chi2 * (scaled_chi2 + 2))
    return mean * np.where(
        uniform(salted(keys, "root")) * (1 + factor) <= factor, 1 / factor, factor
    )
