"""Gibbs sampling steps for the seating arrangement of a two-level Chinese restaurant franchise.

Prediction depends only on the table count per dish, so that count is sampled with the customer assignments
marginalized out. Dishes are conditionally independent given a restaurant's auxiliary gamma variable and its parent
distribution: the probability of ``t`` tables for ``c`` customers is proportional to ``S(c, t) * rate^t``, where ``S``
is the generalised Stirling number. All dishes in all restaurants can therefore be resampled in parallel across executors.
"""

from itertools import pairwise

import numpy as np

from beatcast.llm.hashing import gamma, sample_inverse_gaussian, normal, salted, uniform

# This discount allows sampling the root distribution directly: the mass of unoccupied tables is inverse Gaussian.
ROOT_DISCOUNT = 0.5
# Stirling numbers are tabulated up to this customer count; above it, the saddle-point approximation is sufficient.
STIRLING_TABLE_SIZE = 256
MAX_CELLS_PER_CHUNK = 2**18


def log_stirling(
    discount: float, max_customers: int = STIRLING_TABLE_SIZE
) -> np.ndarray:
    """Compute the log generalised Stirling numbers, indexed by customer count and table count."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = log_s[1, 1] = 0.0
    for n in range(1, max_customers):
        existing_table_term = log_s[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_s[n + 1, 1 : n + 2] = np.logaddexp(
            log_s[n, : n + 1], np.append(existing_table_term, -np.inf)
        )
    return log_s


def sample_table_counts(
    keys: np.ndarray, customers: np.ndarray, rate: np.ndarray, discount: float
) -> np.ndarray:
    """Sample each dish's table count given its customer count and new-table rate."""
    max_width = min(
        1 << int(customers.max(initial=1)).bit_length(), STIRLING_TABLE_SIZE
    )
    tables = np.minimum(customers, 1)
    log_s = log_stirling(discount, max_width)
    log_rate = np.log(np.maximum(rate, 1e-100))
    for width in 2 ** np.arange(1, max_width.bit_length()):
        dish_idx = np.flatnonzero((customers > width // 2) & (customers <= width))
        for chunk in _chunk_dishes(dish_idx, width):
            log_weights = log_s.T[1 : width + 1].take(customers[chunk], axis=1)
            log_weights += np.outer(np.arange(width), log_rate[chunk])
            tables[chunk] += _sample_categorical(keys[chunk], log_weights)
    high_count_idx = np.flatnonzero(customers > STIRLING_TABLE_SIZE)
    for chunk in _chunk_dishes(high_count_idx, STIRLING_TABLE_SIZE):
        tables[chunk] += _sample_extra_tables(
            keys[chunk], customers[chunk] - 1, log_rate[chunk], discount
        )
    return tables


def sample_new_table_rates(
    keys: np.ndarray, tables: np.ndarray, strength: float, discount: float
) -> np.ndarray:
    """Sample each restaurant's gamma variable, scaled so multiplying by the parent probability gives a dish's rate."""
    return discount * gamma(salted(keys, "openness"), strength / discount + tables)


def sample_root_mass(
    keys: np.ndarray, customers: np.ndarray, tables: np.ndarray, rate: float
) -> np.ndarray:
    """Sample each dish's unnormalized root probability: the total mass of its occupied and unoccupied tables."""
    mass = sample_inverse_gaussian(salted(keys, "unopened"), rate, 2 * rate**2)
    observed = customers > 0
    mass[observed] += gamma(
        salted(keys[observed], "opened"),
        customers[observed] - ROOT_DISCOUNT * tables[observed],
    )
    return mass


def _chunk_dishes(dish_idx: np.ndarray, width: int) -> list[np.ndarray]:
    chunk_size = MAX_CELLS_PER_CHUNK // width
    return [
        dish_idx[start : start + chunk_size]
        for start in range(0, len(dish_idx), chunk_size)
    ]


def _sample_categorical(keys: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Sample a row index from each column's log weights. Most columns are short, so operations are vectorized by row."""
    log_weights -= log_weights.max(axis=0)
    cumulative = np.exp(np.maximum(log_weights, -60.0, dtype=np.float32))
    for previous_row, row in pairwise(cumulative):
        row += previous_row
    return (cumulative < uniform(keys).astype(np.float32) * cumulative[-1]).sum(axis=0)


def _sample_extra_tables(
    keys: np.ndarray, extra_customers: np.ndarray, log_rate: np.ndarray, discount: float
) -> np.ndarray:
    """Sample a high-count dish's tables beyond the first, from a binomial with the saddle-point mean and variance."""
    target = np.log(extra_customers) - log_rate
    log_odds = target.copy()
    for _ in range(20):
        log_odds -= (log_odds - discount * np.logaddexp(0, log_odds) - target) / (
            1 - discount * np.exp(-np.logaddexp(0, -log_odds))
        )
    log_complement = -np.logaddexp(0, log_odds)
    mean = -np.expm1(discount * log_complement) * np.exp(log_rate) / discount
    complement = np.exp(log_complement)
    success_prob = np.minimum(
        extra_customers * complement / (1 - discount + discount * complement) / mean,
        1 - 1e-12,
    )
    counts = np.arange(STIRLING_TABLE_SIZE)
    pmf_ratios = np.maximum(
        mean[:, None] - np.outer(success_prob, counts), 1e-300
    ) / np.outer(1 - success_prob, counts + 1)
    binomial_draws = _sample_categorical(
        keys, np.pad(np.log(pmf_ratios).cumsum(axis=1), ((0, 0), (1, 0))).T
    )
    normal_draws = np.rint(mean + np.sqrt(mean * (1 - success_prob)) * normal(keys))
    return np.clip(
        np.where(mean < STIRLING_TABLE_SIZE / 2, binomial_draws, normal_draws),
        0,
        extra_customers,
    ).astype(np.int64)
