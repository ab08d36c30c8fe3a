"""Reference k-NN, decision tree and SVR implementations on dense feature matrices, used to verify the Spark models."""

import numpy as np
import pandas as pd


def features(rows: pd.DataFrame, use_year: bool = True) -> pd.DataFrame:
    """Build a feature matrix of one-hot encoded districts followed by date parts."""
    date_parts = ("year", "month", "day") if use_year else ("month", "day")
    district_features = {
        f"district={name}": rows.district == name for name in sorted(set(rows.district))
    }
    date_features = {
        part: [getattr(day, part) for day in rows.day] for part in date_parts
    }
    return pd.DataFrame(district_features | date_features).astype(float)


def standardized(matrix: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
    """Standardize all rows using the mean and population standard deviation of the training rows."""
    std = matrix[train_mask].std(axis=0)
    return (matrix - matrix[train_mask].mean(axis=0)) / np.where(std > 1e-12, std, 1)


def neighbors(
    queries: np.ndarray, train_rows: np.ndarray, k: int, p: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's k nearest neighbor indices and distances. Ties at six decimals are broken by row order."""
    distances = np.array(
        [np.linalg.norm(train_rows - query, ord=p, axis=1) for query in queries]
    )
    indices = np.argsort(distances.round(6), axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def predict_knn(labels: np.ndarray, distances: np.ndarray, weights: str) -> np.ndarray:
    """Return the uniform or inverse-distance weighted mean of each row of neighbor labels."""
    if weights == "uniform":
        return labels.mean(axis=1)
    is_exact = distances < 1e-12
    neighbor_weights = np.where(
        is_exact.any(axis=1, keepdims=True),
        is_exact,
        1 / np.where(is_exact, 1, distances),
    )
    return np.average(labels, axis=1, weights=neighbor_weights)


def grow_tree(
    matrix: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_split: int = 2,
    node: int = 1,
) -> dict:
    """Fit a regression tree and return ``(n_rows, mean, feature, threshold)`` keyed by node ID.

    The children of node ``i`` are ``2i`` and ``2i + 1``.
    """
    splits = []
    if max_depth and len(labels) >= min_split and np.ptp(labels):
        for feature in np.flatnonzero(np.ptp(matrix, axis=0)):
            values = np.unique(matrix[:, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                left = labels[matrix[:, feature] < threshold]
                right = labels[matrix[:, feature] > threshold]
                splits.append(
                    (
                        len(left) * len(right) * (left.mean() - right.mean()) ** 2,
                        feature,
                        threshold,
                    )
                )
    if not splits:
        return {node: (len(labels), labels.mean(), None, None)}
    best_gain = max(splits)[0]
    _, feature, threshold = next(
        split for split in splits if split[0] >= best_gain * (1 - 1e-9)
    )
    nodes = {node: (len(labels), labels.mean(), feature, threshold)}
    for child, mask in enumerate(
        [matrix[:, feature] < threshold, matrix[:, feature] > threshold], 2 * node
    ):
        nodes |= grow_tree(matrix[mask], labels[mask], max_depth - 1, min_split, child)
    return nodes


def predict_tree(nodes: dict, matrix: np.ndarray) -> np.ndarray:
    """Predict the leaf mean for each row. Only values strictly below a threshold go to the left child."""

    def predict_row(row: np.ndarray, node: int = 1) -> float:
        _, mean, feature, threshold = nodes[node]
        return (
            mean
            if feature is None
            else predict_row(row, 2 * node + int(row[feature] >= threshold))
        )

    return np.array([predict_row(row) for row in matrix])


def kernel_matrix(
    rows: np.ndarray,
    train_rows: np.ndarray,
    kernel: str,
    coef0: float = 3,
    degree: int = 3,
    count_all: bool = False,
) -> np.ndarray:
    """Compute the pairwise polynomial or RBF kernel between ``rows`` and ``train_rows``.

    Gamma is ``1 / n_features``, excluding features that are constant in ``train_rows`` unless ``count_all`` is set.
    """
    gamma = 1 / (
        train_rows.shape[1]
        if count_all
        else np.count_nonzero(np.ptp(train_rows, axis=0))
    )
    dot_products = rows @ train_rows.T
    if kernel == "poly":
        return (gamma * dot_products + coef0) ** degree
    return np.exp(
        -gamma
        * (
            (rows**2).sum(axis=1)[:, None]
            + (train_rows**2).sum(axis=1)
            - 2 * dot_products
        )
    )


def fit_predict_svr(
    kernel: np.ndarray, train_mask: np.ndarray, labels: np.ndarray, c: float = 100
) -> np.ndarray:
    """Fit an exact SVR (epsilon 0.1) by the alternating direction method of multipliers (ADMM) and predict all rows.

    ``kernel`` has shape ``(n_samples, n_train_samples)``. Stops at a relative duality gap of 0.1%.
    """
    gram = kernel[train_mask]
    target = labels[train_mask]
    epsilon = 0.1
    rho = c
    ones = np.ones((len(target), 1))
    kkt_inverse = np.linalg.inv(
        np.block([[gram + np.eye(len(target)) / rho, ones], [ones.T, 0]])
    )[:, :-1]
    residual, multiplier = np.zeros((2, len(target)))
    for _ in range(20_000):
        solution = kkt_inverse @ (target - residual + multiplier)
        weights, intercept = solution[:-1], solution[-1]
        error = residual - multiplier + weights / rho
        prox_input = error + multiplier
        residual = prox_input - np.sign(prox_input) * np.clip(
            np.abs(prox_input) - epsilon, 0, c / rho
        )
        multiplier = prox_input - residual
        regularizer = weights @ (target - error - intercept) / 2
        primal = regularizer + c * np.maximum(np.abs(error) - epsilon, 0).sum()
        dual_scale = min(c / np.abs(weights).max(), 1)
        dual = (
            dual_scale * (weights @ target - epsilon * np.abs(weights).sum())
            - dual_scale**2 * regularizer
        )
        if primal - dual <= 1e-3 * primal:
            return kernel @ weights + intercept
    raise AssertionError("The exact solver did not converge")
