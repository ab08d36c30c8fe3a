"""Low-dimensional feature maps for the polynomial and Gaussian kernels on standardised district-days.

The one-hot vectors of two districts differ in only two positions. Both kernels therefore take the form

    K((a, u), (b, v)) = sum over m of  basis_m(u) basis_m(v) (shared_m(a) shared_m(b) + [a = b] own_m(a)^2)

for districts ``a``, ``b`` and dates ``u``, ``v``, with a few dozen calendar basis functions ``basis_m``. A model
then consists of one set of weights shared by all districts plus a small set per district, and the kernel matrix
is never materialised.
"""

from dataclasses import dataclass
from itertools import product
from math import comb, factorial, prod
from typing import NamedTuple

import numpy as np

from beatcast.models.scaling import Scaling, calendar_matrix

LANDMARKS_PER_PART = 8


class Loadings(NamedTuple):
    """Loadings on the shared and district-specific weights, with one row per district and one column per basis function."""

    shared: np.ndarray
    own: np.ndarray


@dataclass(frozen=True)
class PolynomialMap:
    """Feature map for the kernel ``(gamma * dot product + coef0) ** degree``, using monomials of the calendar features."""

    scaling: Scaling
    gamma: float
    coef0: float
    degree: int
    exponents: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(
        cls, scaling: Scaling, gamma: float, coef0: float, degree: int
    ) -> "PolynomialMap":
        """Build the feature map from all monomials up to ``degree``."""
        exponents = np.array(
            [
                powers
                for powers in product(range(degree + 1), repeat=3)
                if sum(powers) <= degree
            ]
        )
        total_degrees = exponents.sum(axis=1)
        multinomial_coefs = [
            comb(degree, sum(row)) * factorial(sum(row)) / prod(map(factorial, row))
            for row in exponents
        ]
        return cls(
            scaling,
            gamma,
            coef0,
            degree,
            exponents,
            np.sqrt(multinomial_coefs * gamma**total_degrees),
        )

    @property
    def size(self) -> int:
        """The number of basis functions."""
        return len(self.factors)

    def basis(self, days: np.ndarray) -> np.ndarray:
        """Return the basis matrix, with one row per day and one column per basis function."""
        features = self.scaling.standardize(calendar_matrix(days))
        powers = (
            np.vander(feature, self.degree + 1, increasing=True)
            for feature in features.T
        )
        return self.factors * prod(
            vandermonde[:, exponent]
            for vandermonde, exponent in zip(powers, self.exponents.T)
        )

    def loadings(self, row_counts: np.ndarray) -> Loadings:
        """Compute the loadings for districts with the given training row counts.

        For two different districts, the one-hot features and ``coef0`` contribute ``_half(a) + _half(b)``. This sum is
        approximated by a product, which is exact if either district has the minimum row count and otherwise has an
        error proportional to the product of two small differences.
        """
        half_term = self._half(row_counts)
        reference_term = self._half(
            self.scaling.sizes.min(keepdims=True, initial=self.scaling.n_rows)
        )
        cross_district = (half_term + reference_term) / np.sqrt(2 * reference_term)
        within_district = (
            2 * half_term
            + self.gamma / self.scaling.indicator_deviation(row_counts) ** 2
        )
        remaining_degree = self.degree - self.exponents.sum(axis=1)
        shared = cross_district[:, None] ** remaining_degree
        return Loadings(
            shared,
            np.sqrt(
                np.maximum(within_district[:, None] ** remaining_degree - shared**2, 0)
            ),
        )

    def _half(self, row_counts: np.ndarray) -> np.ndarray:
        overlap = (
            row_counts
            / max(self.scaling.n_rows, 1)
            / self.scaling.indicator_deviation(row_counts) ** 2
        )
        return self.coef0 / 2 + self.gamma * (self.scaling.unset_length / 2 - overlap)


@dataclass(frozen=True)
class GaussianMap:
    """Feature map for the Gaussian (RBF) kernel ``exp(-gamma * squared distance)``.

    The district factor is exact. The calendar factor is approximated with eigenfunctions on a grid of landmark
    dates (the Nystrom method; Williams and Seeger, NIPS 2000).
    """

    scaling: Scaling
    gamma: float
    landmarks: np.ndarray
    projection: np.ndarray

    @classmethod
    def of(cls, scaling: Scaling, gamma: float) -> "GaussianMap":
        """Build the feature map from all eigenfunctions with numerically nonzero eigenvalues."""
        grid_coords = np.linspace(
            scaling.lowest, scaling.highest, LANDMARKS_PER_PART
        ).round()
        landmarks = scaling.standardize(
            np.array(list(product(*map(np.unique, grid_coords.T))))
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            _gaussian_kernel(landmarks, landmarks, gamma)
        )
        is_nonzero = (
            eigenvalues >= eigenvalues[-1] * len(eigenvalues) * np.finfo(float).eps
        )
        return cls(
            scaling,
            gamma,
            landmarks,
            eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]),
        )

    @property
    def size(self) -> int:
        """The number of basis functions."""
        return self.projection.shape[1]

    def basis(self, days: np.ndarray) -> np.ndarray:
        """Return the basis matrix, with one row per day and one column per basis function."""
        features = self.scaling.standardize(calendar_matrix(days))
        return _gaussian_kernel(features, self.landmarks, self.gamma) @ self.projection

    def loadings(self, row_counts: np.ndarray) -> Loadings:
        """Compute the loadings for districts with the given training row counts."""
        cross_district = np.exp(
            -self.gamma / self.scaling.indicator_deviation(row_counts) ** 2
        )
        shared = np.repeat(cross_district[:, None], self.size, axis=1)
        return Loadings(shared, np.sqrt(1 - shared**2))


def _gaussian_kernel(x: np.ndarray, y: np.ndarray, gamma: float) -> np.ndarray:
    squared_distances = (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T
    return np.exp(-gamma * squared_distances)
