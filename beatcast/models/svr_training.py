"""Distributed minimisation of the regularised epsilon-insensitive loss.

Uses iteratively reweighted least squares (IRLS): each iteration minimises a weighted squared error that
is an upper bound on the loss and is tight at the current fit. District-specific weights are solved
within each task and stay in a DataFrame. Only the normal equations of the few shared weights are
aggregated by Spark and collected to the driver. All folds and hyperparameter settings share each pass.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from beatcast.models.blocks import Block, in_blocks
from beatcast.models.kernels import GaussianMap, Loadings, PolynomialMap
from beatcast.workspace import materialize

# Per-pass smoothing width around the loss's two non-differentiable points, as a fraction of a district's error scale.
# The last entry is reused until the relative change in every problem's objective is within TOLERANCE.
SMOOTHING = (1, 0.3, 0.1, 0.03, 0.01)
TOLERANCE = 1e-3
MAX_PASSES = 60
DISTRICTS_AT_ONCE = 32
STEPS_PER_PASS = 3
# Over-relaxation factor. Any value below 2 decreases the loss, and larger values converge faster.
STEP_LENGTH = 1.8
# Floor on a district's error scale, which keeps the IRLS weights finite for a perfect fit.
LEAST_ERROR = 0.05


class NotConvergedError(RuntimeError):
    """Raised when the objective has not converged within the maximum number of passes."""


@dataclass(frozen=True)
class Problem:
    """Specification of one model to fit. The last basis function is the constant term for the intercept."""

    features: PolynomialMap | GaussianMap
    c: float
    epsilon: float
    held_out: int

    @property
    def size(self) -> int:
        """The number of coefficients per district."""
        return self.features.size + 1

    def design(self, days: np.ndarray) -> np.ndarray:
        """Build the design matrix, with one row per entry of ``days`` and one column per coefficient."""
        unique_days, inverse = np.unique(days, return_inverse=True)
        return np.column_stack(
            [self.features.basis(unique_days), np.ones(len(unique_days))]
        )[inverse]

    def loadings(self, sizes: np.ndarray) -> Loadings:
        """Return the kernel's loadings, extended with a fully shared intercept."""
        shared, own = self.features.loadings(sizes)
        return Loadings(
            np.column_stack([shared, np.ones(len(sizes))]),
            np.column_stack([own, np.zeros(len(sizes))]),
        )


def train(
    packed_df: DataFrame, problems: Sequence[Problem]
) -> tuple[DataFrame, list[np.ndarray]]:
    """Fit all problems and return the packed series with per-district ``coefficients``, plus the shared weights.

    The series is materialised together with the coefficients after each pass to avoid a join per pass.
    """
    state_types = {"coefficients": "array<double>", "sums": "array<array<double>>"}
    state_df = packed_df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in state_types.items()}
    )
    shared, prev_objectives = None, None
    for iteration in range(MAX_PASSES):
        smoothing = SMOOTHING[min(iteration, len(SMOOTHING) - 1)]
        state_df = materialize(
            state_df.mapInArrow(
                partial(_run_training_pass, problems, shared, smoothing),
                state_df.schema,
            )
        )
        solutions, objectives = zip(
            *map(_solve_shared, problems, _aggregate_block_sums(state_df, problems))
        )
        objectives = np.add(
            objectives,
            [weights[:-1] @ weights[:-1] / 2 for weights in shared or solutions],
        )
        if smoothing == SMOOTHING[-1] and np.all(
            np.abs(objectives - prev_objectives) <= TOLERANCE * objectives
        ):
            return state_df.drop("sums"), shared
        shared, prev_objectives = (
            list(map(_step_toward_minimum, shared, solutions) if shared else solutions),
            objectives,
        )
    raise NotConvergedError(
        f"Support vector training did not settle within {MAX_PASSES} passes"
    )


def extract_coefficients(
    batch: pa.RecordBatch, problems: Sequence[Problem]
) -> list[np.ndarray]:
    """Return a coefficient matrix for each problem, with one row per district."""
    coefficients = batch["coefficients"].flatten().to_numpy().reshape(len(batch), -1)
    return np.split(
        coefficients,
        np.cumsum([problem.size for problem in problems[:-1]], dtype=int),
        axis=1,
    )


def _step_toward_minimum(current: np.ndarray, minimum: np.ndarray) -> np.ndarray:
    return current + STEP_LENGTH * (minimum - current)


def _aggregate_block_sums(
    state_df: DataFrame, problems: Sequence[Problem]
) -> list[np.ndarray]:
    """Sum each problem's shared normal equations and objective (the last element) across all blocks."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            )
        yield pa.record_batch({"problem": batch["problem"][:1], "sums": [total]})

    partial_sums_df = state_df.select(posexplode("sums").alias("problem", "sums"))
    totals = (
        partial_sums_df.groupBy("problem")
        .applyInArrow(sum_batches, partial_sums_df.schema)
        .toArrow()
        .sort_by("problem")
    )
    zero_sums = [
        np.zeros(problem.size * (problem.size + 1) + 1) for problem in problems
    ]
    return [total.values.to_numpy() for total in totals["sums"]] or zero_sums


def _solve_shared(problem: Problem, sums: np.ndarray) -> tuple[np.ndarray, float]:
    equations = sums[:-1].reshape(problem.size, -1)
    # The intercept is not regularised. Its tiny penalty only keeps the system non-singular on empty input.
    penalty = np.diag([*np.ones(problem.size - 1), 1e-12])
    return np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1]), sums[-1]


def _run_training_pass(
    problems: Sequence[Problem],
    shared: list[np.ndarray] | None,
    smoothing: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one training pass on a partition. Each block's first row stores its partial ``sums`` for every problem."""
    for batch in in_blocks(batches, DISTRICTS_AT_ONCE):
        block = Block.of(batch)
        prev_coefficients = extract_coefficients(batch, problems) if shared else None
        coefficients, sums = [], []
        for i, problem in enumerate(problems):
            fit = _BlockFit(
                problem, block.where(block.fitting(problem.held_out)), smoothing
            )
            coefficients.append(
                fit.refine(prev_coefficients[i], shared[i]) if shared else fit.start()
            )
            objective = fit.objective(coefficients[-1], shared[i]) if shared else np.inf
            sums.append(np.append(fit.shared_equations(coefficients[-1]), objective))
        sums_array = pa.array([sums, *[None] * (len(batch) - 1)], batch["sums"].type)
        coef_array = pa.array(list(np.hstack(coefficients)), batch["coefficients"].type)
        yield pa.record_batch(
            [batch["district"], batch["series"], coef_array, sums_array],
            names=batch.schema.names,
        )


class _BlockFit:
    """Fits one problem on one block. Per-district arguments and results are indexed by district on axis 0."""

    def __init__(self, problem: Problem, rows: Block, smoothing: float) -> None:
        self.problem = problem
        self.rows = rows
        self.smoothing = smoothing
        self.sizes = rows.sizes()
        self.shared, self.own = problem.loadings(self.sizes)
        self.design = problem.design(rows.day)
        self.spans = [
            slice(end - size, end) for size, end in zip(self.sizes, self.sizes.cumsum())
        ]

    def start(self) -> np.ndarray:
        """Return initial coefficients that predict each district's mean."""
        return np.outer(
            self._district_means(self.rows.n), np.eye(self.problem.size)[-1]
        )

    def refine(
        self, coefficients: np.ndarray, shared_weights: np.ndarray
    ) -> np.ndarray:
        """Update the district-specific weights while holding the shared weights fixed."""
        shared_term = self.shared * shared_weights
        for step in range(STEPS_PER_PASS):
            gram, moment = self._bound(coefficients)
            minimum = (
                shared_term
                + self._own_response(gram, moment - gram @ shared_term[..., None])[
                    ..., 0
                ]
            )
            # Skip over-relaxation on the first step to avoid overshooting the new shared weights.
            coefficients = (
                _step_toward_minimum(coefficients, minimum) if step else minimum
            )
        return coefficients

    def objective(self, coefficients: np.ndarray, shared_weights: np.ndarray) -> float:
        """Return the loss plus the district weights' L2 penalty. ``LEAST_ERROR`` keeps it non-zero for a perfect fit."""
        district_term = coefficients - self.shared * shared_weights
        district_weights = np.divide(
            district_term,
            self.own,
            out=np.zeros_like(district_term),
            where=self.own > 0,
        )
        errors = (
            np.maximum(np.abs(self._residuals(coefficients)) - self.problem.epsilon, 0)
            + LEAST_ERROR
        )
        return self.problem.c * errors.sum() + np.square(district_weights).sum() / 2

    def shared_equations(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the block's normal equations for the shared weights, with the district weights eliminated."""
        gram, moment = self._bound(coefficients)
        augmented = np.concatenate([gram * self.shared[:, None, :], moment], axis=2)
        return (
            self.shared[..., None]
            * (augmented - gram @ self._own_response(gram, augmented))
        ).sum(axis=0)

    def _bound(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the Gram matrices and moment vectors of the quadratic upper bound on the loss.

        Up to a constant, the loss is the mean distance to the two edges of the epsilon tube.
        """
        epsilon = self.problem.epsilon
        half_c = self.problem.c / 2
        residual = self._residuals(coefficients)
        width = np.repeat(
            self.smoothing * (self._district_means(np.abs(residual)) + LEAST_ERROR),
            self.sizes,
        )
        lower_weight = half_c / np.maximum(np.abs(residual - epsilon), width)
        upper_weight = half_c / np.maximum(np.abs(residual + epsilon), width)
        sqrt_weight = np.sqrt(lower_weight + upper_weight)[:, None]
        weighted_target = (
            lower_weight * (self.rows.n - epsilon)
            + upper_weight * (self.rows.n + epsilon)
        )[:, None]
        gram = [
            rows.T @ rows
            for rows in (self.design[span] * sqrt_weight[span] for span in self.spans)
        ]
        return np.array(gram), np.array(
            [self.design[span].T @ weighted_target[span] for span in self.spans]
        )

    def _residuals(self, coefficients: np.ndarray) -> np.ndarray:
        return self.rows.n - np.concatenate(
            [self.design[span] @ coef for span, coef in zip(self.spans, coefficients)]
        )

    def _district_means(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows.owner, values, len(self.sizes)) / np.maximum(
            self.sizes, 1
        )

    def _own_response(self, gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
        """Solve for the district weights given ``moments`` and return their contribution to the coefficients."""
        loadings = self.own[..., None]
        return loadings * np.linalg.solve(
            loadings * gram * self.own[:, None, :] + np.eye(self.problem.size),
            loadings * moments,
        )
