"""Support vector regression on standardised district indicators, year, month and day of month.

Kernels are represented as low-dimensional feature maps (see ``kernels``), and the loss is minimised until
convergence (see ``svr_training``).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, unix_date

from beatcast.functions.calendar import CALENDAR_PART_NAMES
from beatcast.models.base import CountModel, GridEvaluation, TunableRegressor
from beatcast.models.blocks import Block, TrainingSet, in_blocks
from beatcast.models.errors import ERROR_SUMS_SCHEMA, ErrorSums
from beatcast.models.kernels import GaussianMap, PolynomialMap
from beatcast.models.splits import TEST_FOLD, get_fit_ids
from beatcast.models.svr_training import (
    DISTRICTS_AT_ONCE,
    Problem,
    extract_coefficients,
    train,
)

KERNELS = ("poly", "rbf")


@dataclass(eq=False)
class SvrModel(CountModel):
    """Fitted SVR model with its scaling and weights. Adds ``estimate``; unseen districts use only shared weights."""

    problem: Problem
    coefficients: DataFrame
    shared_weights: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        problem = self.problem
        fallback_coefs = problem.loadings(np.zeros(1)).shared * self.shared_weights

        @arrow_udf("double")
        def estimate(district_coefs: pa.Array, day: pa.Array) -> pa.Array:
            coefs = np.repeat(fallback_coefs, len(day), axis=0)
            coefs[np.asarray(district_coefs.is_valid())] = (
                district_coefs.flatten().to_numpy().reshape(-1, problem.size)
            )
            return pa.array(
                np.vecdot(coefs, problem.design(day.fill_null(0))),
                mask=np.asarray(day.is_null()),
            )

        joined_df = dataset.join(self.coefficients, "district", "left")
        return joined_df.select(
            *dataset.columns,
            estimate("coefficients", unix_date("day")).alias("estimate"),
        )


@dataclass(eq=False)
class SvrRegressor(TunableRegressor):
    """Minimises half the squared weight norm plus ``c`` times the epsilon-insensitive loss, with an intercept.

    ``gamma`` is the reciprocal of the number of non-constant features (``scale``) or of all features (``auto``).
    ``coef0`` and ``degree`` only affect the polynomial kernel.
    """

    kernel: str = "rbf"
    c: float = 100
    coef0: float = 3
    degree: int = 3
    epsilon: float = 0.1
    gamma: str = "scale"

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.kernel not in KERNELS or self.gamma not in ("scale", "auto"):
            raise ValueError(
                f"kernel must be one of {KERNELS}, and gamma 'scale' or 'auto'"
            )
        if self.c <= 0 or self.epsilon < 0 or self.degree < 1 or self.coef0 <= 1:
            raise ValueError(
                "c and degree must be positive, epsilon not negative, and coef0 above 1"
            )

    def fit_packed(self, training: TrainingSet) -> SvrModel:
        return self.try_out(training, [self], folds=(), refit=True).refit(0)

    @classmethod
    def try_out(
        cls,
        training: TrainingSet,
        candidates: Sequence[Self],
        folds: Sequence[int],
        refit: bool,
    ) -> GridEvaluation:
        """Evaluate candidates, deduplicating those that differ only in hyperparameters their kernel ignores."""
        ids_by_params: dict[tuple, list[int]] = {}
        for candidate_id, candidate in enumerate(candidates):
            ids_by_params.setdefault(candidate._effective_settings(), []).append(
                candidate_id
            )
        candidate_groups, fit_ids = zip(
            *product(ids_by_params.values(), get_fit_ids(folds, refit))
        )
        problems = [
            candidates[group[0]]._problem(training, fit_id)
            for group, fit_id in zip(candidate_groups, fit_ids)
        ]
        fitted_df, shared_weights = train(training.packed, problems)

        def build_model(candidate_id: int) -> SvrModel:
            idx = next(
                i
                for i, fit_id in enumerate(fit_ids)
                if fit_id == TEST_FOLD and candidate_id in candidate_groups[i]
            )
            coef_slice = F.slice(
                "coefficients",
                1 + sum(problem.size for problem in problems[:idx]),
                problems[idx].size,
            )
            coefs_df = fitted_df.select("district", coef_slice.alias("coefficients"))
            return SvrModel(
                training.districts(), problems[idx], coefs_df, shared_weights[idx]
            )

        return GridEvaluation(
            fitted_df.mapInArrow(
                partial(_score_partition, problems, candidate_groups, folds),
                ERROR_SUMS_SCHEMA,
            ),
            build_model,
        )

    def _effective_settings(self) -> tuple:
        poly_params = (self.coef0, self.degree) if self.kernel == "poly" else ()
        return self.kernel, self.c, self.epsilon, self.gamma, *poly_params

    def _problem(self, training: TrainingSet, held_out: int) -> Problem:
        scaling = training.scalings[held_out]
        gamma = 1 / max(
            (
                scaling.n_varying
                if self.gamma == "scale"
                else training.n_districts + len(CALENDAR_PART_NAMES)
            ),
            1,
        )
        if self.kernel == "poly":
            feature_map = PolynomialMap.of(scaling, gamma, self.coef0, self.degree)
        else:
            feature_map = GaussianMap.of(scaling, gamma)
        return Problem(feature_map, self.c, self.epsilon, held_out)


def _score_partition(
    problems: Sequence[Problem],
    candidates: Sequence[list[int]],
    folds: Sequence[int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's error sums, recording each problem's errors for every candidate ID that shares it."""
    n_candidates = 1 + max(map(max, candidates))
    for batch in in_blocks(batches, DISTRICTS_AT_ONCE):
        block = Block.of(batch)
        coefs_by_problem = extract_coefficients(batch, problems)
        for held_out in folds:
            eval_rows = block.where(block.scored(held_out))
            error_sums = ErrorSums(n_candidates, held_out)
            for problem, candidate_ids, coefs in zip(
                problems, candidates, coefs_by_problem
            ):
                if problem.held_out == held_out:
                    error_sums.add(
                        candidate_ids,
                        np.vecdot(
                            coefs[eval_rows.owner], problem.design(eval_rows.day)
                        )[:, None],
                        eval_rows,
                    )
            yield error_sums.to_batch()
