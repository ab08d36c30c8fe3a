"""Grid search with cross-validation.

Unlike ``CrossValidator``, this reports MAE and MSE on both training and validation rows, and lets a model
family reuse computation across candidates and folds.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count_if,
    forall,
    inline,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    when,
)

from beatcast.models.base import CountModel, TunableRegressor
from beatcast.models.blocks import TrainingSet
from beatcast.models.errors import SCORE_DECIMALS, fold_scores
from beatcast.models.splits import TEST_FOLD
from beatcast.operators.ranking import place, top_rows
from beatcast.workspace import materialize

METRICS = ("train_mae", "valid_mae", "train_mse", "valid_mse")

# Model selection compares errors at this precision. Ties go to the lowest candidate ID.
SELECTION_DECIMALS = 6


class NoTrainingRowsError(ValueError):
    """Raised when a series has too few training rows for a validation split."""


@dataclass(frozen=True)
class ParamGrid:
    """A base regressor and its hyperparameter combinations. A candidate's ID is its index in ``settings``."""

    base: TunableRegressor
    settings: Sequence[dict]

    def candidates(self) -> list[TunableRegressor]:
        """Return one regressor per entry of ``settings``."""
        return [replace(self.base, **params) for params in self.settings]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``candidate``, with its hyperparameters as columns and as JSON in ``params``."""
        rows = [
            {"candidate": idx, **params, "params": json.dumps(params)}
            for idx, params in enumerate(self.settings)
        ]
        df = spark.createDataFrame(pa.Table.from_pylist(rows))
        return df.withColumns(
            {
                name: col(name).cast("int")
                for name, dtype in df.dtypes
                if dtype == "bigint"
            }
        )


def build_param_grid(base: TunableRegressor, **param_values: Iterable) -> ParamGrid:
    """Build the Cartesian product of the given values; the last parameter varies fastest."""
    return ParamGrid(
        base,
        [dict(zip(param_values, values)) for values in product(*param_values.values())],
    )


@dataclass(frozen=True)
class BestCandidate:
    """The best candidate of a search, refitted on all training rows."""

    settings: dict
    cv_mae: float
    model: CountModel


@dataclass(eq=False)
class ChosenModel(CountModel):
    """Wrapper for the selected model, with its family name and its hyperparameters as JSON."""

    family: str
    settings: str
    model: CountModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.transform(dataset)


@dataclass(frozen=True)
class SearchResult:
    """The result of a grid search. ``scores`` has one row per candidate and held-out fold."""

    training: TrainingSet
    grid: ParamGrid
    scores: DataFrame
    refit: Callable[[int], CountModel]

    def results(self) -> DataFrame:
        """Return each candidate's unweighted mean metrics across folds and its rank (``place``) by validation MAE."""
        mean_exprs = (
            F.round(avg(metric), SCORE_DECIMALS).alias(metric) for metric in METRICS
        )
        by_candidate = self.scores.groupBy(
            "candidate", *self.grid.settings[0], "params"
        )
        summary_df = by_candidate.agg(
            *mean_exprs, stddev_pop("valid_mae").alias("valid_mae_std")
        )
        return summary_df.withColumn(
            "place", place(asc_nulls_last("valid_mae"), "candidate")
        )

    def refit_best(self) -> BestCandidate:
        """Refit the candidate with the lowest mean validation MAE. Requires a search run with ``refit=True``."""
        mae_order = F.round("valid_mae", SELECTION_DECIMALS).asc_nulls_last()
        best = (
            self.results()
            .select("candidate", "valid_mae")
            .orderBy(mae_order, "candidate")
            .first()
        )
        return BestCandidate(
            self.grid.settings[best.candidate],
            best.valid_mae,
            self.refit(best.candidate),
        )


def grid_search(
    training: TrainingSet,
    grid: ParamGrid,
    folds: Sequence[int] | None = None,
    refit: bool = False,
) -> SearchResult:
    """Score every candidate on each held-out fold, refitting the scaling per fold. Never trains on test rows."""
    folds = folds or training.folds
    if not (folds and training.scalings[TEST_FOLD].n_rows):
        raise NoTrainingRowsError("There are too few training rows to compare settings")
    evaluation = grid.base.try_out(training, grid.candidates(), folds, refit)
    scores_df = fold_scores(evaluation.error_sums).join(
        grid.to_frame(training.packed.sparkSession), "candidate"
    )
    return SearchResult(training, grid, materialize(scores_df), evaluation.refit)


def holdout_sweep(training: TrainingSet, grid: ParamGrid) -> DataFrame:
    """Fit every candidate on the training rows and return its ``train_mae`` and ``test_mae``."""
    scores_df = grid_search(training, grid, [TEST_FOLD]).scores
    return scores_df.select(
        "candidate", *grid.settings[0], "train_mae", col("valid_mae").alias("test_mae")
    )


def get_best_candidates(scores_df: DataFrame, metric: str, k: int = 5) -> DataFrame:
    """Return the ``k`` candidates with the lowest ``metric``."""
    return top_rows(scores_df, k, [asc_nulls_last(metric), "candidate"])


def validation_curve(results_df: DataFrame, *param_names: str) -> DataFrame:
    """Return training and validation MAE against the given hyperparameters, flagging the best candidate."""
    return results_df.select(
        *param_names, "train_mae", "valid_mae", (col("place") == 1).alias("is_best")
    )


def holdout_errors(model: CountModel, training: TrainingSet) -> DataFrame:
    """Return a single row with a fitted model's ``train_mae`` and ``test_mae``."""
    abs_error = F.abs(col("estimate") - col("n"))
    is_test = col("fold") == TEST_FOLD
    return model.transform(training.rows()).agg(
        avg(when(~is_test, abs_error)).alias("train_mae"),
        avg(when(is_test, abs_error)).alias("test_mae"),
    )


def add_estimates(models: Mapping[str, CountModel], df: DataFrame) -> DataFrame:
    """Add one estimate column per model, named after its key in ``models``."""
    for name, model in models.items():
        df = model.transform(df).select(*df.columns, col("estimate").alias(name))
    return df


def compare_on_shared_rows(
    models: Mapping[str, CountModel], training: TrainingSet
) -> DataFrame:
    """Compute MAE per ``family`` on rows that every model can score, so none benefits from skipping hard rows.

    ``n_scored`` and ``n_unscored`` count the test rows included in and excluded from the comparison.
    """
    is_scored_by_all = forall(array(*models), isnotnull)
    is_test = col("fold") == TEST_FOLD

    def build_mae_struct(name: str) -> Column:
        abs_error = F.abs(col(name) - col("n"))
        conditions = {
            "train_mae": is_scored_by_all & ~is_test,
            "test_mae": is_scored_by_all & is_test,
        }
        mean_exprs = (
            avg(when(condition, abs_error)).alias(metric)
            for metric, condition in conditions.items()
        )
        return struct(lit(name).alias("family"), *mean_exprs)

    summary_df = add_estimates(models, training.rows()).agg(
        array(*map(build_mae_struct, models)).alias("errors"),
        count_if(is_test & is_scored_by_all).alias("n_scored"),
        count_if(is_test & ~is_scored_by_all).alias("n_unscored"),
    )
    return summary_df.select(inline("errors"), "n_scored", "n_unscored")
