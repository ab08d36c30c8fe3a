"""Base classes for the regressors, which are ``pyspark.ml`` estimators and can be used in pipelines."""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from beatcast.models.blocks import TrainingSet
from beatcast.models.splits import train_test_split


@dataclass(eq=False)
class CountModel(Model):
    """A fitted model. ``transform`` adds an ``estimate`` column to any DataFrame with ``district`` and ``day``."""

    districts: DataFrame

    def __post_init__(self) -> None:
        super().__init__()


@dataclass(eq=False)
class CountRegressor(Estimator):
    """An estimator holding a model's hyperparameters. ``fit`` takes ``(district, day, n)`` rows with target ``n``."""

    def __post_init__(self) -> None:
        super().__init__()

    def fit_packed(self, training: TrainingSet) -> CountModel:
        """Fit on all training rows of a shared ``TrainingSet``, excluding the test rows."""
        return self.fit(train_test_split(training.rows())[0])


class GridEvaluation(NamedTuple):
    """Partial error sums per candidate, and a function that returns a candidate's model refitted on all training rows."""

    error_sums: DataFrame
    refit: Callable[[int], CountModel]


class TunableRegressor(CountRegressor):
    """A regressor that can cross-validate a whole hyperparameter grid in shared passes over the data."""

    @abstractmethod
    def fit_packed(self, training: TrainingSet) -> CountModel:
        """Fit the feature scaling and the model on all training rows without unpacking them."""

    @classmethod
    @abstractmethod
    def try_out(
        cls,
        training: TrainingSet,
        candidates: Sequence[Self],
        folds: Sequence[int],
        refit: bool,
    ) -> GridEvaluation:
        """Fit and score every candidate once per held-out fold.

        Set ``refit`` if a final model will be requested, so that the same passes can also fit on all training rows.
        """

    def _fit(self, dataset: DataFrame) -> CountModel:
        return self.fit_packed(TrainingSet.of(dataset))
