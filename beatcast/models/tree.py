"""Squared-error regression trees on district indicators and date parts.

MLlib's trees are unsuitable: they have no minimum split size, break ties differently, and keep
statistics for every indicator in every node. See ``tree_growing`` for the training algorithm.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, unix_date

from beatcast.models.base import CountModel, GridEvaluation, TunableRegressor
from beatcast.models.blocks import Block, TrainingSet, in_blocks
from beatcast.models.errors import ERROR_SUMS_SCHEMA, ErrorSums
from beatcast.models.forest import DAY, MAX_DEPTH, MONTH, YEAR, Forest
from beatcast.models.splits import TEST_FOLD, get_fit_ids
from beatcast.models.tree_growing import grow_trees

# Districts per scoring batch. Every candidate's error for every row of a batch is held in memory at once.
SCORING_BATCH_DISTRICTS = 32


@dataclass(eq=False)
class TreeModel(CountModel):
    """Fitted tree that adds ``leaf`` and ``estimate`` (the leaf's mean training count, or 0 without training rows)."""

    forest: Forest

    def nodes(self) -> DataFrame:
        """Return the split rules. Node ``i`` routes rows below its threshold to node ``2i``, others to ``2i + 1``."""
        return self.districts.sparkSession.createDataFrame(self.forest.to_table())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        forest = self.forest

        @arrow_udf("leaf long, estimate double")
        def predict_leaf(district: pa.Array, day: pa.Array) -> pa.Array:
            encoded = district.dictionary_encode(null_encoding="encode")
            routes = forest.routes(
                encoded.dictionary.to_pylist(),
                encoded.indices.to_numpy(),
                day.fill_null(0).to_numpy(),
            )
            leaves = forest.leaves(0, routes)[routes.of_row]
            predictions = [forest.label[leaves], forest.mean[leaves]]
            return pa.StructArray.from_arrays(
                predictions, ["leaf", "estimate"], mask=day.is_null()
            )

        predictions_df = dataset.withColumn(
            "routed", predict_leaf("district", unix_date("day"))
        )
        return predictions_df.select(*dataset.columns, "routed.*")


@dataclass(eq=False)
class TreeRegressor(TunableRegressor):
    """Regression tree limited to ``max_depth``, requiring at least ``min_split`` rows to split a node."""

    max_depth: int = 10
    min_split: int = 2
    use_year: bool = True

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 0 <= self.max_depth <= MAX_DEPTH or self.min_split < 2:
            raise ValueError(
                f"max_depth must be from 0 to {MAX_DEPTH}, and min_split at least 2"
            )

    def fit_packed(self, training: TrainingSet) -> TreeModel:
        return TreeModel(training.districts(), self._grow(training, [TEST_FOLD]))

    @classmethod
    def try_out(
        cls,
        training: TrainingSet,
        candidates: Sequence[Self],
        folds: Sequence[int],
        refit: bool,
    ) -> GridEvaluation:
        """Evaluate the candidates. Greedy trees are nested, so one tree per fold is grown and pruned for each."""
        if len({candidate.use_year for candidate in candidates}) > 1:
            raise ValueError("All candidates must use the same features")
        max_depths, min_splits = zip(
            *((candidate.max_depth, candidate.min_split) for candidate in candidates)
        )
        forest = cls(max(max_depths), min(min_splits), candidates[0].use_year)._grow(
            training, get_fit_ids(folds, refit)
        )

        def build_model(index: int) -> TreeModel:
            return TreeModel(
                training.districts(),
                forest.cut(TEST_FOLD, max_depths[index], min_splits[index]),
            )

        return GridEvaluation(
            training.packed.mapInArrow(
                partial(_score_partition, forest, folds, max_depths, min_splits),
                ERROR_SUMS_SCHEMA,
            ),
            build_model,
        )

    def _grow(self, training: TrainingSet, fit_ids: Sequence[int]) -> Forest:
        date_parts = (YEAR, MONTH, DAY) if self.use_year else (MONTH, DAY)
        return grow_trees(training, fit_ids, date_parts, self.max_depth, self.min_split)


def _score_partition(
    forest: Forest,
    folds: Sequence[int],
    max_depths: Sequence[int],
    min_splits: Sequence[int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield error sums for every ``(max_depth, min_split)`` pair, traversing each fold's tree once per block."""
    for block in map(Block.of, in_blocks(batches, SCORING_BATCH_DISTRICTS)):
        routes = forest.routes(block.districts, block.owner, block.day)
        for root, fold in enumerate(folds):
            paths = np.stack(list(forest.descend(root, routes)))
            depth_by_min_split = {
                size: (forest.n_rows[paths[:-1]] >= size).sum(axis=0)
                for size in set(min_splits)
            }
            leaf_depths = np.stack(
                [
                    np.minimum(depth_by_min_split[size], depth)
                    for depth, size in zip(max_depths, min_splits)
                ]
            )
            estimates = forest.mean[np.take_along_axis(paths, leaf_depths, axis=0).T]
            eval_rows = block.scored(fold)
            error_sums = ErrorSums(len(leaf_depths), fold)
            error_sums.add(
                range(len(leaf_depths)),
                estimates.take(routes.of_row[eval_rows], axis=0),
                block.where(eval_rows),
            )
            yield error_sums.to_batch()
