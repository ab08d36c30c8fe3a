"""Regression metrics: mean absolute error (MAE) and mean squared error (MSE)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide, when

from beatcast.models.blocks import Block

ERROR_SUMS_SCHEMA = "candidate long, fold long, is_valid boolean, n long, absolute double, squared double"

# Digits beyond this precision depend on task completion order, which must not affect tie-breaking.
SCORE_DECIMALS = 10


def regression_errors(predicted: str = "estimate", actual: str = "n") -> list[Column]:
    """Return aggregate expressions for ``mae`` and ``mse``."""
    error = col(predicted) - col(actual)
    return [avg(F.abs(error)).alias("mae"), avg(error * error).alias("mse")]


class ErrorSums:
    """Per-task running error sums for one fold, tracked separately for training and validation rows."""

    def __init__(self, n_candidates: int, held_out: int) -> None:
        self.held_out = held_out
        self.n, self.absolute, self.squared = np.zeros((3, 2, n_candidates))

    def add(
        self, candidates: Sequence[int], predictions: np.ndarray, block: Block
    ) -> None:
        """Accumulate the errors of ``predictions``, which has one row per row of ``block`` and one column per candidate."""
        errors = predictions - block.n[:, None]
        is_validation = block.fold == self.held_out
        split_masks = np.array([~is_validation, is_validation], dtype=float)
        self.n[:, candidates] += split_masks.sum(axis=1, keepdims=True)
        self.absolute[:, candidates] += split_masks @ np.abs(errors)
        self.squared[:, candidates] += split_masks @ np.square(errors)

    def to_batch(self) -> pa.RecordBatch:
        """Return the sums as a record batch matching ``ERROR_SUMS_SCHEMA``."""
        split_idx, candidate_idx = np.indices(self.n.shape).reshape(2, -1)
        keys = {
            "candidate": candidate_idx,
            "fold": np.full(len(split_idx), self.held_out),
            "is_valid": split_idx == 1,
        }
        sums = {
            "n": self.n.astype(int),
            "absolute": self.absolute,
            "squared": self.squared,
        }
        return pa.record_batch(
            keys | {name: values.ravel() for name, values in sums.items()}
        )


def fold_scores(error_sums: DataFrame) -> DataFrame:
    """Aggregate error sums into training and validation MAE and MSE, with one row per candidate and fold."""
    split_filters = {"train": ~col("is_valid"), "valid": col("is_valid")}

    def sum_split(column: str, split: str) -> Column:
        return F.sum(when(split_filters[split], col(column)))

    row_counts = (sum_split("n", split).alias(f"n_{split}") for split in split_filters)
    metrics = (
        F.round(
            try_divide(sum_split(column, split), sum_split("n", split)), SCORE_DECIMALS
        ).alias(f"{split}_{metric}")
        for metric, column in (("mae", "absolute"), ("mse", "squared"))
        for split in split_filters
    )
    return error_sums.groupBy("candidate", col("fold").cast("int").alias("fold")).agg(
        *row_counts, *metrics
    )
