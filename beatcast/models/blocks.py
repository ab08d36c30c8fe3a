"""Packed training data layout used by all regressors: one row per district, with its time series stored as arrays.

A district has one entry per day and era regardless of its report count, so row size is bounded by the date range
and roughly uniform. Spark distributes the rows across tasks, which process them in small batches.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    date_from_unix_date,
    inline,
    lit,
    sort_array,
    struct,
    unix_date,
)
from pyspark.sql.types import IntegralType

from beatcast.models.scaling import Scaling, fit_scalings
from beatcast.models.splits import FOLDS, TEST_FOLD, is_training_fold
from beatcast.workspace import materialize

DISTRICTS_PER_BLOCK = 256
# Below this many districts, task startup overhead exceeds the processing time.
MIN_DISTRICTS_PER_TASK = 4


@dataclass(frozen=True)
class Block:
    """Rows for a batch of districts within a task, ordered by district, then day. ``owner`` indexes ``districts``."""

    districts: list[str]
    owner: np.ndarray
    day: np.ndarray
    n: np.ndarray
    fold: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, column: str = "series") -> "Block":
        """Build a block from a packed column, treating null as a district with no rows."""
        entries = batch[column].flatten()
        district_idx = np.repeat(
            np.arange(len(batch)), batch[column].value_lengths().fill_null(0)
        )
        fields = (entries.field(name).to_numpy() for name in ("day", "n", "fold"))
        return cls(batch["district"].to_pylist(), district_idx, *fields)

    def where(self, selection: np.ndarray) -> "Block":
        """Return a block with the same districts and only the selected rows."""
        return Block(
            self.districts,
            self.owner[selection],
            self.day[selection],
            self.n[selection],
            self.fold[selection],
        )

    def fitting(self, held_out: int) -> np.ndarray:
        """Return the indices of the training rows for the given held-out fold."""
        return np.flatnonzero(is_training_fold(self.fold, held_out))

    def scored(self, held_out: int) -> np.ndarray:
        """Return the indices of the rows to score: the training rows and the held-out fold."""
        return np.flatnonzero(
            is_training_fold(self.fold, held_out) | (self.fold == held_out)
        )

    def sizes(self) -> np.ndarray:
        """Return the row count per district."""
        return np.bincount(self.owner, minlength=len(self.districts))

    def keys(self) -> dict[str, pa.Array]:
        """Return the key columns ``district`` and ``day``, aligned with the block's rows."""
        district = pa.array(self.districts, pa.string()).take(self.owner)
        return {"district": district, "day": pa.array(self.day, pa.date32())}


def in_blocks(
    batches: Iterable[pa.RecordBatch], size: int = DISTRICTS_PER_BLOCK
) -> Iterator[pa.RecordBatch]:
    """Split a task's input into batches of at most ``size`` districts to limit memory usage."""
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def pack_by_district(df: DataFrame, column: str = "series") -> DataFrame:
    """Aggregate to one row per district with a sorted array of ``(day, n, fold)``. Days count from the Unix epoch."""
    entry = struct(
        unix_date("day").alias("day"), col("n").cast("double").alias("n"), "fold"
    )
    return df.groupBy("district").agg(sort_array(collect_list(entry)).alias(column))


def choose_num_tasks(spark: SparkSession, n_districts: int) -> int:
    """Return the task count: one per block of districts, or more if that would leave cores idle."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism,
        ceil(n_districts / MIN_DISTRICTS_PER_TASK),
    )
    return max(ceil(n_districts / DISTRICTS_PER_BLOCK), min_tasks, 1)


@dataclass(frozen=True)
class TrainingSet:
    """A packed time series, materialised in shared storage for reuse across fits and passes.

    ``scalings`` maps each held-out fold to the scaling statistics of its training rows. ``n_districts`` includes
    districts that have only test rows.
    """

    packed: DataFrame
    scalings: Mapping[int, Scaling]
    n_districts: int

    @classmethod
    def of(cls, series: DataFrame, folds: Sequence[int] = FOLDS) -> "TrainingSet":
        """Pack ``(district, day, n)`` rows. If there is no ``fold`` column, all rows are used for training."""
        if not isinstance(series.schema["n"].dataType, IntegralType):
            raise TypeError("n must be a column of whole counts")
        if "fold" not in series.columns:
            return cls.of(series.withColumn("fold", lit(0)), folds=())
        packed = materialize(pack_by_district(series))
        n_districts = packed.count()
        # District rows are small but compute-heavy, so Spark's size-based partitioning would create too few partitions.
        packed = materialize(
            packed.repartition(choose_num_tasks(series.sparkSession, n_districts))
        )
        return cls(
            packed, fit_scalings(_unpack(packed), [TEST_FOLD, *folds]), n_districts
        )

    @property
    def folds(self) -> list[int]:
        """The validation folds that leave a non-empty training set when held out."""
        return [fold for fold in self.scalings if fold != TEST_FOLD]

    def rows(self) -> DataFrame:
        """Unpack the series into ``(district, day, n, fold)`` rows."""
        return _unpack(self.packed)

    def districts(self) -> DataFrame:
        """Return the districts that have training rows."""
        return self.packed.where(array_max("series.fold") != TEST_FOLD).select(
            "district"
        )


def _unpack(packed: DataFrame) -> DataFrame:
    entries = packed.select("district", inline("series"))
    return entries.withColumns(
        {"day": date_from_unix_date("day"), "n": col("n").cast("long")}
    )
