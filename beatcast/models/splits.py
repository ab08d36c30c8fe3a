"""Deterministic train/test splits and cross-validation folds.

The ``fold`` column encodes both: ``TEST_FOLD`` for test rows and 0 upwards for training rows. A fit's ID is
its held-out fold, so ``TEST_FOLD`` identifies the fit on all training rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    date_sub,
    expr,
    lit,
    md5,
    substring,
    when,
)

TEST_FOLD = -1

# Split defaults: a fixed seed, 30% test rows and five folds.
SEED = 42
TEST_TENTHS = 3
FOLDS = range(5)


def assign_folds(
    df: DataFrame,
    key_cols: Sequence[str] = ("district", "day"),
    seed: int = SEED,
    test_tenths: int = TEST_TENTHS,
    n_folds: int = len(FOLDS),
) -> DataFrame:
    """Add ``fold`` from a hash of the seed and key columns, so the assignment is independent of partitioning."""
    hash_input = concat_ws(
        "|", lit(str(seed)), *(col(name).cast("string") for name in key_cols)
    )
    hashed_df = df.withColumn(
        "draw", conv(substring(md5(hash_input), 1, 8), 16, 10).cast("long")
    )
    fold = when(col("draw") % 10 < test_tenths, TEST_FOLD).otherwise(
        expr("draw div 10") % n_folds
    )
    return hashed_df.withColumn("fold", fold.cast("int")).drop("draw")


def hold_out_latest(df: DataFrame, test_days: int) -> DataFrame:
    """Add ``fold`` for a time-based split that holds out the last ``test_days`` days to simulate a forecast."""
    is_test = col("day") > df.agg(date_sub(F.max("day"), test_days)).scalar()
    return df.withColumn("fold", when(is_test, TEST_FOLD).otherwise(0))


def is_training_fold[Folds](fold: Folds, held_out: Folds | int) -> Folds:
    """Return whether ``fold`` is neither the test fold nor the held-out fold. Works on columns and arrays."""
    return (fold != TEST_FOLD) & (fold != held_out)


def get_fit_ids(folds: Sequence[int], refit: bool) -> list[int]:
    """Return one fit ID per held-out fold. With ``refit``, append ``TEST_FOLD`` (all training rows) if absent."""
    return [*folds, TEST_FOLD] if refit and TEST_FOLD not in folds else list(folds)


def train_test_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split on ``fold`` into training and test DataFrames."""
    return df.where(col("fold") != TEST_FOLD), df.where(col("fold") == TEST_FOLD)
