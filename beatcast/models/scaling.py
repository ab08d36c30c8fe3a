"""Feature standardisation using the mean and population standard deviation of each fit's training rows.

A district indicator's statistics can be derived from the district's fraction of those rows, so no per-district
data is collected to the driver: any task that holds a district's rows can scale its indicator.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, nullif

from beatcast.functions.calendar import CALENDAR_PART_NAMES, calendar_parts
from beatcast.models.splits import TEST_FOLD, is_training_fold


def calendar_matrix(epoch_days: np.ndarray) -> np.ndarray:
    """Convert days since 1970-01-01 to a matrix with year, month and day-of-month columns."""
    dates = epoch_days.astype("datetime64[D]")
    months = dates.astype("datetime64[M]")
    year, month = np.divmod(months.astype(int), 12)
    return np.column_stack([year + 1970, month + 1, (dates - months).astype(int) + 1])


@dataclass(frozen=True)
class Scaling:
    """Summary statistics for the training rows of one fit.

    ``n_districts[i]`` districts have ``sizes[i]`` rows each. The other arrays have one entry per calendar part.
    """

    sizes: np.ndarray
    n_districts: np.ndarray
    label_total: int
    mean: np.ndarray
    deviation: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return int(self.sizes @ self.n_districts)

    @property
    def n_varying(self) -> int:
        """The number of non-constant features (indicators and calendar parts)."""
        n_districts = int(self.n_districts.sum())
        return (n_districts if n_districts > 1 else 0) + int(
            np.sum(self.lowest < self.highest)
        )

    @property
    def unset_length(self) -> float:
        """The squared norm of an all-zero indicator vector after standardisation."""
        return float(
            self.n_districts
            @ (self.sizes / self.n_rows / self.indicator_deviation(self.sizes)) ** 2
        )

    def indicator_deviation(self, sizes: np.ndarray) -> np.ndarray:
        """Return each indicator's standard deviation given its district's training row count, or 1 if constant."""
        stddev = np.sqrt(sizes * (float(self.n_rows) - sizes)) / max(self.n_rows, 1)
        return np.where(stddev > 0, stddev, 1.0)

    def standardize(self, parts: np.ndarray) -> np.ndarray:
        """Standardise a matrix of calendar parts."""
        return (parts - self.mean) / self.deviation


def fit_scalings(df: DataFrame, fit_ids: Sequence[int]) -> dict[int, Scaling]:
    """Compute scaling statistics for every non-empty fit in a single pass.

    Districts are grouped by row count, so the number of dates bounds the collected result. If there are no training
    rows, ``TEST_FOLD`` maps to an identity scaling.
    """
    agg_exprs = {"label": F.sum("n")}
    for part, value in calendar_parts("day").items():
        agg_exprs |= {
            f"sum_{part}": F.sum(value),
            f"squares_{part}": F.sum(value * value),
        }
        agg_exprs |= {f"min_{part}": F.min(value), f"max_{part}": F.max(value)}
    per_fit_df = df.withColumn("held_out", explode(lit(list(fit_ids))))
    district_stats_df = (
        per_fit_df.where(is_training_fold(col("fold"), col("held_out")))
        .groupBy("held_out", "district")
        .agg(
            count("*").alias("size"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
    )
    merge_fns = {"min": F.min, "max": F.max}
    merge_exprs = (
        merge_fns.get(name.partition("_")[0], F.sum)(name).alias(name)
        for name in agg_exprs
    )
    groups = sorted(
        district_stats_df.groupBy("held_out", "size")
        .agg(count("*").alias("districts"), *merge_exprs)
        .collect()
    )
    scalings = {
        fit_id: _build_scaling(list(fit_groups))
        for fit_id, fit_groups in groupby(groups, lambda group: group.held_out)
    }
    empty = np.zeros(0, dtype=int)
    zeros = np.zeros(len(CALENDAR_PART_NAMES))
    return {
        TEST_FOLD: Scaling(empty, empty, 0, zeros, zeros + 1, zeros, zeros)
    } | scalings


def standardize(df: DataFrame) -> DataFrame:
    """Add standardised feature columns, using statistics from the training rows only.

    ``z_district`` is the indicator of the row's own district. The other indicators contribute to
    ``squared_length``, the squared norm of the full feature vector.
    """
    scaling = fit_scalings(df, [TEST_FOLD])[TEST_FOLD]
    train_count = count_if(col("fold") != TEST_FOLD).over(
        Window.partitionBy("district")
    )
    share = col("share")
    indicator_stddev = coalesce(nullif(F.sqrt(share * (1 - share)), lit(0.0)), lit(1.0))
    z_scores = {"z_district": (1 - share) / indicator_stddev}
    part_stats = zip(
        ("z_year", "z_month", "z_day"),
        calendar_parts("day").values(),
        scaling.mean,
        scaling.deviation,
    )
    z_scores |= {
        name: (part - float(mean)) / float(stddev)
        for name, part, mean, stddev in part_stats
    }
    others_sq_norm = scaling.unset_length - (share / indicator_stddev) ** 2
    scaled_df = df.withColumn(
        "share", train_count / max(scaling.n_rows, 1)
    ).withColumns(z_scores)
    return scaled_df.withColumn(
        "squared_length", sum((col(z) ** 2 for z in z_scores), others_sq_norm)
    ).drop("share")


def _build_scaling(groups: Sequence[Row]) -> Scaling:
    def merge_stat(stat: str, merge_fn: Callable = sum) -> list[int]:
        return [
            merge_fn(group[f"{stat}_{part}"] for group in groups)
            for part in CALENDAR_PART_NAMES
        ]

    n_rows = sum(group.size * group.districts for group in groups)
    # Use exact integer arithmetic to avoid catastrophic cancellation: years are large relative to their variance.
    scaled_variances = (
        n_rows * sum_sq - total**2
        for total, sum_sq in zip(merge_stat("sum"), merge_stat("squares"))
    )
    return Scaling(
        sizes=np.array([group.size for group in groups]),
        n_districts=np.array([group.districts for group in groups]),
        label_total=sum(group.label for group in groups),
        mean=np.array(merge_stat("sum")) / n_rows,
        deviation=np.array(
            [
                sqrt(scaled_variance) / n_rows or 1.0
                for scaled_variance in scaled_variances
            ]
        ),
        lowest=np.array(merge_stat("min", min)),
        highest=np.array(merge_stat("max", max)),
    )
