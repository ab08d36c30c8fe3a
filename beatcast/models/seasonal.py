"""Daily forecast model: a fully grown regression tree on district, month and day of month.

A fully grown tree has one leaf per combination seen in training and predicts that combination's mean count,
so it can be fitted with a single aggregation. Only dates unseen for a district need a fallback.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    dayofmonth,
    explode,
    expr,
    isnotnull,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from beatcast.models.base import CountModel, CountRegressor
from beatcast.models.blocks import TrainingSet
from beatcast.models.tree import TreeModel, TreeRegressor
from beatcast.workspace import materialize


def _month_day() -> Column:
    """Encode month and day of month as an MMDD integer, e.g. 1231 for 31 December."""
    return F.month("day") * 100 + dayofmonth("day")


@dataclass(eq=False)
class SeasonalModel(CountModel):
    """Adds ``seen`` and ``estimate``. Unseen dates fall back to the district mean; unseen districts get null."""

    table: DataFrame

    def leaves(self) -> DataFrame:
        """Return one row per observed district, month and day, with its training row count and estimate."""
        leaves_df = self.table.select(
            "district", explode("leaves").alias("month_day", "leaf")
        )
        month = expr("month_day div 100").cast("int").alias("month")
        return leaves_df.select(
            "district", month, (col("month_day") % 100).alias("day_of_month"), "leaf.*"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        leaf_mean = try_element_at("leaves", _month_day())["estimate"]
        joined_df = dataset.join(self.table, "district", "left").withColumn(
            "estimate", leaf_mean
        )
        output_cols = {
            "seen": isnotnull("estimate"),
            "estimate": coalesce("estimate", "overall_mean"),
        }
        return joined_df.withColumns(output_cols).select(*dataset.columns, *output_cols)


@dataclass(eq=False)
class SeasonalRegressor(CountRegressor):
    """Estimates a district's count as its mean for the same month and day of month."""

    def _fit(self, dataset: DataFrame) -> SeasonalModel:
        leaf_stats_df = dataset.groupBy(
            "district", _month_day().alias("month_day")
        ).agg(count("*").alias("n_samples"), F.sum("n").alias("total"))
        leaf = struct("n_samples", (col("total") / col("n_samples")).alias("estimate"))
        lookup_df = materialize(
            leaf_stats_df.groupBy("district").agg(
                map_from_entries(collect_list(struct("month_day", leaf))).alias(
                    "leaves"
                ),
                (F.sum("total") / F.sum("n_samples")).alias("overall_mean"),
            )
        )
        return SeasonalModel(lookup_df.select("district"), lookup_df)


@dataclass(eq=False)
class FullTreeModel(CountModel):
    """Adds ``seen`` and ``estimate``. Unseen dates fall back to the tree's prediction."""

    seasonal: SeasonalModel
    tree: TreeModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tree_estimates_df = self.tree.transform(dataset).withColumnRenamed(
            "estimate", "routed"
        )
        estimate = when(col("seen"), col("estimate")).otherwise(col("routed"))
        return self.seasonal.transform(tree_estimates_df).select(
            *dataset.columns, "seen", estimate.alias("estimate")
        )


@dataclass(eq=False)
class FullTreeRegressor(CountRegressor):
    """Fits the seasonal means, plus a tree of depth up to ``routing_depth`` as the fallback for unseen dates."""

    routing_depth: int = 30

    def _fit(self, dataset: DataFrame) -> FullTreeModel:
        training = TrainingSet.of(dataset.select("district", "day", "n"))
        tree = TreeRegressor(max_depth=self.routing_depth, use_year=False).fit_packed(
            training
        )
        return FullTreeModel(
            tree.districts, SeasonalRegressor().fit(training.rows()), tree
        )
