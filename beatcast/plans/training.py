"""Jobs that build training tables and fit individual models on the historical daily series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, nullif

from beatcast.functions.calendar import CALENDAR_PART_NAMES
from beatcast.models.base import CountModel, TunableRegressor
from beatcast.models.features import SEASONAL_PARTS, build_features, describe_features
from beatcast.models.neighbors import EUCLIDEAN, MANHATTAN, NeighborsRegressor
from beatcast.models.scaling import standardize
from beatcast.models.splits import TEST_FOLD, assign_folds
from beatcast.models.svr import SvrRegressor
from beatcast.models.tree import TreeRegressor
from beatcast.operators.series import drop_tail
from beatcast.plans.history import resample_daily, stack_eras
from beatcast.plans.inputs import build_history_training_set
from beatcast.reports.eras import build_selection_series
from beatcast.reports.forecast import UNSETTLED_ROWS
from beatcast.workspace import materialize


def production_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily forecast's training table: one-hot district, month and day, with the count as the label."""
    series = materialize(resample_daily(spark, data_dir))
    features_df = build_features(
        drop_tail(series, UNSETTLED_ROWS, ["district", "day"]), series, SEASONAL_PARTS
    )
    return describe_features(features_df, SEASONAL_PARTS)


def selection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model selection training table from current and legacy data, adding the year as a feature."""
    series = materialize(stack_eras(spark, data_dir))
    return describe_features(
        build_features(build_selection_series(series), series, CALENDAR_PART_NAMES),
        CALENDAR_PART_NAMES,
    )


def split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series with a deterministic 70/30 train/test split and a fold for each training row."""
    split_df = assign_folds(resample_daily(spark, data_dir))
    return split_df.select(
        "district", "day", "n", _is_test(), nullif("fold", lit(TEST_FOLD)).alias("fold")
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features of all rows using statistics from the training set only."""
    scaled_df = standardize(materialize(assign_folds(resample_daily(spark, data_dir))))
    return scaled_df.select(
        "district",
        "day",
        _is_test(),
        "z_district",
        "z_year",
        "z_month",
        "z_day",
        "squared_length",
    )


def tree_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree with maximum depth 8 on the full series and return its nodes for rule inspection."""
    nodes = TreeRegressor(max_depth=8).fit(resample_daily(spark, data_dir)).nodes()
    return nodes.withColumn("node", col("node").cast("int"))


def tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score training and test rows with a decision tree (maximum depth 10, at least four rows to split a node)."""
    return _score_all_rows(
        spark, data_dir, TreeRegressor(max_depth=10, min_split=4), "leaf"
    )


def svr_poly_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score training and test rows using support vector regression with a cubic polynomial kernel."""
    return _score_all_rows(spark, data_dir, SvrRegressor(kernel="poly"))


def svr_rbf_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score training and test rows using support vector regression with a Gaussian (RBF) kernel."""
    return _score_all_rows(spark, data_dir, SvrRegressor(kernel="rbf"))


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours in the training set for each test district-day."""
    model, split_df = _fit(spark, data_dir, NeighborsRegressor(k=5))
    return model.neighbors(split_df.where(_is_test()))


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per test district-day without ranking all training rows by day."""
    model, split_df = _fit(spark, data_dir, NeighborsRegressor(k=5, exact=False))
    return model.neighbors(split_df.where(_is_test())).drop("neighbor_n")


def knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test counts from the 20 nearest training rows.

    Returns uniform and distance-weighted predictions for both Manhattan and Euclidean distance.
    """
    model, split_df = _fit(spark, data_dir, NeighborsRegressor(k=20))
    test_df = split_df.where(_is_test())
    minkowski_powers = [MANHATTAN, EUCLIDEAN]
    query_df = test_df.withColumn("p", explode(lit(minkowski_powers)))
    return query_df.join(
        model.estimates(test_df, minkowski_powers), ["district", "day", "p"], "left"
    ).select(
        "district",
        "day",
        "p",
        "n",
        col("uniform").alias("uniform_prediction"),
        col("distance").alias("weighted_prediction"),
    )


def _is_test() -> Column:
    return (col("fold") == TEST_FOLD).alias("is_test")


def _fit(
    spark: SparkSession, data_dir: str, regressor: TunableRegressor
) -> tuple[CountModel, DataFrame]:
    training_set = build_history_training_set(spark, data_dir, folds=())
    return regressor.fit_packed(training_set), training_set.rows()


def _score_all_rows(
    spark: SparkSession, data_dir: str, regressor: TunableRegressor, *extra: str
) -> DataFrame:
    model, split_df = _fit(spark, data_dir, regressor)
    prediction = col("estimate").alias("prediction")
    return model.transform(split_df).select(
        "district", "day", "n", _is_test(), *extra, prediction
    )
