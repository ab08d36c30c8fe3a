"""Hyperparameter tuning and comparison of the three model families."""

import json
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from beatcast.models.blocks import TrainingSet
from beatcast.models.neighbors import EUCLIDEAN, MANHATTAN, WEIGHTS, NeighborsRegressor
from beatcast.models.search import (
    SELECTION_DECIMALS,
    METRICS,
    ChosenModel,
    ParamGrid,
    SearchResult,
    BestCandidate,
    get_best_candidates,
    compare_on_shared_rows,
    add_estimates,
    grid_search,
    holdout_errors,
    holdout_sweep,
    build_param_grid,
    validation_curve,
)
from beatcast.models.seasonal import SeasonalRegressor
from beatcast.models.splits import SEED, TEST_FOLD, assign_folds, hold_out_latest
from beatcast.models.storage import load_model, save_model
from beatcast.models.svr import KERNELS, SvrRegressor
from beatcast.models.tree import TreeRegressor
from beatcast.operators.cleaning import drop_incomplete
from beatcast.operators.ranking import place
from beatcast.operators.series import union_with_label
from beatcast.plans import ingest
from beatcast.plans.inputs import build_history_training_set, read_history, read_legacy
from beatcast.reports import eras
from beatcast.reports.forecast import build_settled_series
from beatcast.sources.sinks import write_dataset
from beatcast.sources.tables import read_table
from beatcast.workspace import map_concurrently, materialize, resolve_output_dir

logger = logging.getLogger(__name__)

# Hyperparameter grids for each model family.
TREE_GRID = build_param_grid(
    TreeRegressor(), max_depth=range(1, 21), min_split=(2, 3, 4)
)
KNN_GRID = build_param_grid(
    NeighborsRegressor(), k=range(1, 21), p=(MANHATTAN, EUCLIDEAN), weights=WEIGHTS
)
SVR_GRID = build_param_grid(
    SvrRegressor(), kernel=KERNELS, c=[100], coef0=[3], degree=[3]
)
WIDE_SVR_GRID = build_param_grid(
    SvrRegressor(), kernel=KERNELS, c=(1, 50, 100), coef0=(2, 3, 4, 5), degree=(2, 3, 4)
)
FAMILIES = {"tree": TREE_GRID, "knn": KNN_GRID, "svr": SVR_GRID}

# One typical configuration per family, used to compare forecast accuracy.
FORECASTERS = {
    "seasonal": SeasonalRegressor(),
    "tree": TreeRegressor(max_depth=10, min_split=4),
    "knn": NeighborsRegressor(k=20),
    "svr": SvrRegressor(),
}


def model_selection(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    seed: int = SEED,
    history_dir: str | None = None,
    legacy_dir: str | None = None,
) -> DataFrame:
    """Tune decision tree, KNN and SVR models on both record systems and compare each family's best model.

    Reads from the tables, or from the CSV export directories ``history_dir`` and ``legacy_dir``. All families use
    the same split and folds, and the test set is only used to evaluate the refitted best models. Writes
    ``candidates`` (metrics per candidate), ``tree_depth_curve``, ``comparison``, each family's best model under
    ``winners``, and the best overall model as ``chosen``, which forecasts the districts of the current system.
    """
    output_path = resolve_output_dir(spark, output_dir, "model_selection")
    history_df = read_history(spark, data_dir, history_dir, f"{output_path}/loaded")
    combined_df = eras.stack_eras(history_df, read_legacy(spark, data_dir, legacy_dir))
    return _select_model(
        materialize(
            assign_folds(
                eras.build_selection_series(combined_df), eras.SERIES_KEY, seed
            )
        ),
        output_path,
    )


def snapshots_to_chosen_model(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    history_dir: str | None = None,
    legacy_dir: str | None = None,
) -> DataFrame:
    """Run model selection on both eras' CSV snapshots and score every district-day with each family's best model.

    Writes the same outputs as ``snapshots_to_training_series`` and ``model_selection``. A day covered by both eras
    is in the test set for both or neither. ``prediction`` comes from the saved and reloaded ``chosen`` model.
    """
    output_path = resolve_output_dir(spark, output_dir, "chosen_model")
    combined_df = ingest.snapshots_to_training_series(
        spark, data_dir, output_path, history_dir, legacy_dir
    )
    series_df = materialize(assign_folds(eras.build_selection_series(combined_df)))
    _select_model(series_df, output_path)
    chosen_model = load_model(spark, f"{output_path}/chosen")
    best_models = {
        f"{family}_prediction": load_model(
            spark, f"{output_path}/winners/{family}/model"
        )
        for family in FAMILIES
    }
    return add_estimates(best_models | {"prediction": chosen_model}, series_df).select(
        *eras.SERIES_KEY,
        "n",
        (col("fold") == TEST_FOLD).alias("is_test"),
        *best_models,
        lit(chosen_model.family).alias("family"),
        lit(chosen_model.settings).alias("best_params"),
        "prediction",
    )


def forecast_model_comparison(
    spark: SparkSession, data_dir: str, days_ahead: int = 12
) -> DataFrame:
    """Rank the model families by forecast error on the latest settled days, training on all earlier days.

    A random split only measures interpolation between known days, which overstates some models' accuracy. All
    families are evaluated on the same rows; ``n_unscored`` counts test rows that at least one family cannot predict.
    """
    series_df = materialize(
        build_settled_series(
            drop_incomplete(read_table(spark, data_dir, "incident_history"))
        )
    )
    training_set = TrainingSet.of(hold_out_latest(series_df, days_ahead), folds=())
    models = map_concurrently(
        spark,
        lambda regressor: regressor.fit_packed(training_set),
        FORECASTERS.values(),
    )
    metrics_df = compare_on_shared_rows(dict(zip(FORECASTERS, models)), training_set)
    return metrics_df.withColumn("place", place("test_mae", "family"))


def tree_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate and rank 60 decision tree candidates, and write the per-fold scores."""
    return _rank_candidates(spark, data_dir, output_dir, TREE_GRID)


def knn_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate and rank 80 KNN candidates, and write the per-fold scores."""
    return _rank_candidates(spark, data_dir, output_dir, KNN_GRID)


def svr_wide_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate and rank 72 SVR candidates, and write the per-fold scores."""
    return _rank_candidates(spark, data_dir, output_dir, WIDE_SVR_GRID)


def svr_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-fold metrics for the cubic and Gaussian kernels; refit and save the better model as ``winner``."""
    search = grid_search(
        build_history_training_set(spark, data_dir), SVR_GRID, refit=True
    )
    _save_and_report(
        search,
        search.refit_best(),
        f"{resolve_output_dir(spark, output_dir, 'svr_search')}/winner",
    )
    return search.scores.select("kernel", "fold", "n_train", "n_valid", *METRICS)


def refit_best(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the best of 40 KNN candidates, save it as ``winner``, and return its error metrics."""
    grid = build_param_grid(NeighborsRegressor(), k=range(1, 21), weights=WEIGHTS)
    search = grid_search(build_history_training_set(spark, data_dir), grid, refit=True)
    summary_df = _save_and_report(
        search,
        search.refit_best(),
        f"{resolve_output_dir(spark, output_dir, 'refit')}/winner",
    )
    return summary_df.select("k", "weights", "cv_mae", "train_mae", "test_mae")


def tree_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation error by tree depth; overfitting begins after the best depth."""
    grid = build_param_grid(TreeRegressor(), max_depth=range(1, 21))
    return validation_curve(
        grid_search(build_history_training_set(spark, data_dir), grid).results(),
        "max_depth",
    )


def tree_holdout_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate 60 decision tree candidates on one 70/30 split and write the top five per metric."""
    scores_df = _run_holdout_sweep(spark, data_dir, output_dir, TREE_GRID)
    rank_columns = {
        f"{split}_place": place(f"{split}_mae", "candidate")
        for split in ("train", "test")
    }
    return scores_df.withColumns(rank_columns).drop("candidate")


def knn_holdout_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate 38 KNN candidates on unscaled features and write the top five per metric."""
    grid = build_param_grid(
        NeighborsRegressor(standardize=False), k=range(1, 20), weights=WEIGHTS
    )
    scores_df = _run_holdout_sweep(spark, data_dir, output_dir, grid)
    return scores_df.withColumn(
        "place", place(F.round("test_mae", SELECTION_DECIMALS), "candidate")
    ).drop("candidate")


def svr_holdout_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate both SVR kernels on one 70/30 split, with ``gamma`` set to 1 / total feature count."""
    scores_df = _run_holdout_sweep(
        spark,
        data_dir,
        output_dir,
        build_param_grid(SvrRegressor(gamma="auto"), kernel=KERNELS),
    )
    return scores_df.withColumn("place", place("test_mae", "candidate")).drop(
        "candidate"
    )


def _rank_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None, grid: ParamGrid
) -> DataFrame:
    search = grid_search(build_history_training_set(spark, data_dir), grid)
    write_dataset(
        search.scores,
        f"{resolve_output_dir(spark, output_dir, 'grid_search')}/fold_scores",
    )
    return search.results().drop("candidate", "params")


def _run_holdout_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None, grid: ParamGrid
) -> DataFrame:
    scores_df = holdout_sweep(
        build_history_training_set(spark, data_dir, folds=()), grid
    )
    best_candidates_df = union_with_label(
        "metric",
        {
            metric: get_best_candidates(scores_df, metric)
            for metric in ("train_mae", "test_mae")
        },
    )
    write_dataset(
        best_candidates_df,
        f"{resolve_output_dir(spark, output_dir, 'sweep')}/best_settings",
    )
    return scores_df


def _select_model(rows: DataFrame, output_path: str) -> DataFrame:
    """Tune all families on rows with assigned folds, save the models and results, and return the comparison."""
    spark = rows.sparkSession
    training_set = TrainingSet.of(rows)

    def tune_family(family: str) -> tuple[DataFrame, BestCandidate, DataFrame]:
        search = grid_search(training_set, FAMILIES[family], refit=True)
        best_candidate = search.refit_best()
        return (
            search.results(),
            best_candidate,
            _save_and_report(search, best_candidate, f"{output_path}/winners/{family}"),
        )

    tuning_outputs = zip(*map_concurrently(spark, tune_family, FAMILIES))
    results, best_candidates, summaries = (
        dict(zip(FAMILIES, values)) for values in tuning_outputs
    )
    tables = {
        "candidates": union_with_label("family", results).select(
            "family", "params", *METRICS, "valid_mae_std", "place"
        ),
        "tree_depth_curve": validation_curve(results["tree"], "max_depth", "min_split"),
        "comparison": union_with_label("family", summaries).select(
            "family",
            "candidates",
            training_set.rows().agg(count("*")).scalar().alias("n_rows"),
            "best_params",
            "cv_mae",
            "train_mae",
            "test_mae",
            place("test_mae", "family").alias("place"),
        ),
    }
    *_, comparison_df = map_concurrently(
        spark, lambda name: write_dataset(tables[name], f"{output_path}/{name}"), tables
    )
    best_row = comparison_df.where("place = 1").first()
    current_districts_df = (
        rows.where(col("era") == eras.CURRENT).select("district").distinct()
    )
    save_model(
        ChosenModel(
            current_districts_df,
            best_row.family,
            best_row.best_params,
            best_candidates[best_row.family].model,
        ),
        f"{output_path}/chosen",
    )
    return comparison_df


def _save_and_report(
    search: SearchResult, best_candidate: BestCandidate, output_path: str
) -> DataFrame:
    """Save the best model, and write and return a one-row summary of its hyperparameters and error metrics."""
    logger.info(
        "Best settings %s have a cross-validated error of %s",
        best_candidate.settings,
        best_candidate.cv_mae,
    )
    metadata = {
        **best_candidate.settings,
        "best_params": json.dumps(best_candidate.settings),
        "candidates": len(search.grid.settings),
    }
    summary_df = holdout_errors(best_candidate.model, search.training).withColumns(
        {name: lit(value) for name, value in metadata.items()}
        | {"cv_mae": lit(best_candidate.cv_mae).cast("double")}
    )
    write_tasks = partial(
        save_model, best_candidate.model, f"{output_path}/model"
    ), partial(write_dataset, summary_df, f"{output_path}/summary")
    return map_concurrently(summary_df.sparkSession, lambda task: task(), write_tasks)[
        -1
    ]
