"""Tests for model selection across families, and for behavior shared by all models."""

import json
import subprocess
import sys
from datetime import date

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from beatcast.functions.calendar import CALENDAR_PART_NAMES
from beatcast.models.blocks import TrainingSet
from beatcast.models.features import build_features
from beatcast.models.neighbors import NeighborsRegressor
from beatcast.models.search import NoTrainingRowsError, grid_search, build_param_grid
from beatcast.models.seasonal import FullTreeRegressor, SeasonalRegressor
from beatcast.models.splits import TEST_FOLD, assign_folds, train_test_split
from beatcast.models.storage import load_model, save_model
from beatcast.models.svr import SvrRegressor
from beatcast.models.tree import TreeRegressor
from beatcast.plans import forecasts, history, tuning
from beatcast.reports.eras import SERIES_KEY, build_selection_series
from tests import brute_force
from tests.builders import make_date_range, report, series, write_tables
from tests.comparing import assert_tables_equal, index_by_key, collect_sorted_rows

REGRESSORS = [
    SeasonalRegressor(),
    FullTreeRegressor(routing_depth=3),
    TreeRegressor(max_depth=3),
    NeighborsRegressor(k=3, weights="distance", p=1),
    SvrRegressor("poly"),
    SvrRegressor("rbf"),
]


@pytest.fixture(scope="module")
def counts(spark):
    days = make_date_range("2023-12-01", 60)
    return series(
        spark,
        [
            (district, day, base_count + day.day % 4)
            for base_count, district in enumerate("ABC")
            for day in days
        ],
    )


def test_families_are_tuned_on_same_rows_and_meet_baselines(
    spark, larger_sample_dir, tmp_path
):
    comparison = index_by_key(
        tuning.model_selection(spark, larger_sample_dir, str(tmp_path), seed=5),
        "family",
    )
    folds_df = assign_folds(
        build_selection_series(history.stack_eras(spark, larger_sample_dir)),
        SERIES_KEY,
        seed=5,
    )
    train, test = (
        index_by_key(split_df, *SERIES_KEY).reset_index()
        for split_df in train_test_split(folds_df)
    )
    mean_baseline_mae = (test.n - train.n.mean()).abs().mean()
    median_baseline_mae = (
        (test.n - test.district.map(train.groupby("district").n.median())).abs().mean()
    )

    assert comparison.candidates.to_dict() == {"tree": 60, "knn": 80, "svr": 2}
    assert set(comparison.n_rows) == {len(train) + len(test)}
    assert list(comparison.sort_values("test_mae").place) == [1, 2, 3]
    assert (comparison.test_mae <= mean_baseline_mae).all()
    assert (comparison.test_mae[["knn", "svr"]] <= 1.1 * median_baseline_mae).all()

    candidates = index_by_key(
        spark.read.parquet(f"{tmp_path}/candidates"), "family", "place"
    )
    assert len(candidates) == 142
    assert spark.read.parquet(f"{tmp_path}/tree_depth_curve").count() == 60
    for family, best_result in comparison.iterrows():
        assert best_result.cv_mae == pytest.approx(
            candidates.valid_mae[family].min(), abs=1e-6
        )
        assert json.loads(best_result.best_params) in tuning.FAMILIES[family].settings
        predictions = load_model(spark, f"{tmp_path}/winners/{family}/model").transform(
            train_test_split(folds_df)[1]
        )
        assert predictions.agg(avg(F.abs(col("estimate") - col("n")))).first()[
            0
        ] == pytest.approx(best_result.test_mae)


def test_best_model_errors_match_brute_force_on_both_eras(spark, dirty_dir):
    comparison = index_by_key(tuning.model_selection(spark, dirty_dir), "family")
    tree_params, knn_params, svr_params = map(
        json.loads, comparison.best_params[["tree", "knn", "svr"]]
    )
    folds_df = assign_folds(
        build_selection_series(history.stack_eras(spark, dirty_dir)), SERIES_KEY
    )
    rows = index_by_key(folds_df, "district", "day", "n", "era").reset_index()
    assert rows.duplicated(["district", "day"]).any()

    train_mask = (rows.fold != TEST_FOLD).to_numpy()
    labels = rows.n.to_numpy(float)
    features = brute_force.features(rows).to_numpy()
    scaled_features = brute_force.standardized(features, train_mask)
    neighbor_indices, distances = brute_force.neighbors(
        scaled_features, scaled_features[train_mask], knn_params["k"], knn_params["p"]
    )
    kernel = brute_force.kernel_matrix(
        scaled_features, scaled_features[train_mask], svr_params["kernel"]
    )
    predictions_by_family = {
        "tree": brute_force.predict_tree(
            brute_force.grow_tree(
                features[train_mask], labels[train_mask], **tree_params
            ),
            features,
        ),
        "knn": brute_force.predict_knn(
            labels[train_mask][neighbor_indices], distances, knn_params["weights"]
        ),
        "svr": brute_force.fit_predict_svr(kernel, train_mask, labels),
    }
    for family, predictions in predictions_by_family.items():
        expected = np.abs(predictions - labels)[~train_mask].mean()
        assert comparison.test_mae[family] == pytest.approx(
            expected, rel=0.03 if family == "svr" else 1e-9
        )


def test_forecasters_are_compared_on_holdout_days(spark, tmp_path):
    daily_counts = [2] * 30 + [5] * 12 + [50] * 10
    reports = [
        report(str(day))
        for day, n in zip(
            make_date_range("2024-01-01", len(daily_counts)), daily_counts
        )
        for _ in range(n)
    ]
    metrics = index_by_key(
        tuning.forecast_model_comparison(
            spark, write_tables(tmp_path, incident_history=reports)
        ),
        "place",
    )
    assert set(metrics.family) == {"seasonal", "tree", "knn", "svr"}
    assert metrics.test_mae.is_monotonic_increasing
    assert list(metrics.train_mae) == pytest.approx([0] * 4, abs=0.1)
    assert list(metrics.test_mae) == pytest.approx([3] * 4, abs=0.1)


def test_unseen_district_is_excluded_from_scoring_for_all_families(spark, tmp_path):
    days = make_date_range("2024-01-01", 82)
    reports = [
        report(str(day))
        for i, day in enumerate(days)
        for _ in range(2 if i < 31 else 10)
    ]
    reports += [report(str(day), "Late") for day in days[66:] for _ in range(90)]
    metrics = index_by_key(
        tuning.forecast_model_comparison(
            spark, write_tables(tmp_path, incident_history=reports)
        ),
        "family",
    )
    assert set(zip(metrics.n_scored, metrics.n_unscored)) == {(12, 6)}
    assert metrics.test_mae["tree"] == 0 and metrics.test_mae[
        "seasonal"
    ] == pytest.approx(10 - (2 * 31 + 10 * 29) / 60)
    assert set(metrics.place[["knn", "tree"]]) == {1, 2}


def test_insufficient_history_gives_zero_or_empty_forecasts_and_fails_search(
    spark, empty_dir, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        incident_history=[report(str(day)) for day in make_date_range("2024-01-01", 8)],
    )
    assert (
        collect_sorted_rows(
            forecasts.knn_forecast(spark, data_dir), "forecast", "uncut"
        )
        == [(0, 0)] * 12
    )
    assert forecasts.full_tree_year_ahead(spark, data_dir).isEmpty()
    query_df = series(spark, [("A", date(2024, 1, 1), 1)])
    for regressor in (TreeRegressor(), SvrRegressor("poly"), SvrRegressor("rbf")):
        assert collect_sorted_rows(
            regressor.fit(series(spark, [])).transform(query_df), "estimate"
        ) == [(0,)]
    with pytest.raises(NoTrainingRowsError):
        tuning.model_selection(spark, empty_dir)


@pytest.mark.parametrize(
    "grid",
    [
        build_param_grid(TreeRegressor(), max_depth=(6, 2), min_split=(2, 30)),
        build_param_grid(NeighborsRegressor(), k=(9, 2)),
        build_param_grid(SvrRegressor(), kernel=("poly", "rbf")),
    ],
    ids=lambda grid: type(grid.base).__name__,
)
def test_grid_search_refit_matches_standalone_fit(counts, grid):
    training_set = TrainingSet.of(assign_folds(counts))
    refit_model = grid_search(training_set, grid, refit=True).refit(1)
    standalone_model = grid.candidates()[1].fit_packed(training_set)
    actual, expected = (
        index_by_key(model.transform(counts), "district", "day").estimate
        for model in (refit_model, standalone_model)
    )
    assert (actual - expected).abs().mean() <= (
        0.03 if isinstance(grid.base, SvrRegressor) else 0
    )


def test_executor_code_unpickles_without_importing_package(counts, tmp_path):
    components = (
        TreeRegressor(1).fit(counts).forest,
        NeighborsRegressor().fit(counts).scaling,
    )
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'beatcast' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(components),
        cwd=tmp_path,
        check=True,
    )


@pytest.mark.parametrize(
    "grid",
    [
        build_param_grid(TreeRegressor(), max_depth=(1, 3)),
        build_param_grid(NeighborsRegressor(), k=(1, 4)),
        build_param_grid(SvrRegressor(), c=(1, 10)),
    ],
    ids=lambda grid: type(grid.base).__name__,
)
def test_holdout_rows_do_not_leak_into_grid_search(counts, grid):
    folds_df = assign_folds(counts)
    perturbed_df = folds_df.withColumn(
        "n", when(col("fold") == TEST_FOLD, 1000).otherwise(col("n"))
    )
    with_test, without_test = (
        grid_search(TrainingSet.of(df), grid)
        for df in (perturbed_df, train_test_split(folds_df)[0])
    )
    assert_tables_equal(with_test.scores, without_test.scores)


@pytest.mark.parametrize(
    "regressor", REGRESSORS, ids=lambda regressor: type(regressor).__name__
)
def test_save_and_load_preserves_predictions(spark, counts, regressor, tmp_path):
    model = regressor.fit(counts)
    save_model(model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    query_df = series(
        spark,
        [
            (district, day, 0)
            for district in ("A", "C", "New")
            for day in make_date_range("2025-01-27", 6)
        ],
    )
    assert_tables_equal(loaded_model.transform(query_df), model.transform(query_df))
    assert collect_sorted_rows(loaded_model.districts) == [("A",), ("B",), ("C",)]


def test_loaded_model_remains_usable_after_new_save(spark, tmp_path):
    train_dfs = [series(spark, [("A", date(2024, 1, 1), n)]) for n in (1, 2)]
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    loaded_models = []
    for train_df in train_dfs:
        save_model(SeasonalRegressor().fit(train_df), str(tmp_path))
        loaded_models.append(load_model(spark, str(tmp_path)))
    assert [
        model.transform(train_dfs[0]).first().estimate for model in loaded_models
    ] == [1, 2]


def test_rejects_fractional_labels(counts):
    with pytest.raises(TypeError):
        TreeRegressor().fit(counts.withColumn("n", col("n") / 2))


def test_regressor_works_as_pipeline_stage(counts):
    label_doubler = SQLTransformer(
        statement="SELECT district, day, 2 * n AS n FROM __THIS__"
    )
    predictions = (
        Pipeline(stages=[label_doubler, NeighborsRegressor(k=1)])
        .fit(counts)
        .transform(counts)
    )
    assert all(
        n == estimate
        for n, estimate in collect_sorted_rows(predictions, "n", "estimate")
    )


def test_fold_assignment_depends_on_seed_not_partitioning(counts):
    assert collect_sorted_rows(
        assign_folds(counts.repartition(7))
    ) == collect_sorted_rows(assign_folds(counts.coalesce(1)))
    assert collect_sorted_rows(assign_folds(counts, seed=1)) != collect_sorted_rows(
        assign_folds(counts)
    )


def test_feature_vectors_contain_one_hot_district_then_calendar_parts(spark):
    df = series(
        spark,
        [
            ("b", date(2024, 2, 29), 5),
            ("B", date(2023, 12, 1), 0),
            ("a", date(2023, 1, 31), 2),
        ],
    )
    features_df = build_features(df, df, CALENDAR_PART_NAMES)
    assert {
        row.district: (list(row.features.toArray()), row.label)
        for row in features_df.collect()
    } == {
        "B": ([1, 0, 0, 2023, 12, 1], 0),
        "a": ([0, 1, 0, 2023, 1, 31], 2),
        "b": ([0, 0, 1, 2024, 2, 29], 5),
    }
