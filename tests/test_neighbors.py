"""Tests for k-nearest neighbors regression and hyperparameter search against a brute-force reference."""

from datetime import date
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from beatcast.models import neighbor_search
from beatcast.models.blocks import in_blocks
from beatcast.models.neighbors import WEIGHTS, NeighborsRegressor
from beatcast.models.storage import load_model
from beatcast.plans import training, tuning
from tests import brute_force
from tests.builders import make_date_range, series
from tests.comparing import index_by_key, collect_sorted_rows


def nearest(
    rows: pd.DataFrame, train_mask: pd.Series, k: int, p: int, scale: bool = True
) -> tuple:
    features = brute_force.features(rows).to_numpy()
    features = brute_force.standardized(features, train_mask) if scale else features
    return brute_force.neighbors(features, features[train_mask], k, p)


def score_param_grid(
    rows: pd.DataFrame,
    train_mask: pd.Series,
    validation_mask: pd.Series,
    p: int,
    scale: bool = True,
) -> pd.DataFrame:
    neighbor_indices, distances = nearest(rows, train_mask, 20, p, scale)
    labels = rows.n[train_mask].to_numpy()[neighbor_indices]
    scores = {}
    for k, weights in product(range(1, 21), WEIGHTS):
        errors = (
            brute_force.predict_knn(labels[:, :k], distances[:, :k], weights) - rows.n
        )
        split_masks = {"train": train_mask, "valid": validation_mask}
        losses = {"mae": errors.abs(), "mse": errors**2}
        scores[k, p, weights] = {
            f"{split}_{metric}": losses[metric][split_masks[split]].mean()
            for split in split_masks
            for metric in losses
        }
    return pd.DataFrame(scores).T.rename_axis(["k", "p", "weights"])


def assert_finds_nearest_neighbors(
    spark, rows: pd.DataFrame, train_mask: pd.Series, regressor: NeighborsRegressor
) -> None:
    model = regressor.fit(series(spark, rows[train_mask].to_numpy().tolist()))
    actual = index_by_key(
        model.neighbors(series(spark, rows.to_numpy().tolist())),
        "district",
        "day",
        "place",
    )
    expected_indices, distances = nearest(
        rows, train_mask, regressor.k, regressor.p, regressor.standardize
    )
    train_keys = rows.loc[train_mask, ["district", "day"]].to_numpy()
    np.testing.assert_array_equal(
        actual[["neighbor_district", "neighbor_day"]],
        train_keys[expected_indices.ravel()],
    )
    np.testing.assert_allclose(actual.distance, distances.ravel(), atol=1e-9)


@pytest.fixture(scope="module")
def fold_scores(dirty_series):
    rows = dirty_series
    folds = product([rows.fold == fold for fold in range(5)], (1, 2))
    scores = pd.concat(
        score_param_grid(rows, ~rows.is_test & ~validation_mask, validation_mask, p)
        for validation_mask, p in folds
    )
    return scores.groupby(["k", "p", "weights"], sort=False)


def test_grid_search_matches_standalone_fits(spark, dirty_dir, fold_scores):
    results = index_by_key(
        tuning.knn_grid_search(spark, dirty_dir), "k", "p", "weights"
    )
    expected = (
        fold_scores.mean()
        .assign(valid_mae_std=fold_scores.valid_mae.std(ddof=0))
        .sort_index()
    )
    np.testing.assert_allclose(results[expected.columns], expected, atol=1e-8)
    assert results.sort_values("place").valid_mae.is_monotonic_increasing


def test_best_model_is_refitted_and_saved(
    spark, dirty_dir, dirty_series, fold_scores, tmp_path
):
    cv_mae = fold_scores.valid_mae.mean().xs(2, level="p")
    k, weights = cv_mae.round(6).idxmin()
    refit_scores = score_param_grid(
        dirty_series, ~dirty_series.is_test, dirty_series.is_test, 2
    ).loc[k, 2, weights]
    expected_errors = map(
        pytest.approx,
        (cv_mae[k, weights], refit_scores.train_mae, refit_scores.valid_mae),
    )
    assert collect_sorted_rows(tuning.refit_best(spark, dirty_dir, str(tmp_path))) == [
        (k, weights, *expected_errors)
    ]

    test_df = training.split_and_folds(spark, dirty_dir).where("is_test")
    predictions = index_by_key(
        load_model(spark, f"{tmp_path}/winner/model").transform(test_df),
        "district",
        "day",
    )
    assert (predictions.estimate - predictions.n).abs().mean() == pytest.approx(
        refit_scores.valid_mae
    )


def test_holdout_sweep_on_unscaled_features(spark, dirty_dir, dirty_series):
    scores = index_by_key(tuning.knn_holdout_sweep(spark, dirty_dir), "place")
    expected = score_param_grid(
        dirty_series, ~dirty_series.is_test, dirty_series.is_test, 2, scale=False
    ).query("k < 20")
    expected = expected.sort_values(
        "valid_mae", key=lambda errors: errors.round(6), kind="stable"
    ).droplevel("p")
    assert list(zip(scores.k, scores.weights)) == list(expected.index)
    np.testing.assert_allclose(
        scores[["train_mae", "test_mae"]],
        expected[["train_mae", "valid_mae"]],
        atol=1e-8,
    )


def test_approximate_neighbors_have_high_recall(spark, dirty_dir, dirty_series):
    rows = dirty_series
    actual = index_by_key(
        training.approx_nearest_neighbors(spark, dirty_dir), "district", "day", "place"
    ).reset_index()
    features = brute_force.standardized(
        brute_force.features(rows).to_numpy(), ~rows.is_test
    )
    key_to_index = {key: i for i, key in enumerate(zip(rows.district, rows.day))}
    query_indices = [key_to_index[key] for key in zip(actual.district, actual.day)]
    neighbor_indices = [
        key_to_index[key] for key in zip(actual.neighbor_district, actual.neighbor_day)
    ]
    assert len({*zip(query_indices, neighbor_indices)}) == 5 * rows.is_test.sum()
    assert not rows.is_test[neighbor_indices].any()
    np.testing.assert_allclose(
        actual.distance,
        np.linalg.norm(features[query_indices] - features[neighbor_indices], axis=1),
    )
    kth_distances = nearest(rows, ~rows.is_test, 5, 2)[1][query_indices, -1]
    assert (actual.distance <= kth_distances + 1e-6).mean() >= 0.9


@pytest.mark.parametrize(("p", "scale"), list(product((1, 2), (True, False))))
def test_finds_neighbors_across_sparse_districts_and_blocks(
    spark, monkeypatch, p, scale
):
    monkeypatch.setattr(in_blocks, "__defaults__", (7,))
    monkeypatch.setattr(neighbor_search, "CANDIDATES_PER_STRETCH", 50)
    rng = Random(p)
    days = make_date_range("2023-12-25", 12)
    keys = sorted({(f"D{rng.randrange(60)}", rng.choice(days)) for _ in range(200)})
    rows = pd.DataFrame([(*key, 0) for key in keys], columns=["district", "day", "n"])
    train_mask = pd.Series([rng.random() < 0.7 for _ in keys])
    assert_finds_nearest_neighbors(
        spark, rows, train_mask, NeighborsRegressor(k=4, p=p, standardize=scale)
    )


@pytest.mark.parametrize("p", [1, 2])
def test_finds_neighbors_across_decades_and_month_boundaries(spark, p):
    month_boundaries = [(1, 1), (1, 31), (2, 28), (3, 1), (12, 1), (12, 31)]
    days = [
        date(year, *month_day)
        for year in (1900, 1970, 2023, 2024, 2090)
        for month_day in month_boundaries
    ]
    rows = pd.DataFrame(
        [(district, day, 0) for district in "AB" for day in days],
        columns=["district", "day", "n"],
    )
    train_mask = pd.Series(
        [i % 4 > 0 and day.year != 2090 for i, day in enumerate(rows.day)]
    )
    assert_finds_nearest_neighbors(
        spark, rows, train_mask, NeighborsRegressor(k=20, p=p)
    )


def test_search_with_outlier_year_is_exact_without_collecting_training_rows(
    spark, monkeypatch
):
    recent_days = make_date_range("2024-01-01", 20)
    keys = [("A", day) for day in make_date_range("1924-01-01", 36_545)] + [
        (district, day) for district in "BC" for day in recent_days
    ]
    rows = pd.DataFrame([(*key, 0) for key in keys], columns=["district", "day", "n"])
    train_df = series(spark, rows.to_numpy().tolist())
    with monkeypatch.context() as patch:
        patch.setattr(type(train_df), "toArrow", None)
        model = NeighborsRegressor(k=25).fit(train_df)
    query_indices = [0, 36_544, 36_545, len(rows) - 1]
    actual = index_by_key(
        model.neighbors(series(spark, rows.iloc[query_indices].to_numpy().tolist())),
        "district",
        "day",
        "place",
    )
    features = brute_force.standardized(
        brute_force.features(rows).to_numpy(), slice(None)
    )
    expected_indices, _ = brute_force.neighbors(
        features[query_indices], features, 25, 2
    )
    assert list(zip(actual.neighbor_district, actual.neighbor_day)) == [
        keys[i] for i in expected_indices.ravel()
    ]


@pytest.mark.parametrize(
    ("bits", "problem"), [(1, "cannot search more"), (45, "too large to rank")]
)
def test_rejects_row_index_or_distance_overflow(spark, monkeypatch, bits, problem):
    monkeypatch.setattr(neighbor_search, "ROW_BITS", bits)
    train_df = series(
        spark, [("A", day, 0) for day in make_date_range("2024-01-01", 5)]
    )
    with pytest.raises(PySparkException, match=problem):
        NeighborsRegressor().fit(train_df).transform(train_df).collect()


def test_zero_distance_neighbors_receive_all_weight(spark):
    day, next_day = make_date_range("2024-01-01", 2)
    train_df = series(spark, [("A", day, 2), ("A", day, 4), ("A", next_day, 9)])
    estimates = (
        NeighborsRegressor(k=20)
        .fit(train_df)
        .estimates(series(spark, [("A", day, 0)]), [2])
    )
    assert collect_sorted_rows(estimates, "uniform", "distance") == [(5.0, 3.0)]


def test_transform_preserves_rows_with_duplicate_unseen_or_null_keys(spark):
    day = date(2024, 1, 1)
    model = NeighborsRegressor(k=1).fit(series(spark, [("A", day, 7)]))
    query_df = series(
        spark,
        [("A", day, 0), ("A", day, 1), ("New", day, 2), (None, day, 3), ("A", None, 4)],
    )
    assert [
        estimate
        for _, estimate in collect_sorted_rows(
            model.transform(query_df), "n", "estimate"
        )
    ] == [7, 7, 7, None, None]


@pytest.mark.parametrize("settings", [{"k": 0}, {"p": 0}, {"weights": "equal"}])
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        NeighborsRegressor(**settings)
