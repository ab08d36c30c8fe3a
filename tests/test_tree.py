"""Tests for regression trees and their hyperparameter searches against a brute-force reference tree."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from beatcast.models.tree import TreeRegressor
from beatcast.plans import forecasts, training, tuning
from tests import brute_force
from tests.builders import make_date_range, series
from tests.comparing import index_by_key, collect_sorted_rows

TREE_PARAMS = [(1, 2), (5, 3), (12, 4), (20, 2), (20, 4)]


def compute_tree_errors(
    rows: pd.DataFrame, train_mask: pd.Series, max_depth: int, min_split: int
) -> np.ndarray:
    features = brute_force.features(rows).to_numpy()
    labels = rows.n.to_numpy()
    nodes = brute_force.grow_tree(
        features[train_mask], labels[train_mask], max_depth, min_split
    )
    return brute_force.predict_tree(nodes, features) - labels


def cross_validate(rows: pd.DataFrame, max_depth: int, min_split: int) -> pd.DataFrame:
    scores = []
    for fold in range(5):
        masks = {
            "train": ~rows.is_test & (rows.fold != fold),
            "valid": rows.fold == fold,
        }
        errors = compute_tree_errors(rows, masks["train"], max_depth, min_split)
        losses = {"mae": np.abs(errors), "mse": errors**2}
        scores.append(
            {
                f"{split}_{metric}": loss[masks[split]].mean()
                for split in masks
                for metric, loss in losses.items()
            }
        )
    return pd.DataFrame(scores)


def test_nodes_match_reference_tree(spark, dirty_dir, dirty_series):
    features = brute_force.features(dirty_series)
    nodes = brute_force.grow_tree(
        features.to_numpy(), dirty_series.n.to_numpy(), max_depth=8
    )
    feature_names = dict(enumerate(features.columns))
    assert collect_sorted_rows(training.tree_growth(spark, dirty_dir)) == [
        (
            node_id,
            node_id.bit_length() - 1,
            n_rows,
            pytest.approx(mean),
            feature_names.get(feature),
            threshold,
        )
        for node_id, (n_rows, mean, feature, threshold) in sorted(nodes.items())
    ]


def test_predictions_equal_leaf_means(spark, dirty_dir, dirty_series):
    scored = index_by_key(training.tree_regression(spark, dirty_dir), "district", "day")
    expected_errors = compute_tree_errors(
        dirty_series, ~dirty_series.is_test, max_depth=10, min_split=4
    )
    np.testing.assert_allclose(scored.prediction - scored.n, expected_errors, atol=1e-9)
    leaf_means = scored[~scored.is_test].groupby("leaf").n.mean()
    np.testing.assert_allclose(scored.prediction, leaf_means[scored.leaf])


def test_grid_search_matches_separate_fits(spark, dirty_dir, dirty_series, tmp_path):
    results = index_by_key(
        tuning.tree_grid_search(spark, dirty_dir, str(tmp_path)),
        "max_depth",
        "min_split",
    )
    for params in TREE_PARAMS:
        fold_scores = cross_validate(dirty_series, *params)
        np.testing.assert_allclose(
            results.loc[params, fold_scores.columns], fold_scores.mean(), atol=1e-8
        )
        assert results.valid_mae_std[params] == pytest.approx(
            fold_scores.valid_mae.std(ddof=0)
        )
    assert sorted(results.place) == list(range(1, 61))
    assert results.sort_values("place").valid_mae.is_monotonic_increasing
    assert spark.read.parquet(f"{tmp_path}/fold_scores").count() == 60 * 5


def test_validation_curve_flags_best_depth(spark, dirty_dir, dirty_series):
    curve = index_by_key(tuning.tree_validation_curve(spark, dirty_dir), "max_depth")
    assert list(curve.index) == list(range(1, 21))
    assert list(curve.index[curve.is_best]) == [curve.valid_mae.idxmin()]
    assert curve.valid_mae[7] == pytest.approx(
        cross_validate(dirty_series, 7, 2).valid_mae.mean()
    )


def test_holdout_sweep_ranks_by_train_and_test_mae(
    spark, dirty_dir, dirty_series, tmp_path
):
    scores = index_by_key(
        tuning.tree_holdout_sweep(spark, dirty_dir, str(tmp_path)),
        "max_depth",
        "min_split",
    )
    best_params = index_by_key(
        spark.read.parquet(f"{tmp_path}/best_settings"), "metric", "place"
    )
    errors = {
        params: np.abs(
            compute_tree_errors(dirty_series, ~dirty_series.is_test, *params)
        )
        for params in TREE_PARAMS
    }
    for split, mask in {
        "train": ~dirty_series.is_test,
        "test": dirty_series.is_test,
    }.items():
        ranked = scores.sort_values(f"{split}_mae", kind="stable")
        assert list(ranked[f"{split}_place"]) == list(range(1, 61))
        assert list(ranked.loc[TREE_PARAMS, f"{split}_mae"]) == pytest.approx(
            [errors[params][mask].mean() for params in TREE_PARAMS]
        )
        assert list(
            best_params.loc[f"{split}_mae"].set_index(["max_depth", "min_split"]).index
        ) == list(ranked.index[:5])


def test_full_tree_predicts_unseen_dates(spark, dirty_dir, dirty_series):
    scored = index_by_key(
        forecasts.full_tree_year_ahead(spark, dirty_dir), "district", "day"
    ).reset_index()
    history = dirty_series[:-10]
    assert len(scored) == 365 * history.district.nunique()
    assert (scored.day.min(), scored.day.max()) == (
        date(2024, 6, 18),
        date(2025, 6, 17),
    )

    day_means = history.groupby(
        ["district", history.day.map("{:%m%d}".format)]
    ).n.mean()
    seen_means = np.array(
        [
            day_means.get((row.district, f"{row.day:%m%d}"), np.nan)
            for row in scored.itertuples()
        ]
    )
    nodes = brute_force.grow_tree(
        brute_force.features(history, use_year=False).to_numpy(),
        history.n.to_numpy(),
        30,
    )
    tree_predictions = brute_force.predict_tree(
        nodes, brute_force.features(scored, use_year=False).to_numpy()
    )
    np.testing.assert_array_equal(scored.seen, ~np.isnan(seen_means))
    np.testing.assert_allclose(scored.seen_prediction, seen_means)
    np.testing.assert_allclose(
        scored.prediction, np.where(scored.seen, seen_means, tree_predictions)
    )


def test_splits_impure_node_with_zero_gain(spark):
    day1, day2 = make_date_range("2024-01-01", 2)
    xor_df = series(
        spark, [("A", day1, 0), ("A", day2, 1), ("B", day1, 1), ("B", day2, 0)]
    )
    model = TreeRegressor(max_depth=5).fit(xor_df)
    assert collect_sorted_rows(model.nodes(), "node", "feature")[:3] == [
        (1, "district=A"),
        (2, "day"),
        (3, "day"),
    ]
    assert all(
        n == estimate
        for n, estimate in collect_sorted_rows(model.transform(xor_df), "n", "estimate")
    )


def test_does_not_split_pure_node(spark):
    model = TreeRegressor().fit(
        series(
            spark,
            [
                (district, day, 3)
                for district in "AB"
                for day in make_date_range("2024-01-01", 4)
            ],
        )
    )
    assert collect_sorted_rows(model.nodes()) == [(1, 0, 8, 3.0, None, None)]
    test_df = series(
        spark,
        [("A", None, 0), ("New", date(2030, 1, 1), 1), (None, date(2024, 1, 1), 2)],
    )
    assert collect_sorted_rows(model.transform(test_df), "n", "estimate") == [
        (0, None),
        (1, 3.0),
        (2, 3.0),
    ]


@pytest.mark.parametrize(
    "settings", [{"max_depth": -1}, {"max_depth": 63}, {"min_split": 1}]
)
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        TreeRegressor(**settings)
