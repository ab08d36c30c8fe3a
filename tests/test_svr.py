"""Tests for support vector regression against the exact kernel solution and simple baselines."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from beatcast.models import svr_training
from beatcast.models.kernels import GaussianMap, PolynomialMap
from beatcast.models.scaling import Scaling
from beatcast.models.splits import TEST_FOLD, assign_folds
from beatcast.models.svr import KERNELS, SvrRegressor
from beatcast.plans import training, tuning
from tests import brute_force
from tests.builders import make_date_range, report, series, write_tables
from tests.comparing import index_by_key, collect_sorted_rows

REGRESSIONS_BY_KERNEL = {
    "poly": training.svr_poly_regression,
    "rbf": training.svr_rbf_regression,
}


def compute_exact_estimates(
    rows: pd.DataFrame, train_mask: pd.Series, kernel: str, c: float = 100, **shape
) -> np.ndarray:
    features = brute_force.standardized(
        brute_force.features(rows).to_numpy(), train_mask
    )
    gram = brute_force.kernel_matrix(features, features[train_mask], kernel, **shape)
    return brute_force.fit_predict_svr(
        gram, train_mask.to_numpy(), rows.n.to_numpy(float), c
    )


@pytest.fixture(scope="module")
def seasonal_rows() -> pd.DataFrame:
    """Daily counts with monthly seasonality, varying in series length and base rate by district."""
    rng = np.random.default_rng(1)
    district_specs = {"A": (150, 40), "B": (150, 8), "C": (90, 15), "D": (6, 2)}
    rows = [
        (
            district,
            day,
            int(rng.poisson(base_rate * (1.5 + np.sin(day.day / 5)))),
            rng.random() < 0.3,
        )
        for district, (n_days, base_rate) in district_specs.items()
        for day in make_date_range("2023-10-15", n_days)
    ]
    return pd.DataFrame(rows, columns=["district", "day", "n", "is_test"])


@pytest.mark.parametrize(
    "settings",
    [
        {"kernel": "rbf"},
        {"kernel": "rbf", "c": 1},
        {"kernel": "poly"},
        {"kernel": "poly", "degree": 2, "coef0": 5},
    ],
    ids=str,
)
def test_estimates_are_close_to_exact_solution(spark, seasonal_rows, settings):
    rows = seasonal_rows
    columns = ["district", "day", "n"]
    model = SvrRegressor(**settings).fit(
        series(spark, rows.loc[~rows.is_test, columns].to_numpy().tolist())
    )
    scored = index_by_key(
        model.transform(series(spark, rows[columns].to_numpy().tolist())),
        "district",
        "day",
    )
    exact = compute_exact_estimates(rows, ~rows.is_test, **settings)
    assert (
        np.abs(scored.estimate.to_numpy() - exact).mean()
        <= 0.1 * np.abs(rows.n - exact).mean()
    )


@pytest.mark.parametrize("kernel", KERNELS)
def test_holdout_mae_matches_exact_solution(spark, dirty_dir, dirty_series, kernel):
    scored = index_by_key(
        REGRESSIONS_BY_KERNEL[kernel](spark, dirty_dir), "district", "day"
    )
    exact = compute_exact_estimates(dirty_series, ~dirty_series.is_test, kernel)
    mae, exact_mae = (
        (scored.n - estimates)[scored.is_test].abs().mean()
        for estimates in (scored.prediction, exact)
    )
    assert np.isfinite(scored.prediction).all()
    assert mae == pytest.approx(exact_mae, rel=0.03)


@pytest.mark.parametrize("kernel", KERNELS)
def test_holdout_mae_is_comparable_to_district_median_baseline(
    spark, larger_sample_dir, kernel
):
    scored = index_by_key(
        REGRESSIONS_BY_KERNEL[kernel](spark, larger_sample_dir), "district", "day"
    ).reset_index()
    test = scored[scored.is_test]
    medians = scored[~scored.is_test].groupby("district").n.median()
    assert (test.n - test.prediction).abs().mean() <= 1.05 * (
        test.n - test.district.map(medians)
    ).abs().mean()


def test_grid_search_scores_each_fold_and_refits_best_kernel(
    spark, dirty_dir, dirty_series, tmp_path
):
    rows = dirty_series
    scores = index_by_key(
        tuning.svr_grid_search(spark, dirty_dir, str(tmp_path)), "kernel", "fold"
    )
    assert list(scores.index) == [
        (kernel, fold) for kernel in KERNELS for fold in range(5)
    ]
    for kernel, fold in [("poly", 0), ("rbf", 3)]:
        train_mask = ~rows.is_test & (rows.fold != fold)
        valid_mask = rows.fold == fold
        errors = (rows.n - compute_exact_estimates(rows, train_mask, kernel)).abs()
        score = scores.loc[kernel, fold]
        assert (score.n_train, score.n_valid) == (train_mask.sum(), valid_mask.sum())
        assert score.train_mae == pytest.approx(errors[train_mask].mean(), rel=0.03)
        assert score.valid_mae == pytest.approx(errors[valid_mask].mean(), rel=0.03)
    best_model_summary = spark.read.parquet(f"{tmp_path}/winner/summary").first()
    assert (
        best_model_summary.kernel == scores.groupby("kernel").valid_mae.mean().idxmin()
    )


def test_wide_grid_search_ranks_all_param_combinations(spark, dirty_dir, dirty_series):
    results = index_by_key(tuning.svr_wide_grid_search(spark, dirty_dir), "place")
    assert list(results.index) == list(range(1, 73))
    assert results.valid_mae.is_monotonic_increasing
    assert results.groupby("kernel").valid_mae.nunique().to_dict() == {
        "poly": 36,
        "rbf": 3,
    }

    rows = dirty_series
    mae_by_params = results.set_index(["kernel", "c", "coef0", "degree"]).valid_mae
    for kernel, c, coef0, degree in [
        ("poly", 1, 2, 2),
        ("poly", 50, 5, 4),
        ("rbf", 1, 4, 3),
    ]:
        errors_by_fold = [
            (
                rows.n
                - compute_exact_estimates(
                    rows,
                    ~rows.is_test & ~valid_mask,
                    kernel,
                    c,
                    coef0=coef0,
                    degree=degree,
                )
            )[valid_mask]
            for valid_mask in (rows.fold == fold for fold in range(5))
        ]
        exact_mae = np.mean([errors.abs().mean() for errors in errors_by_fold])
        assert mae_by_params[kernel, c, coef0, degree] == pytest.approx(
            exact_mae, rel=0.03
        )


def test_holdout_sweep_counts_one_hot_features_of_test_only_districts(spark, tmp_path):
    daily_counts = [
        (day, round(20 + 18 * np.sin(day.day / 2.5)))
        for day in make_date_range("2024-01-01", 120)
    ]
    reports = [report(str(day)) for day, n in daily_counts for _ in range(n)]
    single_day_df = assign_folds(
        series(spark, [(f"D{i}", date(2024, 1, 1), 1) for i in range(30)])
    )
    reports += [
        report("2024-01-01", row.district)
        for row in single_day_df.collect()
        if row.fold == TEST_FOLD
    ]
    data_dir = write_tables(tmp_path, incident_history=reports)
    rows = index_by_key(
        training.split_and_folds(spark, data_dir), "district", "day"
    ).reset_index()
    scores = index_by_key(tuning.svr_holdout_sweep(spark, data_dir), "kernel")
    for kernel in KERNELS:
        errors = (
            (
                rows.n
                - compute_exact_estimates(rows, ~rows.is_test, kernel, count_all=True)
            )
            .abs()
            .groupby(rows.is_test)
        )
        assert list(scores.loc[kernel, ["train_mae", "test_mae"]]) == pytest.approx(
            list(errors.mean()), rel=0.03
        )
    nonconstant_features_mae = (
        (rows.n - compute_exact_estimates(rows, ~rows.is_test, "rbf"))
        .abs()[~rows.is_test]
        .mean()
    )
    assert scores.train_mae["rbf"] > 1.3 * nonconstant_features_mae
    assert scores.place[scores.test_mae.idxmin()] == 1


def test_feature_map_size_is_independent_of_data_size():
    def make_scaling(n_districts: int, district_size: int) -> Scaling:
        calendar_stats = [2023, 6, 16], [0.7, 3.5, 8.8], [2022, 1, 1], [2024, 12, 31]
        return Scaling(
            np.array([district_size]),
            np.array([n_districts]),
            0,
            *map(np.array, calendar_stats),
        )

    assert (
        PolynomialMap.of(make_scaling(4000, 595), 1 / 4003, coef0=3, degree=3).size
        == 20
    )
    assert (
        GaussianMap.of(make_scaling(20, 5), 1 / 23).size
        == GaussianMap.of(make_scaling(4000, 595), 1 / 23).size
    )


@pytest.mark.parametrize("kernel", KERNELS)
def test_holdout_mae_is_close_to_exact_solution_with_many_small_districts(
    spark, kernel
):
    rng = np.random.default_rng(2)
    records = [
        (f"D{i:03}", day, int(rng.poisson((2 + i % 9) * (1.5 + np.sin(day.day / 5)))))
        for i in range(150)
        for day in sorted(
            rng.choice(make_date_range("2023-11-01", 90), 10, replace=False)
        )
    ]
    rows = pd.DataFrame(records, columns=["district", "day", "n"])
    train_mask = pd.Series(rng.random(len(records)) < 0.7)
    model = SvrRegressor(kernel).fit(
        series(spark, rows[train_mask].to_numpy().tolist())
    )
    estimates = index_by_key(
        model.transform(series(spark, records)), "district", "day"
    ).estimate.to_numpy()
    exact = compute_exact_estimates(rows, train_mask, kernel)
    assert (rows.n - estimates)[~train_mask].abs().mean() <= 1.1 * (rows.n - exact)[
        ~train_mask
    ].abs().mean()


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(svr_training, "MAX_PASSES", 6)
    monkeypatch.setattr(svr_training, "TOLERANCE", 1e-12)
    with pytest.raises(svr_training.NotConvergedError):
        SvrRegressor().fit(
            series(
                spark,
                [
                    ("A", day, day.day**2 % 7)
                    for day in make_date_range("2024-01-01", 60)
                ],
            )
        )


@pytest.mark.parametrize("kernel", KERNELS)
def test_fits_single_training_row(spark, kernel):
    day = date(2024, 1, 1)
    model = SvrRegressor(kernel).fit(series(spark, [("A", day, 4)]))
    scored_df = model.transform(
        series(spark, [("A", day, 0), ("New", day, 1), ("A", None, 2)])
    )
    expected = pytest.approx(4, abs=0.1)
    assert collect_sorted_rows(scored_df, "n", "estimate") == [
        (0, expected),
        (1, expected),
        (2, None),
    ]


@pytest.mark.parametrize(
    "settings", [{"kernel": "linear"}, {"gamma": "wide"}, {"c": 0}, {"coef0": 0}]
)
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        SvrRegressor(**settings)
