"""Regressors, feature engineering and hyperparameter search for daily district counts."""
