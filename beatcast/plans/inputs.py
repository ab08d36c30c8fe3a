"""Shared helpers for loading and preparing job inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatcast.models.base import CountModel, CountRegressor
from beatcast.models.blocks import TrainingSet
from beatcast.models.seasonal import SeasonalRegressor
from beatcast.models.splits import FOLDS, assign_folds
from beatcast.models.storage import load_model
from beatcast.operators.cleaning import LEGACY_COLUMN_MAPPING
from beatcast.operators.series import daily_counts
from beatcast.plans.ingest import snapshot_load
from beatcast.reports.forecast import (
    SERIES_INPUTS,
    build_complete_series,
    build_production_series,
)
from beatcast.sources.boundaries import read_boundary_files
from beatcast.sources.records import type_legacy
from beatcast.sources.snapshots import ExportFolder, parse_csv_records
from beatcast.sources.tables import read_required, read_table


def read_history(
    spark: SparkSession, data_dir: str | None, history_dir: str | None, loaded_dir: str
) -> DataFrame:
    """Read the history table or, if ``history_dir`` is set, validate and load its CSV exports into ``loaded_dir``."""
    if history_dir:
        return snapshot_load(spark, None, loaded_dir, history_dir)
    return read_required(spark, data_dir, "incident_history", SERIES_INPUTS)


def read_legacy(
    spark: SparkSession, data_dir: str | None, legacy_dir: str | None
) -> DataFrame:
    """Read the series input columns from the legacy table, or from the CSV exports in ``legacy_dir`` if set."""
    columns = [
        legacy_name
        for legacy_name, current_name in LEGACY_COLUMN_MAPPING.items()
        if current_name in SERIES_INPUTS
    ]
    if legacy_dir:
        return type_legacy(
            parse_csv_records(ExportFolder(spark, legacy_dir), columns)
        ).where("reason IS NULL")
    return read_required(spark, data_dir, "legacy_incidents", columns)


def read_boundaries(
    spark: SparkSession, data_dir: str | None, boundaries_dir: str | None
) -> DataFrame:
    """Read the ``boundary_files`` table, or the GeoJSON files in ``boundaries_dir`` if set."""
    if boundaries_dir:
        return read_boundary_files(spark, boundaries_dir)
    return read_required(spark, data_dir, "boundary_files", ("file_id", "geojson"))


def load_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed reports by district and day, grouping those without a district under null."""
    return daily_counts(read_table(spark, data_dir, "incident_feed"))


def train_on_history(
    spark: SparkSession, data_dir: str, regressor: CountRegressor | None = None
) -> CountModel:
    """Fit a regressor on the history snapshot, defaulting to the production forecast's regressor."""
    series = build_production_series(read_table(spark, data_dir, "incident_history"))
    return (regressor or SeasonalRegressor()).fit(series)


def load_or_train_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> CountModel:
    """Load the model from ``model_dir`` if set; otherwise train the production forecast model."""
    return (
        load_model(spark, model_dir) if model_dir else train_on_history(spark, data_dir)
    )


def build_history_training_set(
    spark: SparkSession, data_dir: str, folds: Sequence[int] = FOLDS
) -> TrainingSet:
    """Pack the historical daily series into a training set with a 70/30 split and the given holdout ``folds``."""
    return TrainingSet.of(
        assign_folds(
            build_complete_series(read_table(spark, data_dir, "incident_history"))
        ),
        folds,
    )
