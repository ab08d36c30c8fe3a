"""Shared fixtures for the SparkSession and the input table directories."""

import os
from collections.abc import Iterator

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from beatcast.plans.training_sql import SPLIT_AND_FOLDS
from beatcast.schemas import TABLES
from beatcast.session import build_session
from tests.builders import write_tables
from tests.comparing import run_sql
from tests.dirty_tables import make_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Local SparkSession in a time zone with daylight saving time, to expose timezone-dependent results."""
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the smallest sample dataset."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Directory of a sample dataset with enough reports per day to train meaningful models."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    """Directory of small tables with frequent invalid values, ties and duplicates."""
    return write_tables(tmp_path_factory.mktemp("dirty"), **make_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which every input table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, []))


@pytest.fixture(scope="session")
def dirty_series(dirty_dir) -> pd.DataFrame:
    """DuckDB-computed daily series of the dirty history, with ``is_test`` and ``fold``, sorted by district and day."""
    return run_sql(f"{SPLIT_AND_FOLDS} ORDER BY district, day", dirty_dir).to_pandas()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample data set {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
