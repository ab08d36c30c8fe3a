"""Model persistence, so that another application can score rows without refitting.

Data that scales with the number of districts is stored as Parquet, and the rest as a single JSON document.
Nothing is pickled, so loading a model never executes code from its files.
"""

import json
from dataclasses import fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatcast.models.base import CountModel
from beatcast.models.forest import Forest
from beatcast.models.kernels import GaussianMap, PolynomialMap
from beatcast.models.neighbors import NeighborsModel, NeighborsRegressor
from beatcast.models.scaling import Scaling
from beatcast.models.search import ChosenModel
from beatcast.models.seasonal import FullTreeModel, SeasonalModel
from beatcast.models.svr import SvrModel
from beatcast.models.svr_training import Problem
from beatcast.models.tree import TreeModel
from beatcast.sources.sinks import write_dataset
from beatcast.sources.stored_table import StoredTable

_MODEL_CLASSES = (
    SeasonalModel,
    FullTreeModel,
    TreeModel,
    NeighborsModel,
    SvrModel,
    ChosenModel,
)
_COMPONENT_CLASSES = (
    Scaling,
    Forest,
    NeighborsRegressor,
    Problem,
    PolynomialMap,
    GaussianMap,
)
_CLASSES_BY_NAME = {cls.__name__: cls for cls in (*_MODEL_CLASSES, *_COMPONENT_CLASSES)}


def save_model(model: CountModel, path: str) -> None:
    """Save a model as the next version under ``path``, committing only after all its components are written."""
    spark = model.districts.sparkSession
    versions = _versions_table(spark, path)
    version = versions.next_commit()
    document = json.dumps(_serialize(model, path, f"tables/{version}"))
    versions.replace(spark.sql("SELECT ? AS document", [document]), version)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a model has been saved under ``path``."""
    return bool(_versions_table(spark, path).commits())


def load_model(spark: SparkSession, path: str) -> CountModel:
    """Load the latest model version saved under ``path``."""
    version_row = _versions_table(spark, path).read().first()
    if version_row is None:
        raise FileNotFoundError(f"No model has been saved under {path}")
    return _deserialize(spark, json.loads(version_row.document), path)


def _versions_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(
        spark, f"{path}/versions", StructType().add("document", "string")
    )


def _serialize(component: Any, path: str, subdir: str) -> dict:
    """Convert a model component to a JSON-compatible dict, writing DataFrames to ``subdir`` under ``path``."""
    if isinstance(component, DataFrame):
        write_dataset(component, f"{path}/{subdir}")
        return {"table": subdir, "schema": component.schema.jsonValue()}
    if isinstance(component, np.ndarray):
        return {"array": component.tolist(), "dtype": component.dtype.name}
    if is_dataclass(component):
        field_names = (field.name for field in fields(component))
        serialized_fields = {
            name: _serialize(getattr(component, name), path, f"{subdir}/{name}")
            for name in field_names
        }
        return {"class": type(component).__name__, "fields": serialized_fields}
    return {"value": component}


def _deserialize(spark: SparkSession, serialized: dict, path: str) -> Any:
    match serialized:
        case {"table": subdir, "schema": schema}:
            return spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{subdir}"
            )
        case {"array": values, "dtype": dtype}:
            return np.array(values, dtype=dtype)
        case {"class": name, "fields": serialized_fields}:
            return _CLASSES_BY_NAME[name](
                **{
                    field: _deserialize(spark, value, path)
                    for field, value in serialized_fields.items()
                }
            )
        case _:
            return serialized["value"]
