"""Feature vectors for use with any ``pyspark.ml`` estimator.

Each vector is the one-hot encoded district followed by calendar features. This package's own regressors
use the same features but derive them from ``district`` and ``day``, since a vector with thousands of
one-hot features would only slow them down.
"""

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    get,
    size,
    unwrap_udt,
)

from beatcast.functions.calendar import calendar_parts
from beatcast.operators.distribution import broadcast_if_small
from beatcast.operators.ranking import index_keys

SEASONAL_PARTS = ("month", "day_of_month")


def one_hot_encode(df: DataFrame, districts: DataFrame) -> DataFrame:
    """Add the sparse one-hot vector ``indicators``, with one element per name in ``districts``, in code point order."""
    district_index = broadcast_if_small(index_keys(districts, "district", "level"))
    encoder = OneHotEncoder(
        inputCol="level", outputCol="indicators", dropLast=False
    ).fit(district_index)
    return encoder.transform(df.join(district_index, "district")).drop("level")


def build_features(
    series: DataFrame, districts: DataFrame, date_parts: Sequence[str]
) -> DataFrame:
    """Replace the count column with ``features`` (the one-hot district, then ``date_parts``) and ``label``."""
    encoded = one_hot_encode(series, districts).withColumns(calendar_parts("day"))
    assembled = VectorAssembler(
        inputCols=["indicators", *date_parts], outputCol="features"
    ).transform(encoded)
    key_cols = (name for name in series.columns if name != "n")
    return assembled.select(
        *key_cols, "features", col("n").cast("double").alias("label")
    )


def describe_features(df: DataFrame, date_parts: Sequence[str]) -> DataFrame:
    """Expand each feature vector into scalar columns: the active one-hot index, the date parts and the vector size."""
    vector = unwrap_udt("features")
    values = vector["values"]
    # VectorAssembler stores short vectors as dense, without size or indices. Date parts are never zero.
    active_index = coalesce(get(vector["indices"], 0), array_position(values, 1.0) - 1)
    return df.select(
        *(name for name in df.columns if name not in ("features", "label")),
        active_index.cast("int").alias("indicator_index"),
        *(
            element_at(values, index).cast("int").alias(name)
            for index, name in enumerate(date_parts, -len(date_parts))
        ),
        coalesce(vector["size"], size(values)).alias("n_features"),
        "label",
    )
