"""Read district boundaries from GeoJSON feature collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get_json_object,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from beatcast.functions.parsing import parse_json
from beatcast.sources.files import read_documents

ID_PROPERTY = "DISTRICT"

# Polygons and multipolygons have different nesting depths, so the geometry is kept as a JSON string.
FEATURE_SCHEMA = (
    StructType()
    .add("properties", MapType(StringType(), StringType()))
    .add("geometry", StringType())
)
FEATURE_COLLECTION_SCHEMA = StructType().add("features", ArrayType(FEATURE_SCHEMA))


def read_boundary_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of GeoJSON files into a DataFrame of ``file_id``, ``file_name`` and ``geojson``."""
    return read_documents(spark, directory, "geojson")


def parse_boundaries(files: DataFrame, id_property: str = ID_PROPERTY) -> DataFrame:
    """Parse GeoJSON into one row per feature or featureless document, with any validation error in ``problem``."""
    parsed = files.select(
        "file_id",
        parse_json(col("geojson"), FEATURE_COLLECTION_SCHEMA).alias("document"),
    )
    exploded = parsed.withColumn("malformed", isnull("document")).select(
        "file_id",
        "malformed",
        posexplode_outer("document.features").alias("at", "feature"),
    )
    feature_id = try_element_at("feature.properties", lit(id_property))
    validation_error = (
        when(col("malformed"), "malformed document")
        .when(isnull("at"), "no features")
        .when(feature_id.isNull(), "feature without id")
    )
    return exploded.select(
        "file_id",
        (col("at") + 1).alias("feature_no"),
        feature_id.alias("feature_id"),
        greatest(size("feature.properties"), lit(0)).alias("n_properties"),
        get_json_object("feature.geometry", "$.type").alias("geometry_type"),
        "feature.geometry",
        validation_error.alias("problem"),
    )


def get_boundary_features(parsed: DataFrame) -> DataFrame:
    """Return the feature rows from parsed boundaries."""
    return parsed.where(isnotnull("feature_no")).drop("problem")


def get_invalid_boundaries(parsed: DataFrame) -> DataFrame:
    """Return the documents and features that failed validation and cannot be matched to a district."""
    return parsed.where(isnotnull("problem")).select("file_id", "feature_no", "problem")


def boundary_features(files: DataFrame, id_property: str = ID_PROPERTY) -> DataFrame:
    """Return one row per feature in the well-formed documents, using ``id_property`` as the feature ID."""
    return get_boundary_features(parse_boundaries(files, id_property))
