"""Neighbourhood boundaries: one row per GeoJSON feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def geojson_features(features: DataFrame) -> DataFrame:
    """Feature rows with their names, ring and point counts, and compact geometry JSON.

    `features` has one row per feature: feature_index, type, properties
    (neighbourhood, neighbourhood_group) and a Polygon geometry.
    """
    total = features.agg(F.count(F.lit(1)).cast("long")).scalar()
    rings = F.col("geometry.coordinates")
    return features.select(
        "feature_index",
        F.col("properties.neighbourhood").alias("neighbourhood"),
        F.col("properties.neighbourhood_group").alias("neighbourhood_group"),
        F.col("geometry.type").alias("geometry_type"),
        F.coalesce(F.size(rings), F.lit(0)).cast("int").alias("ring_count"),
        F.coalesce(F.aggregate(rings, F.lit(0), lambda acc, ring: acc + F.size(ring)), F.lit(0)).cast("int").alias("point_count"),
        F.to_json("geometry").alias("geometry_json"),
        total.alias("feature_count"),
    ).orderBy("feature_index")


def read_geojson_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON FeatureCollection file into one row per feature.

    The whole collection is one JSON document, so each file is read by one
    task; boundary files are small and fixed in size.
    """
    schema = (
        "features array<struct<type: string, properties: struct<neighbourhood: string, "
        "neighbourhood_group: string>, geometry: struct<type: string, "
        "coordinates: array<array<array<double>>>>>>"
    )
    collection = spark.read.schema(schema).option("multiLine", "true").json(path)
    exploded = collection.select(F.posexplode("features").alias("feature_index", "f"))
    return exploded.select(
        F.col("feature_index").cast("long").alias("feature_index"),
        F.col("f.type").alias("type"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )
