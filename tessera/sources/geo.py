"""Neighbourhood features: GeoJSON geometry held as coordinate text, with a bedroom
distribution per feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POLYGON = "array<array<array<double>>>"
MULTI_POLYGON = "array<array<array<array<double>>>>"


def positions(geometry_type: Column, coordinates: Column) -> Column:
    """All ``[lon, lat]`` positions of a Polygon or MultiPolygon as ``array<array<double>>``."""
    poly = F.flatten(F.from_json(coordinates, POLYGON))
    multi = F.flatten(F.flatten(F.from_json(coordinates, MULTI_POLYGON)))
    return F.when(geometry_type == "MultiPolygon", multi).otherwise(poly)


FEATURES = ("features array<struct<id:long, properties:struct<name:string, avgbedrooms:array<struct<bedrooms:long, "
            "total:long>>>, geometry:struct<type:string, coordinates:string>>>")


def geojson_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature of a GeoJSON FeatureCollection file: feature_id, name, bedroom
    distribution, geometry type and coordinates as JSON text."""
    doc = spark.read.schema(FEATURES).option("multiLine", True).option("mode", "FAILFAST").json(path)
    return doc.select(F.explode("features").alias("f")).select(
        F.col("f.id").alias("feature_id"), F.col("f.properties.name").alias("name"),
        F.col("f.properties.avgbedrooms").alias("avgbedrooms"),
        F.col("f.geometry.type").alias("geometry_type"), F.col("f.geometry.coordinates").alias("coordinates"))


def geojson_sink(features: DataFrame, path: str) -> None:
    """Write features (as ``geojson_scan`` returns them) as one FeatureCollection in folder ``path``.

    A map needs one file, so the features of one map must fit a task.
    """
    properties = F.to_json(F.struct("name", "avgbedrooms"))
    geometry = F.concat(F.lit('{"type":"'), "geometry_type", F.lit('","coordinates":'), "coordinates", F.lit("}"))
    feature = F.concat(F.lit('{"type":"Feature","id":'), F.col("feature_id").cast("string"), F.lit(',"properties":'),
                       properties, F.lit(',"geometry":'), geometry, F.lit("}"))
    texts = F.transform(F.sort_array(F.collect_list(F.struct("feature_id", feature.alias("text")))), lambda f: f["text"])
    document = F.concat(F.lit('{"type":"FeatureCollection","features":['), F.array_join(texts, ","), F.lit("]}"))
    features.agg(document.alias("value")).coalesce(1).write.text(path)


def area_key(name: Column) -> Column:
    """Area name without white space at its ends and without regard to case."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def bedroom_counts(areas: DataFrame, listings: DataFrame) -> DataFrame:
    """``areas`` with ``avgbedrooms`` counted from the listings of each area; empty where there are none."""
    counts = (listings.where(F.col("bedrooms").isNotNull())
              .groupBy(area_key(F.col("neighbourhood")).alias("area"), F.col("bedrooms").cast("long").alias("bedrooms"))
              .agg(F.count("*").alias("total"))
              .groupBy("area").agg(F.sort_array(F.collect_list(F.struct("bedrooms", "total"))).alias("counted")))
    nothing = F.array().cast("array<struct<bedrooms:long,total:long>>")
    return (areas.drop("avgbedrooms").withColumn("area", area_key(F.col("name"))).join(counts, "area", "left")
            .withColumn("avgbedrooms", F.coalesce("counted", nothing)).drop("area", "counted"))


def feature_summary(features: DataFrame) -> DataFrame:
    """Per feature: number of positions, the distribution sorted by bedrooms and its largest
    total (null when the distribution is null or empty)."""
    return features.select(
        "feature_id", "name", "geometry_type",
        F.size(positions(F.col("geometry_type"), F.col("coordinates"))).cast("bigint").alias("points"),
        F.sort_array("avgbedrooms").alias("distribution"),
        F.array_max(F.transform("avgbedrooms", lambda s: s["total"])).alias("max_total"))


def feature_bounds(features: DataFrame) -> DataFrame:
    """Longitude/latitude bounding box over every position of every feature."""
    pts = features.select(F.explode(positions(F.col("geometry_type"), F.col("coordinates"))).alias("p"))
    return pts.agg(F.min(F.col("p")[0]).alias("min_lon"), F.min(F.col("p")[1]).alias("min_lat"),
                   F.max(F.col("p")[0]).alias("max_lon"), F.max(F.col("p")[1]).alias("max_lat"))
