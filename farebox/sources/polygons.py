"""Zone shapes and congestion-boundary features as one polygon table.

Zone shapes arrive as rows of nested coordinate arrays in a planar system
(feet). Boundary features arrive as GeoJSON geometry text in longitude and
latitude. Both become ``polygons: array<array<array<array<double>>>>``
(polygons -> rings, shell first -> [x, y] points), parsed with ``from_json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.projection import LambertConic

POLYGONS_TYPE = "array<array<array<array<double>>>>"
POLYGON_TYPE = "array<array<array<double>>>"


def geojson_polygons(geometry: str = "geometry"):
    """A GeoJSON Polygon or MultiPolygon text as a list of polygons; other types fail."""
    kind = F.get_json_object(F.col(geometry), "$.type")
    coordinates = F.get_json_object(F.col(geometry), "$.coordinates")
    return (
        F.when(kind == "Polygon", F.array(F.from_json(coordinates, POLYGON_TYPE)))
        .when(kind == "MultiPolygon", F.from_json(coordinates, POLYGONS_TYPE))
        .otherwise(F.raise_error(F.concat(F.lit("unsupported GeoJSON geometry type: "),
                                          F.coalesce(kind, F.lit("null")))))
        .cast(POLYGONS_TYPE)
    )


def zone_polygons(zone_shapes: DataFrame) -> DataFrame:
    """Zone shape rows: ``source``, ``shape_id``, ``LocationID``, ``polygons``."""
    return zone_shapes.select(
        F.lit("zone").alias("source"),
        F.col("shape_id").cast("long").alias("shape_id"),
        F.col("LocationID").cast("long").alias("LocationID"),
        F.col("polygons").cast(POLYGONS_TYPE).alias("polygons"),
    )


def boundary_polygons(crz_boundary: DataFrame) -> DataFrame:
    """Boundary features: ``source``, ``shape_id`` (the feature id), null ``LocationID``, ``polygons``."""
    return crz_boundary.select(
        F.lit("boundary").alias("source"),
        F.col("feature_id").cast("long").alias("shape_id"),
        F.lit(None).cast("long").alias("LocationID"),
        geojson_polygons("geometry").alias("polygons"),
    )


def scan_polygons(zone_shapes: DataFrame, crz_boundary: DataFrame) -> DataFrame:
    """Zone shapes and boundary features in one table of uniform nesting depth."""
    return zone_polygons(zone_shapes).unionByName(boundary_polygons(crz_boundary))


def zone_projection(zone_shapes: DataFrame) -> LambertConic:
    """The planar system of the zone shapes, read from their ``crs`` column.

    All shape rows must share one system; the distinct values are at most a
    handful of rows, so they are collected to build the projection constants.
    """
    systems = zone_shapes.select("crs").distinct().limit(2).collect()
    if len(systems) != 1:
        raise ValueError("zone shapes must share exactly one coordinate system")
    return LambertConic.from_row(systems[0]["crs"].asDict())


FEATURE_COLLECTION_SCHEMA = (
    "crs struct<properties: struct<name: string>>, "
    "features array<struct<id: string, properties: map<string, string>, geometry: string>>"
)


def read_geojson_features(spark, path: str) -> DataFrame:
    """Boundary features of GeoJSON FeatureCollection files, one row per feature.

    Each file is one multi-line JSON document. The geometry is kept as JSON text
    (Polygon and MultiPolygon nest to different depths, so no single inferred
    type fits both) and is parsed by ``boundary_polygons``. Features are numbered
    1, 2, ... in file order when they carry no numeric id.
    """
    docs = spark.read.schema(FEATURE_COLLECTION_SCHEMA).option("multiLine", "true").json(path)
    features = docs.select(
        F.coalesce(F.col("crs.properties.name"), F.lit("urn:ogc:def:crs:OGC:1.3:CRS84")).alias("crs"),
        F.posexplode("features").alias("position", "feature"),
    )
    return features.select(
        F.coalesce(F.col("feature.id").try_cast("long"), F.col("position") + 1).cast("long").alias("feature_id"),
        F.coalesce(F.col("feature.properties")["name"], F.lit("")).alias("name"),
        F.col("feature.geometry").alias("geometry"),
        F.col("crs"),
    )
