"""Zone jobs: the lookup, the polygon tables and the congestion-zone classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import enrich, spatial
from farebox.plans.study import TripStudy
from farebox.session import Tables
from farebox.sources import polygons


def scan_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone id, borough and name under the trip table's names; a repeated id fails."""
    return enrich.zone_lookup_dimension(Tables(spark, data_dir).read("zone_lookup"))


def scan_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone shapes and GeoJSON boundary features in one polygon table."""
    t = Tables(spark, data_dir)
    return polygons.scan_polygons(t.read("zone_shapes"), t.read("crz_boundary"))


def reproject_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boundary vertex projected into the zones' planar system (feet)."""
    study = TripStudy.of(spark, data_dir)
    return spatial.reproject_vertices(study.boundary, study.projection)


def dissolve_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature count, summed feature areas and the area of their union."""
    study = TripStudy.of(spark, data_dir)
    return spatial.dissolve_boundary(study.boundary, study.projection)


def zone_overlap_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: area, area inside the boundary, and their ratio."""
    return TripStudy.of(spark, data_dir).zone_fractions.orderBy("PULocationID")


def crz_zone_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: overlap fraction and whether more than half lies inside the boundary."""
    return TripStudy.of(spark, data_dir).flags.orderBy("PULocationID")


def boundary_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones overlapping the boundary partly, but not by more than half."""
    return TripStudy.of(spark, data_dir).boundary_band.orderBy("PULocationID")


def crz_zone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many zones are flagged, out of all zones with a shape."""
    return TripStudy.of(spark, data_dir).flags.agg(
        F.count_if("is_crz_zone").alias("crz_zones"),
        F.count(F.lit(1)).alias("zones"),
    )


# Reference SQL (DuckDB) for the lookup scan, over a view named after the table.
SCAN_ZONE_LOOKUP_SQL = """
SELECT CAST(LocationID AS BIGINT) AS PULocationID, Borough AS pickup_borough, Zone AS pickup_zone_name
FROM zone_lookup
"""

SCAN_POLYGONS_SQL = """
SELECT 'zone' AS source, shape_id, LocationID, polygons FROM zone_shapes
UNION ALL
SELECT 'boundary', feature_id, CAST(NULL AS BIGINT),
       CASE json_extract_string(geometry, '$.type')
            WHEN 'Polygon' THEN [from_json(json_extract(geometry, '$.coordinates'), '[[["DOUBLE"]]]')]
            ELSE from_json(json_extract(geometry, '$.coordinates'), '[[[["DOUBLE"]]]]') END
FROM crz_boundary
"""

# Lambert conformal conic (two standard parallels, ellipsoid) of every boundary
# vertex, with the parameters read from the zone shapes' coordinate system.
REPROJECT_VERTICES_SQL = """
WITH p AS (
    SELECT DISTINCT crs.lat_1 AS lat_1, crs.lat_2 AS lat_2, crs.lat_0 AS lat_0, crs.lon_0 AS lon_0,
           crs.false_easting_ft AS fe, crs.false_northing_ft AS fn, crs.foot_m AS foot,
           crs.ellipsoid_a_m AS a, 1 / crs.ellipsoid_inv_flattening AS f
    FROM zone_shapes
), e AS (SELECT *, sqrt(2 * f - f * f) AS ecc FROM p
), k AS (
    SELECT *,
           cos(radians(lat_1)) / sqrt(1 - pow(ecc * sin(radians(lat_1)), 2)) AS m1,
           cos(radians(lat_2)) / sqrt(1 - pow(ecc * sin(radians(lat_2)), 2)) AS m2,
           tan(pi() / 4 - radians(lat_1) / 2)
               / pow((1 - ecc * sin(radians(lat_1))) / (1 + ecc * sin(radians(lat_1))), ecc / 2) AS t1,
           tan(pi() / 4 - radians(lat_2) / 2)
               / pow((1 - ecc * sin(radians(lat_2))) / (1 + ecc * sin(radians(lat_2))), ecc / 2) AS t2,
           tan(pi() / 4 - radians(lat_0) / 2)
               / pow((1 - ecc * sin(radians(lat_0))) / (1 + ecc * sin(radians(lat_0))), ecc / 2) AS t0
    FROM e
), c AS (SELECT *, (ln(m1) - ln(m2)) / (ln(t1) - ln(t2)) AS n FROM k
), cone AS (SELECT *, m1 / (n * pow(t1, n)) AS big_f FROM c
), polys AS (
    SELECT feature_id,
           CASE json_extract_string(geometry, '$.type')
                WHEN 'Polygon' THEN [from_json(json_extract(geometry, '$.coordinates'), '[[["DOUBLE"]]]')]
                ELSE from_json(json_extract(geometry, '$.coordinates'), '[[[["DOUBLE"]]]]') END AS polygons
    FROM crz_boundary
), parts AS (
    SELECT feature_id, generate_subscripts(polygons, 1) - 1 AS part, unnest(polygons) AS rings FROM polys
), rings AS (
    SELECT feature_id, part, generate_subscripts(rings, 1) - 1 AS ring, unnest(rings) AS pts FROM parts
), vertices AS (
    SELECT feature_id, part, ring, generate_subscripts(pts, 1) - 1 AS vertex, unnest(pts) AS pt FROM rings
), projected AS (
    SELECT v.*, a * big_f * pow(tan(pi() / 4 - radians(pt[2]) / 2)
               / pow((1 - ecc * sin(radians(pt[2]))) / (1 + ecc * sin(radians(pt[2]))), ecc / 2), n) AS rho,
           a * big_f * pow(t0, n) AS rho0, n * radians(pt[1] - lon_0) AS theta, foot, fe, fn
    FROM vertices v, cone
)
SELECT CAST(feature_id AS BIGINT) AS feature_id, CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring,
       CAST(vertex AS INTEGER) AS vertex, rho * sin(theta) / foot + fe AS x, (rho0 - rho * cos(theta)) / foot + fn AS y
FROM projected
"""
