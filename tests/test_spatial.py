import json
import math
import random

import numpy as np
import pytest

from farebox.functions.projection import LambertConic
from farebox.operators import spatial
from farebox.plans import zones
from oracle import compare
from farebox.sources.polygons import boundary_polygons, scan_polygons

ZONE_SCHEMA = "shape_id long, LocationID long, polygons array<array<array<array<double>>>>"


def square(x0, y0, x1, y1, clockwise=False):
    ring = [[float(x0), float(y0)], [float(x1), float(y0)], [float(x1), float(y1)], [float(x0), float(y1)],
            [float(x0), float(y0)]]
    return ring[::-1] if clockwise else ring


def polygon_feature(*rings):
    return {"type": "Polygon", "coordinates": [list(r) for r in rings]}


def overlap(spark, zone_polygons, features):
    z = spark.createDataFrame([(1, 7, zone_polygons)], ZONE_SCHEMA)
    b = spark.createDataFrame([(i + 1, json.dumps(f)) for i, f in enumerate(features)],
                              "feature_id long, geometry string")
    rows = spatial.zone_overlap_fraction(z, boundary_polygons(b), None).collect()
    assert len(rows) == 1
    return rows[0]


CASES = [
    ("equal", [[square(0, 0, 10, 10)]], [polygon_feature(square(0, 0, 10, 10))], 1.0),
    ("touching", [[square(0, 0, 10, 10)]], [polygon_feature(square(10, 0, 20, 10))], 0.0),
    ("overlapping features count once", [[square(0, 0, 10, 10)]],
     [polygon_feature(square(0, 0, 4, 10)), polygon_feature(square(2, 0, 5, 10))], 0.5),
    ("triangle", [[square(0, 0, 10, 10)]], [polygon_feature([[0., 0.], [10., 0.], [0., 10.], [0., 0.]])], 0.5),
    ("concave", [[square(0, 0, 10, 10)]],
     [polygon_feature([[0., 0.], [10., 0.], [10., 4.], [4., 4.], [4., 10.], [0., 10.], [0., 0.]])], 0.64),
    ("zone with a hole", [[square(0, 0, 10, 10), square(2, 2, 8, 8)]], [polygon_feature(square(0, 0, 8, 10))],
     0.6875),
    ("zone in two parts", [[square(0, 0, 10, 10)], [square(20, 0, 30, 10)]],
     [polygon_feature(square(0, 0, 25, 10))], 0.75),
    ("clockwise rings", [[square(0, 0, 10, 10, clockwise=True)]],
     [{"type": "MultiPolygon", "coordinates": [[square(0, 0, 5, 10, clockwise=True)]]}], 0.5),
]


@pytest.mark.parametrize("name,zone,features,expected", CASES, ids=[c[0] for c in CASES])
def test_overlay_cases(spark, name, zone, features, expected):
    row = overlap(spark, zone, features)
    assert row["crz_overlap_fraction"] == pytest.approx(expected, abs=1e-9)


def test_shape_rows_of_one_zone_are_one_region(spark):
    z = spark.createDataFrame([(1, 7, [[square(0, 0, 10, 10)]]), (2, 7, [[square(10, 0, 20, 10)]])], ZONE_SCHEMA)
    b = spark.createDataFrame([(1, json.dumps(polygon_feature(square(5, 0, 15, 10))))],
                              "feature_id long, geometry string")
    rows = spatial.zone_overlap_fraction(z, boundary_polygons(b), None).collect()
    assert [(r["PULocationID"], r["zone_area"], r["overlap_area"]) for r in rows] == [(7, 200.0, 100.0)]


def _inside(point, rings):
    x, y = point
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
    return inside


def _star(cx, cy, radius, points, rng):
    ring = []
    for k in range(points):
        angle = 2 * math.pi * k / points
        r = radius * (0.45 + 0.55 * rng.random())
        ring.append([cx + r * math.cos(angle), cy + r * math.sin(angle)])
    return ring + [ring[0]]


def test_overlay_agrees_with_sampling_on_random_shapes(spark):
    rng = random.Random(7)
    zone = _star(0.0, 0.0, 10.0, 23, rng)
    features = [_star(4.0, 1.0, 8.0, 17, rng), _star(-3.0, -2.0, 7.0, 11, rng)]
    row = overlap(spark, [[zone]], [polygon_feature(f) for f in features])
    xs = np.linspace(-12, 12, 601)
    hits_zone = hits_both = 0
    for x in xs:
        for y in xs:
            if _inside((x, y), [zone]):
                hits_zone += 1
                if any(_inside((x, y), [f]) for f in features):
                    hits_both += 1
    assert row["crz_overlap_fraction"] == pytest.approx(hits_both / hits_zone, abs=0.01)
    cell = (xs[1] - xs[0]) ** 2
    assert row["zone_area"] == pytest.approx(hits_zone * cell, rel=0.01)


def test_dissolved_area_does_not_depend_on_strips(spark):
    rng = random.Random(11)
    shapes = [polygon_feature(_star(5.0 * i, rng.random(), 6.0, 19, rng)) for i in range(4)]
    shapes += [polygon_feature(square(40, 0, 50, 10), square(42, 2, 48, 8)), polygon_feature(square(45, 0, 55, 10))]
    b = spark.createDataFrame([(i, json.dumps(f)) for i, f in enumerate(shapes)], "feature_id long, geometry string")
    whole, cut = (spatial.dissolve_boundary(boundary_polygons(b), None, n).first() for n in (10_000, 7))
    assert cut["boundary_area"] == pytest.approx(whole["boundary_area"], rel=1e-12)
    assert cut["features"] == 6 and cut["boundary_area"] < cut["feature_area_sum"]
    squares = spatial.dissolve_boundary(boundary_polygons(b.filter("feature_id > 3")), None, 2).first()
    assert squares["boundary_area"] == pytest.approx(150 - 3 * 6)  # the hole is half covered
    assert spatial.dissolve_boundary(boundary_polygons(b.limit(0)), None).first()["boundary_area"] == 0.0


def test_projection_origin_and_python_agree(spark):
    lcc = LambertConic(lat_1=40.62, lat_2=40.98, lat_0=40.05, lon_0=-74.02, false_easting_ft=1_000_000.0,
                       false_northing_ft=50_000.0, foot_m=0.3048, ellipsoid_a_m=6378137.0,
                       ellipsoid_inv_flattening=298.257222101)
    x0, y0 = lcc.project_python(-74.02, 40.05)
    assert (x0, y0) == (pytest.approx(1_000_000.0), pytest.approx(50_000.0))
    df = spark.createDataFrame([(-74.1, 40.6), (-73.9, 40.8)], "lon double, lat double")
    x, y = lcc.project(df["lon"], df["lat"])
    got = df.select(x.alias("x"), y.alias("y")).collect()
    for (lon, lat), r in zip([(-74.1, 40.6), (-73.9, 40.8)], got):
        px, py = lcc.project_python(lon, lat)
        assert r["x"] == pytest.approx(px, abs=1e-6) and r["y"] == pytest.approx(py, abs=1e-6)
    # one degree of latitude is about 364,000 feet
    _, ya = lcc.project_python(-74.02, 40.5)
    _, yb = lcc.project_python(-74.02, 41.5)
    assert yb - ya == pytest.approx(364_000, rel=0.01)


def test_landed_zones_classification(spark, small_dir):
    flags = zones.crz_zone_flags(spark, small_dir).collect()
    assert len(flags) == 263
    assert all(0.0 <= r["crz_overlap_fraction"] <= 1.0 for r in flags)
    band = zones.boundary_zones(spark, small_dir).collect()
    assert all(0 < round(r["crz_overlap_fraction"], 9) <= 0.5 for r in band)
    counted = zones.crz_zone_count(spark, small_dir).first()
    assert counted["crz_zones"] == sum(r["is_crz_zone"] for r in flags)
    dissolved = zones.dissolve_boundary(spark, small_dir).first()
    assert dissolved["features"] == 3
    assert 0 < dissolved["boundary_area"] <= dissolved["feature_area_sum"]


def test_scan_polygons_wraps_polygons(spark, tiny_dir):
    from farebox.session import Tables
    t = Tables(spark, tiny_dir)
    rows = scan_polygons(t.read("zone_shapes"), t.read("crz_boundary")).filter("source = 'boundary'").collect()
    assert all(len(r["polygons"]) >= 1 and len(r["polygons"][0][0][0]) == 2 for r in rows)
    vertices = zones.reproject_vertices(spark, tiny_dir)
    assert vertices.count() == sum(len(ring) for r in rows for poly in r["polygons"] for ring in poly)


def test_geojson_file_reader(spark, tmp_path):
    from farebox.sources.polygons import read_geojson_features
    # a made-up boundary file for the test
    collection = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"name": "a"}, "geometry": polygon_feature(square(0, 0, 4, 10))},
        {"type": "Feature", "properties": {"name": "b"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[square(2, 0, 5, 10)]]}},
    ]}
    path = tmp_path / "boundary.geojson"
    path.write_text(json.dumps(collection, indent=2))
    features = read_geojson_features(spark, str(path))
    assert [(r["feature_id"], r["name"]) for r in features.orderBy("feature_id").collect()] == [(1, "a"), (2, "b")]
    z = spark.createDataFrame([(1, 7, [[square(0, 0, 10, 10)]])], ZONE_SCHEMA)
    row = spatial.zone_overlap_fraction(z, boundary_polygons(features), None).first()
    assert row["crz_overlap_fraction"] == pytest.approx(0.5)


@pytest.mark.parametrize("job,sql", [
    (zones.scan_polygons, zones.SCAN_POLYGONS_SQL),
    (zones.reproject_vertices, zones.REPROJECT_VERTICES_SQL),
    (zones.scan_zone_lookup, zones.SCAN_ZONE_LOOKUP_SQL),
])
def test_matches_reference_sql(spark, small_dir, job, sql):
    ok, message = compare(job(spark, small_dir), sql, small_dir)
    assert ok, message
