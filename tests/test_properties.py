"""Property checks with generated inputs (kept small: each example runs Spark jobs)."""

import datetime as dt
import json

from builders import trip, trips_frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.operators import cleaning, policy, spatial
from farebox.settings import StudyWindow
from farebox.sources.polygons import boundary_polygons

WINDOW = StudyWindow(start=dt.date(2023, 1, 1), last_month=dt.date(2026, 5, 1), file_names=())
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

zones = st.one_of(st.none(), st.integers(min_value=-1, max_value=266))
money = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-50, max_value=50))
offsets = st.integers(min_value=-3000, max_value=3000)


@st.composite
def trip_rows(draw):
    rows = []
    for i in range(draw(st.integers(min_value=1, max_value=25))):
        start = dt.datetime(2022, 12, 31, 22) + dt.timedelta(days=draw(st.integers(0, 1300)))
        rows.append(trip(VendorID=i, PULocationID=draw(zones), DOLocationID=draw(zones),
                         fare_amount=draw(money), trip_distance=draw(money),
                         tpep_pickup_datetime=start,
                         tpep_dropoff_datetime=start + dt.timedelta(seconds=draw(offsets))))
    return rows


@SETTINGS
@given(rows=trip_rows())
def test_input_is_kept_plus_broken_plus_undecided(spark, rows):
    df = trips_frame(spark, rows)
    counts = cleaning.violation_counts(df, WINDOW).first()
    broken = df.filter(F.coalesce(cleaning.any_rule(cleaning.cleaning_rules(WINDOW)), F.lit(False))).count()
    assert counts["input"] == len(rows) == counts["kept"] + broken + counts["undecided"]
    once = cleaning.clean_trips(df, WINDOW)
    assert cleaning.clean_trips(once, WINDOW).count() == once.count() == counts["kept"]


rect = st.tuples(st.integers(0, 8), st.integers(0, 8), st.integers(1, 6), st.integers(1, 6))


def ring(x, y, w, h, clockwise):
    pts = [[float(x), float(y)], [float(x + w), float(y)], [float(x + w), float(y + h)], [float(x), float(y + h)],
           [float(x), float(y)]]
    return pts[::-1] if clockwise else pts


def rect_overlap_area(a, b):
    ax, ay, aw, ah = a
    bx, by, bw, bh = b
    return max(0, min(ax + aw, bx + bw) - max(ax, bx)) * max(0, min(ay + ah, by + bh) - max(ay, by))


@SETTINGS
@given(zone=rect, first=rect, second=rect, flips=st.tuples(st.booleans(), st.booleans(), st.booleans()))
def test_overlap_of_rectangles_by_inclusion_exclusion(spark, zone, first, second, flips):
    z = spark.createDataFrame([(1, 5, [[ring(*zone, flips[0])]])],
                              "shape_id long, LocationID long, polygons array<array<array<array<double>>>>")
    features = [{"type": "Polygon", "coordinates": [ring(*first, flips[1])]},
                {"type": "Polygon", "coordinates": [ring(*second, flips[2])]}]
    b = spark.createDataFrame([(i + 1, json.dumps(f)) for i, f in enumerate(features)],
                              "feature_id long, geometry string")
    row = spatial.zone_overlap_fraction(z, boundary_polygons(b), None).first()
    fx, fy, fw, fh = first
    sx, sy, sw, sh = second
    both = (max(fx, sx), max(fy, sy), min(fx + fw, sx + sw) - max(fx, sx), min(fy + fh, sy + sh) - max(fy, sy))
    shared = rect_overlap_area(zone, both) if both[2] > 0 and both[3] > 0 else 0
    expected = rect_overlap_area(zone, first) + rect_overlap_area(zone, second) - shared
    assert row["zone_area"] == zone[2] * zone[3]
    assert abs(row["overlap_area"] - expected) < 1e-9
    assert 0.0 <= row["crz_overlap_fraction"] <= 1.0


@SETTINGS
@given(trips=st.lists(st.integers(min_value=1, max_value=500), min_size=2, max_size=30))
def test_baseline_months_average_one_hundred(spark, trips):
    rows = [(2023 + (i % 4), 1 + i // 4 % 12, True, t, float(t), f"m{i}") for i, t in enumerate(trips)]
    df = spark.createDataFrame(rows, "pickup_year int, pickup_month int, pickup_is_crz_zone boolean, trips bigint, "
                                     "revenue double, year_month string")
    out = policy.crz_baseline_index(policy.join_baseline(df)).filter("pickup_year < 2025").collect()
    if out:
        assert abs(sum(r["trips_index"] for r in out) / len(out) - 100.0) < 1e-9
