import datetime as dt

import pytest
from pyspark.sql import functions as F
from builders import trip, trips_frame
from oracle import compare

from farebox.operators import cleaning
from farebox.plans import batch, ingest
from farebox.plans.study import TripStudy
from farebox.settings import StudyWindow

WINDOW = StudyWindow(start=dt.date(2023, 1, 1), last_month=dt.date(2026, 5, 1), file_names=())


def kept_ids(spark, rows):
    df = trips_frame(spark, rows)
    return sorted(r["VendorID"] for r in cleaning.clean_trips(df, WINDOW).collect())


def test_valid_edge_values_are_kept(spark):
    same = dt.datetime(2024, 6, 1, 12, 0)
    rows = [
        trip(VendorID=1, fare_amount=0.0, trip_distance=0.0, tpep_dropoff_datetime=same, tpep_pickup_datetime=same),
        trip(VendorID=2, PULocationID=1, DOLocationID=263),
        trip(VendorID=3, tpep_pickup_datetime=dt.datetime(2023, 1, 1, 0, 0),
             tpep_dropoff_datetime=dt.datetime(2023, 1, 1, 0, 5)),
        trip(VendorID=4, fare_amount=float("nan")),
    ]
    assert kept_ids(spark, rows) == [1, 2, 3, 4]


def test_broken_and_undecided_rows_are_dropped(spark):
    rows = [
        trip(VendorID=1, PULocationID=264),
        trip(VendorID=2, DOLocationID=265),
        trip(VendorID=3, fare_amount=-5.0, trip_distance=-1.0),
        trip(VendorID=4, fare_amount=None),
        trip(VendorID=5, tpep_pickup_datetime=dt.datetime(2026, 6, 1, 0, 0),
             tpep_dropoff_datetime=dt.datetime(2026, 6, 1, 0, 10)),
        trip(VendorID=6, tpep_dropoff_datetime=dt.datetime(2024, 6, 1, 11, 59)),
        trip(VendorID=7),
        trip(VendorID=8, PULocationID=None),
        trip(VendorID=9, tpep_pickup_datetime=dt.datetime(2022, 12, 31, 23, 59),
             tpep_dropoff_datetime=dt.datetime(2023, 1, 1, 0, 10)),
    ]
    assert kept_ids(spark, rows) == [7]


def test_violation_report_counts_overlap_and_undecided(spark):
    rows = [trip(fare_amount=-5.0, trip_distance=-1.0), trip(fare_amount=None), trip(), trip()]
    report = {r["measure"]: (r["rows"], r["percent"])
              for r in cleaning.violation_report(trips_frame(spark, rows), WINDOW).collect()}
    assert report["negative_fare"] == (1, 25.0)
    assert report["negative_distance"] == (1, 25.0)
    assert report["input"] == (4, 100.0)
    assert report["kept"] == (2, 50.0)
    assert report["dropped"] == (2, 50.0)
    assert report["undecided"] == (1, 25.0)
    assert [r["measure"] for r in cleaning.violation_report(trips_frame(spark, rows), WINDOW).collect()] == list(
        cleaning.MEASURES)


def test_percent_is_null_on_empty_input(spark):
    empty = trips_frame(spark, [trip()]).limit(0)
    report = cleaning.violation_report(empty, WINDOW).collect()
    assert all(r["percent"] is None for r in report)
    assert all(r["rows"] == 0 for r in report)


def test_percent_rounds_half_up(spark):
    rows = [trip(fare_amount=-1.0)] + [trip() for _ in range(7)]
    report = {r["measure"]: r["percent"] for r in cleaning.violation_report(trips_frame(spark, rows), WINDOW).collect()}
    assert report["negative_fare"] == 12.5
    rows = [trip(fare_amount=-1.0)] + [trip() for _ in range(2)]
    report = {r["measure"]: r["percent"] for r in cleaning.violation_report(trips_frame(spark, rows), WINDOW).collect()}
    assert report["negative_fare"] == 33.33
    assert report["kept"] == 66.67


def test_cleaning_is_idempotent_and_partitions_input(spark, small_dir):
    raw = ingest.load_raw_trips(spark, small_dir)
    study = TripStudy(spark, small_dir)
    once = cleaning.clean_trips(raw, study.window)
    twice = cleaning.clean_trips(once, study.window)
    assert once.count() == twice.count()
    counts = cleaning.violation_counts(raw, study.window).first()
    rules = cleaning.cleaning_rules(study.window)
    broken = raw.filter(F.coalesce(cleaning.any_rule(rules), F.lit(False))).count()
    assert counts["input"] == counts["kept"] + broken + counts["undecided"]


@pytest.mark.parametrize("job,sql", [
    (batch.clean_trips, batch.CLEAN_TRIPS_SQL),
    (batch.violation_report, batch.VIOLATION_REPORT_SQL),
    (batch.rule_invalid_zone, batch.RULE_INVALID_ZONE_SQL),
    (batch.rule_negative_fare, batch.RULE_NEGATIVE_FARE_SQL),
    (batch.rule_negative_distance, batch.RULE_NEGATIVE_DISTANCE_SQL),
    (batch.rule_dropoff_before_pickup, batch.RULE_DROPOFF_BEFORE_PICKUP_SQL),
    (batch.rule_bad_timestamp, batch.RULE_BAD_TIMESTAMP_SQL),
    (batch.fill_nulls, batch.FILL_NULLS_SQL),
])
def test_matches_reference_sql(spark, small_dir, job, sql):
    ok, message = compare(job(spark, small_dir), sql, small_dir)
    assert ok, message


def test_nanosecond_timestamps_are_read_as_wall_clock(spark):
    from farebox.sources.trips import harmonize
    nanos = [1_709_865_000_123_456_789, 0, -1_000_000_001, 1_709_865_000_999_999_999]
    df = spark.createDataFrame([(n, n + 60_000_000_000, "f") for n in nanos],
                               "tpep_pickup_datetime bigint, tpep_dropoff_datetime bigint, source_file string")
    out = harmonize(df).collect()
    assert [r["tpep_pickup_datetime"] for r in out] == [
        dt.datetime(2024, 3, 8, 2, 30, 0, 123456), dt.datetime(1970, 1, 1), dt.datetime(1969, 12, 31, 23, 59, 58, 999999),
        dt.datetime(2024, 3, 8, 2, 30, 0, 999999)]
    assert out[1]["tpep_dropoff_datetime"] == dt.datetime(1970, 1, 1, 0, 1)


def test_zone_aware_timestamps_keep_their_wall_clock(spark):
    from farebox.sources.trips import harmonize
    # an instant whose UTC reading is the wall clock, as a session without
    # TIMESTAMP_NTZ inference reads a wall-clock Parquet timestamp
    instant = dt.datetime(2024, 3, 10, 7, 30, tzinfo=dt.timezone.utc)
    aware = spark.createDataFrame([(instant, "f")], "tpep_pickup_datetime timestamp, source_file string")
    for zone in ("America/New_York", "Asia/Tokyo", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert harmonize(aware).first()["tpep_pickup_datetime"] == dt.datetime(2024, 3, 10, 7, 30)
        finally:
            spark.conf.unset("spark.sql.session.timeZone")
