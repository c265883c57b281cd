import datetime as dt

import pytest
from builders import trip, trips_frame
from oracle import compare

from farebox.operators import enrich
from farebox.plans import batch, zones


def test_utc_conversion_handles_clock_changes(spark):
    cases = [
        (dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 7, 30)),
        (dt.datetime(2024, 11, 3, 1, 30), dt.datetime(2024, 11, 3, 5, 30)),
        (dt.datetime(2024, 12, 31, 23, 30), dt.datetime(2025, 1, 1, 4, 30)),
        (dt.datetime(2024, 7, 1, 12, 0), dt.datetime(2024, 7, 1, 16, 0)),
    ]
    rows = [trip(tpep_pickup_datetime=local, tpep_dropoff_datetime=local) for local, _ in cases]
    for zone in ("America/New_York", "UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            out = enrich.utc_timestamps(trips_frame(spark, rows)).collect()
        finally:
            spark.conf.unset("spark.sql.session.timeZone")
        assert [r["tpep_pickup_datetime_utc"] for r in out] == [utc for _, utc in cases]
        assert [r["tpep_dropoff_datetime_utc"] for r in out] == [utc for _, utc in cases]


def test_calendar_and_policy_boundaries(spark):
    rows = [
        trip(VendorID=1, tpep_pickup_datetime=dt.datetime(2025, 1, 4, 23, 59, 59)),
        trip(VendorID=2, tpep_pickup_datetime=dt.datetime(2025, 1, 5, 0, 0, 0)),
        trip(VendorID=3, tpep_pickup_datetime=dt.datetime(2024, 12, 31, 23, 30)),
    ]
    df = enrich.policy_period_flag(enrich.calendar_features(trips_frame(spark, rows)))
    got = {r["VendorID"]: r for r in df.collect()}
    assert (got[1]["pickup_weekday"], got[1]["pickup_is_weekend"], got[1]["post_congestion_pricing"]) == (7, True, False)
    assert (got[2]["pickup_weekday"], got[2]["pickup_is_weekend"], got[2]["post_congestion_pricing"]) == (1, True, True)
    assert (got[3]["pickup_year"], got[3]["pickup_month"], got[3]["pickup_hour"]) == (2024, 12, 23)


def test_fill_nulls_replaces_null_and_nan_only(spark):
    rows = [
        trip(VendorID=1, passenger_count=None, RatecodeID=float("nan"), store_and_fwd_flag=None,
             congestion_surcharge=None, airport_fee=None, cbd_congestion_fee=None),
        trip(VendorID=2, passenger_count=3.0, RatecodeID=2.0, cbd_congestion_fee=0.75),
    ]
    got = {r["VendorID"]: r for r in enrich.fill_nulls(trips_frame(spark, rows)).collect()}
    assert (got[1]["passenger_count"], got[1]["RatecodeID"], got[1]["store_and_fwd_flag"]) == (1.0, 99.0, "U")
    assert (got[1]["congestion_surcharge"], got[1]["airport_fee"], got[1]["cbd_congestion_fee"]) == (0.0, 0.0, 0.0)
    assert (got[2]["passenger_count"], got[2]["RatecodeID"], got[2]["cbd_congestion_fee"]) == (3.0, 2.0, 0.75)


def test_lookup_join_keeps_every_trip_and_fails_on_repeated_ids(spark):
    lookup = spark.createDataFrame([(100, "Manhattan", "A"), (120, "Queens", None)],
                                   "LocationID bigint, Borough string, Zone string")
    trips = trips_frame(spark, [trip(PULocationID=100), trip(PULocationID=100), trip(PULocationID=7)])
    joined = enrich.join_zone_lookup(trips, enrich.zone_lookup_dimension(lookup)).collect()
    assert len(joined) == 3
    assert sorted((r["PULocationID"], r["pickup_borough"]) for r in joined) == [
        (7, None), (100, "Manhattan"), (100, "Manhattan")]
    repeated = spark.createDataFrame([(100, "Manhattan", "A"), (100, "Bronx", "B")],
                                     "LocationID bigint, Borough string, Zone string")
    with pytest.raises(Exception, match="repeated PULocationID"):
        enrich.join_zone_lookup(trips, enrich.zone_lookup_dimension(repeated)).collect()


def test_enrich_output_has_the_processed_schema(spark, tiny_dir):
    df = batch.enrich_trips(spark, tiny_dir)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        (n, t) for n, t in enrich.PROCESSED_COLUMNS]
    assert df.count() == batch.clean_trips(spark, tiny_dir).count()


@pytest.mark.parametrize("job,sql", [
    (batch.calendar_features, batch.CALENDAR_FEATURES_SQL),
    (batch.policy_period_flag, batch.POLICY_PERIOD_FLAG_SQL),
    (batch.join_zone_lookup, batch.JOIN_ZONE_LOOKUP_SQL),
    (zones.scan_zone_lookup, zones.SCAN_ZONE_LOOKUP_SQL),
])
def test_matches_reference_sql(spark, small_dir, job, sql):
    ok, message = compare(job(spark, small_dir), sql, small_dir)
    assert ok, message
