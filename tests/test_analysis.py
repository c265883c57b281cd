import datetime as dt

import pytest
from oracle import compare
from pyspark.sql import functions as F

from farebox.operators import demand, policy
from farebox.plans import analysis, checks


def monthly(spark, rows):
    return spark.createDataFrame(rows, "pickup_year int, pickup_month int, pickup_is_crz_zone boolean, trips bigint, "
                                       "revenue double, year_month string")


def test_baseline_index_example(spark):
    rows = [(2024, 1, True, 80, 800.0, "2024-01"), (2024, 2, True, 120, 1200.0, "2024-02"),
            (2025, 1, True, 150, 1500.0, "2025-01"), (2025, 1, None, 10, 10.0, "2025-01"),
            (2025, 2, False, 10, 10.0, "2025-02")]
    out = policy.crz_baseline_index(policy.join_baseline(monthly(spark, rows))).collect()
    assert [(r["trips"], r["trips_baseline"], r["trips_index"]) for r in out] == [
        (80, 100.0, 80.0), (120, 100.0, 120.0), (150, 100.0, 150.0)]
    assert [r["revenue_index"] for r in out] == [80.0, 120.0, 150.0]


def test_boundary_index_without_baseline_is_null(spark):
    df = spark.createDataFrame([(2025, 1, 5, "2025-01"), (2025, 2, 6, "2025-02")],
                               "pickup_year int, pickup_month int, trips bigint, year_month string")
    assert [r["index"] for r in policy.boundary_index(df).collect()] == [None, None]


def test_correlation_is_null_on_constant_input(spark):
    rows = [(True, float(i % 5), float(i), 0.0, float(i * i % 7)) for i in range(20)]
    df = spark.createDataFrame(rows, "pickup_is_crz_zone boolean, trips_dev double, temperature_2m double, "
                                     "snowfall double, precipitation double")
    row = policy.weather_correlation(df).first()
    assert row["corr_snowfall"] is None
    assert row["corr_temperature"] == pytest.approx(
        float(df.select(F.corr("trips_dev", "temperature_2m")).first()[0]))


def test_demeaned_demand_sums_to_zero_per_group(spark):
    rows = [(dt.datetime(2024, 1, d, h), h, flag, d * h + 1, dt.datetime(2024, 1, d, h), 1.0, 0.0, 0.0)
            for d in range(1, 5) for h in (8, 9) for flag in (True, False, None)]
    df = spark.createDataFrame(rows, "hr timestamp_ntz, hour_of_day int, pickup_is_crz_zone boolean, trips bigint, "
                                     "weather_datetime timestamp_ntz, temperature_2m double, precipitation double, "
                                     "snowfall double")
    out = policy.demean_demand(df)
    sums = out.filter(F.col("pickup_is_crz_zone").isNotNull()).groupBy("hour_of_day", "pickup_is_crz_zone").agg(
        F.sum("trips_dev").alias("s")).collect()
    assert all(abs(r["s"]) < 1e-9 for r in sums)
    assert out.filter(F.col("pickup_is_crz_zone").isNull() & F.col("trips_dev").isNotNull()).count() == 0


def test_hour_truncation_keeps_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30), True)],
                               "tpep_pickup_datetime timestamp_ntz, pickup_is_crz_zone boolean")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = policy.hourly_demand(df).first()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert (row["hr"], row["hour_of_day"], row["trips"]) == (dt.datetime(2024, 3, 10, 2, 0), 2, 1)


def test_duration_uses_wall_clock(spark):
    df = spark.createDataFrame([(False, 2.0, dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 3, 10))],
                               "post_congestion_pricing boolean, trip_distance double, "
                               "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    assert policy.crz_trip_mix(df).first()["avg_duration_min"] == 80.0


def test_top_zones_break_ties_by_name_then_borough(spark):
    rows = [("B", "Queens")] * 2 + [("A", "Queens")] * 2 + [(None, "Queens")] * 2 + [("A", "Bronx")] * 2
    df = spark.createDataFrame(rows, "pickup_zone_name string, pickup_borough string")
    out = [(r["pickup_zone_name"], r["pickup_borough"]) for r in demand.top_zones_by_trips(df, 3).collect()]
    assert out == [("A", "Bronx"), ("A", "Queens"), ("B", "Queens")]


def test_outer_borough_pivot_leaves_missing_cells_null(spark):
    df = spark.createDataFrame([(2024, 1, 3, "2024-01", "Bronx"), (2024, 2, 4, "2024-02", "Queens")],
                               "pickup_year int, pickup_month int, trips bigint, year_month string, "
                               "pickup_borough string")
    out = [tuple(r) for r in demand.outer_borough_pivot(df).collect()]
    assert out == [("2024-01", 3, None), ("2024-02", None, None)]


def test_money_sums_exactly_in_cents(spark):
    df = spark.createDataFrame([("X", 0.1)] * 10 + [("X", 1.005), ("X", -0.005)],
                               "pickup_borough string, total_amount double")
    assert demand.revenue_by_borough(df).first()["revenue"] == 2.0


@pytest.mark.parametrize("job,sql", [
    (analysis.trips_by_hour, analysis.TRIPS_BY_HOUR_SQL),
    (analysis.trips_by_weekday, analysis.TRIPS_BY_WEEKDAY_SQL),
    (analysis.trips_by_period, analysis.TRIPS_BY_PERIOD_SQL),
    (analysis.revenue_by_borough, analysis.REVENUE_BY_BOROUGH_SQL),
    (analysis.avg_distance, analysis.AVG_DISTANCE_SQL),
    (analysis.avg_distance_by_borough, analysis.AVG_DISTANCE_BY_BOROUGH_SQL),
    (analysis.monthly_trips, analysis.MONTHLY_TRIPS_SQL),
    (analysis.airport_monthly, analysis.AIRPORT_MONTHLY_SQL),
    (analysis.airport_pivot, analysis.AIRPORT_PIVOT_SQL),
    (analysis.outer_borough_monthly, analysis.OUTER_BOROUGH_MONTHLY_SQL),
    (analysis.outer_borough_pivot, analysis.OUTER_BOROUGH_PIVOT_SQL),
    (analysis.top_zones_by_trips, analysis.TOP_ZONES_BY_TRIPS_SQL),
    (analysis.top_zones_by_revenue, analysis.TOP_ZONES_BY_REVENUE_SQL),
    (checks.check_row_count, checks.CHECK_ROW_COUNT_SQL),
    (checks.check_between, checks.CHECK_BETWEEN_SQL),
    (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    (checks.check_pair_order, checks.CHECK_PAIR_ORDER_SQL),
    (checks.raw_validity_suite, checks.RAW_VALIDITY_SUITE_SQL),
])
def test_matches_reference_sql(spark, small_dir, job, sql):
    ok, message = compare(job(spark, small_dir), sql, small_dir)
    assert ok, message


def test_toll_study_holds_every_result_of_its_parts(spark, tiny_dir):
    flag, toll = {True: "crz", False: "non_crz"}, {True: "post_toll", False: "pre_toll"}
    parts = {
        "crz_index": (analysis.crz_baseline_index, lambda r: (flag[r["pickup_is_crz_zone"]], r["year_month"]), ["trips", "revenue", "trips_index", "revenue_index"]),
        "boundary_index": (analysis.boundary_index, lambda r: ("boundary", r["year_month"]), ["trips", "index"]),
        "outer_borough_trips": (analysis.outer_borough_monthly, lambda r: (r["pickup_borough"], r["year_month"]), ["trips"]),
        "crz_trip_mix": (analysis.crz_trip_mix, lambda r: ("crz_related", toll[r["post_congestion_pricing"]]), ["avg_distance_mi", "avg_duration_min", "trips"]),
        "weather_correlation": (analysis.weather_correlation, lambda r: (flag[r["pickup_is_crz_zone"]], "all"), ["corr_precipitation", "corr_temperature", "corr_snowfall"]),
    }
    expected = {(section, *key(r), m): r[m] for section, (job, key, metrics) in parts.items() for r in job(spark, tiny_dir).collect() for m in metrics}
    rows = analysis.congestion_toll_study(spark, tiny_dir).collect()
    found = {(r["section"], r["series"], r["period"], r["metric"]): r["value"] for r in rows}
    assert len(rows) == len(found) and found == pytest.approx(expected)
