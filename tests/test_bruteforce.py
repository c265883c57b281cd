"""Queries that depend on the zone flag, checked against plain pandas over the collected rows."""

import math

import pandas as pd
import pytest

from farebox.plans import analysis, batch, checks, zones
from farebox.plans.study import TripStudy


@pytest.fixture(scope="module")
def frames(spark, tiny_dir):
    study = TripStudy.of(spark, tiny_dir)
    trips = study.processed.toPandas()
    flags = study.flags.toPandas()
    weather = study.weather.toPandas()
    return study, trips, flags, weather


def as_rows(df, columns):
    out = []
    for r in df[columns].itertuples(index=False, name=None):
        out.append(tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NA or v is None
                         else (round(v, 6) if isinstance(v, float) else v) for v in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, columns):
    return as_rows(df.toPandas(), columns)


def test_crz_monthly(spark, tiny_dir, frames):
    _, trips, _, _ = frames
    t = trips.assign(flag=trips["pickup_is_crz_zone"].astype(object))
    expected = []
    for (y, m, f), g in t.groupby(["pickup_year", "pickup_month", "flag"], dropna=False):
        cents = sum(int(round(v * 100)) for v in g["total_amount"].dropna())
        expected.append((y, m, None if pd.isna(f) else bool(f), len(g), round(cents / 100, 6), f"{y:04d}-{m:02d}"))
    cols = ["pickup_year", "pickup_month", "pickup_is_crz_zone", "trips", "revenue", "year_month"]
    got = spark_rows(analysis.crz_monthly(spark, tiny_dir), cols)
    assert got == sorted(expected, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_crz_related_trips_and_mix(spark, tiny_dir, frames):
    _, trips, flags, _ = frames
    dropoff = dict(zip(flags["PULocationID"], flags["is_crz_zone"]))
    related = trips[trips["pickup_is_crz_zone"].fillna(False).astype(bool)
                    | trips["DOLocationID"].map(dropoff).fillna(False).astype(bool)]
    assert analysis.crz_related_trips(spark, tiny_dir).count() == len(related)
    mix = {r["post_congestion_pricing"]: r for r in analysis.crz_trip_mix(spark, tiny_dir).collect()}
    for period, g in related.groupby("post_congestion_pricing"):
        seconds = (g["tpep_dropoff_datetime"] - g["tpep_pickup_datetime"]).dt.total_seconds()
        assert mix[bool(period)]["trips"] == len(g)
        assert mix[bool(period)]["avg_distance_mi"] == pytest.approx(round(g["trip_distance"].mean(), 3), abs=1e-3)
        assert mix[bool(period)]["avg_duration_min"] == pytest.approx(round(seconds.mean() / 60, 2), abs=1e-2)


def test_hourly_demand_and_weather_join(spark, tiny_dir, frames):
    _, trips, _, weather = frames
    hours = trips["tpep_pickup_datetime"].dt.floor("h")
    expected = trips.assign(hr=hours).groupby(["hr", "pickup_is_crz_zone"], dropna=False).size()
    got = analysis.hourly_demand(spark, tiny_dir).toPandas()
    assert len(got) == len(expected) and got["trips"].sum() == len(trips)
    assert (got["hour_of_day"] == got["hr"].dt.hour).all()
    joined = analysis.join_weather(spark, tiny_dir).count()
    per_hour = weather.groupby("weather_datetime").size()
    assert joined == int(sum(per_hour.get(h, 0) for h in got["hr"]))


def test_boundary_series(spark, tiny_dir, frames):
    _, trips, _, _ = frames
    band = {r["PULocationID"] for r in zones.boundary_zones(spark, tiny_dir).collect()}
    sub = trips[trips["PULocationID"].isin(band)]
    assert analysis.boundary_trips(spark, tiny_dir).count() == len(sub)
    monthly = sub.groupby(["pickup_year", "pickup_month"]).size()
    baseline = monthly[monthly.index.get_level_values(0) < 2025].mean()
    got = {(r["pickup_year"], r["pickup_month"]): r for r in analysis.boundary_index(spark, tiny_dir).collect()}
    assert set(got) == set(monthly.index)
    for key, n in monthly.items():
        assert got[key]["trips"] == n
        assert got[key]["index"] == pytest.approx(100 * n / baseline)


def test_unmatched_profile_preview_and_labels(spark, tiny_dir, frames):
    _, trips, _, _ = frames
    row = batch.unmatched_dimensions(spark, tiny_dir).first()
    assert row["missing_borough"] == int(trips["pickup_borough"].isna().sum())
    assert row["missing_crz_flag"] == int(trips["pickup_is_crz_zone"].isna().sum())
    profile = {r["dataset"]: r for r in batch.table_profile(spark, tiny_dir).collect()}
    assert profile["processed_trips"]["rows"] == len(trips)
    assert profile["processed_trips"]["null_counts"] == {c: int(trips[c].isna().sum()) for c in trips.columns}
    assert profile["processed_trips"]["min_time"] == trips["tpep_pickup_datetime"].min().to_pydatetime()
    first = batch.preview(spark, tiny_dir).toPandas()
    keys = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"]
    ordered = trips.sort_values(keys, na_position="first", kind="mergesort")
    assert list(first["tpep_pickup_datetime"]) == list(ordered["tpep_pickup_datetime"].head(10))
    labels = {r["pickup_zone_name"]: r for r in checks.known_zone_check(spark, tiny_dir).collect()}
    for name, row in labels.items():
        seen = trips.loc[trips["pickup_zone_name"] == name, "pickup_is_crz_zone"].dropna().unique()
        assert row["flags"] == len(seen)
        assert row["ok"] == (len(seen) == 1 and bool(seen[0]) == row["expected"])


def test_weather_correlation_matches_pandas(spark, tiny_dir):
    joined = analysis.demean_demand(spark, tiny_dir).toPandas()
    got = {r["pickup_is_crz_zone"]: r for r in analysis.weather_correlation(spark, tiny_dir).collect()}
    for flag, g in joined.dropna(subset=["pickup_is_crz_zone"]).groupby("pickup_is_crz_zone"):
        for column, name in [("precipitation", "corr_precipitation"), ("temperature_2m", "corr_temperature"),
                             ("snowfall", "corr_snowfall")]:
            expected = g["trips_dev"].corr(g[column])
            if pd.isna(expected):
                assert got[bool(flag)][name] is None
            else:
                assert got[bool(flag)][name] == pytest.approx(expected, abs=1e-9)
