"""Zone-by-hour features, checked against pandas over the collected clean trips."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from farebox.operators.features import is_holiday
from farebox.plans import features
from farebox.plans.study import TripStudy

ZONES = [70, 1, 263]


def test_federal_holidays(spark):
    days = spark.sql("SELECT explode(sequence(DATE '2023-01-01', DATE '2025-12-31')) AS day")
    found = {r["day"] for r in days.filter(is_holiday(F.col("day"))).collect()}
    assert len(found) == 33
    assert {d for d in found if d.year == 2024} == {
        dt.date(2024, m, d) for m, d in [(1, 1), (1, 15), (2, 19), (5, 27), (6, 19), (7, 4), (9, 2), (10, 14), (11, 11), (11, 28), (12, 25)]}


def test_every_zone_and_hour_has_its_features(spark, tiny_dir):
    study, table = TripStudy.of(spark, tiny_dir), features.zone_hour_features(spark, tiny_dir)
    hours = pd.date_range(study.window.start, study.window.end_exclusive, freq="h", inclusive="left")
    assert table.count() == 263 * len(hours)
    assert table.agg(F.sum("trips")).first()[0] == study.clean.count()

    trips = study.clean.select("PULocationID", "tpep_pickup_datetime", "fare_amount").toPandas()
    trips["hr"] = trips["tpep_pickup_datetime"].dt.floor("h")
    flags = {r["PULocationID"]: r["is_crz_zone"] for r in study.flags.collect()}
    weather = study.weather.toPandas().groupby("weather_datetime")[["temperature_2m", "precipitation", "snowfall"]].mean().reindex(hours)
    got = table.filter(F.col("PULocationID").isin(ZONES)).toPandas()
    for zone in ZONES:
        rows = got[got["PULocationID"] == zone].set_index("hr").sort_index()
        own = trips[trips["PULocationID"] == zone].groupby("hr")["fare_amount"]
        n = own.size().reindex(hours, fill_value=0).astype(float)
        expected = {"trips": n, "mean_fare": own.mean().reindex(hours), **{f"lag_{k}h": n.shift(k) for k in (1, 24, 168)},
                    **{f"mean_{k}h": n.shift(1).rolling(k).mean() for k in (24, 168)}, **dict(weather.items())}
        for name, values in expected.items():
            assert rows[name].astype(float).tolist() == pytest.approx(values.tolist(), abs=1e-9, nan_ok=True), name
        assert rows["hour_of_day"].tolist() == hours.hour.tolist()
        assert rows["pickup_weekday"].tolist() == ((hours.dayofweek + 1) % 7 + 1).tolist()
        assert set(rows["is_crz_zone"]) == {flags.get(zone)}
