"""Forecasts against the trips that came, and against repeating the last week."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farebox.functions.columns import ntz
from farebox.operators import forecast
from farebox.plans import features
from farebox.plans.study import TripStudy


def test_forecast_beats_repeating_the_last_week(spark, small_dir):
    study = TripStudy.of(spark, small_dir)
    month, end = study.window.last_month, study.window.end_exclusive
    rows = features.forecast_zone_hours(spark, small_dir).toPandas()
    hours = pd.date_range(month, end, freq="h", inclusive="left")
    assert len(rows) == 263 * len(hours) == len(rows.drop_duplicates(["PULocationID", "hr"])) and not rows.isna().any().any()
    assert (0 <= rows["trips_low"]).all() and (rows["trips_low"] <= rows["expected_trips"]).all()
    assert (rows["expected_trips"] <= rows["trips_high"]).all() and (rows["expected_fare"] > 0).all()

    trips = study.clean.select("PULocationID", "tpep_pickup_datetime", "fare_amount").toPandas()
    trips["hr"] = trips["tpep_pickup_datetime"].dt.floor("h")
    counts = trips.groupby(["PULocationID", "hr"]).size()
    actual = counts.reindex(pd.MultiIndex.from_frame(rows[["PULocationID", "hr"]]), fill_value=0).to_numpy()
    back = (rows["hr"] - pd.Timestamp(month)) // pd.Timedelta(days=7) + 1
    last_week = pd.MultiIndex.from_arrays([rows["PULocationID"], rows["hr"] - back * pd.Timedelta(days=7)])
    repeated = counts.reindex(last_week, fill_value=0).to_numpy()
    rmse = np.sqrt(np.mean((actual - rows["expected_trips"]) ** 2))
    assert rmse <= 0.9 * np.sqrt(np.mean((actual - repeated) ** 2))
    assert rows["expected_trips"].sum() == pytest.approx(actual.sum(), rel=0.3)
    inside = (rows["trips_low"] <= actual) & (actual <= rows["trips_high"])
    assert inside.mean() >= 0.85 and (rows["trips_high"] - rows["trips_low"]).mean() <= 4 * rmse

    errors = forecast.forecast_errors(spark.createDataFrame(rows).withColumn("hr", F.col("hr").cast("timestamp_ntz")), study.clean).first()
    assert errors["rmse"] == pytest.approx(rmse) and errors["coverage"] == pytest.approx(inside.mean()) and errors["actual"] == actual.sum()

    fares = trips[trips["hr"] >= pd.Timestamp(month)].merge(rows, on=["PULocationID", "hr"])
    plain = trips.loc[trips["hr"] < pd.Timestamp(month), "fare_amount"].mean()
    assert np.mean((fares["fare_amount"] - fares["expected_fare"]) ** 2) <= 1.05**2 * np.mean((fares["fare_amount"] - plain) ** 2)


def test_later_trips_change_nothing_and_models_serve_later_months(spark, tiny_dir):
    study, month = TripStudy.of(spark, tiny_dir), dt.date(2025, 3, 1)
    model = forecast.train_zone_hours(study.clean, study.window.start, month).checkpoint()
    earlier = forecast.train_zone_hours(study.clean.filter(F.col("tpep_pickup_datetime") < ntz(month)), study.window.start, month)
    rounded = [F.round(c, 9).alias(c) for c in ("rate", "spread", "fare")]
    assert model.count() == 263 * 168 and model.select("PULocationID", "hour_of_week", *rounded).exceptAll(
        earlier.select("PULocationID", "hour_of_week", *rounded)).count() == 0
    assert forecast.forecast_month(model, dt.date(2025, 4, 1)).count() == 263 * 30 * 24
    with pytest.raises(ValueError, match="cannot forecast"):
        forecast.forecast_month(model, dt.date(2025, 2, 1))
    with pytest.raises(ValueError, match="less than a week"):
        forecast.train_zone_hours(study.clean, month, month)


def test_ranges_are_those_of_poisson_counts(spark):
    rates = spark.createDataFrame([(0.0,), (1.0,), (5.0,), (20.0,)], "rate double")
    limits = rates.select(*(forecast.count_limit(F.col("rate"), F.lit(1.0), s * forecast.SIDE) for s in (-1, 1))).collect()
    assert [tuple(r) for r in limits] == [(0, 0), (0, 3), (2, 9), (13, 28)]
