"""Demand models: their feature table, and forecasts for each zone and hour."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import ntz
from farebox.operators import features, forecast
from farebox.plans.study import TripStudy
from farebox.session import fresh_dir

log = logging.getLogger(__name__)


def zone_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of every zone and hour of the study, written as Parquet and read back."""
    study, path = TripStudy.of(spark, data_dir), fresh_dir(spark, "zone_hour_features")
    features.zone_hour_features(study.clean, study.flags, study.weather, study.window, study.params).write.parquet(path)
    return spark.read.parquet(path)


def forecast_zone_hours(spark: SparkSession, data_dir: str, month: dt.date | None = None, model_path: str | None = None) -> DataFrame:
    """Trips and fares expected for each zone and hour of ``month`` (its first day; by default the newest landed month).

    Without ``model_path`` a model is trained on the trips before the month and
    stored; the log names its folder, which later months can pass as
    ``model_path``. Where trips of the month have landed, the errors are logged.
    """
    study = TripStudy.of(spark, data_dir)
    month = month or study.window.last_month
    if model_path is None:
        model_path = fresh_dir(spark, "zone_hour_model")
        forecast.train_zone_hours(study.clean, study.window.start, month, study.params).write.parquet(model_path)
        log.info("model stored in %s", model_path)
    expected = forecast.forecast_month(spark.read.parquet(model_path), month, study.params)
    if month <= study.window.last_month:
        landed = study.clean.filter(F.col("tpep_pickup_datetime") >= ntz(month))
        log.info("forecast of %s: %s", month, forecast.forecast_errors(expected, landed).first().asDict())
    return expected
