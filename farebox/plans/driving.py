"""Jobs that tell free drivers where to go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import ntz
from farebox.operators import driving
from farebox.operators.forecast import hour_of_week
from farebox.plans.features import forecast_zone_hours
from farebox.plans.study import TripStudy


def recommend_next_zones(spark: SparkSession, data_dir: str, month: dt.date | None = None, model_path: str | None = None) -> DataFrame:
    """The five zones to drive to next, for every zone and hour of ``month`` (by default the newest landed month).

    The forecast comes from the stored model of ``forecast_zone_hours``. It is the
    same for every week of a month, so that one week is ranked and then repeated.
    """
    study = TripStudy.of(spark, data_dir)
    month = month or study.window.last_month
    end = (month + dt.timedelta(days=31)).replace(day=1)
    forecast = forecast_zone_hours(spark, data_dir, month, model_path)
    week = forecast.filter(F.col("hr") < ntz(month + dt.timedelta(days=7)))
    before = study.clean.filter(F.col("tpep_pickup_datetime") < ntz(month))
    best = driving.recommend_next_zones(week, before, study.params)
    hours = spark.range((end - month).days * 24).select(F.timestamp_add("HOUR", F.col("id").cast("int"), ntz(month)).alias("hr"))
    weekly = best.withColumn("slot", hour_of_week(F.col("hr"))).drop("hr")
    repeated = weekly.join(F.broadcast(hours.withColumn("slot", hour_of_week(F.col("hr")))), "slot")
    return repeated.select("from_zone", "hr", *(c for c in best.columns if c not in ("from_zone", "hr")))


def driver_earnings_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a free driver should head from each zone at each hour of day to earn most in the long run."""
    study = TripStudy.of(spark, data_dir)
    return driving.driver_earnings_plan(study.clean, study.window, study.params)
