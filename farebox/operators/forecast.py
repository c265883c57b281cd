"""Forecasts of trips and fares for each zone and hour, with a 90% range.

The model has one row for each zone and hour of the week. Its rate is the mean
number of trips in that hour over the last weeks, drawn towards what the zone's
total and the whole city's weekly profile suggest, which carries zones with few
trips. The spread of the counts around the rates gives each zone's range. Fares
are zone means, drawn towards the mean of all trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import hour_start, ntz
from farebox.operators.features import zone_hours
from farebox.operators.joins import broadcast_if_small
from farebox.settings import DEFAULT_PARAMS, StudyParams

#: Weeks to learn from, and weeks of observation that the city's profile counts for.
WEEKS, PROFILE_WEEKS = 26, 26
#: Trips that the mean fare of all zones counts for.
FARE_TRIPS = 20
#: Normal quantile of a two-sided 90% range.
SIDE = 1.645


def hour_of_week(time: Column) -> Column:
    """0 for Sunday from midnight to 167 for Saturday's last hour."""
    return (F.dayofweek(time) - 1) * 24 + F.hour(time)


def train_zone_hours(trips: DataFrame, start: dt.date, month: dt.date, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """The model learnt from the trips picked up before ``month``, at most ``WEEKS`` weeks back and not before ``start``."""
    first = max(start, month - dt.timedelta(weeks=WEEKS))
    weeks = (month - first).days / 7
    if weeks < 1:
        raise ValueError(f"less than a week of trips before {month}")
    pickup, fare = F.col("tpep_pickup_datetime"), F.nanvl("fare_amount", F.lit(None).cast("double"))
    hourly = trips.filter((pickup >= ntz(first)) & (pickup < ntz(month))).groupBy("PULocationID", hour_start("tpep_pickup_datetime").alias("hr")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(fare).alias("fares"), F.count(fare).alias("paid"))
    seen = hourly.groupBy("PULocationID", hour_of_week(F.col("hr")).alias("hour_of_week")).agg(
        F.sum("trips").alias("n"), F.sum(F.col("trips") * F.col("trips")).alias("squares"), F.sum("fares").alias("fares"), F.sum("paid").alias("paid"))
    # Any seven days name every zone and hour of the week once.
    slots = zone_hours(trips.sparkSession, month, month + dt.timedelta(days=7), params).select("PULocationID", hour_of_week(F.col("hr")).alias("hour_of_week"))
    slots = slots.join(seen, ["PULocationID", "hour_of_week"], "left").fillna(0)

    zone, hour = Window.partitionBy("PULocationID"), Window.partitionBy("hour_of_week")
    city = slots.select("*", *(F.sum(c).over(hour).alias(f"city_{c}") for c in ("n", "fares", "paid")))
    share = F.try_divide("city_n", F.sum("city_n").over(zone))
    profile = F.coalesce(F.sum("n").over(zone) * share / weeks, F.lit(0.0))
    mean_fare = F.coalesce(F.try_divide(F.sum("city_fares").over(zone), F.sum("city_paid").over(zone)), F.lit(0.0))
    zone_fare = (F.sum("fares").over(zone) + FARE_TRIPS * mean_fare) / (F.sum("paid").over(zone) + FARE_TRIPS)
    rated = city.select("PULocationID", "hour_of_week", "n", "squares", ((F.col("n") + PROFILE_WEEKS * profile) / (weeks + PROFILE_WEEKS)).alias("rate"),
                        F.greatest(zone_fare, F.lit(0.01)).alias("fare"))
    rate = F.col("rate")
    spread = F.try_divide(F.sum(F.col("squares") - 2 * rate * F.col("n") + weeks * rate * rate).over(zone), F.sum(weeks * rate).over(zone))
    return rated.select("PULocationID", "hour_of_week", "rate", F.greatest(spread, F.lit(1.0)).alias("spread"), "fare", F.lit(month).alias("trained_before"))


def count_limit(rate: Column, spread: Column, side: float) -> Column:
    """The count that a given normal quantile stands for, with variance ``spread * rate`` (the cube-root approximation)."""
    part = F.try_divide(spread, 9 * rate)
    root = F.greatest(1 - part + side * F.sqrt(part), F.lit(0.0))
    return F.coalesce(F.round(rate * root * root * root), F.lit(0.0))


def forecast_month(model: DataFrame, month: dt.date, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Expected trips with their range and expected fare for every zone and hour of a month.

    Fails for a month that the model has learnt from.
    """
    known = model.agg(F.max("trained_before")).first()[0]
    if known is None or month < known:
        raise ValueError(f"the model was trained on trips up to {known} and cannot forecast {month}")
    hours = zone_hours(model.sparkSession, month, (month + dt.timedelta(days=31)).replace(day=1), params)
    rate, spread = F.col("rate"), F.col("spread")
    return hours.withColumn("hour_of_week", hour_of_week(F.col("hr"))).join(broadcast_if_small(model), ["PULocationID", "hour_of_week"]).select(
        "PULocationID", "hr", rate.alias("expected_trips"), F.least(rate, count_limit(rate, spread, -SIDE)).alias("trips_low"),
        F.greatest(rate, count_limit(rate, spread, SIDE)).alias("trips_high"), F.col("fare").alias("expected_fare"))


def forecast_errors(forecast: DataFrame, trips: DataFrame) -> DataFrame:
    """One row: expected and actual total, root mean squared error, share of hours within their range, and its mean width."""
    actual = trips.groupBy("PULocationID", hour_start("tpep_pickup_datetime").alias("hr")).agg(F.count(F.lit(1)).alias("found"))
    both = forecast.join(actual, ["PULocationID", "hr"], "left").withColumn("found", F.coalesce("found", F.lit(0)))
    off = F.col("found") - F.col("expected_trips")
    return both.agg(
        F.sum("expected_trips").alias("expected"), F.sum("found").alias("actual"), F.sqrt(F.avg(off * off)).alias("rmse"),
        F.avg(F.col("found").between(F.col("trips_low"), F.col("trips_high")).cast("int")).alias("coverage"),
        F.avg(F.col("trips_high") - F.col("trips_low")).alias("width"))
