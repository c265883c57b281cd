"""Zone-by-hour features for demand and fare models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import hour_start, ntz
from farebox.operators.joins import broadcast_if_small
from farebox.settings import DEFAULT_PARAMS, StudyParams, StudyWindow

LAGS = (1, 24, 168)
MEANS = (24, 168)

# US federal holidays on a fixed date, as (month, day): New Year's Day, Juneteenth,
# Independence Day, Veterans Day, Christmas Day.
FIXED_HOLIDAYS = ((1, 1), (6, 19), (7, 4), (11, 11), (12, 25))
# The others, as (month, weekday with 1 = Sunday, first possible day): Birthday of Martin
# Luther King Jr., Washington's Birthday, Memorial Day, Labor Day, Columbus Day, Thanksgiving Day.
WEEKDAY_HOLIDAYS = ((1, 2, 15), (2, 2, 15), (5, 2, 25), (9, 2, 1), (10, 2, 8), (11, 5, 22))


def is_holiday(time: Column) -> Column:
    """Whether a time lies on a US federal holiday, on its own date and not a substitute day."""
    month, day, found = F.month(time), F.dayofmonth(time), F.lit(False)
    for m, d in FIXED_HOLIDAYS:
        found |= (month == m) & (day == d)
    for m, weekday, first in WEEKDAY_HOLIDAYS:
        found |= (month == m) & (F.dayofweek(time) == weekday) & day.between(first, first + 6)
    return found


def zone_hours(spark: SparkSession, start: dt.date, end: dt.date, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """``PULocationID`` and ``hr`` for every valid zone and wall-clock hour from ``start`` to before ``end``."""
    hours, zones = (end - start).days * 24, params.valid_zone_max - params.valid_zone_min + 1
    hour = F.timestamp_add("HOUR", (F.col("id") % hours).cast("int"), ntz(start))
    zone = F.floor(F.col("id") / hours) + params.valid_zone_min
    return spark.range(hours * zones).select(zone.cast("long").alias("PULocationID"), hour.alias("hr"))


def zone_hour_features(trips: DataFrame, flags: DataFrame, weather: DataFrame, window: StudyWindow,
                       params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Trips and mean fare of every zone and hour, with earlier demand, calendar, zone flag and weather.

    Trips are counted before they are shuffled, by zone alone, so that counting
    and the windows over earlier hours share one shuffle. A zone has one row for
    each hour of the study, however busy it is.
    """
    counted = trips.groupBy("PULocationID", hour_start("tpep_pickup_datetime").alias("hr")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare"))
    empty = zone_hours(trips.sparkSession, window.start, window.end_exclusive, params).select(
        "*", F.lit(0).cast("long").alias("trips"), F.lit(None).cast("double").alias("mean_fare"))
    demand = counted.union(empty).repartition("PULocationID").groupBy("PULocationID", "hr").agg(
        F.sum("trips").alias("trips"), F.max("mean_fare").alias("mean_fare"))

    by_hour = Window.partitionBy("PULocationID").orderBy("hr")

    def mean_before(hours: int) -> Column:
        frame = by_hour.rowsBetween(-hours, -1)
        return F.when(F.count("trips").over(frame) == hours, F.avg("trips").over(frame))

    hourly = weather.groupBy(F.col("weather_datetime").alias("hr")).agg(
        *(F.avg(c).alias(c) for c in ("temperature_2m", "precipitation", "snowfall")))
    return (
        demand.select(
            "*", *(F.lag("trips", n).over(by_hour).alias(f"lag_{n}h") for n in LAGS),
            *(mean_before(n).alias(f"mean_{n}h") for n in MEANS),
            F.hour("hr").alias("hour_of_day"), F.dayofweek("hr").alias("pickup_weekday"), is_holiday(F.col("hr")).alias("is_holiday"),
        )
        .join(broadcast_if_small(flags.select("PULocationID", "is_crz_zone")), "PULocationID", "left")
        .join(broadcast_if_small(hourly), "hr", "left")
        .select("PULocationID", "hr", "trips", "mean_fare", *(f"lag_{n}h" for n in LAGS), *(f"mean_{n}h" for n in MEANS), "hour_of_day",
                "pickup_weekday", "is_holiday", "is_crz_zone", "temperature_2m", "precipitation", "snowfall")
    )
