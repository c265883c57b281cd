"""Where a free driver should go next, for the next trip and in the long run.

Trips are reduced to counts by pair of zones before anything else, so that all
later work is bounded by the number of zones and hours.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import seconds_between
from farebox.operators.joins import broadcast_if_small
from farebox.session import shared_dir
from farebox.settings import DEFAULT_PARAMS, StudyParams, StudyWindow

#: Zones recommended for each place and hour.
BEST = 5
#: Worths closer than this count as equal; they are dollars.
SAME = 1e-9


def median_minutes(durations: DataFrame, *keys: str) -> DataFrame:
    """Exact median minutes for each key, from ``minutes`` and how often (``n``) they occur."""
    return durations.groupBy(*keys).agg(F.percentile("minutes", F.lit(0.5), F.col("n")).alias("median"))


def counted_durations(trips: DataFrame) -> DataFrame:
    """How often (``n``) each duration occurs between two zones, in wall-clock ``minutes``; kept, as several medians need it."""
    shared_dir(trips.sparkSession)
    minutes = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime") / 60
    return trips.groupBy("PULocationID", "DOLocationID", minutes.alias("minutes")).agg(F.count(F.lit(1)).alias("n")).checkpoint()


def zones(trips: DataFrame, name: str, params: StudyParams) -> DataFrame:
    return trips.sparkSession.range(params.valid_zone_min, params.valid_zone_max + 1).withColumnRenamed("id", name)


def drive_times(durations: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """``drive_minutes`` from every ``from_zone`` to every ``zone``: 0 within a zone, the median of all trips where a pair has none."""
    pairs = median_minutes(durations, "PULocationID", "DOLocationID").select(
        F.col("PULocationID").alias("from_zone"), F.col("DOLocationID").alias("zone"), "median")
    to = F.explode(F.sequence(F.lit(params.valid_zone_min).cast("long"), F.lit(params.valid_zone_max).cast("long")))
    grid = zones(durations, "from_zone", params).select("from_zone", to.alias("zone"))
    minutes = F.when(F.col("from_zone") == F.col("zone"), 0.0).otherwise(F.coalesce("median", overall_median(durations)))
    return grid.join(pairs, ["from_zone", "zone"], "left").select("from_zone", "zone", minutes.alias("drive_minutes"))


def overall_median(durations: DataFrame) -> Column:
    """The median of all trips, 0 if there are none."""
    return F.lit(median_minutes(durations).first()["median"] or 0.0)


def hourly_earnings(trips: Column) -> Column:
    """Fare earned per hour of driving there, waiting for one of ``trips`` an hour, and the ride."""
    cycle = F.col("drive_minutes") + 60 / trips + F.col("ride_minutes")
    return F.when(trips > 0, 60 * F.col("expected_fare") / cycle).otherwise(0.0)


def recommend_next_zones(forecast: DataFrame, trips: DataFrame, params: StudyParams = DEFAULT_PARAMS, best: int = BEST) -> DataFrame:
    """The zones with the highest earnings per hour for every ``from_zone`` and forecast hour, ranked.

    ``forecast`` has the columns of ``forecast_month``; ``trips`` tell how long
    drives and rides take, and must be from before the forecast hours.
    """
    spark = trips.sparkSession
    durations = counted_durations(trips)
    rides = zones(trips, "zone", params).join(median_minutes(durations, "PULocationID").withColumnRenamed("PULocationID", "zone"), "zone", "left")
    rides = rides.select("zone", F.coalesce("median", overall_median(durations)).alias("ride_minutes"))
    offers = forecast.withColumnRenamed("PULocationID", "zone").join(F.broadcast(rides), "zone")
    # The drives are few rows that become many: without a number of partitions, one task would get them all.
    drives = drive_times(durations, params).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "from_zone")
    choices = drives.join(broadcast_if_small(offers), "zone").withColumn("earnings_per_hour", hourly_earnings(F.col("expected_trips")))
    order = Window.partitionBy("from_zone", "hr").orderBy(F.desc("earnings_per_hour"), "zone")
    return choices.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select(
        "from_zone", "hr", "rank", "zone", "expected_trips", "expected_fare", "drive_minutes", "ride_minutes", "earnings_per_hour",
        hourly_earnings(F.col("trips_low")).alias("earnings_low"), hourly_earnings(F.col("trips_high")).alias("earnings_high"))


def best_long_run(fare: np.ndarray, minutes: np.ndarray, ends: np.ndarray, drive: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Earnings per hour, pick and worth of each zone under the best plan.

    Row ``a`` of ``fare``, ``minutes`` (waiting and riding) and ``ends`` (shares of
    the zones where rides end) describes a zone that can be picked; ``drive`` has
    the minutes from each zone to each pick. Value iteration over equal steps of
    time finds a plan, and policy iteration then makes it exact.
    """
    hours = (drive + minutes) / 60
    step = hours.min() * 0.99
    worth = np.zeros(len(drive))

    def values(rate: float) -> np.ndarray:
        return fare + ends @ worth - rate * hours

    for _ in range(5000):
        gain = (fare + ends @ worth - worth[:, None]) / hours
        best = gain.max(axis=1)
        worth = worth + step * (best - best[0])
        if np.ptp(best) <= 1e-6 * np.abs(best).max():
            break
    pick = gain.argmax(axis=1)
    rows = np.arange(len(drive))
    for _ in range(1000):
        # Unknown: the worth of all zones but the first, whose place the earnings per hour take.
        system = np.eye(len(drive)) - ends[pick]
        system[:, 0] = hours[rows, pick]
        found = np.linalg.lstsq(system, fare[pick], rcond=None)[0]
        rate, worth = found[0], np.append(0.0, found[1:])
        value = values(rate)
        better = value.max(axis=1) > value[rows, pick] + SAME
        if not better.any():
            break
        pick = np.where(better, value.argmax(axis=1), pick)
    value = values(rate)
    return float(rate), (value >= value.max(axis=1, keepdims=True) - SAME).argmax(axis=1), worth


def driver_earnings_plan(trips: DataFrame, window: StudyWindow, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """For each hour of day and zone, where to go to earn most in the long run, counting where each ride ends.

    ``start_loss`` is how much less a start in this zone is worth than in the best one.
    """
    low, count = params.valid_zone_min, params.valid_zone_max - params.valid_zone_min + 1
    minutes = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime") / 60
    fare = F.nanvl("fare_amount", F.lit(None).cast("double"))
    rides = trips.groupBy(F.hour("tpep_pickup_datetime").alias("hour_of_day"), "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n"), F.sum(fare).alias("fares"), F.count(fare).alias("paid"), F.sum(minutes).alias("minutes"))
    drive = np.zeros((count, count))
    for row in drive_times(counted_durations(trips), params).collect():  # one row for each pair of zones
        drive[row["from_zone"] - low, row["zone"] - low] = row["drive_minutes"]
    days = (window.end_exclusive - window.start) // dt.timedelta(days=1)

    def plan(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        start, end = found["PULocationID"].to_numpy() - low, found["DOLocationID"].to_numpy() - low
        total = {c: np.bincount(start, found[c].fillna(0), minlength=count) for c in ("n", "fares", "paid", "minutes")}
        picks = np.flatnonzero(total["n"])
        n = total["n"][picks]
        ends = np.zeros((count, count))
        np.add.at(ends, (start, end), found["n"])
        mean_fare = total["fares"][picks] / np.maximum(total["paid"][picks], 1)
        rate, pick, worth = best_long_run(mean_fare, (60 * days + total["minutes"][picks]) / n, ends[picks] / n[:, None], drive[:, picks])
        return pd.DataFrame({"hour_of_day": key[0], "PULocationID": np.arange(count) + low, "next_zone": picks[pick] + low,
                             "earnings_per_hour": rate, "start_loss": worth.max() - worth})

    return rides.groupBy("hour_of_day").applyInPandas(
        plan, "hour_of_day int, PULocationID bigint, next_zone bigint, earnings_per_hour double, start_loss double")
