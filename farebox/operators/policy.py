"""Before-and-after views of the congestion toll, and demand against the weather.

These are descriptive series, not causal estimates: an index against a
pre-period mean shows change, not what the toll caused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import exact_aggregate, hour_start, money_total, pearson, seconds_between, year_month
from farebox.operators.joins import broadcast_if_small
from farebox.settings import DEFAULT_PARAMS, StudyParams


def _trips():
    return F.count(F.lit(1)).alias("trips")


def crz_monthly(trips: DataFrame) -> DataFrame:
    """Monthly trips and revenue inside and outside the congestion zone (null flag its own group)."""
    return (
        trips.groupBy("pickup_year", "pickup_month", "pickup_is_crz_zone")
        .agg(_trips(), money_total("total_amount").alias("revenue"))
        .withColumn("year_month", year_month())
        .orderBy("pickup_year", "pickup_month", "pickup_is_crz_zone")
    )


def join_baseline(monthly: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Each flag group's mean month before the baseline cut-off, attached to its rows.

    The series has one row per month and flag, so the per-flag window holds at
    most a few hundred rows. Rows with a null flag, or of a group without any
    baseline month, are dropped.
    """
    group = Window.partitionBy("pickup_is_crz_zone")
    before = F.col("pickup_year") < params.baseline_before_year
    return (
        monthly.filter(F.col("pickup_is_crz_zone").isNotNull())
        .withColumn("trips_baseline", F.avg(F.when(before, F.col("trips").cast("double"))).over(group))
        .withColumn("revenue_baseline", F.avg(F.when(before, F.col("revenue"))).over(group))
        .filter(F.col("trips_baseline").isNotNull())
        .orderBy("pickup_year", "pickup_month", "pickup_is_crz_zone")
    )


def crz_baseline_index(with_baseline: DataFrame) -> DataFrame:
    """``100 * value / baseline`` for trips and revenue; null when a baseline is 0."""
    return with_baseline.withColumns({
        "trips_index": F.try_divide(F.col("trips") * 100.0, F.col("trips_baseline")),
        "revenue_index": F.try_divide(F.col("revenue") * 100.0, F.col("revenue_baseline")),
    })


def boundary_trips(trips: DataFrame, band: DataFrame) -> DataFrame:
    """Trips picked up in a boundary zone (a semi join against the zone ids)."""
    ids = band.select("PULocationID").distinct()
    return trips.join(broadcast_if_small(ids), "PULocationID", "left_semi")


def monthly_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup month with its 'YYYY-MM' label."""
    return (
        trips.groupBy("pickup_year", "pickup_month").agg(_trips())
        .withColumn("year_month", year_month())
        .orderBy("pickup_year", "pickup_month")
    )


def boundary_index(monthly: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """``100 * trips / mean trips of the months before the cut-off``; every month kept.

    The input is one row per month, so a single-partition window over it is a
    few hundred rows at most.
    """
    series = Window.partitionBy()
    before = F.col("pickup_year") < params.baseline_before_year
    baseline = F.avg(F.when(before, F.col("trips").cast("double"))).over(series)
    return (
        monthly.withColumn("index", F.try_divide(F.col("trips") * 100.0, baseline))
        .orderBy("pickup_year", "pickup_month")
    )


def crz_related_trips(trips: DataFrame, flags: DataFrame) -> DataFrame:
    """Trips with the pickup or the dropoff zone in the congestion zone, with ``dropoff_is_crz_zone``."""
    dropoff = flags.select(F.col("PULocationID").alias("DOLocationID"),
                           F.col("is_crz_zone").alias("dropoff_is_crz_zone"))
    joined = trips.join(broadcast_if_small(dropoff), "DOLocationID", "left").select(
        trips.columns + ["dropoff_is_crz_zone"]
    )
    related = F.coalesce(F.col("pickup_is_crz_zone"), F.lit(False)) | F.coalesce(
        F.col("dropoff_is_crz_zone"), F.lit(False))
    return joined.filter(related)


def crz_trip_mix(related: DataFrame) -> DataFrame:
    """Per toll period: mean distance (3 places), mean wall-clock minutes (2 places), trips."""
    seconds = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    mean_minutes = F.avg(seconds.try_cast("decimal(24,6)")) / 60
    return (
        related.groupBy("post_congestion_pricing")
        .agg(
            exact_aggregate(F.avg, F.col("trip_distance"), "decimal(20,4)", 3).alias("avg_distance_mi"),
            F.round(mean_minutes, 2).cast("double").alias("avg_duration_min"),
            _trips(),
        )
        .orderBy("post_congestion_pricing")
    )


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips per wall-clock hour and congestion flag; hours without trips have no row."""
    return (
        trips.groupBy(hour_start("tpep_pickup_datetime").alias("hr"), "pickup_is_crz_zone")
        .agg(_trips())
        .select("hr", F.hour("hr").alias("hour_of_day"), "pickup_is_crz_zone", "trips")
    )


def join_weather(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join of hourly demand to the weather of the same local hour.

    The weather series has one row per hour of the study window (tens of
    thousands), checked before it is broadcast.
    """
    w = weather.select("weather_datetime", "temperature_2m", "precipitation", "snowfall")
    return hourly.join(broadcast_if_small(w), F.col("hr") == F.col("weather_datetime"), "inner").select(
        "hr", "hour_of_day", "pickup_is_crz_zone", "trips",
        "weather_datetime", "temperature_2m", "precipitation", "snowfall",
    )


def demean_demand(joined: DataFrame) -> DataFrame:
    """``trips_dev``: trips minus the mean of its (hour of day, flag) group; null for a null flag.

    Each group holds one row per day of the window, so the window stays small.
    """
    group = Window.partitionBy("hour_of_day", "pickup_is_crz_zone")
    deviation = F.col("trips") - F.avg("trips").over(group)
    return joined.withColumn(
        "trips_dev", F.when(F.col("pickup_is_crz_zone").isNotNull(), deviation).cast("double")
    )


def weather_correlation(demeaned: DataFrame) -> DataFrame:
    """Per flag: Pearson correlation of ``trips_dev`` with precipitation, temperature and snowfall."""
    return (
        demeaned.filter(F.col("pickup_is_crz_zone").isNotNull())
        .groupBy("pickup_is_crz_zone")
        .agg(
            pearson("trips_dev", "precipitation").alias("corr_precipitation"),
            pearson("trips_dev", "temperature_2m").alias("corr_temperature"),
            pearson("trips_dev", "snowfall").alias("corr_snowfall"),
        )
        .orderBy("pickup_is_crz_zone")
    )
